"""Settings of the preprocess and feature stages change what the stages write."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from tabspark.plans import stages as st
from tabspark.roles import SETTINGS
from tabspark.sources.tables import read_table


@pytest.fixture(scope="module")
def splits(spark, sf0001):
    apps = read_table(spark, sf0001, "applications")
    return st.preprocess(apps)[0].checkpoint()


def test_one_hot_features_are_written(spark, splits, tmp_out):
    settings = dataclasses.replace(SETTINGS, encoding="one_hot", selection=False)
    table, state, ranking = st.build_features(spark, splits, settings)
    table.write.parquet(f"{tmp_out}/t")
    assert set(state.features) <= set(spark.read.parquet(f"{tmp_out}/t").columns)
    assert ranking.where("rank is not null").count() == 0


@pytest.mark.parametrize("method", ["anova", "mutual_info"])
def test_selection_keeps_the_best_by_the_chosen_method(spark, splits, method):
    settings = dataclasses.replace(SETTINGS, selection_method=method, top_k=3)
    table, state, ranking = st.build_features(spark, splits, settings)
    chosen = {r.feature for r in ranking.where("selected").collect()}
    assert len(chosen) == 3 and set(state.features) == chosen
    assert not {r.feature for r in ranking.where("not selected").collect()} & set(table.columns)


def test_invalid_table_stops_the_preprocess_stage(spark, sf0001, tmp_path):
    apps = read_table(spark, sf0001, "applications").withColumn("target", F.lit(7))
    apps.write.parquet(str(tmp_path / "applications.parquet"))
    with pytest.raises(ValueError, match="binary_target"):
        st.preprocess_stage(spark, str(tmp_path), st.StageStore(spark, root=str(tmp_path / "stages")))
