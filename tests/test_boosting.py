"""Boosted trees fitted one per task: splits, scores, folds, search and the training stage's switches."""

from __future__ import annotations

import dataclasses
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabspark.plans import stages
from tabspark.roles import SETTINGS

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label follows from a and from whether b is missing; c is noise, and some labels are null."""
    noise = F.pmod(F.xxhash64("id"), F.lit(100))
    return spark.range(3000).select(
        (F.col("id") % 50).cast("double").alias("a"), F.when(F.col("id") % 7 > 0, noise.cast("double")).alias("b"),
        F.when(F.col("id") % 11 > 0, F.lit(float("nan"))).otherwise(1.0).alias("c"),
        F.when(F.col("id") % 500 > 0, ((F.col("id") % 50 > 30) | (F.col("id") % 7 == 0) | (noise > 95)).cast("int")).alias("y"))


def test_each_switch_adds_its_step_and_rows(spark, sf0001, tmp_out):
    store = stages.StageStore(spark, f"{tmp_out}/stages")
    settings = dataclasses.replace(SETTINGS, max_rounds=3, max_depth=2, patience=1, search_trials=2, search_patience=1, cv_folds=2)
    features = stages.feature_stage(spark, stages.preprocess_stage(spark, sf0001, store, settings), store, settings)
    sections = {}
    for search, cv in ((False, False), (True, False), (False, True)):
        chosen = dataclasses.replace(settings, search_enabled=search, cv_enabled=cv)
        report = spark.read.parquet(f"{stages.train_stage(spark, features, store, chosen)}/report")
        sections[search, cv] = {r["section"]: r["count"] for r in report.groupBy("section").count().collect()}
    plain = {"train": 5, "validation": 5}
    assert sections == {(False, False): plain, (True, False): plain | {"search": 1}, (False, True): plain | {"cross_validation": 2}}
