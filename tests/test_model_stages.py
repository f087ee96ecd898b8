"""End-to-end stages on the smallest tables: report bounds, resume without rework, model invariants."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F
from tabspark.plans import stages as st
from tabspark.roles import SETTINGS
from tabspark.sources.tables import read_table


@pytest.fixture(scope="module")
def staged(spark, sf0001, tmp_path_factory):
    store = st.StageStore(spark, root=str(tmp_path_factory.mktemp("stages")))
    outs = st.run_all(spark, sf0001, store=store)
    return store, outs


def test_report_bounds(spark, staged):
    store, outs = staged
    rep = st.test_report(spark, outs["evaluate"]).first()
    n_test = spark.read.parquet(f"{outs['preprocess']}/splits").where(F.col("split") == "test").count()
    assert rep.n_test == n_test
    for k in ("accuracy", "precision", "recall", "f1", "auc"):
        assert 0.0 <= rep[k] <= 1.0
    assert rep.log_loss >= 0
    grid = {round(i / 100, 2) for i in range(10, 100)} | {0.5}
    assert round(rep.optimal_threshold, 2) in grid


def test_rerun_redoes_nothing(spark, sf0001, staged):
    store, outs = staged
    before = store.tracker.runs().count()
    again = st.run_all(spark, sf0001, store=store)
    assert again == outs
    assert store.tracker.runs().count() == before == 2
    assert {r.status for r in store.tracker.runs().collect()} == {"FINISHED"}


def test_model_invariants(spark, sf0001, staged):
    _, outs = staged
    imp = spark.read.parquet(f"{outs['train']}/importances").collect()
    total = sum(r.importance for r in imp)
    assert all(r.importance >= 0 for r in imp)
    assert total == pytest.approx(1.0, abs=1e-9) or total == 0
    assert len({r.feature for r in imp}) == len(imp)
    curve = spark.read.parquet(f"{outs['train']}/curve").collect()
    best = [r.round for r in curve if r.is_best]
    assert len(best) == 1 and len(curve) == min(1000, best[0] + 101)
    assert min(curve, key=lambda r: (r.val_logloss, r.round)).round == best[0]
    apps = read_table(spark, sf0001, "applications")
    scores = st.score_applications(spark, apps, outs["features"], outs["train"])
    assert scores.count() == apps.count()
    lo, hi = scores.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_stream_scores_equal_batch_scores(spark, sf0001, staged, tmp_path):
    from tabspark.streaming import jobs as sj

    _, outs = staged
    apps = read_table(spark, sf0001, "applications")

    def scorer(batch):
        return st.score_applications(spark, batch, outs["features"], outs["train"])

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    sj.scoring_stream(spark, sf0001, out, ckpt, scorer, apps.schema)
    got = sj.read_output(spark, out, "scores")
    want = scorer(apps)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_newest_model_is_found_by_experiment_name(spark, staged):
    store, outs = staged
    assert st.newest_model(store, "credit_default") == outs["train"]
    prep, model = st.load_model(spark, outs["train"])
    st.save_model(store, "credit_default", f"{store.root}/copy", prep, model, {"n_trees": model.getNumTrees})
    assert st.newest_model(store, "credit_default") == f"{store.root}/copy"
    assert spark.read.parquet(f"{store.root}/copy/importances").count() == len(prep.stages[-1].getInputCols())
    with pytest.raises(ValueError, match="no model"):
        st.newest_model(store, "other")


def test_evaluation_uses_the_threshold_of_the_settings(spark, staged):
    store, outs = staged
    settings = dataclasses.replace(SETTINGS, default_threshold=0.2)
    out = st.evaluate_stage(spark, outs["features"], outs["train"], store, settings)
    summary = {r["threshold_kind"]: r["threshold"] for r in spark.read.json(f"{out}/test_metrics").collect()}
    assert summary["default"] == 0.2
    assert spark.read.parquet(f"{out}/classification_report").count() > 0
