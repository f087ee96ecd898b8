"""Tracker reports agree with their DuckDB statements; the metric store keeps each point once."""

from __future__ import annotations

import math

import pytest

from tabspark.operators import runs as ops
from tabspark.plans import run_jobs as rj
from tabspark.plans import run_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (rj.run_metric_latest_job, sql.RUN_METRIC_LATEST_SQL),
    (rj.best_run_job, sql.BEST_RUN_SQL),
    (rj.compare_runs_job, sql.COMPARE_RUNS_SQL),
    (rj.cv_summary_from_log_job, sql.CV_SUMMARY_FROM_LOG_SQL),
    (rj.run_params_wide_job, sql.RUN_PARAMS_WIDE_SQL),
    (rj.run_log_job, sql.RUN_LOG_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, statement):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables), statement)


def _runs(spark):
    # Made-up runs and metric points for the test.
    runs = spark.createDataFrame(
        [("e", "r1", "a", "FINISHED", 1, 5), ("e", "r2", "b", "FINISHED", 2, 6), ("e", "r3", None, "RUNNING", 3, None)],
        "experiment string, run_id string, run_name string, status string, start_time long, end_time long")
    metrics = spark.createDataFrame(
        [("r1", "val_auc", 0.9, 0), ("r1", "val_auc", 0.7, 1), ("r2", "val_auc", 0.8, 0),
         ("r3", "val_auc", math.nan, 0)],
        "run_id string, name string, value double, step long").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' AS logged_at")
    return runs, metrics


def test_best_and_compare(spark):
    runs, metrics = _runs(spark)
    assert ops.best_runs(runs, metrics).first().run_id == "r2"
    assert ops.best_runs(runs, metrics, ascending=True).first().run_id == "r1"
    cmp = {r.run_id: r.metric_val_auc for r in ops.compare_runs(runs, metrics).collect()}
    assert cmp == {"r1": 0.7, "r2": 0.8, "r3": None}


def test_store_appends_once(spark, tmp_out):
    _, metrics = _runs(spark)
    store = f"{tmp_out}/store"
    assert rj.append_metric_points(spark, metrics, store) == 3
    assert rj.append_metric_points(spark, metrics.union(metrics), store) == 0
    assert spark.read.parquet(store).count() == 3
