"""Reports over the experiment tracker's tables: latest metrics, best runs, comparisons."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..operators import runs as ops
from ..session import path_exists, work_dir
from ..sources.tables import read_table


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_metrics")


def run_metric_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_metrics(_metrics(spark, tables_dir))


def best_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.best_runs(read_table(spark, tables_dir, "runs"), _metrics(spark, tables_dir))


def compare_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.compare_runs(read_table(spark, tables_dir, "runs"), _metrics(spark, tables_dir))


def run_params_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.params_wide(read_table(spark, tables_dir, "runs"), read_table(spark, tables_dir, "run_params"))


def cv_summary_from_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cv_summary(_metrics(spark, tables_dir))


def append_metric_points(spark: SparkSession, points: DataFrame, store: str) -> int:
    """Append finite, not yet stored points to the metric store at ``store``; returns rows added."""
    stored = spark.read.parquet(store) if path_exists(spark, store) else None
    fresh = ops.new_points(points, stored).cache()
    try:
        n = fresh.count()
        if n or stored is None:
            fresh.write.mode("append").parquet(store)
    finally:
        fresh.unpersist()
    return n


def run_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the submitted metric points in the metric store and return the store.

    The store lives in the work folder, one per source table; submitting the
    same points again adds nothing.
    """
    tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:16]
    store = f"{work_dir(spark)}/metric_store/{tag}"
    append_metric_points(spark, _metrics(spark, tables_dir), store)
    return spark.read.parquet(store).select(*ops.POINT_COLUMNS)
