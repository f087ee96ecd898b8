"""Experiment tracking as three append-only tables: runs, run_params and run_metrics.

A run is started, given tags and dotted-key parameters, receives metric points
by step, and ends with a status. Status changes append a new runs row; readers
take the newest row of each run. Metric points that are NaN, infinite or not
numbers are not stored.
"""

from __future__ import annotations

import datetime
import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

RUNS_SCHEMA = ("run_id string, experiment string, run_name string, parent_run_id string, status string, "
               "start_time bigint, end_time bigint, updated_at bigint")
PARAMS_SCHEMA = "run_id string, kind string, key string, value string"
METRICS_SCHEMA = "run_id string, name string, value double, step bigint, logged_at timestamp_ntz"


def flatten(params: dict, prefix: str = "") -> dict[str, str]:
    """Nested settings as dotted keys with text values."""
    out: dict[str, str] = {}
    for k, v in params.items():
        key = f"{prefix}.{k}" if prefix else str(k)
        if isinstance(v, dict):
            out.update(flatten(v, key))
        else:
            out[key] = str(v)
    return out


def _finite_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(float(v))


class Tracker:
    """Runs, parameters and metrics stored as Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _append(self, rows: list[tuple], schema: str, name: str) -> None:
        if rows:
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def start_run(self, experiment: str, run_name: str | None = None, tags: dict | None = None,
                  parent_run_id: str | None = None) -> str:
        run_id = uuid.uuid4().hex
        now = int(time.time() * 1000)
        self._append([(run_id, experiment, run_name, parent_run_id, "RUNNING", now, None, now)], RUNS_SCHEMA, "runs")
        self._append([(run_id, "tag", k, v) for k, v in flatten(tags or {}).items()], PARAMS_SCHEMA, "run_params")
        return run_id

    def log_finished_runs(self, experiment: str, parent_run_id: str, runs: list[tuple[str, dict, dict]]) -> None:
        """Many finished child runs of (name, parameters, metrics) in one write per table."""
        now, stamp = int(time.time() * 1000), datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        named = [(uuid.uuid4().hex, *run) for run in runs]
        self._append([(i, "param", k, v) for i, _, params, _ in named for k, v in flatten(params).items()],
                     PARAMS_SCHEMA, "run_params")
        self._append([(i, k, float(v), 0, stamp) for i, _, _, metrics in named for k, v in metrics.items()
                      if _finite_number(v)], METRICS_SCHEMA, "run_metrics")
        self._append([(i, experiment, name, parent_run_id, "FINISHED", now, now, now) for i, name, _, _ in named],
                     RUNS_SCHEMA, "runs")

    def log_params(self, run_id: str, params: dict, prefix: str = "") -> None:
        rows = [(run_id, "param", k, v) for k, v in flatten(params, prefix).items()]
        self._append(rows, PARAMS_SCHEMA, "run_params")

    def log_metrics(self, run_id: str, metrics: dict, step: int = 0) -> None:
        now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        rows = [(run_id, k, float(v), int(step), now) for k, v in metrics.items() if _finite_number(v)]
        self._append(rows, METRICS_SCHEMA, "run_metrics")

    def log_metric_table(self, run_id: str, df: DataFrame, name_col: str, value_col: str, step_col: str) -> None:
        """Log many points from a table (a loss curve, fold scores) in one write."""
        pts = df.select(F.lit(run_id).alias("run_id"), F.col(name_col).alias("name"),
                        F.col(value_col).cast("double").alias("value"), F.col(step_col).cast("long").alias("step"),
                        F.localtimestamp().cast("timestamp_ntz").alias("logged_at"))
        pts = pts.where(~F.isnan("value") & (F.abs("value") != float("inf")) & F.col("value").isNotNull())
        pts.write.mode("append").parquet(f"{self.root}/run_metrics")

    def end_run(self, run_id: str, status: str = "FINISHED") -> None:
        cur = self.runs().where(F.col("run_id") == run_id).first()
        now = int(time.time() * 1000)
        self._append([(run_id, cur.experiment, cur.run_name, cur.parent_run_id, status, cur.start_time, now, now)],
                     RUNS_SCHEMA, "runs")

    def runs(self) -> DataFrame:
        """The newest row of every run."""
        if not path_exists(self.spark, f"{self.root}/runs"):
            return self.spark.createDataFrame([], RUNS_SCHEMA).drop("updated_at")
        r = self.spark.read.parquet(f"{self.root}/runs")
        latest = r.groupBy("run_id").agg(F.max(F.struct("updated_at", "status", "end_time")).alias("__l"))
        first = r.groupBy("run_id").agg(F.first("experiment").alias("experiment"), F.first("run_name").alias("run_name"),
                                        F.first("parent_run_id").alias("parent_run_id"),
                                        F.min("start_time").alias("start_time"))
        return first.join(latest, "run_id").select(
            "run_id", "experiment", "run_name", "parent_run_id", F.col("__l.status").alias("status"),
            "start_time", F.col("__l.end_time").alias("end_time"))

    def params(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/run_params")

    def metrics(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/run_metrics")
