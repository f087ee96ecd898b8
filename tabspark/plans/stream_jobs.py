"""Streaming jobs over the table folder, each run until the available input is consumed.

The stream's checkpoint and output live in the work folder under a name
derived from the source table, so running a job again resumes from its
checkpoint: files already consumed are not read twice and the output is the
same as after one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources.tables import read_table, table_path
from ..streaming import jobs as sj
from . import model_jobs as mj
from . import stages as st


def _dirs(spark: SparkSession, tables_dir: str, name: str, table: str) -> tuple[str, str]:
    fp = st.fingerprint(name, st.table_fingerprint(spark, table_path(tables_dir, table)))
    base = f"{work_dir(spark)}/streams/{name}/{fp}"
    return f"{base}/out", f"{base}/checkpoint"


def stream_intake_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, tables_dir, "intake", "intake_files")
    sj.intake_stream(spark, tables_dir, out, ckpt)
    return sj.read_output(spark, out, "raw")


def stream_score_applications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feat, train = mj._train(spark, tables_dir)
    schema = read_table(spark, tables_dir, "applications").schema
    out, ckpt = _dirs(spark, tables_dir, f"scoring-{st.fingerprint(train)}", "applications")

    def scorer(batch: DataFrame) -> DataFrame:
        return st.score_applications(spark, batch, feat, train)

    sj.scoring_stream(spark, tables_dir, out, ckpt, scorer, schema)
    return sj.read_output(spark, out, "scores")


def stream_run_metrics_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = read_table(spark, tables_dir, "run_metrics").schema
    out, ckpt = _dirs(spark, tables_dir, "metrics-latest", "run_metrics")
    sj.latest_metrics_stream(spark, tables_dir, out, ckpt, schema)
    return sj.latest_table(spark, out)


def stream_quality_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = read_table(spark, tables_dir, "applications").schema
    out, ckpt = _dirs(spark, tables_dir, "quality-by-day", "applications")
    sj.quality_stream(spark, tables_dir, out, ckpt, schema)
    return sj.daily_quality_table(spark, out)
