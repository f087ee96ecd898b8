"""Streams give the batch result whatever the batch sizes, and a restart adds nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabspark.operators import runs as run_ops
from tabspark.sources import intake
from tabspark.sources.tables import read_table
from tabspark.streaming import jobs as sj


def _arrivals(df, n_files: int, order: str = "received_at") -> str:
    """Lay the rows out as several arrival files in ``order`` (input built for the test)."""
    src = tempfile.mkdtemp(prefix="arrivals-")
    ranked = df.withColumn("__part", F.ntile(n_files).over(Window.orderBy(order)))
    for i in range(1, n_files + 1):
        (ranked.where(F.col("__part") == i).drop("__part").coalesce(1)
         .write.mode("overwrite").parquet(f"{src}/part{i:03d}"))
    return src


def _as_folder(df, table: str) -> str:
    """The rows as one table that is a folder of part files, beside a table of another name."""
    src = tempfile.mkdtemp(prefix="tables-")
    df.repartition(3).write.parquet(f"{src}/{table}.parquet")
    df.limit(1).write.parquet(f"{src}/other.parquet")
    return src


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_intake_stream_equals_batch_load(spark, sf001):
    files = read_table(spark, sf001, "intake_files")
    src = _arrivals(files, 4)
    work = tempfile.mkdtemp(prefix="stream-")
    sj.intake_stream(spark, f"{src}/*", f"{work}/out", f"{work}/ckpt", table="part", max_files=1)
    got = sj.read_output(spark, f"{work}/out", "raw")
    want, _ = intake.load_files(files)
    _same(got, want)
    # A restart finds every file consumed and leaves the output unchanged.
    sj.intake_stream(spark, f"{src}/*", f"{work}/out", f"{work}/ckpt", table="part", max_files=1)
    _same(sj.read_output(spark, f"{work}/out", "raw"), want)


def test_latest_metrics_stream_equals_batch(spark, sf001):
    metrics = read_table(spark, sf001, "run_metrics")
    src = _arrivals(metrics, 3, order="logged_at")
    work = tempfile.mkdtemp(prefix="stream-")
    sj.latest_metrics_stream(spark, f"{src}/*", f"{work}/out", f"{work}/ckpt", metrics.schema, table="part",
                             max_files=1)
    _same(sj.latest_table(spark, f"{work}/out"), run_ops.latest_metrics(metrics))


def test_quality_stream_equals_daily_counts(spark, odd_dir):
    from tabspark.plans import application_sql
    from tests.oracle import assert_same_rows, duck

    apps = read_table(spark, odd_dir, "applications")
    src = _arrivals(apps, 5)
    work = tempfile.mkdtemp(prefix="stream-")
    sj.quality_stream(spark, f"{src}/*", f"{work}/out", f"{work}/ckpt", apps.schema, table="part", max_files=2)
    assert_same_rows(sj.daily_quality_table(spark, f"{work}/out"), duck(odd_dir), application_sql.QUALITY_BY_DAY_SQL)


def test_intake_stream_reads_a_folder_of_part_files(spark, sf0001):
    files = read_table(spark, sf0001, "intake_files")
    work = tempfile.mkdtemp(prefix="stream-")
    sj.intake_stream(spark, _as_folder(files, "intake_files"), f"{work}/out", f"{work}/ckpt")
    _same(sj.read_output(spark, f"{work}/out", "raw"), intake.load_files(files)[0])


def test_quality_stream_reads_a_folder_of_part_files(spark, odd_dir):
    from tabspark.plans import application_sql
    from tests.oracle import assert_same_rows, duck

    apps = read_table(spark, odd_dir, "applications")
    work = tempfile.mkdtemp(prefix="stream-")
    sj.quality_stream(spark, _as_folder(apps, "applications"), f"{work}/out", f"{work}/ckpt", apps.schema)
    assert_same_rows(sj.daily_quality_table(spark, f"{work}/out"), duck(odd_dir), application_sql.QUALITY_BY_DAY_SQL)


def test_latest_metrics_stream_reads_a_folder_of_part_files(spark, sf0001):
    metrics = read_table(spark, sf0001, "run_metrics")
    work = tempfile.mkdtemp(prefix="stream-")
    sj.latest_metrics_stream(spark, _as_folder(metrics, "run_metrics"), f"{work}/out", f"{work}/ckpt", metrics.schema)
    _same(sj.latest_table(spark, f"{work}/out"), run_ops.latest_metrics(metrics))


def test_scoring_stream_reads_a_folder_of_part_files(spark, sf0001):
    apps = read_table(spark, sf0001, "applications")
    work = tempfile.mkdtemp(prefix="stream-")

    def scorer(batch):
        return batch.select("app_id", (F.col("age") / 100).alias("score"))

    sj.scoring_stream(spark, _as_folder(apps, "applications"), f"{work}/out", f"{work}/ckpt", scorer, apps.schema)
    _same(sj.read_output(spark, f"{work}/out", "scores"), scorer(apps))
