"""Structured Streaming versions of the intake, scoring and monitoring jobs.

Every stream reads a table's Parquet files from a source folder, where the table
is a file or a folder of part files (``<table>*.parquet``), processes each
micro-batch in ``foreachBatch`` and writes the batch's output to
``<out>/<table>/batch=<id>``, overwriting that one folder.
A batch replayed after a failure therefore replaces its own earlier output and
Spark's checkpoint records which files were consumed: across stops and
restarts nothing is repeated or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import INF, nan_to_null
from ..operators import runs as run_ops
from ..session import path_exists
from ..sources import intake


def _source(spark: SparkSession, source_dir: str, table: str, schema: T.StructType,
            max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def _write_batch(df: DataFrame, out: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_output(spark: SparkSession, out: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches of one output table (the batch column dropped)."""
    path = f"{out}/{name}"
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch")


# ---------------------------------------------------------------------------


def intake_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str, table: str = "intake_files",
                  max_files: int | None = None, available_now: bool = True):
    """Check and parse delivered files as they arrive; accepted rows to ``raw``, rejected files to ``quarantine``."""
    schema = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
                           T.StructField("received_at", T.TimestampNTZType()),
                           T.StructField("content", T.StringType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, status = intake.load_files(batch)
        _write_batch(accepted, out, "raw", batch_id)
        _write_batch(status.where(F.col("status") != "ok"), out, "quarantine", batch_id)

    return _run(_source(spark, source_dir, table, schema, max_files), handle, checkpoint, available_now)


def scoring_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str, scorer,
                   schema: T.StructType, table: str = "applications", max_files: int | None = None,
                   available_now: bool = True):
    """Score arriving applications with ``scorer(batch) -> (app_id, score)``; each row once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(scorer(batch), out, "scores", batch_id)

    return _run(_source(spark, source_dir, table, schema, max_files), handle, checkpoint, available_now)


def latest_metrics_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                          schema: T.StructType, table: str = "run_metrics", max_files: int | None = None,
                          available_now: bool = True):
    """Keep each run's latest finite metric values current; late and repeated points included.

    Each batch appends its new distinct finite points to a point store (an
    anti-join against earlier batches keeps each point once) and writes an
    upsert for the (run, metric) keys it touched: the newest point of the
    earlier upsert and of the new points (the order is a max, so merging is
    exact) and the earlier point count plus the new points. ``latest_table``
    reads the newest upsert of every key.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        points = run_ops.finite_points(batch)
        store_path = f"{out}/points"
        fresh = points
        if path_exists(spark, store_path):
            # Points stored by earlier batches; a replayed batch ignores its own earlier output.
            stored = spark.read.parquet(store_path).where(F.col("batch") != batch_id)
            fresh = points.join(stored.select(*run_ops.POINT_COLUMNS), run_ops.POINT_COLUMNS, "left_anti")
        _write_batch(fresh, out, "points", batch_id)
        fresh = spark.read.parquet(f"{store_path}/batch={batch_id}")
        new = fresh.groupBy("run_id", "name").agg(
            F.max(F.struct("step", "logged_at", "value")).alias("__l"), F.count(F.lit(1)).alias("__n"))
        if path_exists(spark, f"{out}/latest_upserts"):
            prev = latest_table(spark, out, before=batch_id).select(
                "run_id", "name", F.struct("step", "logged_at", "value").alias("__p"),
                F.col("n_points").alias("__pn"))
            new = new.join(prev, ["run_id", "name"], "left").select(
                "run_id", "name", F.greatest("__l", F.coalesce("__p", "__l")).alias("__l"),
                (F.col("__n") + F.coalesce(F.col("__pn"), F.lit(0))).alias("__n"))
        upsert = new.select("run_id", "name", F.col("__l.value").alias("value"), F.col("__l.step").alias("step"),
                            F.col("__l.logged_at").alias("logged_at"), F.col("__n").cast("long").alias("n_points"),
                            F.lit(batch_id).alias("version"))
        _write_batch(upsert, out, "latest_upserts", batch_id)

    return _run(_source(spark, source_dir, table, schema, max_files), handle, checkpoint, available_now)


def latest_table(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The latest-value table: for each (run, metric) the row of its newest upsert (older than ``before``)."""
    ups = read_output(spark, out, "latest_upserts")
    if before is not None:
        ups = ups.where(F.col("version") < before)
    newest = ups.groupBy("run_id", "name").agg(F.max("version").alias("version"))
    return ups.join(newest, ["run_id", "name", "version"]).select(
        "run_id", "name", "value", "step", "logged_at", "n_points")


def quality_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str, schema: T.StructType,
                   table: str = "applications", max_files: int | None = None, available_now: bool = True):
    """Daily data-quality counts by arrival day, updated per batch.

    Per batch: additive counts per day, and the (day, app_id) pairs with their
    counts, so repeated ids are counted exactly across batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("received_at").alias("day")
        amount = nan_to_null(F.col("disbursement"))
        income = F.col("income")
        parts = batch.groupBy(day).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("the_date").isNull()).alias("n_null_date"),
            F.count_if(amount.isNull() | (amount <= 500)).alias("n_bad_amount"),
            F.count_if(F.col("age").isNull() | (F.col("age") < 18)).alias("n_underage"),
            F.count_if(F.abs(income) == F.lit(INF)).alias("n_infinite_income"))
        _write_batch(parts, out, "daily_parts", batch_id)
        ids = batch.groupBy(day, "app_id").agg(F.count(F.lit(1)).alias("n"))
        _write_batch(ids, out, "day_ids", batch_id)

    return _run(_source(spark, source_dir, table, schema, max_files), handle, checkpoint, available_now)


def daily_quality_table(spark: SparkSession, out: str) -> DataFrame:
    """Daily counts over every batch so far."""
    parts = read_output(spark, out, "daily_parts").groupBy("day").agg(
        *[F.sum(c).cast("long").alias(c) for c in
          ("n_rows", "n_null_date", "n_bad_amount", "n_underage", "n_infinite_income")])
    ids = read_output(spark, out, "day_ids").groupBy("day", "app_id").agg(F.sum("n").alias("n"))
    distinct_ids = ids.groupBy("day").agg(F.count(F.lit(1)).alias("__ids"))
    return parts.join(distinct_ids, "day", "left").select(
        "day", "n_rows", "n_null_date", "n_bad_amount", "n_underage", "n_infinite_income",
        (F.col("n_rows") - F.coalesce(F.col("__ids"), F.lit(0))).cast("long").alias("n_repeat_ids"))
