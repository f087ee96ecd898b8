"""Contiguous shards of near-equal byte size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.llm.common import read_table

SHARDS = 24
ROW_BYTES = 8


def row_bytes(text: str) -> Column:
    """Bytes that a row counts for: its text in UTF-8 (null: none) and a fixed share."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES)).cast("long")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Cuts the rows, in table order, into ``shards`` runs of near-equal bytes.

    Whole rows are returned, with their ``shard`` and ``slot``, which numbers a
    shard's rows from 0; columns of these names are replaced. Places are found
    from sizes alone: each partition's total gives the bytes before it, a
    running sum inside the partition gives the bytes before a row, and the
    row's middle byte decides its shard. Only sizes are shuffled for this. Rows
    are numbered without gaps inside a partition, so the rows before each
    partition (one number per partition, broadcast) and each shard's first row
    place all rows where they lie. A null text counts as empty; repeated rows
    are placed each; an empty table gives no rows.
    """
    docs = docs.drop("shard", "slot")
    stored = docs.select(F.struct("*").alias("doc"), row_bytes("text").alias("size"),
                         F.monotonically_increasing_id().alias("row")).checkpoint()
    rows = stored.select("row", "size", F.shiftright("row", 33).alias("part"))

    totals = rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "part", F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"))

    inside = Window.partitionBy("part").orderBy("row")
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = rows.join(starts, "part").select(
        F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"))
    firsts = sorted((first, shard) for shard, first in placed.groupBy("shard").agg(F.min("place")).collect()) or [(0, 0)]
    cuts = F.array(*[F.struct(F.lit(first).cast("long").alias("first"), F.lit(shard).alias("shard")) for first, shard in firsts])
    place = F.col("rows_before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.withColumn("part", F.shiftright("row", 33)).join(
        F.broadcast(starts.select("part", "rows_before")), "part").select("doc", place.alias("place")).select(
        "doc", "place", F.element_at(F.filter(cuts, lambda c: c["first"] <= F.col("place")), -1).alias("cut")).select(
        "doc.*", "cut.shard", (F.col("place") - F.col("cut.first")).alias("slot"))


def assign_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, balanced by bytes, with the size and checksum of the text that lies there."""
    return assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", row_bytes("text").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
