"""What each text filter removes, alone and behind others, kept current as files arrive.

Files are read as a stream in micro-batches. Every row counts towards its part
with a mask of the filters it fails. Whether a row repeats an earlier document
depends on rows yet to come, so a state keyed by text holds the smallest doc_id
seen: when a smaller one arrives, the mask counted for the earlier holder is
taken back and counted again as a copy. The counters alone then give every
order in which the filters could run.
"""

from __future__ import annotations

import uuid
from itertools import permutations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.common import read_table
from tabspark.session import work_dir

FILTERS = "ABCDE"
FEW_WORDS, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << i for i in range(5))
UPPER = bytes(range(65, 91))
SIGNS = b"#$%&*|"
CELL = ["part", "mask", "good", "toxic"]
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failed_filters(text: str) -> int:
    """The filters that a text fails by itself: under 100 words; under 80% different words; over 10% capitals; symbols."""
    raw = text.encode()
    words = raw.split()
    return (FEW_WORDS * (len(words) < 100)
            | REPETITIVE * (100 * len(set(words)) < 80 * len(words))
            | CAPITALS * (100 * (len(raw) - len(raw.translate(None, UPPER))) > 10 * len(text))
            | SYMBOLS * (len(raw.translate(None, SIGNS)) < len(raw)))


def _measure(texts: pd.Series) -> pd.DataFrame:
    rows = [(xxhash.xxh3_128_digest(t.encode()), failed_filters(t)) for t in texts.fillna("")]
    return pd.DataFrame(rows, columns=["digest", "mask"])


def _count(rows: DataFrame, mask, sign: int) -> DataFrame:
    return rows.select("part", mask.alias("mask"), "good", "toxic", (sign * F.col("n")).alias("n"))


def _update(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Counts one batch and moves the state on; a batch that runs again replaces its own earlier output."""
    spark = batch.sparkSession
    rows_path, holders, counters = (f"{folder}/{name}" for name in ("rows", "holders", "counters"))
    batch.groupBy("digest", "id", *CELL).agg(F.count("*").alias("n")).write.mode("overwrite").parquet(
        f"{rows_path}/batch={batch_id}")
    rows = spark.read.parquet(f"{rows_path}/batch={batch_id}")
    first = rows.join(rows.groupBy("digest").agg(F.min("id").alias("id")), ["digest", "id"])
    if batch_id:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        known = spark.read.schema(f"{schema}, batch int").parquet(holders).where(F.col("batch") < batch_id).drop("batch")
        smallest = known.join(first, "digest", "left_semi").groupBy("digest").agg(F.min("id").alias("old"))
        first = first.join(smallest, "digest", "left").where("old is null or id <= old")
    else:
        known, first = rows.where("false"), first.withColumn("old", F.lit(None).cast(rows.schema["id"].dataType))
    first.write.mode("overwrite").parquet(f"{holders}/batch={batch_id}")
    first = spark.read.parquet(f"{holders}/batch={batch_id}")
    beaten = first.where("id < old").select("digest", F.col("old").alias("id")).distinct()
    retracted = known.join(beaten, ["digest", "id"])

    alone, copied = F.col("mask"), F.col("mask").bitwiseOR(F.lit(COPY))
    changes = _count(rows, copied, 1)
    for part, sign in ((first, 1), (retracted, -1)):
        changes = changes.unionByName(_count(part, alone, sign)).unionByName(_count(part, copied, -sign))
    changes.groupBy(*CELL).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{counters}/batch={batch_id}")


def count_failures(spark: SparkSession, path: str, labels: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """(part, mask, good, toxic, n) over the Parquet table at ``path``, read as a stream until all files are done.

    ``mask`` has a bit per failed filter, in the order of ``FILTERS``; the last
    one marks a text that a smaller doc_id has as well. ``part`` is the
    language, empty where null. Without ``files_per_batch``, a quarter of the
    files makes a batch. A null text is an empty one; a null doc_id is larger
    than any other; repeated rows count each and aren't copies of each other; a
    document with several labels is good or toxic if any label says so.
    """
    table = spark.read.parquet(path)
    folder = f"{work_dir(spark)}/audit-{uuid.uuid4().hex}"
    files = files_per_batch or -(-len(table.inputFiles()) // 4)
    # Streams take one file as a source only where its name is a pattern.
    source = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, files)).parquet(
        f"{path[:-1]}[{path[-1]}]")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    measure = F.pandas_udf(_measure, "struct<digest:binary,mask:int>")
    rows = source.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), measure("text").alias("m")).join(
        marks, "doc_id", "left").select(
        "m.digest", F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id").alias("id"), "part", "m.mask",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    rows.writeStream.foreachBatch(lambda batch, number: _update(batch, number, folder)).option(
        "checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{folder}/counters").groupBy(*CELL).agg(F.sum("n").alias("n")).where("n > 0")


def _all_orders(cells: pd.DataFrame) -> pd.DataFrame:
    """Every order and step for the cells of one part."""
    rows, shapley = [], dict.fromkeys(FILTERS, 0)
    masks, n, good, toxic = (cells[c].to_numpy() for c in ("mask", "n", "good", "toxic"))
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            fails, passed = (masks & bit) > 0, (masks & before) == 0
            removed = fails & passed
            shapley[name] += int(n[removed].sum())
            before |= bit
            rows.append([cells["part"].iloc[0], "".join(order), step, n[(masks & before) == 0].sum(), n[removed].sum(),
                         n[fails & ~passed].sum(), n[masks == bit].sum(), n[removed & good].sum(),
                         n[removed & toxic].sum(), name])
    return pd.DataFrame([[*row[:-1], shapley[row[-1]]] for row in rows], columns=[c.split()[0] for c in AUDIT.split(", ")])


def audit_orders(counts: DataFrame) -> DataFrame:
    """What every filter keeps and removes at each step of all 120 orders, per part.

    ``redundant`` rows fail the filter but left earlier, ``unique_fails`` fail no
    other, and ``shapley`` sums a filter's removals over all orders. A part has
    at most 128 rows of counts, however many documents it holds.
    """
    return counts.groupBy("part").applyInPandas(_all_orders, AUDIT)


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all filter orders over the documents, with their quality and toxicity labels."""
    labels = read_table(spark, tables_dir, "labels")
    return audit_orders(count_failures(spark, f"{tables_dir}/documents.parquet", labels))
