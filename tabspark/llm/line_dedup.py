"""Removal of lines that many documents repeat.

Lines are known by 16-byte digests. Digests are gathered batch by batch in a
store of sorted runs: each batch is merged against the runs, digests that the
runs have settled already are left out, and the rest becomes a run of its own.
Whenever a level holds ``RUNS_PER_LEVEL`` runs, they are merged into one run of
the next level, so a batch meets few runs however many came before it. Runs are
bucketed by digest; merging a batch against them moves no run over the network.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.common import read_table
from tabspark.session import work_dir

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 8
RUNS_PER_LEVEL = 4
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def line_keys(text: str, min_chars: int = MIN_CHARS) -> list[bytes]:
    """A digest per line, blind to A-Z case and white space at both ends; empty for lines under ``min_chars``."""
    keys = []
    for line in text.encode().translate(LOWER).split(b"\n"):
        line = line.strip(b" \t\n\v\f\r")
        counts = len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if counts else b"")
    return keys


class LineRuns:
    """Sorted runs of (line, docs, keeper): how many documents hold a line, and the largest id among them."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = MIN_DOCS) -> None:
        self.spark, self.folder, self.min_docs = spark, folder, min_docs
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, list[str]] = defaultdict(list)

    def _write(self, tallies: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        tallies.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.folder}/{name}").saveAsTable(name)
        self.levels[level].append(name)

    def _merged(self, names: list[str]) -> DataFrame:
        schema = self.spark.table(names[0]).schema  # runs without rows have no files to read it from
        rows = self.spark.read.schema(schema).parquet(*[f"{self.folder}/{n}" for n in names])
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Adds one batch of (doc_id, line), each line once per document.

        A line is settled once a run knows it from enough documents and with an
        id that the batch can't exceed.
        """
        fresh = lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")).alias("new")
        for name in [n for level in self.levels.values() for n in level]:
            run = self.spark.table(name).where(F.col("docs") >= self.min_docs).alias("run").hint("merge")
            settled = (F.col("new.line") == F.col("run.line")) & (F.col("run.keeper") >= F.col("new.keeper"))
            fresh = fresh.join(run, settled, "left_anti").alias("new")
        self._write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= RUNS_PER_LEVEL:
            names = self.levels.pop(level)
            self._write(self._merged(names), level + 1)
            self._forget(names)
            level += 1

    def common(self) -> DataFrame:
        """(line, keeper) of all lines found in enough documents, written out; the runs are gone afterwards."""
        names = [n for level in self.levels.values() for n in level]
        path = f"{self.folder}/common-{uuid.uuid4().hex}"
        self._merged(names).where(F.col("docs") >= self.min_docs).select("line", "keeper").write.parquet(path)
        self._forget(names)
        self.levels.clear()
        return self.spark.read.parquet(path)


def _digest_lines(min_chars: int):
    """Rows of (doc_id, text_hash, text) become one row per different line of each."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [dict.fromkeys(line_keys(t or "", min_chars)) for t in batch.column("text").to_pylist()]
            for k in keys:
                k.pop(b"", None)
            rows = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
                 pa.array([k for row in keys for k in row], pa.binary())], ["doc_id", "text_hash", "line"])

    return digest


def _without_lines(min_chars: int):
    @F.pandas_udf("struct<text:string,n_dropped:long>")
    def drop(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, gone):
            if text is None:
                rows.append((None, 0))
                continue
            lines, keys = text.split("\n"), set(keys)
            kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in keys]
            rows.append(("\n".join(kept), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_dropped"])

    return drop


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        batches: int = BATCHES) -> DataFrame:
    """``docs`` without lines that at least ``min_docs`` rows hold, except in the row of the largest doc_id.

    All columns stay; ``text`` holds the remaining lines, ``n_lines`` counts the
    lines before and ``n_dropped`` those removed. Columns of these two names are
    replaced. A null text is an empty one, which is one empty line. Repeated rows
    count each and are treated alike; a null doc_id is smaller than any other.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark)}/lines-{uuid.uuid4().hex}"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text_hash = F.xxhash64("text").alias("text_hash")
    docs.select("doc_id", text_hash, "text").mapInArrow(
        _digest_lines(min_chars), f"doc_id {id_type}, text_hash long, line binary").withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(f"doc_id {id_type}, text_hash long, line binary, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    gone = lines.join(runs.common(), "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy(
        F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).agg(F.collect_set("line").alias("gone"))

    whole = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("whole"), "doc_id", text_hash)
    met = whole.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash")), "left")
    # Only texts that lose lines are sent to Python.
    left = _without_lines(min_chars)(F.when(F.col("gone").isNotNull(), F.col("whole")), F.col("gone"))
    n_lines = F.length("whole") - F.length(F.replace("whole", F.lit("\n"), F.lit(""))) + 1
    done = met.select("row", F.col("whole"), n_lines.cast("long").alias("n"), left.alias("left"))
    new = {"text": F.coalesce("left.text", "whole"), "n_lines": F.col("n"), "n_dropped": F.col("left.n_dropped")}
    old = [F.col("row").getField(c).alias(c) if c not in new else new[c].alias(c) for c in docs.columns]
    return done.select(*old, *[c.alias(n) for n, c in new.items() if n not in docs.columns])


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to repeated lines, and the digest of the text that remains."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
