"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint's pivot distances are its Hamming distances to fixed reference
fingerprints. Flipping one bit moves every pivot distance by exactly one, so
two fingerprints at most two bits apart meet in the table entry of a point
between them, and no pair whose distances differ by more than two on any pivot
ever meets. Entries are matched by grouping, never by comparing all pairs;
what meets is verified by its true bit distance.
"""

from __future__ import annotations

import random
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.common import bound_batches, read_table
from tabspark.llm.components import connected_components

HASH_SEED = 42
CHUNK = 1 << 16
PIVOTS = [random.Random(i).getrandbits(64) - (1 << 63) for i in range(24)]


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint as a signed integer; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = iter([b" ".join(words)])
    else:
        grams = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle))))
    ones, total = np.zeros(64, np.int64), 0
    while len(part := np.array([xxhash.xxh64_intdigest(g, HASH_SEED) for g in islice(grams, CHUNK)], "<u8")):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of_texts(text)


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` (0 to 2) apart.

    A table entry holds the few fingerprints within one bit of a point. When
    all of them are near the smallest, links to it connect them; otherwise
    (points that happen to share all pivot distances) every near pair is kept.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    flips = [0] + [(1 << i) if i < 63 else -(1 << 63) for i in range(64)]
    points = prints.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    entries = points.select(
        "fingerprint", F.xxhash64(*[_distance(F.col("point"), F.lit(p)) for p in PIVOTS]).alias("entry"))
    met = entries.groupBy("entry").agg(F.sort_array(F.collect_set("fingerprint")).alias("m")).where(F.size("m") > 1)

    def link(x: Column, y: Column) -> Column:
        return F.struct(x.alias("a"), y.alias("b"))

    first = F.col("m")[0]
    all_near = F.forall("m", lambda x: _distance(x, first) <= max_bits)
    to_first = F.transform(F.slice("m", 2, F.size("m")), lambda x: link(x, first))
    pairs = F.flatten(F.transform("m", lambda x: F.transform(
        F.filter("m", lambda y: (y < x) & (_distance(x, y) <= max_bits)), lambda y: link(x, y))))
    return met.select(F.inline(F.when(all_near, to_first).otherwise(pairs)))


def _row_content(docs: DataFrame) -> Column:
    """A digest of doc_id and text: unlike a row number, it is the same whenever the rows are read again."""
    return F.sha2(F.concat_ws(":", F.coalesce(docs["doc_id"].cast("string"), F.lit("-")), docs["text"]), 256)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, content (a digest of doc_id and text), fingerprint and component.

    ``component`` is the smallest fingerprint reachable over links. Equal
    texts share a fingerprint and are collapsed before linking. Null and empty
    texts have fingerprint zero and link like any other; other columns are
    ignored.
    """
    bound_batches(docs.sparkSession)
    prints = docs.select("doc_id", _row_content(docs).alias("content"),
                         fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    links = fingerprint_links(prints.select("fingerprint").distinct(), max_bits)
    roots = connected_components(links).select(F.col("node").alias("fingerprint"), "root")
    return prints.join(roots, "fingerprint", "left").select(
        "doc_id", "content", "fingerprint", F.coalesce("root", "fingerprint").alias("component"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each group keeps its smallest doc_id, and one of repeated rows."""
    rows = near_duplicate_groups(docs, shingle, max_bits).groupBy("component", "doc_id", "content").agg(
        F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "content", "copies"))
    kept = rows.groupBy("component").agg(first.alias("k")).select(
        F.col("k.content").alias("__content"), F.col("k.copies").alias("__copies"))
    found = docs.withColumn("__content", _row_content(docs)).join(kept, "__content")
    repeated = found.where("__copies > 1").dropDuplicates(["__content"])
    return found.where("__copies = 1").union(repeated).drop("__content", "__copies")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the document's group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    # Dealt out by another column first, the small side gets a shuffle of its own, and a large group's join can be split.
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id")).repartition("component_id")
    return groups.join(smallest, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
