"""Benchmark passages in documents, found by winnowing.

Of every six neighbouring 5-word hashes the smallest is kept, so any ten words
that two texts share have a kept hash in common. Hashes are joined, and each
hit is extended word by word. An item of fewer than ten words counts as one
passage, looked up by the hash of all its words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.llm.common import letter_words, read_table

PASSAGE = 10
GRAM = 5
WINNOW = PASSAGE - GRAM + 1
FILTER_BITS = 22
HIT = "array<struct<size:int,hash:long,place:int,before:int,around:string>>"
BASE = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every ``size`` neighbouring words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * BASE + hashes[i:i + n]
    return out ^ (out >> np.uint64(29))


def winnow(grams: np.ndarray, window: int = WINNOW) -> np.ndarray:
    """Places of each window's smallest hash, the last one on ties."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(axis=1))


def fingerprints(words: list[bytes], short_sizes: list[int], known: np.ndarray | None = None) -> list[dict]:
    """Kept hashes with the words around them; ``known`` drops those that no item can have."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    out = []
    for size in [0, *short_sizes]:
        grams = gram_hashes(hashes, size or GRAM)
        places = np.arange(len(grams)) if size else winnow(grams)
        if known is not None:
            places = places[known[grams[places] >> np.uint64(64 - FILTER_BITS)]]
        margin = 0 if size else PASSAGE - GRAM
        for place in places.tolist():
            first = max(0, place - margin)
            out.append({"size": size, "hash": int(grams[place].astype(np.int64)), "place": place,
                        "before": place - first,
                        "around": b" ".join(words[first:place + (size or GRAM) + margin]).decode()})
    return out


def _scan(text: Column, short_sizes: list[int], known: np.ndarray | None) -> Column:
    @F.pandas_udf(f"struct<n_words:long,hits:{HIT}>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(w), fingerprints(w, short_sizes, known)) for w in map(letter_words, texts)]
        return pd.DataFrame(rows, columns=["n_words", "hits"])

    return scan(text)


def _item_prints(items: DataFrame) -> DataFrame:
    @F.pandas_udf(HIT)
    def scan(texts: pd.Series) -> pd.Series:
        words = map(letter_words, texts)
        return pd.Series([[p for p in fingerprints(w, [len(w)] if 0 < len(w) < PASSAGE else [])] for w in words],
                         dtype=object)

    return items.where("item_id is not null").select("item_id", F.inline(scan("text")))


def _extend(a: pd.Series, a_before: pd.Series, b: pd.Series, b_before: pd.Series, size: pd.Series) -> pd.DataFrame:
    """Equal words before a shared gram's start and after it; right is 0 where the grams themselves differ."""
    rows = []
    for x, i, y, j, n in zip(a, a_before, b, b_before, size):
        x, y, left, right = x.split(" "), y.split(" "), 0, 0
        while left < min(i, j) and x[i - left - 1] == y[j - left - 1]:
            left += 1
        while right < min(len(x) - i, len(y) - j) and x[i + right] == y[j + right]:
            right += 1
        rows.append((left, right if right >= (n or GRAM) else 0))
    return pd.DataFrame(rows, columns=["left", "right"])


def shared_passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents with row, doc_id and n_words; passages with row, item_id, start and end in words).

    Documents are read once. A table of fixed size tells which hashes the items
    may have, so that only likely hits are shuffled.
    """
    prints = _item_prints(items).checkpoint()
    short_sizes = sorted(r[0] for r in prints.where("size > 0").select("size").distinct().collect())
    slots = prints.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("slot")).distinct().toPandas()["slot"]
    known = np.zeros(1 << FILTER_BITS, bool)
    known[slots.to_numpy(np.int64)] = True

    scanned = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                          _scan(F.col("text"), short_sizes, known).alias("s")).select(
        "row", "doc_id", "s.n_words", "s.hits").checkpoint()
    hits = scanned.select("row", F.inline("hits"))
    theirs = prints.select("item_id", "size", "hash", F.col("before").alias("item_before"),
                           F.col("around").alias("item_around"))
    extension = F.pandas_udf(_extend, "struct<left:int,right:int>")
    met = hits.join(theirs, ["size", "hash"]).select(
        "row", "item_id", "size", "place",
        extension("around", "before", "item_around", "item_before", "size").alias("e"))
    long_enough = (F.col("e.right") > 0) & ((F.col("size") > 0) | (F.col("e.left") + F.col("e.right") >= PASSAGE))
    passages = met.where(long_enough).select("row", "item_id", (F.col("place") - F.col("e.left")).alias("start"),
                                             (F.col("place") + F.col("e.right")).alias("end"))
    return scanned.select("row", "doc_id", "n_words"), passages


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: row, doc_id, n_words, n_hit (words inside shared passages) and the sorted item_ids.

    Null and empty texts have no words and no hits; repeated rows are reported
    each; a null item_id is ignored; other columns are ignored.
    """
    scanned, passages = shared_passages(docs, items)
    passages = passages.checkpoint()
    reached = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1))
    covered = passages.select("row", "start", "end").distinct().withColumn(
        "from", F.greatest("start", F.coalesce(reached, F.lit(0))))
    lengths = covered.groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit"))
    names = passages.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return scanned.join(lengths.join(names, "row"), "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with an item; texts are told apart by their digests."""
    digest = F.sha2(F.col("text"), 256)
    hit = contamination(docs.select(digest.alias("doc_id"), "text"), items).where("n_hit > 0")
    return docs.withColumn("__text", digest).join(
        hit.select(F.col("doc_id").alias("__text")).distinct(), "__text", "left_anti").drop("__text")


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stems from benchmark items, and from which."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
