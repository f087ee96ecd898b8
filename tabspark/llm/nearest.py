"""Exact top-k search by inner product, in tiles of queries and candidates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.llm.common import read_table

NEIGHBOURS = 10
SCALE = 1024
QUERY_BLOCK = 32_768
CANDIDATE_BLOCK = 8_192
BLOCK_NUMBERS = 1 << 21
TILE_QUERIES = 1_024
MERGED_LISTS = 16
FOUND = "query_id long, vec_id long, score long, block long"


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and floor(scale * x) per component; rows with a null id, vector or component, NaN or infinity are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vec"))


def tile_top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates per query; ``ids`` ascend, so a stable sort breaks ties by the smaller id."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if largest < 2**53 else np.int64  # doubles hold these sums exactly
    vectors, parts = vectors.astype(kind).T, []
    for at in range(0, len(queries), TILE_QUERIES):
        own = query_ids[at:at + TILE_QUERIES]
        scores = (queries[at:at + TILE_QUERIES].astype(kind) @ vectors).astype(np.int64)
        scores[own[:, None] == ids[None, :]] = np.iinfo(np.int64).min
        cut = max(0, len(ids) - k)
        kth = np.partition(scores, cut, axis=1)[:, cut]
        for query, row, least in zip(own, scores, kth):
            best = np.flatnonzero((row >= least) & (row != np.iinfo(np.int64).min))
            best = best[np.argsort(-row[best], kind="stable")[:k]]
            parts.append((np.full(len(best), query), ids[best], row[best]))
    found = [np.concatenate(c) for c in zip(*parts)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))


def _blocks(rows: DataFrame, most_rows: int) -> int:
    """How many blocks the rows need for none to pass its bounds of rows and of numbers."""
    n, numbers = rows.agg(F.count("*"), F.sum(F.size("vec"))).first()
    return max(1, -(-n // most_rows), -(-(numbers or 0) // BLOCK_NUMBERS))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the k highest integer inner products, ties to the smaller vec_id.

    Both inputs hold ``vec_id`` and integer ``vec``. Rows are dealt into blocks
    of bounded size; each task multiplies one block of queries with one of
    candidates and keeps k rows per query. These short lists are merged in a
    tree, ``MERGED_LISTS`` at a time, so no task meets a query's lists of all blocks.
    A query's own id is no candidate; vectors meet only at equal length; a
    repeated query id is asked once; repeated candidates count each.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vec").alias("vec"))
    query_blocks, blocks = _blocks(queries, QUERY_BLOCK), _blocks(vectors, CANDIDATE_BLOCK)

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # A row's own block is fixed before it is copied, so all its copies agree on it.
        placed = rows.select(F.col("vec_id").alias("id"), "vec", F.size("vec").alias("width"),
                             F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_own)).alias(own))
        return placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    left = dealt(queries, "qb", query_blocks, "cb", blocks).groupBy("width", "qb", "cb")
    right = dealt(vectors, "cb", blocks, "qb", query_blocks).groupBy("width", "qb", "cb")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "block": []}, dtype="int64")
        held = held.sort_values("id")
        return tile_top(asked["id"].to_numpy(), np.stack(asked["vec"]), held["id"].to_numpy(),
                        np.stack(held["vec"]), k).assign(block=held["cb"].iloc[0])

    def merged(lists: DataFrame, *keys: str) -> DataFrame:
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    found = left.cogroup(right).applyInPandas(search, FOUND)
    while blocks > MERGED_LISTS:
        blocks = -(-blocks // MERGED_LISTS)
        found = merged(found.withColumn("block", F.floor(F.col("block") / MERGED_LISTS)), "query_id", "block")
    return merged(found, "query_id").select("query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100, among all others."""
    vectors = integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
