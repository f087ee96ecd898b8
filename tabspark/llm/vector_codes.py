"""Compression of vectors to one byte per part, with exact whole-number k-means.

Vectors are cut into equal parts, and each part is replaced by the number of its
nearest codebook entry. Between rounds every part keeps a few closest entries
with lower bounds on their distances, and one outer bound for all other entries.
Once entries move little, these bounds prove most assignments; the rest is
settled by exact distances, to the kept entries first and to all if that isn't
enough. Codes therefore equal those of a full search, and don't depend on how
the rows are spread.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.common import read_table
from tabspark.session import work_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 26
SLACK = 1e-6
STATE = ["cells", "code", "near", "low", "outer", "used", "error"]


def pack_bounds(bounds: np.ndarray) -> np.ndarray:
    """The upper halves of 32-bit floats: two bytes a bound, never above it."""
    return (np.maximum(bounds * (1 - SLACK), 0).astype("<f4").view("<u4") >> 16).astype("<u2")


def unpack_bounds(packed: np.ndarray) -> np.ndarray:
    return (packed.astype("<u4") << 16).view("<f4").astype(float)


def full_search(points: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """(closest entries, their distances, outer bound, squared distance to the first); ties go to the lower entry."""
    squares = (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)
    order = np.argsort(squares, axis=1, kind="stable")[:, :keep + 1]
    squares = np.take_along_axis(squares, order, 1)
    outer = np.sqrt(squares[:, keep]) if order.shape[1] > keep else np.full(len(points), np.inf)
    return order[:, :keep], np.sqrt(squares[:, :keep]), outer, squares[:, 0]


def bounded_search(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, keep: int, near: np.ndarray,
                   low: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, ...]:
    """As ``full_search`` after entries moved by ``moved``, and how many kept entries each point had to look at."""
    outer = np.minimum(outer, low[:, keep:].min(axis=1, initial=np.inf)) - moved.max()
    near, low = near[:, :keep].copy(), low[:, :keep] - moved[near[:, :keep]]
    best = ((points - entries[near[:, 0]]) ** 2).sum(1)
    low[:, 0] = np.sqrt(best)
    reach = np.sqrt(best) * (1 + SLACK) + SLACK
    close = np.column_stack([np.ones(len(points), bool), low[:, 1:] <= reach[:, None]])
    used = keep - np.argmax(close[:, ::-1], axis=1)
    used[outer <= reach] = keep

    open_ = np.flatnonzero((used > 1) | (outer <= reach))
    squares = ((points[open_, None] - entries[near[open_]]) ** 2).sum(2)
    order = np.lexsort((near[open_], squares), axis=1)
    squares = np.take_along_axis(squares, order, 1)
    near[open_], low[open_], best[open_] = np.take_along_axis(near[open_], order, 1), np.sqrt(squares), squares[:, 0]

    far = np.flatnonzero(outer <= np.sqrt(best) * (1 + SLACK) + SLACK)
    near[far], low[far], outer[far], best[far] = full_search(points[far], entries, keep)
    return near, low, outer, best, used


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in np.ascontiguousarray(rows)], pa.binary())


def _numbers(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _search_step(codebooks: np.ndarray, keep: int, moved: np.ndarray | None = None, kept: int = 0) -> Callable:
    """Assigns every part of each vector, from scratch or from the state that the last round left."""
    parts, _, width = codebooks.shape

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            if moved is None:
                values = np.floor(batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
                if np.abs(values).max(initial=0) > LARGEST:
                    raise ValueError(f"vector components must stay within {LARGEST // SCALE}")
                cells = np.zeros((n, parts * width), np.int64)
                cells[:, :values.size // n] = values.reshape(n, -1)
            else:
                cells = _numbers(batch["cells"], "<i4", parts * width).astype(np.int64)
                old_near, old_low = _numbers(batch["near"], "u1", parts, kept), _numbers(batch["low"], "<u2", parts, kept)
                old_outer = _numbers(batch["outer"], "<u2", parts)
            near, low = np.zeros((n, parts, keep), "u1"), np.zeros((n, parts, keep), "<u2")
            outer, used, error = np.zeros((n, parts), "<u2"), np.full((n, parts), keep, "u1"), np.zeros(n, np.int64)
            for p, entries in enumerate(codebooks):
                points = cells.reshape(n, parts, width)[:, p]
                if moved is None:
                    found = full_search(points, entries, keep)
                else:
                    *found, used[:, p] = bounded_search(points, entries, moved[p], keep, old_near[:, p].astype(int),
                                                        unpack_bounds(old_low[:, p]), unpack_bounds(old_outer[:, p]))
                near[:, p], low[:, p], outer[:, p] = found[0], pack_bounds(found[1]), pack_bounds(found[2])
                error += found[3]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], _binary(cells.astype("<i4")), _binary(near[:, :, 0]),
                 _binary(near), _binary(low), _binary(outer), _binary(used), pa.array(error)], ["vec_id", "label", *STATE])

    return search


def _totals(parts: int, entries: int, width: int, keep: int) -> Callable:
    """Per task: components summed by (part, entry); rows of part -1 count how many kept entries were looked at."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, looked = np.zeros((parts * entries, width + 1), np.int64), np.zeros(keep + 1, np.int64)
        for batch in batches:
            cells = _numbers(batch["cells"], "<i4", parts, width).astype(np.int64)
            own = _numbers(batch["code"], "u1", parts) + np.arange(parts) * entries
            np.add.at(sums, own.ravel(), np.dstack([cells, np.ones(own.shape, np.int64)]).reshape(-1, width + 1))
            looked += np.bincount(_numbers(batch["used"], "u1", parts).ravel(), minlength=keep + 1)
        place, totals = np.arange(parts * entries), sums.tolist() + [[int(x)] for x in looked]
        yield pa.RecordBatch.from_pydict({
            "part": np.concatenate([place // entries, np.full(keep + 1, -1)]).astype("i4"),
            "entry": np.concatenate([place % entries, np.arange(keep + 1)]).astype("i4"), "totals": totals})

    return add


def moved_codebooks(state: DataFrame, codebooks: np.ndarray, keep: int) -> tuple[np.ndarray, int]:
    """Each entry's mean, rounded down, and how many entries are worth keeping: enough for 99% of the parts."""
    parts, entries, width = codebooks.shape
    sums = state.select("cells", "code", "used").mapInArrow(
        _totals(parts, entries, width, keep), "part int, entry int, totals array<long>")
    rows = sums.select("part", "entry", F.posexplode("totals").alias("at", "x")).groupBy("part", "entry", "at").agg(
        F.sum("x").alias("x")).collect()
    means, looked = np.zeros((parts, entries, width + 1), np.int64), np.zeros(keep + 1, np.int64)
    for part, entry, at, x in rows:
        if part < 0:
            looked[entry] = x
        else:
            means[part, entry, at] = x
    counts = means[:, :, width:]
    moved = np.where(counts > 0, means[:, :, :width] // np.maximum(counts, 1), codebooks)
    enough = int(np.searchsorted(np.cumsum(looked), 0.99 * looked.sum()))
    return moved, min(keep, max(2, enough))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) per vector, and the codebooks as an array of parts, entries and components.

    ``code`` has one byte per part, ``error`` is the squared distance to the
    entries. Components are times ``SCALE``, rounded down. The first codebook is
    cut from the vectors of the smallest ids. Vectors that are null or hold a
    null or non-finite component are left out, as are those of another length
    than most have. A length that isn't a multiple of ``parts`` is filled up
    with zeros. Repeated rows count each, a null vec_id comes last, other columns
    are ignored, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = f"{work_dir(spark)}/codes-{uuid.uuid4().hex}"
    whole = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = vectors.where(F.col("embedding").isNotNull() & whole).select("vec_id", "label", "embedding")
    common = good.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else parts
    good, width = good.where(F.size("embedding") == length), -(-length // parts)
    first = good.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    codebooks = np.zeros((max(1, len(first)), parts * width), np.int64)
    for i, row in enumerate(first):
        codebooks[i, :length] = np.floor(np.array(row["embedding"], float) * SCALE)
    codebooks = codebooks.reshape(-1, parts, width).transpose(1, 0, 2)

    ids = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in good.select("vec_id", "label").schema)
    schema = f"{ids}, " + ", ".join(f"{c} {'long' if c == 'error' else 'binary'}" for c in STATE)
    keep = min(max(2, entries // 8), codebooks.shape[1])
    state, step = good, _search_step(codebooks, keep)
    for i in range(rounds + 1):
        state.mapInArrow(step, schema).write.parquet(f"{folder}/round={i}")
        state = spark.read.schema(schema).parquet(f"{folder}/round={i}")
        if i < rounds:
            new, enough = moved_codebooks(state, codebooks, keep)
            moved = np.sqrt(((new - codebooks) ** 2).sum(2)) * (1 + SLACK)
            step, codebooks, keep = _search_step(new, min(keep, enough), moved, keep), new, min(keep, enough)
    return state.select("vec_id", "label", "code", "error"), codebooks


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every vector, its label's summed error, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
