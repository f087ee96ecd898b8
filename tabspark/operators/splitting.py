"""Reproducible train/validation/test splits and k-fold assignment with exact sizes.

Every row gets a 64-bit hash of its own values salted by the seed, so the
assignment depends only on the data and the seed, never on partitioning or
task retries. Rows are ordered by (bucket, hash) inside each stratum, where the
bucket is a slice of the hash space.

Exact split sizes need the rank of a row in that order. Rather than ranking
every row, the splitter counts rows per (stratum, bucket) - a table of at most
strata x buckets rows - finds the few buckets that straddle a cut, and ranks
only the rows of those buckets with a window. Every other row is assigned by
a projection. Folds need every row's rank modulo k, so they rank all rows, in
windows partitioned by (stratum, bucket) so no stratum lands in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import row_hash

SPLIT_NAMES = ("train", "validation", "test")
# Hash-space slices per stratum. The per-bucket count table reaching the driver
# has at most strata x N_BUCKETS rows; a bucket holds about 1/N_BUCKETS of a stratum.
N_BUCKETS = 1 << 14


def _exact(x: float) -> Fraction:
    return Fraction(str(x))


def split_sizes(n: int, test_share: float, validation_share: float) -> tuple[int, int, int]:
    """(train, validation, test) sizes: test = ceil(test * n), validation = ceil(val / (1 - test) * rest).

    Shares are taken as exact decimals, so 0.1 / 0.8 is exactly 0.125.
    """
    t, v = _exact(test_share), _exact(validation_share)
    if not (0 < t < 1 and 0 < v < 1 and t + v < 1):
        raise ValueError("test and validation shares must lie in (0, 1) and sum to under 1")
    n_test = math.ceil(t * n)
    rest = n - n_test
    n_val = math.ceil(v / (1 - t) * rest)
    return rest - n_val, n_val, n_test


def largest_remainder(total: int, counts: dict) -> dict:
    """Apportion ``total`` seats by ``counts`` with the largest-remainder rule.

    Ties in the remainder go to the smaller label.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: (total * c) // n for k, c in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda k: (-((total * counts[k]) % n), _sort_key(k)))
    for k in order[:left]:
        base[k] += 1
    return base


def _sort_key(k):
    return (k is None, k)


def _hash_cols(df: DataFrame, seed: int, tag: str) -> DataFrame:
    h = row_hash(seed, tag, df)
    return df.withColumn("__h", h).withColumn("__b", F.pmod(F.col("__h"), F.lit(N_BUCKETS)).cast("int"))


def _stratum(df: DataFrame, label: str | None) -> Column:
    return F.col(label) if label else F.lit(0)


def _bucket_counts(hashed: DataFrame) -> dict:
    rows = hashed.groupBy("__s", "__b").count().collect()
    out: dict = {}
    for s, b, c in rows:
        out.setdefault(s, {})[b] = c
    return out


def _cut_bucket(bucket_counts: dict[int, int], limit: int) -> tuple[int, int]:
    """The bucket holding rank ``limit`` and the number of rows in earlier buckets.

    A limit of 0 cuts before every bucket and is reported as bucket -1.
    """
    if limit <= 0:
        return -1, 0
    seen = 0
    for b in sorted(bucket_counts):
        c = bucket_counts[b]
        if seen < limit <= seen + c:
            return b, seen
        seen += c
    raise ValueError(f"rank {limit} exceeds the stratum size {seen}")


def _assign_by_cuts(hashed: DataFrame, plan: dict, names: list[str], out_col: str) -> DataFrame:
    """Give each row the name of its rank range inside its stratum.

    ``plan`` maps a stratum to (cumulative rank limits of all names but the
    last, per-bucket row counts). A bucket that holds no cut lies wholly inside
    one range: its rows are named by comparing the bucket with the cut buckets.
    Only rows of the (at most len(names) - 1 per stratum) cut buckets are ranked.
    """
    name_arr = F.array(*[F.lit(n) for n in names])
    idx_expr = None
    boundary = F.lit(False)
    offsets = []
    for s, (limits, counts) in plan.items():
        s_cond = F.col("__s").eqNullSafe(F.lit(s))
        cuts = [_cut_bucket(counts, lim) for lim in limits]
        j = sum(((F.col("__b") > F.lit(c)).cast("int") for c, _ in cuts), F.lit(0))
        idx_expr = F.when(s_cond, j) if idx_expr is None else idx_expr.when(s_cond, j)
        for c, before in cuts:
            if c >= 0:
                boundary = boundary | (s_cond & (F.col("__b") == F.lit(c)))
                offsets.append((s, c, before))
    if idx_expr is None:
        return hashed.withColumn(out_col, F.lit(names[-1]))
    plain = hashed.where(~boundary).withColumn(out_col, F.element_at(name_arr, idx_expr + 1))
    if not offsets:
        return plain

    edge = hashed.where(boundary)
    w = Window.partitionBy("__s", "__b").orderBy("__h")
    off_expr = None
    for s, c, before in set(offsets):
        cond = F.col("__s").eqNullSafe(F.lit(s)) & (F.col("__b") == F.lit(c))
        off_expr = F.when(cond, F.lit(before)) if off_expr is None else off_expr.when(cond, F.lit(before))
    edge = edge.withColumn("__rank", F.row_number().over(w) + off_expr)
    rank_idx = None
    for s, (limits, _) in plan.items():
        s_cond = F.col("__s").eqNullSafe(F.lit(s))
        j = sum(((F.col("__rank") > F.lit(lim)).cast("int") for lim in limits), F.lit(0))
        rank_idx = F.when(s_cond, j) if rank_idx is None else rank_idx.when(s_cond, j)
    edge = edge.withColumn(out_col, F.element_at(name_arr, rank_idx + 1)).drop("__rank")
    return plain.unionByName(edge)


def split(df: DataFrame, label: str | None = "target", test_share: float = 0.2,
          validation_share: float = 0.1, seed: int = 42, stratify: bool = True,
          out_col: str = "split", materialize: bool = True) -> DataFrame:
    """Add ``out_col`` with 'train', 'validation' or 'test' to every row.

    With n rows, test holds ceil(test_share * n) rows and validation
    ceil(validation_share / (1 - test_share) * rest). When stratified, each
    split's label counts are the largest-remainder shares of the rows it is
    drawn from (ties to the smaller label).
    """
    split_sizes(1, test_share, validation_share)  # validates the shares
    label = label if stratify else None
    hashed = _hash_cols(df, seed, "split").withColumn("__s", _stratum(df, label))
    # The assignment reads the hashed rows three times (bucket counts, plain
    # rows, cut buckets). A reliable checkpoint in the shared checkpoint folder
    # computes the upstream plan and the hashes once and keeps the optimizer
    # from inlining the hash into every branch's filters. Callers whose input
    # is already a materialised table can skip it.
    if materialize:
        hashed = hashed.checkpoint(eager=True)
    counts = _bucket_counts(hashed)
    per_stratum = {s: sum(b.values()) for s, b in counts.items()}
    n = sum(per_stratum.values())
    n_train, n_val, n_test = split_sizes(n, test_share, validation_share)
    test_q = largest_remainder(n_test, per_stratum)
    left = {s: per_stratum[s] - test_q[s] for s in per_stratum}
    val_q = largest_remainder(n_val, left)
    plan = {}
    for s in per_stratum:
        plan[s] = ([test_q[s], test_q[s] + val_q[s]], counts[s])
    out = _assign_by_cuts(hashed, plan, ["test", "validation", "train"], out_col)
    return out.drop("__h", "__b", "__s")


def kfold(df: DataFrame, label: str | None = "target", k: int = 5, seed: int = 42,
          stratified: bool = True, out_col: str = "fold") -> DataFrame:
    """Add ``out_col`` in 0..k-1 to every row; per stratum, fold sizes differ by at most 1."""
    if k < 2:
        raise ValueError("k must be at least 2")
    label = label if stratified else None
    hashed = _hash_cols(df, seed, "fold").withColumn("__s", _stratum(df, label))
    totals = hashed.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("__n"))
    w_off = Window.partitionBy("__s").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__s", "__b", F.coalesce(F.sum("__n").over(w_off), F.lit(0)).alias("__off"))
    w = Window.partitionBy("__s", "__b").orderBy("__h")
    ranked = hashed.withColumn("__r", F.row_number().over(w) - 1)
    joined = ranked.join(offsets, on=[ranked["__s"].eqNullSafe(offsets["__s"]),
                                      ranked["__b"] == offsets["__b"]]).drop(offsets["__s"]).drop(offsets["__b"])
    out = joined.withColumn(out_col, F.pmod(F.col("__off") + F.col("__r"), F.lit(k)).cast("int"))
    return out.drop("__h", "__b", "__s", "__r", "__off")
