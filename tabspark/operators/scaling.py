"""Numeric scalers fitted on one table and applied to any table.

Fitting is one aggregate over all columns (exact quartiles take a few passes); the statistics are a handful of
numbers per column, applied as literals in a projection. NaN and infinities
are treated as missing: ignored when fitting, null in the output.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null
from ..session import path_exists
from .quantiles import exact_quantiles, finite_values

METHODS = ("standard", "minmax", "robust", "robust_approx", "none")


class ScalerModel:
    """Per column ``(x - center) / scale`` with fitted center and scale."""

    def __init__(self, method: str, stats: dict[str, tuple[float, float]]):
        self.method = method
        self.stats = stats

    @property
    def columns(self) -> list[str]:
        return list(self.stats)

    def transform(self, df: DataFrame) -> DataFrame:
        if self.method == "none":
            return df
        exprs = []
        for c in df.columns:
            if c in self.stats:
                center, scale = self.stats[c]
                exprs.append(((finite_or_null(F.col(f"`{c}`")) - F.lit(center)) / F.lit(scale)).alias(c))
            else:
                exprs.append(F.col(f"`{c}`"))
        return df.select(*exprs)

    def save(self, spark: SparkSession, path: str) -> None:
        meta = json.dumps({"method": self.method, "stats": self.stats})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScalerModel":
        if not path_exists(spark, path):
            raise FileNotFoundError(path)
        meta = json.loads(spark.read.json(path).first()["meta"])
        return cls(meta["method"], {k: tuple(v) for k, v in meta["stats"].items()})


def _nonzero(x):
    return 1.0 if x is None or x == 0 else float(x)


def _center_and_range(quartiles: list[float] | None) -> tuple[float, float]:
    if quartiles is None or quartiles[1] is None:
        return 0.0, 1.0
    return float(quartiles[1]), _nonzero(quartiles[2] - quartiles[0])


def fit_scaler(df: DataFrame, columns: list[str], method: str = "standard",
               accuracy: int = 10000) -> ScalerModel:
    """Fit a scaler: standard (mean, population std), minmax, robust (exact interpolated
    quartiles) or robust_approx (``percentile_approx`` sketches for very large tables).

    A zero spread becomes 1, so a constant column maps to 0.
    """
    if method not in METHODS:
        raise ValueError(f"unknown scaling method {method!r}; use one of {METHODS}")
    if method == "none" or not columns:
        return ScalerModel("none", {})
    if method == "robust":
        quartiles = exact_quantiles(finite_values(df, columns), [0.25, 0.5, 0.75])
        return ScalerModel(method, {c: _center_and_range(quartiles.get(c)) for c in columns})
    aggs = []
    for i, c in enumerate(columns):
        v = finite_or_null(F.col(f"`{c}`"))
        if method == "standard":
            aggs += [F.avg(v).alias(f"a{i}"), F.stddev_pop(v).alias(f"b{i}")]
        elif method == "minmax":
            aggs += [F.min(v).alias(f"a{i}"), F.max(v).alias(f"b{i}")]
        else:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    stats = {}
    for i, c in enumerate(columns):
        if method == "standard":
            stats[c] = (row[f"a{i}"] if row[f"a{i}"] is not None else 0.0, _nonzero(row[f"b{i}"]))
        elif method == "minmax":
            lo, hi = row[f"a{i}"], row[f"b{i}"]
            stats[c] = (lo if lo is not None else 0.0, _nonzero(None if lo is None else hi - lo))
        else:
            stats[c] = _center_and_range(row[f"q{i}"])
    return ScalerModel(method, stats)


def quartile_table(df: DataFrame, columns: list[str], accuracy: int = 100000) -> DataFrame:
    """(column_name, q25, q50, q75, n_values) with approximate quartiles and exact counts.

    ``percentile_approx`` keeps a fixed-size sketch per column, so this runs in
    one pass whatever the table size; relative rank error is about 1/accuracy.
    """
    structs = []
    for c in columns:
        v = finite_or_null(F.col(f"`{c}`"))
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        structs.append(F.struct(F.lit(c).alias("column_name"), q.alias("q"), F.count(v).alias("n_values")))
    out = df.agg(F.array(*structs).alias("__a")).select(F.explode("__a").alias("__r")).select("__r.*")
    return out.select("column_name", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"), "n_values")
