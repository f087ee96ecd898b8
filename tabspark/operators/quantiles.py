"""Exact quantiles of many columns at once, without sorting a column in one task.

Value ranges are narrowed around each wanted place: one pass counts the rows per
range and sketches how values spread inside it, which gives the cuts for the
next pass. Only ranges that have become small are ranked value by value.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null

STEPS = 500
MOST_RANKED = 100_000


def finite_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, x): one row per finite value of each column."""
    parts = [F.struct(F.lit(c).alias("feature"), finite_or_null(F.col(f"`{c}`")).alias("x")) for c in columns]
    return df.select(F.inline(F.array(*parts))).where("x is not null")


def _cells(values: DataFrame, cuts: dict[str, set[float]]) -> DataFrame:
    """Numbers each value's range: 2i between cuts i and i + 1, 2i + 1 on the next cut itself."""
    table = values.sparkSession.createDataFrame(
        [(f, sorted(c)) for f, c in cuts.items()], "feature string, cuts array<double>")
    known = F.coalesce("cuts", F.array().cast("array<double>"))
    below = F.size(F.filter(known, lambda c: c < F.col("x")))
    on_cut = F.array_contains(known, F.col("x")).cast("int")
    return values.join(F.broadcast(table), "feature", "left").select("feature", "x", (2 * below + on_cut).alias("cell"))


def exact_quantiles(values: DataFrame, quantiles: list[float], most_ranked: int = MOST_RANKED) -> dict[str, list[float]]:
    """Quantiles of ``x`` per ``feature``, interpolated between the two neighbouring values.

    Nulls are ignored; a feature without values is left out. Per pass, the
    driver receives a few hundred numbers per feature and range.
    """
    values = values.select("feature", "x").where("x is not null")
    sketch = F.percentile_approx("x", [i / STEPS for i in range(STEPS + 1)], 10 * STEPS)
    cuts: dict[str, set[float]] = defaultdict(set)
    while True:
        cells = _cells(values, cuts)
        found = defaultdict(list)
        for feature, *cell in cells.groupBy("feature", "cell").agg(F.count("*"), sketch).collect():
            found[feature].append(cell)
        sizes = {f: sum(n for _, n, _ in own) for f, own in found.items()}
        at, open_, narrowed = {}, [], False
        for feature, own in found.items():
            ends = {g(q * (sizes[feature] - 1)) for q in quantiles for g in (math.floor, math.ceil)}
            for place in ends:
                inner = place
                for cell, n, spread in sorted(own):
                    if inner < n:
                        break
                    inner -= n
                if cell % 2:
                    at[feature, place] = spread[0]
                elif n <= most_ranked:
                    open_.append((feature, cell, inner, place))
                else:
                    step = inner * STEPS // n
                    cuts[feature] |= {spread[max(0, step - 1)], spread[min(STEPS, step + 2)]}
                    narrowed = True
        if not narrowed:
            break

    if open_:
        wanted = values.sparkSession.createDataFrame(open_, "feature string, cell int, inner long, place long")
        counts = cells.join(F.broadcast(wanted), ["feature", "cell"], "left_semi").groupBy("feature", "cell", "x").agg(
            F.count("*").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("feature", "cell").orderBy("x"))
        ranked = counts.withColumn("upto", upto).join(F.broadcast(wanted), ["feature", "cell"])
        for feature, place, x in ranked.where("inner < upto and inner >= upto - n").select("feature", "place", "x").collect():
            at[feature, place] = x

    def value(feature: str, q: float) -> float:
        place = q * (sizes[feature] - 1)
        low, high = math.floor(place), math.ceil(place)
        if low == high:
            return at[feature, low]
        return (high - place) * at[feature, low] + (place - low) * at[feature, high]

    return {f: [value(f, q) for q in quantiles] for f in found}


def quantile_table(values: DataFrame, quantiles: list[float]) -> DataFrame:
    """(feature, __cuts): the exact quantiles as a table of one row per feature."""
    rows = list(exact_quantiles(values, quantiles).items())
    return values.sparkSession.createDataFrame(rows, "feature string, __cuts array<double>")
