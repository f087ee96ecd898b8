"""Univariate feature scores and top-k selection.

Scores are computed for all features in one pass: the numeric columns are
unpivoted to (feature, label, value) and reduced to a few sums per (feature,
label) or per (feature, bin, label). The ranking then runs on a table with one
row per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null
from .quantiles import quantile_table

N_BINS = 10


def _long(df: DataFrame, features: list[str], label: str) -> DataFrame:
    parts = [F.struct(F.lit(f).alias("feature"), finite_or_null(F.col(f"`{f}`")).alias("x")) for f in features]
    return (df.select(F.col(label).alias("__y"), F.explode(F.array(*parts)).alias("__kv"))
              .select("__kv.*", "__y").where(F.col("x").isNotNull()))


def rank_scores(scores: DataFrame, score_col: str, k: int) -> DataFrame:
    """Add rank (score descending, name ascending, null last) and selected = rank <= k.

    The window covers one row per feature.
    """
    w = Window.orderBy(F.col(score_col).desc_nulls_last(), F.col("feature"))
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("selected", F.col("rank") <= F.lit(k))


def anova_f(df: DataFrame, features: list[str], label: str = "target", k: int = 100) -> DataFrame:
    """(feature, f_stat, rank, selected) by one-way ANOVA F between label classes.

    F = (SSB / (g - 1)) / (SSW / (n - g)); null when g < 2, n <= g or SSW = 0.
    """
    per = _long(df, features, label).groupBy("feature", "__y").agg(
        F.count(F.lit(1)).alias("__cnt"), F.avg("x").alias("__mean_g"), F.var_pop("x").alias("__var_g"))
    tot = per.groupBy("feature").agg(
        F.sum("__cnt").alias("__n_all"), F.count(F.lit(1)).alias("__g"),
        (F.sum(F.col("__cnt") * F.col("__mean_g")) / F.sum("__cnt")).alias("__mean_all"))
    j = per.join(tot, "feature")
    parts = j.groupBy("feature", "__n_all", "__g").agg(
        F.sum(F.col("__cnt") * (F.col("__mean_g") - F.col("__mean_all")) ** 2).alias("__ssb"),
        F.sum(F.col("__cnt") * F.col("__var_g")).alias("__ssw"))
    n_all, g = F.col("__n_all"), F.col("__g")
    f = F.when((g >= 2) & (n_all > g) & (F.col("__ssw") > 0),
               (F.col("__ssb") / (g - 1)) / (F.col("__ssw") / (n_all - g)))
    spark = df.sparkSession
    names = spark.createDataFrame([(x,) for x in features], "feature string")
    scores = names.join(parts.select("feature", f.alias("f_stat")), "feature", "left")
    return rank_scores(scores, "f_stat", k).select("feature", "f_stat", "rank", "selected")


def mutual_information(df: DataFrame, features: list[str], label: str = "target", k: int = 100,
                       n_bins: int = N_BINS) -> DataFrame:
    """(feature, mi, rank, selected): binned mutual information with the label, in nats.

    Cut points are the interpolated quantiles 1/n_bins .. (n_bins-1)/n_bins of
    each feature; a value's bin is the number of cut points strictly below it.
    """
    long = _long(df, features, label)
    qs = [i / n_bins for i in range(1, n_bins)]
    binned = long.join(F.broadcast(quantile_table(long, qs)), "feature").withColumn(
        "__bin", F.size(F.filter("__cuts", lambda c: c < F.col("x"))))
    joint = binned.groupBy("feature", "__bin", "__y").agg(F.count(F.lit(1)).alias("nby"))
    nb = joint.groupBy("feature", "__bin").agg(F.sum("nby").alias("nb"))
    ny = joint.groupBy("feature", "__y").agg(F.sum("nby").alias("ny"))
    n = joint.groupBy("feature").agg(F.sum("nby").alias("n"))
    j = joint.join(nb, ["feature", "__bin"]).join(ny, ["feature", "__y"]).join(n, "feature")
    term = (F.col("nby") / F.col("n")) * F.log((F.col("nby") * F.col("n")) / (F.col("nb") * F.col("ny")))
    mi = j.groupBy("feature").agg(F.sum(term).alias("mi"))
    spark = df.sparkSession
    names = spark.createDataFrame([(x,) for x in features], "feature string")
    scores = names.join(mi, "feature", "left")
    return rank_scores(scores, "mi", k).select("feature", "mi", "rank", "selected")


def importance_ranking(importances: DataFrame, k: int = 100) -> DataFrame:
    """(feature, importance, rank, selected) from a model's importances."""
    return rank_scores(importances, "importance", k).select("feature", "importance", "rank", "selected")


def keep_selected(df: DataFrame, ranking: DataFrame, candidates: list[str]) -> DataFrame:
    """Drop candidate features the ranking did not select (the ranking has one row per feature)."""
    chosen = {r.feature for r in ranking.where(F.col("selected")).select("feature").collect()}
    return df.drop(*[c for c in candidates if c not in chosen])
