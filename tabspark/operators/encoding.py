"""Categorical encoders fitted on one table (train) and applied to any table.

A fitted encoder is a small lookup table (feature, value, n, encoded) plus a
fallback row per feature (value null) used for null and unseen categories.
Applying it is a left join per feature on the value; Spark broadcasts the
lookup when its measured size allows and shuffles otherwise, so large
vocabularies never have to fit on one machine.

All features are counted in one pass: the columns are unpivoted into
(feature, value) pairs and grouped once, with map-side partial aggregation
absorbing hot categories.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import path_exists

LOOKUP_SCHEMA = "feature string, value string, n bigint, encoded double"
# Largest vocabulary broadcast to every task (values plus a double each: a few tens of MB).
BROADCAST_MAX_VALUES = 1_000_000


def _long(df: DataFrame, features: list[str], label: str | None = None) -> DataFrame:
    """(feature, value[, label]) for every row and feature; values as exact text."""
    parts = [F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("string").alias("value")) for f in features]
    cols = [F.explode(F.array(*parts)).alias("__kv")]
    if label:
        cols.append(F.col(label).alias("__y"))
    return df.select(*cols).select("__kv.*", *(["__y"] if label else []))


class EncoderModel:
    """A fitted lookup encoder: replaces each feature with ``{feature}{suffix}``."""

    kind = "lookup"

    def __init__(self, table: DataFrame, features: list[str], suffix: str, settings: dict | None = None):
        self.table = table
        self.features = list(features)
        self.suffix = suffix
        self.settings = settings or {}

    def output_columns(self) -> list[str]:
        return [f"{f}{self.suffix}" for f in self.features]

    def vocabulary_sizes(self) -> dict[str, int]:
        """Number of known values per feature (one small aggregate of the lookup)."""
        rows = self.table.where(F.col("value").isNotNull()).groupBy("feature").count().collect()
        return {r["feature"]: r["count"] for r in rows}

    def transform(self, df: DataFrame, keep_source: bool = False) -> DataFrame:
        """Append ``{feature}{suffix}`` for every feature; null and unseen values get the fallback.

        A feature's lookup is broadcast when its measured vocabulary has at
        most ``BROADCAST_MAX_VALUES`` entries; a larger one is joined by a
        shuffle on the value.
        """
        sizes = self.vocabulary_sizes()
        out = df
        for f in self.features:
            t = self.table.where(F.col("feature") == f)
            known = t.where(F.col("value").isNotNull()).select(
                F.col("value").alias(f"__v_{f}"), F.col("encoded").alias(f"__e_{f}"))
            if sizes.get(f, 0) <= BROADCAST_MAX_VALUES:
                known = F.broadcast(known)
            fallback = t.where(F.col("value").isNull()).select(F.col("encoded").alias(f"__fb_{f}"))
            out = out.join(known, F.col(f"`{f}`").cast("string") == F.col(f"__v_{f}"), "left")
            out = _attach_scalar(out, fallback)
            out = out.withColumn(f"{f}{self.suffix}",
                                 F.coalesce(F.col(f"__e_{f}"), F.col(f"__fb_{f}")).cast("double"))
            out = out.drop(f"__v_{f}", f"__e_{f}", f"__fb_{f}")
        if not keep_source:
            out = out.drop(*self.features)
        return out

    def save(self, path: str) -> None:
        """Write the lookup (fallbacks included) and the settings under ``path``."""
        spark = self.table.sparkSession
        self.table.write.mode("overwrite").parquet(f"{path}/lookup")
        meta = {"kind": self.kind, "features": self.features, "suffix": self.suffix, "settings": self.settings}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
            f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EncoderModel":
        if not path_exists(spark, f"{path}/meta"):
            raise FileNotFoundError(path)
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        table = spark.read.parquet(f"{path}/lookup")
        return cls(table, meta["features"], meta["suffix"], meta["settings"])


def load_encoder(spark: SparkSession, path: str):
    """Load a saved lookup or one-hot encoder."""
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    return OneHotModel.load(spark, path) if meta.get("kind") == "one_hot" else EncoderModel.load(spark, path)


def _attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row (a broadcast join on a constant key)."""
    return (df.withColumn("__one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one", "left").drop("__one"))


def fit_frequency(df: DataFrame, features: list[str], cutoff: float = 0.995) -> EncoderModel:
    """Frequency encoding.

    Per feature, non-null values are ordered by count (descending) then value;
    a value is frequent while the running share of rows, taken one value at a
    time, stays <= cutoff, and encodes to its count. The rest encode to the
    mean count of the rare values (0 if none), which is also the fallback.

    The running share is computed without ordering a whole vocabulary: values
    are grouped by their count, and the rows of all groups with a larger count
    come from a prefix sum over the (feature, count) table, which has at most
    about sqrt(2 x rows) entries per feature. Every group lies wholly before or
    after the cutoff except at most one per feature; only that group's values
    are ranked by value.
    """
    counts = _long(df, features).where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"))
    by_count = counts.groupBy("feature", "n").agg(F.count(F.lit(1)).alias("__k"))
    w_desc = Window.partitionBy("feature").orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    groups = by_count.select(
        "feature", "n", "__k",
        F.coalesce(F.sum(F.col("n") * F.col("__k")).over(w_desc), F.lit(0)).alias("__before"),
        F.sum(F.col("n") * F.col("__k")).over(Window.partitionBy("feature")).alias("__tot"))
    cut = F.lit(float(cutoff))
    first_ok = ((F.col("__before") + F.col("n")) / F.col("__tot")) <= cut
    last_ok = ((F.col("__before") + F.col("n") * F.col("__k")) / F.col("__tot")) <= cut
    groups = groups.withColumn("__state", F.when(last_ok, "all").when(~first_ok, "none").otherwise("some"))
    valued = counts.join(groups, ["feature", "n"])
    decided = valued.where(F.col("__state") != "some").withColumn("__frequent", F.col("__state") == "all")
    w_val = Window.partitionBy("feature").orderBy("value")
    edge = valued.where(F.col("__state") == "some").withColumn("__r", F.row_number().over(w_val))
    edge = edge.withColumn(
        "__frequent", ((F.col("__before") + F.col("n") * F.col("__r")) / F.col("__tot")) <= cut).drop("__r")
    ranked = decided.unionByName(edge)
    rare = ranked.groupBy("feature").agg(
        F.coalesce(F.avg(F.when(~F.col("__frequent"), F.col("n"))), F.lit(0.0)).alias("__rare_mean"))
    spark = df.sparkSession
    all_features = spark.createDataFrame([(f,) for f in features], "feature string")
    rare = all_features.join(rare, "feature", "left").select(
        "feature", F.coalesce(F.col("__rare_mean"), F.lit(0.0)).alias("__rare_mean"))
    known = ranked.join(rare, "feature").select(
        "feature", "value", "n",
        F.when(F.col("__frequent"), F.col("n").cast("double")).otherwise(F.col("__rare_mean")).alias("encoded"))
    fallback = rare.select("feature", F.lit(None).cast("string").alias("value"), F.lit(None).cast("long").alias("n"),
                           F.col("__rare_mean").alias("encoded"))
    table = known.unionByName(fallback)
    return EncoderModel(table, features, "_encoded", {"method": "frequency", "cutoff": cutoff})


def fit_target(df: DataFrame, features: list[str], label: str = "target") -> EncoderModel:
    """Target encoding: a category maps to its mean label; null and unseen to the overall mean.

    Unsmoothed, as specified: rows of the fitting table are encoded with their own labels.
    """
    long = _long(df, features, label)
    known = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("__y").cast("double")).alias("encoded"))
    overall = df.agg(F.avg(F.col(label).cast("double")).alias("encoded"))
    spark = df.sparkSession
    fallback = (spark.createDataFrame([(f,) for f in features], "feature string")
                .withColumn("__one", F.lit(1))
                .join(F.broadcast(overall.withColumn("__one", F.lit(1))), "__one").drop("__one")
                .select("feature", F.lit(None).cast("string").alias("value"),
                        F.lit(None).cast("long").alias("n"), "encoded"))
    return EncoderModel(known.unionByName(fallback), features, "_target_encoded", {"method": "target"})


class OneHotModel:
    """One 0/1 column per fitted category; nulls and unseen values are all zeros.

    Tables can't hold two columns whose names differ only in case. Of such
    categories the first keeps its name and the others get their ordinal added.
    """

    kind = "one_hot"

    def __init__(self, vocabulary: DataFrame, features: list[str]):
        self.vocabulary = vocabulary
        self.features = list(features)

    def categories(self) -> list[tuple[str, str, str]]:
        """(column name, feature, value) per category; as many as the output has columns."""
        rows = self.vocabulary.orderBy("collides", "feature", "ordinal").collect()
        taken, out = set(), []
        for r in rows:
            name = r.output_column
            while name.lower() in taken:
                name = f"{name}_{r.ordinal}"
            taken.add(name.lower())
            out.append((name, r.feature, r.value))
        return out

    def output_columns(self) -> list[str]:
        return [name for name, _, _ in self.categories()]

    def save(self, path: str) -> None:
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        meta = {"kind": self.kind, "features": self.features}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
            f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneHotModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return cls(spark.read.parquet(f"{path}/vocabulary"), meta["features"])

    def transform(self, df: DataFrame, keep_source: bool = False) -> DataFrame:
        """Append the 0/1 columns. The vocabulary is read to build the projection (its width is the output width)."""
        cols: list[Column] = []
        for name, feature, value in self.categories():
            src = F.col(f"`{feature}`").cast("string")
            cols.append(F.coalesce((src == F.lit(value)).cast("int"), F.lit(0)).alias(name))
        out = df.select("*", *cols)
        return out if keep_source else out.drop(*self.features)


def fit_one_hot(df: DataFrame, features: list[str]) -> OneHotModel:
    """Vocabulary (feature, value, ordinal, output_column, collides) of distinct non-null values."""
    values = _long(df, features).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy("value")
    vocab = values.withColumn("ordinal", F.row_number().over(w).cast("int")).withColumn(
        "output_column", F.concat(F.col("feature"), F.lit("_"), F.col("value")))
    lower = F.lower(F.col("output_column"))
    dup = vocab.groupBy("feature", lower.alias("__low")).agg(F.count(F.lit(1)).alias("__k"))
    vocab = vocab.withColumn("__low", lower).join(dup, ["feature", "__low"]).select(
        "feature", "value", "ordinal", "output_column", (F.col("__k") > 1).alias("collides"))
    return OneHotModel(vocab, features)
