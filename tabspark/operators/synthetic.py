"""Stand-in applicant rows and labels with the demo distributions, for smoke runs.

Draws are seeded hash uniforms of a row id, or of the row's values and its number
among equal rows, so the same seed gives the same rows on any cluster layout.
Generation is a narrow projection over ``spark.range``; labels and blanks cost
one shuffle, which counts equal rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import hash_uniform, nan_to_null

# Category values of the demo applicant table, drawn uniformly.
HOME_OWNERSHIP = ("RENT", "OWN", "MORTGAGE")
PURPOSE = ("debt_consolidation", "home_improvement", "major_purchase", "small_business")
EDUCATION = ("High School", "College", "Graduate")
MARITAL_STATUS = ("Single", "Married", "Divorced")

BASE_RATE = 0.1
START_DATE = "2023-01-01"
DAY_WRAP = 1000
COPIES_PER_RUN = 10_000


def _normal(seed: int, tag: str, key: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two hash uniforms."""
    u1 = hash_uniform(seed, f"{tag}:u1", key)
    u2 = hash_uniform(seed, f"{tag}:u2", key)
    return F.sqrt(-2.0 * F.log(1.0 - u1)) * F.cos(2.0 * math.pi * u2)


def _pick(seed: int, tag: str, key: Column, values: tuple[str, ...]) -> Column:
    i = F.floor(hash_uniform(seed, tag, key) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), i)


def synth_credit(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """n applicant rows: daily dates (offset wrapped at 1000 days), ids, ages, log-normal
    amounts and incomes, normal credit scores, uniform employment years and categories."""
    i = F.col("id")
    return spark.range(n).select(
        F.date_add(F.lit(START_DATE).cast("date"), (i % DAY_WRAP).cast("int")).alias("the_date"),
        F.format_string("customer_%05d", i).alias("abs_customer"),
        (18 + F.floor(hash_uniform(seed, "age", i) * 62)).cast("long").alias("age"),
        F.exp(7.0 + 1.0 * _normal(seed, "disbursement", i)).alias("disbursement"),
        F.exp(10.0 + 0.5 * _normal(seed, "income", i)).alias("income"),
        (650.0 + 100.0 * _normal(seed, "credit_score", i)).alias("credit_score"),
        F.floor(hash_uniform(seed, "employment_length", i) * 30).cast("double").alias("employment_length"),
        _pick(seed, "home_ownership", i, HOME_OWNERSHIP).alias("home_ownership"),
        _pick(seed, "purpose", i, PURPOSE).alias("purpose"),
        _pick(seed, "education", i, EDUCATION).alias("education"),
        _pick(seed, "marital_status", i, MARITAL_STATUS).alias("marital_status"),
    )


def number_copies(df: DataFrame) -> DataFrame:
    """Adds ``__copy``, which numbers equal rows from 0, however they are spread.

    Equal rows are counted and then written out again; those of a large group
    are dealt over many tasks in runs.
    """
    counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("__n"))
    few = counted.where(F.col("__n") <= COPIES_PER_RUN).withColumn("__run", F.lit(0).cast("long"))
    many = counted.where(F.col("__n") > COPIES_PER_RUN).withColumn(
        "__run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__n") - 1) / COPIES_PER_RUN))))
    first = F.col("__run") * COPIES_PER_RUN
    copies = F.sequence(first, F.least(F.col("__n"), first + COPIES_PER_RUN) - 1)
    return few.union(many.repartition("__run")).withColumn("__copy", F.explode(copies)).drop("__n", "__run")


def risk_probability(age: Column, credit_score: Column, income: Column) -> Column:
    """0.1 x age, score and income factors, clipped to [0.01, 0.95]; a missing input's factor is 1."""
    a = nan_to_null(age.cast("double"))
    s = nan_to_null(credit_score.cast("double"))
    m = nan_to_null(income.cast("double"))
    fa = F.when(a < 25, 1.5).when(a > 65, 1.2).otherwise(1.0)
    fs = F.when(s < 600, 2.0).when(s > 750, 0.5).otherwise(1.0)
    fm = F.when(m < 30000, 1.8).when(m > 100000, 0.6).otherwise(1.0)
    return F.least(F.greatest(F.lit(BASE_RATE) * fa * fs * fm, F.lit(0.01)), F.lit(0.95))


def risk_label(df: DataFrame, seed: int = 42, out_p: str = "p", out_label: str = "label") -> DataFrame:
    """Add the default probability and a 0/1 label drawn from it, one draw per row (repeated rows draw each)."""
    p = risk_probability(F.col("age"), F.col("credit_score"), F.col("income"))
    draw = hash_uniform(seed, "label", *[F.col(f"`{c}`") for c in df.columns], "__copy")
    return number_copies(df).withColumns({out_p: p, out_label: (draw < p).cast("int")}).drop("__copy")


def inject_nulls(df: DataFrame, columns: list[str], rate: float = 0.05, seed: int = 42) -> DataFrame:
    """Blank each named column independently with probability ``rate``; NaN becomes null."""
    row = [*[F.col(f"`{c}`") for c in df.columns], "__copy"]
    return number_copies(df).withColumns({
        c: F.when(hash_uniform(seed, f"blank:{c}", *row) >= rate, nan_to_null(F.col(c))) for c in columns}).drop("__copy")
