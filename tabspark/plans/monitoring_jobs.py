"""Monitoring reports of the credit workload: band default rates over time and input drift.

Both are grouped aggregates over the tables (no row ever reaches the driver):
the band report groups applications by arrival month and credit-score band;
the drift report bins each numeric model input at the training deciles and
compares the train and test shares of every bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null, nan_to_null
from ..operators.quantiles import quantile_table
from ..roles import NUMERIC_COLUMNS, ROLES
from ..sources.tables import read_table
from . import stages as st

BAND_WIDTH = 50
PSI_FLOOR = 1e-4
DECILES = [i / 10 for i in range(1, 10)]


def band_rate_by_month(applications: DataFrame, band_width: int = BAND_WIDTH) -> DataFrame:
    """(month, band, n_rows, n_pos, default_rate) by arrival month and credit-score band; null band kept."""
    month = F.trunc(F.col("received_at").cast("date"), "month").alias("month")
    band = F.floor(nan_to_null(F.col("credit_score")) / band_width).cast("long").alias("band")
    out = applications.groupBy(month, band).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(ROLES.target) == 1).alias("n_pos"))
    return out.withColumn("default_rate", F.col("n_pos") / F.col("n_rows"))


def band_rate_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return band_rate_by_month(read_table(spark, tables_dir, "applications"))


def population_stability(rows: DataFrame, features: list[str], split_col: str = "split",
                         base: str = "train", other: str = "test", floor: float = PSI_FLOOR) -> DataFrame:
    """(feature, psi, n_base, n_other, n_bins): population stability index of each feature.

    Bins are the base split's interpolated deciles (a value's bin is the number
    of cut points strictly below it) plus one bin for missing values. Shares
    are floored at ``floor`` before the log so an empty bin stays finite.
    """
    parts = [F.struct(F.lit(f).alias("feature"), finite_or_null(F.col(f"`{f}`")).alias("x")) for f in features]
    long = (rows.where(F.col(split_col).isin(base, other))
            .select(F.col(split_col).alias("__side"), F.explode(F.array(*parts)).alias("__kv"))
            .select("__side", "__kv.*"))
    cuts = quantile_table(long.where(F.col("__side") == base), DECILES)
    binned = long.join(F.broadcast(cuts), "feature", "left").withColumn(
        "__bin", F.when(F.col("x").isNull(), F.lit(-1)).otherwise(
            F.size(F.filter("__cuts", lambda c: c < F.col("x")))))
    counts = binned.groupBy("feature", "__bin").agg(
        F.count_if(F.col("__side") == base).alias("__nb"), F.count_if(F.col("__side") == other).alias("__no"))
    tot = counts.groupBy("feature").agg(F.sum("__nb").alias("n_base"), F.sum("__no").alias("n_other"),
                                        F.count(F.lit(1)).alias("n_bins"))
    j = counts.join(tot, "feature")
    pb = F.greatest(F.col("__nb") / F.col("n_base"), F.lit(floor))
    po = F.greatest(F.col("__no") / F.col("n_other"), F.lit(floor))
    psi = j.groupBy("feature", "n_base", "n_other", "n_bins").agg(F.sum((po - pb) * F.log(po / pb)).alias("psi"))
    return psi.select("feature", "psi", F.col("n_base").cast("long"), F.col("n_other").cast("long"),
                      F.col("n_bins").cast("long"))


def feature_psi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each numeric applicant input between the train and test splits of the preprocess stage."""
    out = st.preprocess_stage(spark, tables_dir, st.StageStore(spark))
    rows = st.read_preprocessed(spark, out)
    features = [c for c in NUMERIC_COLUMNS if c in rows.columns]
    return population_stability(rows, features)
