"""How well does the default rate of a credit-score band rank eligible applicants?

A one-row health check of the application table: eligible rows (those passing
the date, amount and age filters) are grouped into 50-point credit-score
bands; each band's default rate becomes the score of its rows, and the AUC of
that score against the label says how much signal the band alone carries.

The whole job is one scan with a partial aggregate per band. The AUC is then
computed from the band table (a few dozen rows), never from row-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..operators import evaluation as ev
from ..operators.cleaning import filter_funnel
from ..roles import ROLES
from ..sources.tables import read_table

BAND_WIDTH = 50


def score_band_auc(applications: DataFrame, band_width: int = BAND_WIDTH, label: str = ROLES.target) -> DataFrame:
    """(n_rows, n_pos, n_bands, auc) of the band default rate as a score over eligible rows."""
    eligible, _ = filter_funnel(applications)
    band = F.floor(nan_to_null(F.col("credit_score").cast("double")) / band_width)
    per_band = (eligible.groupBy(band.alias("band"))
                .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count(F.lit(1)).alias("n"))
                .withColumn("__one", F.lit(1)))
    # The fallback rate for rows without a band is the mean label of all eligible rows.
    totals = per_band.agg(F.sum("pos").alias("n_pos"), F.sum("n").alias("n_rows"),
                          F.count("band").alias("n_bands")).withColumn("__one", F.lit(1))
    with_rate = per_band.join(F.broadcast(totals), "__one")
    rate = F.when(F.col("band").isNull(), F.col("n_pos") / F.col("n_rows")).otherwise(F.col("pos") / F.col("n"))
    counts = with_rate.select(rate.alias("score"), F.col("pos"), (F.col("n") - F.col("pos")).alias("neg"))
    counts = counts.groupBy("score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    auc = ev.auc_from_counts(ev.with_lower_counts(counts))
    return (totals.join(F.broadcast(auc.select("auc").withColumn("__one", F.lit(1))), "__one")
            .select(F.col("n_rows").cast("long").alias("n_rows"), F.col("n_pos").cast("long").alias("n_pos"),
                    F.col("n_bands").cast("long").alias("n_bands"), "auc"))


def score_band_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_band_auc(read_table(spark, tables_dir, "applications"))
