"""Demo-data jobs sized or driven by the application table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import synthetic
from ..roles import SETTINGS
from ..sources.tables import read_table

NULLED = ["income", "credit_score", "employment_length"]


def synth_credit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many stand-in applicant rows as the application table has."""
    n = read_table(spark, tables_dir, "applications").count()
    return synthetic.synth_credit(spark, n, SETTINGS.seed)


def risk_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = read_table(spark, tables_dir, "applications")
    return synthetic.risk_label(apps, SETTINGS.seed).select("app_id", "p", "label")


def inject_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = read_table(spark, tables_dir, "applications").select("app_id", *NULLED, "target")
    return synthetic.inject_nulls(apps, NULLED, 0.05, SETTINGS.seed)
