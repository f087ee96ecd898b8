"""Checks, profiles, filters, pruning decisions and splits of the ``applications`` table.

Each job reads the table folder and returns the report or table a data team
would look at before training: is the label binary, do dates parse, how many
rows survive each eligibility filter, which columns carry no information, and
which rows go to train, validation and test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, quality, splitting
from ..roles import ROLES, SETTINGS
from ..sources.tables import read_table

APPLICATION_NUMERIC = ["app_id", "age", "disbursement", "income", "credit_score", "employment_length",
                       "mostly_null", "target"]
KEY_COLUMNS = ["app_id", "abs_customer"]


def applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applications")


def check_binary_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_binary_target(applications(spark, tables_dir))


def check_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_dates(applications(spark, tables_dir))


def check_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_duplicate_keys(applications(spark, tables_dir), KEY_COLUMNS)


def check_duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_duplicate_rows(applications(spark, tables_dir))


def check_infinite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_infinite(applications(spark, tables_dir), APPLICATION_NUMERIC)


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.null_profile(applications(spark, tables_dir), SETTINGS.max_missing_share)


def class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.class_balance(applications(spark, tables_dir))


def dataset_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dataset_profile(applications(spark, tables_dir))


def validate_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_dataset(applications(spark, tables_dir))


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(applications(spark, tables_dir), unique_columns=KEY_COLUMNS)


def approx_distinct_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_profile(applications(spark, tables_dir))


def filter_max_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_max_date(applications(spark, tables_dir))


def filter_min_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_min_amount(applications(spark, tables_dir)).select("app_id", "disbursement")


def filter_min_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_min_age(applications(spark, tables_dir)).select("app_id", "age")


def filter_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report = cleaning.filter_funnel(applications(spark, tables_dir))
    return report


def drop_sparse_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.sparse_column_report(applications(spark, tables_dir))


def drop_near_constant_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.near_constant_report(applications(spark, tables_dir))


def assign_row_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.assign_row_key(applications(spark, tables_dir))


def infer_feature_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.infer_feature_types(applications(spark, tables_dir))


def split_stratified_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = applications(spark, tables_dir)
    out = splitting.split(df, ROLES.target, SETTINGS.test_share, SETTINGS.validation_share, SETTINGS.seed, True)
    return out.select("app_id", "target", "split")


def split_random_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = applications(spark, tables_dir)
    out = splitting.split(df, ROLES.target, SETTINGS.test_share, SETTINGS.validation_share, SETTINGS.seed, False)
    return out.select("app_id", "target", "split")


def kfold_assign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = applications(spark, tables_dir)
    return splitting.kfold(df, ROLES.target, SETTINGS.cv_folds, SETTINGS.seed, True).select(
        "app_id", "target", "fold")
