"""Encoders, scalers and selectors fitted on the application table.

Each job returns the fitted state as a table (lookup, vocabulary, scores) or
the scaled rows, which is what a reviewer checks before a feature build.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encoding, scaling, selection
from ..roles import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, SETTINGS
from ..session import work_dir
from ..sources.tables import read_table

CATS = list(CATEGORICAL_COLUMNS)
NUMS = list(NUMERIC_COLUMNS)


def _apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applications")


def encode_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.fit_frequency(_apps(spark, tables_dir), CATS, SETTINGS.frequency_cutoff).table


def encode_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.fit_target(_apps(spark, tables_dir), CATS).table


def encode_one_hot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.fit_one_hot(_apps(spark, tables_dir), CATS).vocabulary


def _scaled(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    apps = _apps(spark, tables_dir)
    model = scaling.fit_scaler(apps, NUMS, method)
    return model.transform(apps.select("app_id", *NUMS))


def scale_standard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled(spark, tables_dir, "standard")


def scale_minmax_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled(spark, tables_dir, "minmax")


def scale_robust_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled(spark, tables_dir, "robust")


def scale_robust_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaling.quartile_table(_apps(spark, tables_dir), NUMS)


def select_anova_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.anova_f(_apps(spark, tables_dir), NUMS, "target", SETTINGS.top_k)


def select_mutual_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.mutual_information(_apps(spark, tables_dir), NUMS, "target", SETTINGS.top_k)


def feature_state_io_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit frequency encoders, save them with their fallbacks, reload, and encode every row."""
    apps = _apps(spark, tables_dir)
    path = f"{work_dir(spark)}/feature_state/{uuid.uuid4().hex}"
    encoding.fit_frequency(apps, CATS, SETTINGS.frequency_cutoff).save(path)
    loaded = encoding.EncoderModel.load(spark, path)
    out = loaded.transform(apps.select("app_id", *CATS))
    return out.select("app_id", *[F.col(f"{c}_encoded") for c in CATS])
