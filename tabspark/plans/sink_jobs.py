"""Write tables, splits and reports, and read them back through the declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_floating, nan_to_null
from ..operators import quality
from ..session import work_dir
from ..sources.tables import read_csv_table, read_splits, read_table, write_splits, write_table

PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("data_type", T.StringType()), T.StructField("n_null", T.LongType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_columns", T.IntegerType()),
    T.StructField("n_target_0", T.LongType()), T.StructField("n_target_1", T.LongType()),
])


def _out(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/sinks/{name}/{uuid.uuid4().hex}"


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes null (CSV has no NaN that reads back as a number)."""
    return df.select(*[nan_to_null(F.col(f"`{f.name}`")).alias(f.name) if is_floating(f.dataType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def sink_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write applications as a headed CSV folder and as Parquet; return the CSV read back."""
    apps = read_table(spark, tables_dir, "applications")
    base = _out(spark, "applications")
    write_table(apps, f"{base}/parquet", "parquet")
    write_table(nan_as_null(apps), f"{base}/csv", "csv")
    return read_csv_table(spark, f"{base}/csv", apps.schema)


def sink_splits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write predictions as one folder per split (key first); return the folders read back."""
    preds = read_table(spark, tables_dir, "predictions")
    path = _out(spark, "prediction_splits")
    write_splits(preds, path, key="pred_id")
    return read_splits(spark, path, schema=preds.schema)


def sink_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the application profile as a JSON report; return it read back."""
    profile = quality.dataset_profile(read_table(spark, tables_dir, "applications"))
    path = _out(spark, "profile")
    write_table(profile, path, "json")
    return spark.read.schema(PROFILE_SCHEMA).json(path)
