"""Readers and writers for the workload's tables.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table.
Writers reject empty input before anything is written, overwrite earlier
output, and read back through the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


class EmptyTableError(ValueError):
    """Raised when a sink is asked to write a table without rows."""


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptyTableError(f"{what} has no rows; nothing was written")


def write_table(df: DataFrame, path: str, fmt: str | None = None) -> str:
    """Write a table as headed CSV or Parquet, chosen by ``fmt`` or the path suffix.

    An empty table is rejected and nothing is written. Earlier output at the
    path is replaced.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    require_rows(df, "table")
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        csv_options(writer).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def csv_options(rw):
    """CSV options that round-trip any text: quotes doubled, line breaks kept, no trimming.

    Empty text is written as two quote marks, which a reader takes for empty text by itself.
    """
    if isinstance(rw, DataFrameWriter):
        rw = rw.option("emptyValue", '""')
    return (
        rw.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", None)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("nanValue", "NaN")
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
    )


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder written by ``write_table`` with a declared schema."""
    return csv_options(spark.read).option("mode", "FAILFAST").schema(schema).csv(path)


def write_splits(df: DataFrame, path: str, split_col: str = "split",
                 splits: tuple[str, ...] = ("train", "validation", "test"),
                 key: str | None = None, fmt: str = "parquet") -> str:
    """Write one folder per split (``split=<name>``), the key column first.

    The job fails, writing nothing, if any split is empty or a row names another split. The split counts
    come from one aggregate, so the check costs one pass over the input.
    """
    counts = {r[0]: r[1] for r in df.groupBy(split_col).count().collect()}
    empty = [s for s in splits if counts.get(s, 0) == 0]
    if empty:
        raise EmptyTableError(f"split(s) {empty} have no rows; nothing was written")
    unknown = [s for s in counts if s not in splits]
    if unknown:
        raise ValueError(f"rows name unknown split(s) {unknown}; nothing was written")
    cols = df.columns
    if key:
        cols = [key] + [c for c in cols if c != key]
    writer = df.select(*cols).write.mode("overwrite").partitionBy(split_col)
    if fmt == "csv":
        csv_options(writer).csv(path)
    else:
        writer.parquet(path)
    return path


def read_splits(spark: SparkSession, path: str, split_col: str = "split",
                schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read split folders back as one table with the split column; columns in ``schema`` order."""
    if fmt == "csv":
        reader = csv_options(spark.read)
        if schema is not None:
            reader = reader.schema(T.StructType([f for f in schema.fields if f.name != split_col]))
        df = reader.csv(path)
    else:
        df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df
