"""Delivered CSV files stored one file per row: parse, check and type them in Spark.

The intake table holds each delivered file whole in a ``content`` column. A
file is split into lines and fields with built-in array functions inside the
row, so judging a file (empty, header only, too many fields, bad labels, bad
dates) needs no shuffle: the per-file checks are ``exists``/``aggregate`` over
the file's own arrays, and the data rows come out of one ``posexplode``.

Rules: fields split on commas outside double quotes; a doubled quote inside
quotes is one quote; CRLF and LF both end lines; blank lines and a final line
break add no row. An empty field or a missing-value token is null; other text
is kept exactly, case and spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import parse_date

# Text read as a missing value, compared exactly (case included).
MISSING_TOKENS = ("NA", "NULL", "nan", "N/A", "n/a", "#N/A", "None", "null", "NaN", "<NA>", "-nan", "#NA")

# Column types of a delivered application file; the date stays text until validated.
FILE_SCHEMA = T.StructType([
    T.StructField("the_date", T.StringType()),
    T.StructField("abs_customer", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("disbursement", T.DoubleType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("credit_score", T.DoubleType()),
    T.StructField("employment_length", T.DoubleType()),
    T.StructField("home_ownership", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("target", T.IntegerType()),
])
LABEL = "target"
DATE = "the_date"
KEY = "abs_customer"

_LINE_BREAK = r"\r?\n"

STATUS_ORDER = ("empty", "no_rows", "parse_error", "bad_label", "bad_date", "missing_column", "ok")
READABLE = ("bad_label", "bad_date", "missing_column", "ok")


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def _to_null(f: Column) -> Column:
    return F.when((f == "") | f.isin(*MISSING_TOKENS), F.lit(None)).otherwise(f)


def split_fields(line: Column) -> Column:
    """Array of the line's field texts, unquoted, with missing values as null.

    A comma separates fields when an even number of quotes follows it. Cutting
    the line at its quotes shows which commas do; they become line breaks,
    which no line holds.
    """

    def mark(pieces: Column) -> Column:
        return F.array_join(F.transform(pieces, lambda piece, i: F.when(
            (F.size(pieces) - 1 - i) % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece)), '"')

    # A one-element array binds the pieces to a name, so that they are cut once and not once per piece.
    marked = F.transform(F.array(F.split(line, '"', -1)), mark)[0]
    return F.transform(F.split(marked, "\n", -1), lambda f: _to_null(_unquote(f)))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.LongType):
        return F.coalesce(text.try_cast("bigint"), _integral(text).try_cast("bigint"))
    if isinstance(dtype, T.IntegerType):
        return F.coalesce(text.try_cast("int"), _integral(text).try_cast("int"))
    return text.try_cast(dtype.simpleString())


def _integral(text: Column) -> Column:
    d = text.try_cast("double")
    return F.when(d == F.floor(d), d)


def parse_files(files: DataFrame, schema: T.StructType = FILE_SCHEMA) -> DataFrame:
    """Per file: its lines split into fields, the header, and the file-level checks.

    Output columns: file_id, file_name, status, n_rows, n_null_fields, rows
    (array of field arrays, one per data row, padded to the header width).
    """
    content = F.col("content")
    lines = F.split(content, _LINE_BREAK, -1)
    data = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda l: l != "")
    f = files.select(
        "file_id", "file_name", "received_at",
        (F.coalesce(F.length(content), F.lit(0)) == 0).alias("__empty"),
        split_fields(F.element_at(lines, 1)).alias("__header"),
        F.transform(data, split_fields).alias("__raw"),
    )
    width = F.size(F.col("__header"))
    f = f.withColumn("__too_wide", F.exists("__raw", lambda r: F.size(r) > width))
    # Pad short rows with nulls and cut every row to the header width.
    padded = F.transform("__raw", lambda r: F.transform(
        F.sequence(F.lit(1), width), lambda i: F.try_element_at(r, i)))
    f = f.withColumn("rows", F.when(~F.col("__too_wide"), padded).otherwise(F.array()))

    def field(row: Column, name: str) -> Column:
        pos = F.array_position(F.col("__header"), name)
        return F.when(pos > 0, F.try_element_at(row, pos.cast("int")))

    def label_of(r: Column) -> Column:
        return _typed(field(r, LABEL), T.IntegerType())

    bad_label = (F.exists("rows", lambda r: ~F.coalesce(label_of(r).isin(0, 1), F.lit(False)))
                 | ~F.exists("rows", lambda r: label_of(r) == 0)
                 | ~F.exists("rows", lambda r: label_of(r) == 1))
    bad_date = F.exists("rows", lambda r: field(r, DATE).isNotNull() & parse_date(field(r, DATE)).isNull())
    n_rows = F.size("__raw")
    status = (F.when(F.col("__empty"), "empty")
              .when(n_rows == 0, "no_rows")
              .when(F.col("__too_wide"), "parse_error")
              .when(bad_label, "bad_label")
              .when(bad_date, "bad_date")
              .when(~(F.array_contains("__header", DATE) & F.array_contains("__header", KEY)), "missing_column")
              .otherwise("ok"))
    n_null = F.aggregate("rows", F.lit(0).cast("long"),
                         lambda acc, r: acc + F.size(F.filter(r, lambda v: v.isNull())))
    return f.select(
        "file_id", "file_name", "received_at", status.alias("status"),
        F.when(F.col("__empty"), 0).otherwise(n_rows).cast("long").alias("n_rows"),
        F.when(~F.col("__empty") & (n_rows > 0) & ~F.col("__too_wide"), n_null).otherwise(0).cast("long")
        .alias("n_null_fields"),
        "__header", "rows")


def parsed_files(files: DataFrame, schema: T.StructType = FILE_SCHEMA) -> DataFrame:
    """``parse_files`` materialised once with a reliable checkpoint.

    The per-file arrays feed several checks and the row explode; without a
    materialisation the optimizer inlines the field split into every use and
    the regular-expression split runs once per use.
    """
    return parse_files(files, schema).checkpoint(eager=True)


def file_status(files: DataFrame) -> DataFrame:
    """(file_id, file_name, status, n_rows, n_null_fields) for every delivered file."""
    return parsed_files(files).select("file_id", "file_name", "status", "n_rows", "n_null_fields")


def _rows_of(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    exploded = parsed.select("file_id", "__header", F.posexplode("rows").alias("__pos", "__r"))
    cols = []
    for fld in schema.fields:
        pos = F.array_position(F.col("__header"), fld.name)
        text = F.when(pos > 0, F.try_element_at(F.col("__r"), pos.cast("int")))
        cols.append(_typed(text, fld.dataType).alias(fld.name))
    return exploded.select("file_id", (F.col("__pos") + 1).cast("long").alias("line_no"), *cols)


def scan_files(files: DataFrame, schema: T.StructType = FILE_SCHEMA) -> DataFrame:
    """Typed rows of every readable file (not empty, not header-only, no over-wide row).

    No label or date checks; the date stays text.
    """
    parsed = parsed_files(files, schema).where(F.col("status").isin(*READABLE))
    return _rows_of(parsed, schema)


def load_files(files: DataFrame, schema: T.StructType = FILE_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (date parsed) and the status of every file.

    A file is accepted whole or rejected whole; rejected files keep their reason.
    """
    parsed = parsed_files(files, schema)
    accepted = _rows_of(parsed.where(F.col("status") == "ok"), schema)
    accepted = accepted.withColumn(DATE, parse_date(F.col(DATE)))
    status = parsed.select("file_id", "file_name", "received_at", "status", "n_rows", "n_null_fields")
    return accepted, status
