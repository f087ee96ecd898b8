"""Row filters and statistics-based column pruning.

Filters are plain predicates, so Catalyst pushes the numeric ones into the
Parquet scan. The pruning steps are fitted by one aggregate over all columns
and return a small per-column decision table; applying it is a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import missing, nan_to_null, parse_datetime, is_floating
from ..roles import ROLES, SETTINGS, Roles


def _bound_timestamp(bound: str) -> Column:
    return parse_datetime(F.lit(bound))


def max_date_predicate(date_col: str = ROLES.date, bound: str = SETTINGS.max_date) -> Column:
    """Parsed date-time <= bound; a bare date bound is midnight. Null or unparseable fails."""
    return F.coalesce(parse_datetime(F.col(date_col)) <= _bound_timestamp(bound), F.lit(False))


def _not_nan(c: Column) -> Column:
    return ~F.isnan(c)


def _bound(x: float) -> Column:
    """A whole-number bound stays integral so integer columns compare without a cast."""
    return F.lit(int(x)) if float(x).is_integer() else F.lit(float(x))


def min_amount_predicate(col: str = "disbursement", bound: float = SETTINGS.min_disbursement) -> Column:
    """value > bound, strictly; null and NaN fail.

    Written as a plain comparison on the column so the scan can skip row
    groups by their statistics; NaN sorts above every number in Spark, so it
    is excluded by a separate term.
    """
    c = F.col(col)
    return F.coalesce((c > _bound(bound)) & _not_nan(c.cast("double")), F.lit(False))


def min_age_predicate(col: str = "age", bound: float = SETTINGS.min_age) -> Column:
    """value >= bound; null (and NaN) fail."""
    c = F.col(col)
    return F.coalesce((c >= _bound(bound)) & _not_nan(c.cast("double")), F.lit(False))


def filter_max_date(df: DataFrame, bound: str = SETTINGS.max_date, date_col: str = ROLES.date) -> DataFrame:
    return df.where(max_date_predicate(date_col, bound))


def filter_min_amount(df: DataFrame, bound: float = SETTINGS.min_disbursement,
                      col: str = "disbursement") -> DataFrame:
    c = F.col(col)
    return df.where((c > _bound(bound)) & _not_nan(c.cast("double")))


def filter_min_age(df: DataFrame, bound: float = SETTINGS.min_age, col: str = "age") -> DataFrame:
    c = F.col(col)
    return df.where((c >= _bound(bound)) & _not_nan(c.cast("double")))


def funnel_steps(df: DataFrame, max_date: str = SETTINGS.max_date,
                 min_disbursement: float = SETTINGS.min_disbursement, min_age: float = SETTINGS.min_age,
                 date_col: str = ROLES.date, amount_col: str = "disbursement",
                 age_col: str = "age") -> list[tuple[str, Column | None]]:
    """The filter steps in order; a step whose column is absent carries no predicate."""
    cols = set(df.columns)
    return [
        ("max_date", max_date_predicate(date_col, max_date) if date_col in cols else None),
        ("min_disbursement", min_amount_predicate(amount_col, min_disbursement) if amount_col in cols else None),
        ("min_age", min_age_predicate(age_col, min_age) if age_col in cols else None),
    ]


def filter_funnel(df: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    """Apply the date, amount and age filters in order.

    Returns the filtered table and a report with the rows left after each step.
    The report is one aggregate of cumulative ``count_if`` terms, so all four
    counts come from a single scan.
    """
    steps = funnel_steps(df, **kwargs)
    cumulative: list[Column] = []
    cond: Column | None = None
    for _, pred in steps:
        if pred is not None:
            cond = pred if cond is None else (cond & pred)
        cumulative.append(cond)
    aggs = [F.count(F.lit(1)).alias("s0")]
    for i, c in enumerate(cumulative, start=1):
        aggs.append((F.count_if(c) if c is not None else F.count(F.lit(1))).alias(f"s{i}"))
    names = ["input"] + [name for name, _ in steps]
    counts = df.agg(*aggs)
    terms = []
    for i, n in enumerate(names):
        removed = "CAST(0 AS BIGINT)" if i == 0 else f"s{i - 1} - s{i}"
        terms.append(f"{i}, '{n}', s{i}, {removed}")
    long = counts.selectExpr(
        "s0 as __input",
        f"stack({len(names)}, {', '.join(terms)}) as (step, filter_name, rows_left, rows_removed)")
    report = long.select(
        F.col("step").cast("int").alias("step"), "filter_name",
        F.col("rows_left").cast("long").alias("rows_left"),
        F.col("rows_removed").cast("long").alias("rows_removed"),
        F.when(F.col("__input") > 0, F.col("rows_left") / F.col("__input")).otherwise(F.lit(0.0))
        .alias("share_left"),
    )
    filtered = df.where(cond) if cond is not None else df
    return filtered, report


# ---------------------------------------------------------------------------
# Column pruning.


def _unpivot_counts(df: DataFrame, exprs: dict[str, Column], value_name: str) -> DataFrame:
    """One aggregate row of per-column values turned into (column_name, value, __rows) rows."""
    names = list(exprs.keys())
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[e.alias(f"c{i}") for i, e in enumerate(exprs.values())])
    stack = ", ".join(f"'{n}', c{i}" for i, n in enumerate(_escape(names)))
    return wide.selectExpr("__rows", f"stack({len(names)}, {stack}) as (column_name, {value_name})")


def _escape(names):
    return [n.replace("\\", "\\\\").replace("'", "\\'") for n in names]


def null_profile(df: DataFrame, limit: float = SETTINGS.max_missing_share, nan_is_null: bool = True) -> DataFrame:
    """(column_name, n_null, null_share, over_limit) for every column, in one scan."""
    exprs = {f.name: F.count_if(missing(F.col(f"`{f.name}`"), f.dataType) if nan_is_null
                                else F.col(f"`{f.name}`").isNull()) for f in df.schema.fields}
    long = _unpivot_counts(df, exprs, "n_null")
    share = F.when(F.col("__rows") > 0, F.col("n_null") / F.col("__rows")).otherwise(F.lit(0.0))
    return long.select("column_name", F.col("n_null").cast("long").alias("n_null"), share.alias("null_share"),
                       (share > F.lit(float(limit))).alias("over_limit"))


def sparse_column_report(df: DataFrame, limit: float = SETTINGS.max_missing_share,
                         roles: Roles = ROLES) -> DataFrame:
    """(column_name, null_share, dropped): drop when the null share is strictly above the limit.

    NaN counts as missing. Target, date and key are never dropped. Nothing is imputed.
    """
    prof = null_profile(df, limit)
    spared = F.col("column_name").isin(list(roles.names()))
    return prof.select("column_name", "null_share", (F.col("over_limit") & ~spared).alias("dropped"))


def value_counts_long(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value, n): counts of each distinct non-null value of each column.

    All columns are unpivoted into one string-valued column so a single
    partially aggregated shuffle serves every column. NaN is read as null.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    parts = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        v = nan_to_null(c) if is_floating(f.dataType) else c
        parts.append(F.struct(F.lit(f.name).alias("column_name"), v.cast("string").alias("value")))
    long = df.select(F.explode(F.array(*parts)).alias("__kv")).select("__kv.*")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))


def distinct_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, n_distinct, n_non_null, top_n) per column from the value counts."""
    names = [f.name for f in df.schema.fields if columns is None or f.name in columns]
    counts = value_counts_long(df, names).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sum("n").alias("n_non_null"), F.max("n").alias("top_n"))
    all_cols = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return all_cols.join(counts, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce(F.col("n_non_null"), F.lit(0)).cast("long").alias("n_non_null"),
        F.col("top_n").cast("long").alias("top_n"))


def near_constant_report(df: DataFrame, limit: float = SETTINGS.max_dominant_share,
                         roles: Roles = ROLES) -> DataFrame:
    """(column_name, n_distinct, top_share, dropped).

    Drop when a column has at most one distinct non-null value, or its most
    common value holds strictly more than ``limit`` of the non-null rows.
    """
    prof = distinct_profile(df)
    top_share = F.when(F.col("n_non_null") > 0, F.col("top_n") / F.col("n_non_null"))
    spared = F.col("column_name").isin(list(roles.names()))
    dropped = ~spared & ((F.col("n_distinct") <= 1) | F.coalesce(top_share > F.lit(float(limit)), F.lit(False)))
    return prof.select("column_name", "n_distinct", top_share.alias("top_share"), dropped.alias("dropped"))


def drop_flagged(df: DataFrame, report: DataFrame) -> DataFrame:
    """Drop the columns a report marks as dropped. The report has one row per column."""
    gone = [r[0] for r in report.where(F.col("dropped")).select("column_name").collect()]
    return df.drop(*gone)


def assign_row_key(df: DataFrame, key: str = ROLES.key, name: str = "row_key") -> DataFrame:
    """Move the key column first under ``name``; rows, values and repeats unchanged."""
    if key not in df.columns:
        raise ValueError(f"key column {key!r} is missing")
    rest = [F.col(f"`{c}`") for c in df.columns if c != key]
    return df.select(F.col(f"`{key}`").alias(name), *rest)


def infer_feature_types(df: DataFrame, roles: Roles = ROLES, max_categorical_distinct: int = 20) -> DataFrame:
    """(column_name, kind, n_distinct): strings, booleans and columns under 20 distinct values are categorical."""
    features = [f for f in df.schema.fields if f.name not in roles.names()]
    prof = distinct_profile(df, [f.name for f in features])
    textual = [f.name for f in features if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    kind = F.when(F.col("column_name").isin(textual) | (F.col("n_distinct") < max_categorical_distinct),
                  F.lit("categorical")).otherwise(F.lit("numerical"))
    return prof.select("column_name", kind.alias("kind"), "n_distinct")


def feature_kinds(df: DataFrame, roles: Roles = ROLES, max_categorical_distinct: int = 20,
                  rsd: float = 0.05, margin: int = 4) -> dict[str, str]:
    """Kind of every feature column, computing exact distinct counts only where they matter.

    Strings and booleans are categorical without counting. Numeric columns get
    a HyperLogLog estimate in one aggregate; an estimate of at least ``margin``
    times the limit is far outside the estimator's error, so the column is
    numerical. Only the remaining columns are counted exactly.
    """
    features = [f for f in df.schema.fields if f.name not in roles.names()]
    kinds = {f.name: "categorical" for f in features if isinstance(f.dataType, (T.StringType, T.BooleanType))}
    numeric = [f for f in features if f.name not in kinds]
    if not numeric:
        return kinds

    def value(f):
        c = F.col(f"`{f.name}`")
        return nan_to_null(c) if is_floating(f.dataType) else c

    approx = df.agg(*[F.approx_count_distinct(value(f), rsd).alias(f"a{i}") for i, f in enumerate(numeric)]).first()
    unsure = []
    for i, f in enumerate(numeric):
        if approx[f"a{i}"] >= margin * max_categorical_distinct:
            kinds[f.name] = "numerical"
        else:
            unsure.append(f)
    if unsure:
        exact = distinct_profile(df, [f.name for f in unsure]).collect()
        for r in exact:
            kinds[r.column_name] = "categorical" if r.n_distinct < max_categorical_distinct else "numerical"
    return kinds
