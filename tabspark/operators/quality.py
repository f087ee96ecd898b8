"""Data-quality checks and profiles of a table.

Every check is one aggregate (or one grouped count) over the table and returns
a small DataFrame of findings. Checks never remove rows; the load stage decides
what to do with a failed check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import INF, is_floating, is_numeric, nan_to_null, unparseable_datetime
from ..roles import ROLES, SETTINGS, Roles
from .cleaning import null_profile


def check_binary_target(df: DataFrame, label: str = ROLES.target) -> DataFrame:
    """(n_zero, n_one, n_other, passed): passes when both 0 and 1 occur and nothing else, null included."""
    y = F.col(label)
    counts = df.agg(
        F.count_if(y == 0).alias("n_zero"), F.count_if(y == 1).alias("n_one"),
        F.count_if(y.isNull() | ~y.isin(0, 1)).alias("n_other"))
    return counts.withColumn(
        "passed", (F.col("n_zero") > 0) & (F.col("n_one") > 0) & (F.col("n_other") == 0))


def check_dates(df: DataFrame, date_col: str = ROLES.date) -> DataFrame:
    """(n_rows, n_null, n_unparseable, passed): every non-null date must be an ISO date or date-time."""
    d = F.col(date_col)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(d.isNull()).alias("n_null"),
        F.count_if(unparseable_datetime(d)).alias("n_unparseable"),
    ).withColumn("passed", F.col("n_unparseable") == 0)


def _key_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) with null kept as its own value, for each column."""
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
             for c in columns]
    long = df.select(F.explode(F.array(*parts)).alias("__kv")).select("__kv.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def check_duplicate_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, n_duplicates, n_keys_repeated, severity) per key column; a warning only.

    n_duplicates is rows minus distinct values (all nulls are one value).
    Hot keys are pre-aggregated on the map side before the shuffle.
    """
    counts = _key_counts(df, columns)
    out = counts.groupBy("column_name").agg(
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("n_duplicates"),
        F.count_if(F.col("n") >= 2).alias("n_keys_repeated"))
    return out.withColumn("severity", F.lit("warning"))


# Largest set of repeated row hashes broadcast to the row scan.
BROADCAST_MAX_KEYS = 2_000_000


def _hash_key(df: DataFrame):
    """A 64-bit hash of the whole row; -0.0 and every NaN are normalised as grouping does."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if is_floating(f.dataType):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        parts.append(c)
    return F.xxhash64(*parts)


def check_duplicate_rows(df: DataFrame) -> DataFrame:
    """(n_rows, n_duplicate_rows, n_repeated_groups): whole-row repeats; null equals null, NaN equals NaN.

    Only 8-byte row hashes are shuffled for all rows. A row whose hash occurs
    once is unique; the rows sharing a hash (true copies or hash collisions)
    are the only ones grouped by their full values. The repeated hashes reach
    the row scan as a broadcast when their measured count is small enough,
    otherwise through a shuffled semi-join.
    """
    keyed = df.withColumn("__h", _hash_key(df))
    per_hash = keyed.groupBy("__h").agg(F.count(F.lit(1)).alias("__n"))
    stats = per_hash.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("n_rows"),
                         F.count_if(F.col("__n") > 1).alias("n_keys")).first()
    repeated = per_hash.where(F.col("__n") > 1).select("__h")
    if stats["n_keys"] <= BROADCAST_MAX_KEYS:
        repeated = F.broadcast(repeated)
    candidates = keyed.join(repeated, "__h", "left_semi").drop("__h")
    groups = candidates.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    out = groups.agg(
        F.coalesce(F.sum("__n") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("n_duplicate_rows"),
        F.count_if(F.col("__n") > 1).alias("n_repeated_groups"))
    return out.select(F.lit(int(stats["n_rows"])).cast("long").alias("n_rows"), "n_duplicate_rows",
                      "n_repeated_groups")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def check_infinite(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, n_pos_inf, n_neg_inf) for each numeric column holding an infinity."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    columns = columns if columns is not None else numeric_columns(df)
    structs = []
    for c in columns:
        v = F.col(f"`{c}`").cast("double")
        pos = F.count_if(v == F.lit(INF)) if is_floating(fields[c]) else F.lit(0).cast("long")
        neg = F.count_if(v == F.lit(-INF)) if is_floating(fields[c]) else F.lit(0).cast("long")
        structs.append(F.struct(F.lit(c).alias("column_name"), pos.alias("n_pos_inf"), neg.alias("n_neg_inf")))
    if not structs:
        return df.sparkSession.createDataFrame([], "column_name string, n_pos_inf bigint, n_neg_inf bigint")
    out = df.agg(F.array(*structs).alias("__a")).select(F.explode("__a").alias("__r")).select("__r.*")
    return out.where((F.col("n_pos_inf") > 0) | (F.col("n_neg_inf") > 0))


def class_balance(df: DataFrame, label: str = ROLES.target) -> DataFrame:
    """(label, n, share) per distinct label value, null included."""
    counts = df.groupBy(F.col(label)).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__total")).withColumn("__one", F.lit(1))
    return (counts.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
            .select(label, "n", (F.col("n") / F.col("__total")).alias("share")))


def dataset_profile(df: DataFrame, label: str = ROLES.target) -> DataFrame:
    """One row per column: name, 1-based position, SQL type, null count; plus table-wide counts.

    Null counts exclude NaN. All counts come from one aggregate.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    has_label = label in df.columns
    aggs.append((F.count_if(F.col(label) == 0) if has_label else F.lit(0).cast("long")).alias("__t0"))
    aggs.append((F.count_if(F.col(label) == 1) if has_label else F.lit(0).cast("long")).alias("__t1"))
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                        F.count_if(F.col(f"`{f.name}`").isNull()).alias("n_null"))
               for i, f in enumerate(fields)]
    aggs.append(F.array(*structs).alias("__cols"))
    wide = df.agg(*aggs)
    return wide.select(F.explode("__cols").alias("__c"), "__rows", "__t0", "__t1").select(
        "__c.column_name", "__c.position", "__c.data_type", "__c.n_null",
        F.col("__rows").alias("n_rows"), F.lit(len(fields)).alias("n_columns"),
        F.col("__t0").alias("n_target_0"), F.col("__t1").alias("n_target_1"))


def validate_dataset(df: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """(check, severity, n_bad, passed): the entry gate of a load.

    Error checks: has_rows, role_columns, binary_target, dates. Warning:
    duplicate_keys on the key column. The table is valid when every error check passes.
    """
    spark = df.sparkSession
    missing_roles = [c for c in roles.names() if c not in df.columns]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    if roles.target in df.columns:
        y = F.col(roles.target)
        aggs += [F.count_if(y == 0).alias("__z"), F.count_if(y == 1).alias("__o"),
                 F.count_if(y.isNull() | ~y.isin(0, 1)).alias("__other")]
    if roles.date in df.columns:
        aggs.append(F.count_if(unparseable_datetime(F.col(roles.date))).alias("__bad_dates"))
    stats = df.agg(*aggs).first().asDict()
    rows = [("has_rows", "error", 0 if stats["__rows"] > 0 else 1),
            ("role_columns", "error", len(missing_roles))]
    if roles.target in df.columns:
        other = stats["__other"]
        if other == 0 and (stats["__z"] == 0 or stats["__o"] == 0):
            other = 1
        rows.append(("binary_target", "error", other))
    else:
        rows.append(("binary_target", "error", 1))
    rows.append(("dates", "error", stats.get("__bad_dates", 0) if roles.date in df.columns else 0))
    if roles.key in df.columns:
        dup = check_duplicate_keys(df, [roles.key]).first()
        rows.append(("duplicate_keys", "warning", int(dup["n_duplicates"]) if dup else 0))
    else:
        rows.append(("duplicate_keys", "warning", 0))
    out = spark.createDataFrame([(c, s, int(n)) for c, s, n in rows], "check string, severity string, n_bad bigint")
    return out.withColumn("passed", F.col("n_bad") == 0)


def is_valid(report: DataFrame) -> bool:
    """True when every error-severity row of a validation report passed."""
    bad = report.where((F.col("severity") == "error") & ~F.col("passed")).count()
    return bad == 0


def quality_report(df: DataFrame, max_missing: float = SETTINGS.max_missing_share, check_inf: bool = True,
                   check_duplicates: bool = True, unique_columns: list[str] | None = None) -> DataFrame:
    """(kind, column_name, severity, value, is_valid): missing shares, infinities, repeats.

    Only infinities are errors; the rest are warnings. With no finding the
    report is one 'none' row.
    """
    spark = df.sparkSession
    schema = "kind string, column_name string, severity string, value double"
    parts: list[DataFrame] = []
    nulls = null_profile(df, max_missing).where(F.col("over_limit"))
    parts.append(nulls.select(F.lit("high_missing").alias("kind"), "column_name",
                              F.lit("warning").alias("severity"), F.col("null_share").alias("value")))
    if check_inf:
        inf = check_infinite(df)
        parts.append(inf.select(F.lit("infinite").alias("kind"), "column_name", F.lit("error").alias("severity"),
                                (F.col("n_pos_inf") + F.col("n_neg_inf")).cast("double").alias("value")))
    if check_duplicates:
        dup = check_duplicate_rows(df).where(F.col("n_duplicate_rows") > 0)
        parts.append(dup.select(F.lit("duplicate_rows").alias("kind"), F.lit(None).cast("string").alias("column_name"),
                                F.lit("warning").alias("severity"),
                                F.col("n_duplicate_rows").cast("double").alias("value")))
    if unique_columns:
        keys = check_duplicate_keys(df, unique_columns).where(F.col("n_duplicates") > 0)
        parts.append(keys.select(F.lit("duplicate_key").alias("kind"), "column_name",
                                 F.lit("warning").alias("severity"), F.col("n_duplicates").cast("double").alias("value")))
    findings = parts[0]
    for p in parts[1:]:
        findings = findings.unionByName(p)
    findings = findings.cache()
    try:
        rows = findings.collect()
    finally:
        findings.unpersist()
    if not rows:
        rows = [("none", None, "info", 0.0)]
    valid = not any(r[2] == "error" for r in rows)
    out = spark.createDataFrame([tuple(r) for r in rows], schema)
    return out.withColumn("is_valid", F.lit(valid))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column_name, n_distinct_approx, n_null) per column with HyperLogLog++ sketches.

    One aggregate; sketch memory is fixed per column, so the cost does not grow
    with the number of distinct values. NaN is read as null.
    """
    structs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        v = nan_to_null(c) if is_floating(f.dataType) else c
        structs.append(F.struct(F.lit(f.name).alias("column_name"),
                                F.approx_count_distinct(v, rsd).alias("n_distinct_approx"),
                                F.count_if(v.isNull()).alias("n_null")))
    return df.agg(F.array(*structs).alias("__a")).select(F.explode("__a").alias("__r")).select("__r.*")

