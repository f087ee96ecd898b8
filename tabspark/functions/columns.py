"""Column expressions shared by the operators.

Everything here builds a JVM-side ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")

# Machine epsilon of a double; probabilities are clipped to [EPS, 1 - EPS] for log loss.
EPS = 2.220446049250313e-16

# Date or date-time text that may be parsed: YYYY-MM-DD, optionally followed by a
# space or T and HH:MM:SS with optional fractional seconds.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

NUMERIC_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType,
    T.FloatType, T.DoubleType, T.DecimalType,
)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, infinities included, pass through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: str | Column) -> Column:
    """NaN and both infinities become null."""
    c = col_of(c).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def missing(c: str | Column, dtype: T.DataType) -> Column:
    """True when a value is null, or NaN for floating columns."""
    c = col_of(c)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(name: str, dtype: T.DataType) -> Column:
    """The column with NaN read as null (floating columns only)."""
    return nan_to_null(F.col(name)) if is_floating(dtype) else F.col(name)


def parse_datetime(c: str | Column) -> Column:
    """Parse ISO date or date-time text to ``timestamp_ntz``; a bare date is midnight.

    Text of any other shape, or naming a day or time that does not exist, gives null.
    """
    c = col_of(c)
    return F.when(
        c.rlike(ISO_DATETIME_PATTERN), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz")
    )


def parse_date(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD`` text to a date; anything else gives null."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def unparseable_datetime(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNotNull() & parse_datetime(c).isNull()


def hash_uniform(seed: int, tag: str, *cols: str | Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed, a tag and the row's values.

    It does not depend on partitioning or task order, so reruns and retried
    tasks reproduce it.
    """
    h = F.xxhash64(F.lit(f"{seed}:{tag}"), *[col_of(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def row_hash(seed: int, tag: str, df: DataFrame) -> Column:
    """A 64-bit hash of every column of the row, salted by seed and tag."""
    return F.xxhash64(F.lit(f"{seed}:{tag}"), *[F.col(c) for c in df.columns])


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equally named keys where null matches null; keeps one copy of each key."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
