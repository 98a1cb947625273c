"""Scalar column expressions shared by the operators. All are JVM built-ins, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text cells that mean "missing" in delimited clinical extracts (the common
# data-frame reader defaults).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-NaN", "-nan", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A plain decimal number literal: optional sign, digits with optional fraction or a
# leading dot, optional exponent. Deliberately excludes 'nan', 'inf', '1d' and '1f',
# which Spark's own cast would accept.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Day ordinal of 1970-01-01 in the proleptic Gregorian calendar where 0001-01-01 is 1.
EPOCH_ORDINAL = 719163
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)


def col(name: str) -> Column:
    """A column reference that tolerates spaces, dots and slashes in the name."""
    return F.col(f"`{name.replace('`', '``')}`")


def strip(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), not only blanks."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates treat it as missing."""
    return F.when(~F.isnan(c), c)


def lenient_number(c: Column) -> Column:
    """Text to double when, after stripping, it is a decimal literal; otherwise NULL."""
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def lenient_integer(c: Column, type_name: str = "int") -> Column:
    """Text to integer when, after stripping, it is an integer literal; otherwise NULL."""
    s = strip(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(type_name))


def to_double(df: DataFrame, name: str) -> Column:
    """A column as double: numbers are cast (NaN becomes NULL), text is read leniently."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, FRACTIONAL_TYPES):
        return nan_to_null(col(name)).cast("double")
    if isinstance(dtype, NUMERIC_TYPES + (T.BooleanType,)):
        return col(name).cast("double")
    return lenient_number(col(name).cast("string"))


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = col(name)
    if isinstance(df.schema[name].dataType, FRACTIONAL_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def midnight(c: Column) -> Column:
    """The zone-less timestamp at the start of the day of a date or timestamp."""
    return c.cast("date").cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def day_ordinal(c: Column) -> Column:
    """Gregorian day ordinal (0001-01-01 is 1) plus the elapsed fraction of the day."""
    day_start = midnight(c)
    return (
        (F.unix_date(c.cast("date")) + F.lit(EPOCH_ORDINAL)).cast("double")
        + micros_between(day_start, c.cast("timestamp_ntz")) / F.lit(float(MICROS_PER_DAY))
    )


def round_half_up_hours(hours: Column) -> Column:
    """``int(h + 0.5)``: add a half and truncate toward zero (2.5 -> 3, -1.7 -> -1)."""
    return (hours + F.lit(0.5)).cast("long")


def first_chars(c: Column, n: int) -> Column:
    """The first ``n`` characters of a value as text; ``n = 0`` keeps the whole value."""
    s = c.cast("string")
    return s if n <= 0 else F.substring(s, 1, n)


def last_chars_int(c: Column, n: int) -> Column:
    """The integer formed by the last ``n`` characters, NULL when it is not an integer."""
    return F.substring(c, -n, n).try_cast("int")


def positional(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename every column to a positional name (``__c0``, ``__c1``, ...).

    Spark resolves names case-insensitively, so indicator columns such as ``race_WHITE``
    and ``race_white`` cannot both be referenced by name; their positional names can.
    Returns the renamed frame and the map from original to positional names.
    """
    names = [f"__c{i}" for i in range(len(df.columns))]
    return df.toDF(*names), dict(zip(df.columns, names))
