"""Column expressions shared by the operators. All are built-in Spark expressions (JVM side)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_MIN = -2147483648
INT32_MAX = 2147483647
_MICROS_PER_DAY = 86_400_000_000


def _is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing_value(name: str, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN for a floating-point column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_fractional(dtype) else c.isNull()


def complete_row(schema: T.StructType) -> Column:
    """True when no column is NULL and no floating-point column is NaN.

    Written as a conjunction of ``IS NOT NULL`` tests (rather than ``dropna``)
    so Parquet scans receive them as pushed filters.
    """
    tests = []
    for field in schema.fields:
        c = F.col(field.name)
        tests.append(c.isNotNull())
        if _is_fractional(field.dataType):
            tests.append(~F.isnan(c))
    return reduce(lambda a, b: a & b, tests)


def incomplete_columns(schema: T.StructType) -> Column:
    """Array of the names of the columns holding NULL (or NaN), in schema order."""
    flags = [
        F.when(missing_value(f.name, f.dataType), F.lit(f.name)) for f in schema.fields
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def full_name(first: Column, last: Column) -> Column:
    """Both name parts joined by one blank; a NULL part is left out with its blank, two give ''."""
    return F.concat_ws(" ", first, last)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def whole_second(ts: Column) -> Column:
    """Timestamp cut down to the whole second."""
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(1_000_000)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def ascii_digits(c: Column, length: int) -> Column:
    """True when the text is exactly ``length`` ASCII digits."""
    return (F.length(c) == length) & c.rlike(f"^[0-9]{{{length}}}$")


def fits_int32(c: Column) -> Column:
    return c.between(INT32_MIN, INT32_MAX)


def row_digest(columns: list[str]) -> Column:
    """128 bits that stand for the values of ``columns``, NULL being equal to NULL and NaN to NaN.

    The hash function skips NULLs, so which values are missing is hashed as well:
    (NULL, 1) and (1, NULL) differ.
    """
    values = [F.col(c) for c in columns] + [F.isnull(c) for c in columns]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("second"), *values).alias("b"))


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def rule_flags(rules: dict[str, Column]) -> Column:
    """Array holding each name whose condition is true and NULL for the others.

    Exploding it and dropping the NULLs gives one row per broken rule; unlike an
    array ``filter`` with a lambda, that stays inside generated code.
    """
    return F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])


def broken_rules(df: DataFrame, rules: dict[str, Column], keep: list, name: str = "rule") -> DataFrame:
    """One row per (row of ``df``, true condition): the ``keep`` columns plus ``name``."""
    return df.select(*keep, F.explode(rule_flags(rules)).alias(name)).where(F.col(name).isNotNull())
