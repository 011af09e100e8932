"""Lenient parsing of spreadsheet text into typed values.

Bad values become null instead of failing the job.  Numbers must be plain
decimals (optional sign, digits, optional fraction); ``NaN``, ``inf``, ``1d``,
currency signs and words are rejected before any cast, because Spark's casts
accept some of them.  Invoice times are assembled field by field with
``try_make_timestamp_ntz`` so the result never depends on the session time
zone and impossible dates (30 February) become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip, strip_columns

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"

# Accepted invoice time layouts: ISO date with seconds, ISO date without
# seconds, and US month-first date with hours and minutes (M/d/yyyy H:mm).
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
_US = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text to ``decimal(precision, scale)``; anything else null."""
    value = strip(c)
    return F.when(value.rlike(PLAIN_DECIMAL), value.try_cast(f"decimal({precision},{scale})"))


def is_plain_integer(c: Column | str) -> Column:
    return strip(c).rlike(PLAIN_INTEGER)


def parse_timestamp(c: Column | str) -> Column:
    """Invoice time text to ``timestamp_ntz``; unknown layouts and impossible
    dates give null.  The layout is checked once with a regular expression,
    then fields are cut at fixed positions (ISO) or split at separators (US)."""
    value = _col(c)

    def num(x: Column) -> Column:
        return x.cast("int")

    iso_seconds = F.when(F.length(value) == 19, num(F.substring(value, 18, 2))).otherwise(F.lit(0))
    iso = F.try_make_timestamp_ntz(
        num(F.substring(value, 1, 4)),
        num(F.substring(value, 6, 2)),
        num(F.substring(value, 9, 2)),
        num(F.substring(value, 12, 2)),
        num(F.substring(value, 15, 2)),
        iso_seconds,
    )
    parts = F.split(value, "[/ :]")
    us = F.try_make_timestamp_ntz(
        num(parts.getItem(2)),
        num(parts.getItem(0)),
        num(parts.getItem(1)),
        num(parts.getItem(3)),
        num(parts.getItem(4)),
        F.lit(0),
    )
    return (
        F.when(value.rlike(_ISO) & (iso_seconds < 60), iso)
        .when(value.rlike(_US), us)
        .cast("timestamp_ntz")
    )


def parse_decimal_columns(df: DataFrame, cols: dict[str, tuple[int, int]]) -> DataFrame:
    """:func:`parse_decimal` for each column of ``cols`` (name -> (precision,
    scale)), stripping in its own projections first."""
    df = strip_columns(df, list(cols))
    return df.withColumns(
        {c: F.when(F.col(c).rlike(PLAIN_DECIMAL), F.col(c).try_cast(f"decimal({p},{s})")) for c, (p, s) in cols.items()}
    )
