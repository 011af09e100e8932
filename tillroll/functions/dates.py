"""Calendar expressions shared by the star schema and the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` of a date as a number, e.g. 20231209."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(d, "MMMM")


def weekday_name(d: Column) -> Column:
    """Full English weekday name, e.g. Wednesday."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday (``dayofweek``: Sunday = 1, Saturday = 7)."""
    return F.dayofweek(d).isin(1, 7)


def month_day_label(d: Column) -> Column:
    """``<Month d>``, e.g. ``December 9``."""
    return F.concat(month_name(d), F.lit(" "), F.dayofmonth(d).cast("string"))
