"""Rounding and division helpers for reported figures.

Money is summed exactly as decimals and rounded half away from zero only at
the end.  So are ratios, which are divided exactly.  Division by zero yields
null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero to ``places`` digits."""
    return F.round(c, places).cast(f"decimal(38,{places})")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def rounded_ratio(num: Column, den: Column, places: int = 6) -> Column:
    """``num / den`` as double, rounded half away from zero to ``places`` digits.
    Both are whole numbers or decimals with at most 4 places; the division is
    exact, so that ties are seen, for results of up to 18 digits.  Null when
    ``den`` is 0 or null."""

    def units(c: Column, scale: int) -> Column:
        return (c.cast("decimal(34,4)") * F.lit(scale)).cast("decimal(38,0)")

    top, below = units(num, 2 * 10 ** (4 + places)), F.abs(units(den, 10**4))
    half_up = F.call_function("div", F.abs(top) + below, (below * F.lit(2)).cast("decimal(38,0)"))
    sign = F.signum(top.cast("double")) * F.signum(den.cast("double"))
    return F.when(den != 0, (half_up.cast("double") / F.lit(float(10**places))) * sign)


def exact_mean(total: str, count: str, places: int = 2) -> Column:
    """Mean of the column ``total`` (a decimal with at most 4 places, or an
    integer) over the column ``count``, rounded half away from zero to
    ``places`` digits with exact integer arithmetic, so no intermediate
    rounding can move a value across a tie.  Null when ``count`` is 0."""
    step = 10 ** (4 - places)
    units = f"CAST({total} * 10000 AS DECIMAL(38,0))"
    den = f"(CAST({count} AS DECIMAL(38,0)) * {step})"
    half_up = f"((ABS({units}) * 2 + {den}) div ({den} * 2))"
    signed = f"(CASE WHEN {units} < 0 THEN -{half_up} ELSE {half_up} END)"
    return F.expr(
        f"CASE WHEN {count} > 0 THEN "
        f"CAST(CAST({signed} AS DECIMAL(38,0)) / {10**places} AS DECIMAL(38,{places})) END"
    )
