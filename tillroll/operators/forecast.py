"""Next month's demand for every product.

Several simple forecasts compete: recent averages and medians, the same month a
year ago, and recent averages that follow the season of all sales.  The one that
was closest in the months just before is used, so a seasonal business and one
with erratic products each get what fits.  A forecast never sees its own month.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.session import materialize

# Months before a forecast on which the methods are compared.
COMPARED_MONTHS = 3
SPANS = (3, 6, 12)
SCHEMA = "stock_code string, month_start date, actual_units bigint, forecast_units double"


def _month(first: date, number: int) -> date:
    years, months = divmod(first.month - 1 + number, 12)
    return date(first.year + years, months + 1, 1)


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b) / F.size(values)


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _season(totals: list[int], month: int, span: int) -> float | None:
    """How all sales of ``month`` differed a year ago from the ``span`` months before."""
    before = totals[max(0, month - 12 - span) : max(0, month - 12)]
    return totals[month - 12] * len(before) / sum(before) if sum(before) else None


def _methods(totals: list[int], months: range) -> dict[str, Column]:
    """Forecasts of a row's ``month`` from ``units``, the product's months; null
    where the ledger is too short for one."""
    month = F.col("month")
    recent: Callable[[int], Column] = lambda span: F.slice("units", F.greatest(month - span, F.lit(0)) + 1, F.least(month, F.lit(span)))
    methods = {"last": _mean(recent(1)), "year_ago": F.when(month >= 12, F.get("units", month - 12))}
    for span in SPANS:
        methods[f"mean_{span}"], methods[f"median_{span}"] = _mean(recent(span)), _median(recent(span))
        seasons = F.array(*[F.lit(_season(totals, m, span)).cast("double") for m in months])
        methods[f"season_{span}"] = methods[f"mean_{span}"] * F.get(seasons, month - months[0])
    return {name: method.cast("double") for name, method in methods.items()}


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Two rows per product: the last complete month with its units and what would
    have been forecast, and the month after it with the forecast.

    Products first sold in that month or later are left out.  There are no rows
    when no month is complete or nothing was sold before it.
    """
    spark = sales.sparkSession
    monthly = sales.groupBy("stock_code", month_start(F.col("sale_date")).alias("month_start"))
    monthly = materialize(monthly.agg(F.sum("quantity").alias("units"), F.max("sale_date").alias("last")), "monthly-units")
    # One row per calendar month of the ledger.
    calendar = monthly.groupBy("month_start").agg(F.sum("units").alias("units"), F.max("last").alias("last")).orderBy("month_start").collect()
    if calendar and (calendar[-1]["last"] + timedelta(days=1)).day != 1:
        calendar.pop()
    if len(calendar) < 2:
        return spark.createDataFrame([], SCHEMA)
    first = calendar[0]["month_start"]
    number = lambda day: 12 * (day.year - first.year) + day.month - first.month
    latest = number(calendar[-1]["month_start"])
    totals = [0] * (latest + 1)
    for row in calendar:
        totals[number(row["month_start"])] = row["units"]

    at = 12 * (F.year("month_start") - first.year) + F.month("month_start") - first.month
    months = range(max(1, latest - COMPARED_MONTHS), latest + 2)
    by_month = F.map_from_entries(F.collect_list(F.struct(at.cast("int"), "units")))
    products = monthly.where(at <= latest).groupBy("stock_code").agg(by_month.alias("sold"), F.min(at).alias("since")).where(F.col("since") < latest)
    units = F.transform(F.sequence(F.lit(0), F.lit(latest)), lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0).cast("long")))
    rows = products.select("stock_code", "since", units.alias("units"), F.explode(F.array(*map(F.lit, months))).alias("month"))
    methods = _methods(totals, months)
    tried = materialize(
        rows.where("since < month").select("stock_code", "month", F.get("units", F.col("month")).alias("actual"), *[m.alias(n) for n, m in methods.items()]),
        "forecasts",
    )
    missed = tried.where("actual is not null").groupBy("month").agg(*[F.percentile_approx(F.abs(F.col(n) - F.col("actual")), 0.5).alias(n) for n in methods])
    misses = {row["month"]: row for row in missed.collect()}

    def best(month: int) -> str:
        seen = [misses[m] for m in range(month - COMPARED_MONTHS, month) if m in misses]
        known = {n: sum(row[n] for row in seen) for n in methods if all(row[n] is not None for row in seen)}
        return min(known, key=known.get) if seen else f"mean_{SPANS[0]}"

    made = [
        tried.where(F.col("month") == month).select(
            "stock_code",
            F.lit(_month(first, month)).alias("month_start"),
            F.col("actual").alias("actual_units"),
            F.coalesce(best(month), f"mean_{SPANS[0]}").alias("forecast_units"),
        )
        for month in (latest, latest + 1)
    ]
    return made[0].unionByName(made[1])
