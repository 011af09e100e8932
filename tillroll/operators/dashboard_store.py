"""Dashboard answers from a small store instead of the sales.

The store has one row per country, day, customer and invoice, which is enough to
answer the seven measures exactly for any days and any countries.  A report over
all ranges of months doesn't look at each range on its own: an invoice, customer or
repeat customer is counted once in exactly the ranges that begin after its previous
month and reach far enough, so a few counts by month give all ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.rounding import ratio
from tillroll.operators.measures import MEASURE_COLUMNS, Slicers, measures
from tillroll.operators.star import UNKNOWN_CUSTOMER_KEY, Star
from tillroll.session import materialize

_COUNTS = ["revenue", "orders", "units", "customers", "repeats"]


def store_dashboard(star: Star, path: str) -> None:
    """Write the store of ``star`` to the new folder ``path``."""
    keys = ["country", F.to_date("invoice_timestamp").alias("day"), "customer_key", "invoice_no"]
    sales = star.fact_sales.join(star.dim_location, "location_key").groupBy(*keys)
    sales.agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("quantity").alias("quantity")).write.parquet(path)


def answer(store: DataFrame, slicers: Slicers = Slicers()) -> DataFrame:
    """One row of measures for any days and countries, also when nothing passes."""
    if slicers.date_from is not None:
        store = store.where(F.col("day") >= F.lit(slicers.date_from))
    if slicers.date_to is not None:
        store = store.where(F.col("day") <= F.lit(slicers.date_to))
    if slicers.countries is not None:
        store = store.where(F.col("country").isin(list(slicers.countries)))
    return measures(store)


def _counted(events: DataFrame, until: Column, **counts: Column) -> DataFrame:
    """Counts that hold for ranges from after month ``since`` up to month ``month``
    at the latest, and up to month ``until`` at least."""
    zero = F.lit(0).cast("decimal(38,4)")
    made = {c: counts.get(c, zero if c == "revenue" else F.lit(0).cast("long")).alias(c) for c in _COUNTS}
    return events.groupBy("scope", "since", "month", until.alias("until")).agg(*[F.sum(c).alias(n) for n, c in made.items()])


def month_ranges(store: DataFrame) -> DataFrame:
    """The measures for every country and range of months that begins and ends
    with a month with sales there, and, with a null country, for all together."""
    # The scope is a country after a sign, or empty for all.
    scopes = F.explode(F.array(F.concat(F.lit("="), "country"), F.lit(""))).alias("scope")
    at = month_start(F.col("day")).alias("month")
    orders = store.select(scopes, at, "customer_key", "invoice_no", "revenue", "quantity")
    orders = materialize(orders.groupBy("scope", "month", "customer_key", "invoice_no").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")), "monthly-orders")
    one, long_ago = F.lit(1).cast("long"), F.lit("0001-01-01").cast("date")

    def previous(*key: str) -> Column:
        return F.coalesce(F.lag("month").over(Window.partitionBy("scope", *key).orderBy("month")), long_ago)

    known = orders.where(F.col("customer_key") != UNKNOWN_CUSTOMER_KEY)
    # Two different invoices a month are enough to tell who ordered again.
    buyers = known.groupBy("scope", "customer_key", "month").agg(F.min("invoice_no").alias("one"), F.max("invoice_no").alias("other"))
    months = buyers.groupBy("scope", "customer_key").agg(F.collect_list(F.struct("month", "one", "other")).alias("months"))
    seen = F.array_sort("months")
    again = F.transform(
        seen,
        lambda m, i: F.struct(
            F.when(i > 0, F.get(seen, i - 1)["month"]).otherwise(long_ago).alias("since"),
            m["month"].alias("month"),
            F.array_min(F.transform(F.filter(seen, lambda n: (n["month"] >= m["month"]) & ((n["one"] != m["one"]) | (n["other"] != m["one"]))), lambda n: n["month"])).alias("again"),
        ),
    )
    repeats = months.select("scope", F.explode(again).alias("m")).select("scope", "m.*").where("again is not null")
    invoices = orders.select("scope", "invoice_no", "month").distinct().withColumn("since", previous("invoice_no"))
    month = F.col("month")
    events = (
        _counted(orders.withColumn("since", long_ago), month, revenue=F.col("revenue"), units=F.col("units"))
        .unionByName(_counted(invoices, month, orders=one))
        .unionByName(_counted(buyers.withColumn("since", previous("customer_key")), month, customers=one))
        .unionByName(_counted(repeats, F.col("again"), repeats=one))
    )
    events = materialize(events, "dashboard-events")

    with_sales = events.where("units > 0").select("scope", "month").distinct()
    ranges = with_sales.withColumnRenamed("month", "first_month").join(with_sales.withColumnRenamed("month", "last_month"), "scope").where("first_month <= last_month")
    begins = (F.col("since") < F.col("first_month")) & (F.col("first_month") <= month)
    summed = events.join(materialize(ranges, "ranges"), "scope").where(begins & (F.col("until") <= F.col("last_month"))).groupBy("scope", "first_month", "last_month").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return summed.select(
        F.when(F.col("scope") != "", F.substring("scope", 2, 1 << 30)).alias("country"),
        "first_month",
        "last_month",
        F.col("revenue").cast("decimal(38,4)").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        F.col("units").alias("units_sold"),
        ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"),
        F.col("customers").alias("identified_customers"),
        F.col("repeats").alias("repeat_customers"),
        ratio(F.col("repeats"), F.col("customers")).alias("repeat_customer_rate"),
    ).select("country", "first_month", "last_month", *MEASURE_COLUMNS)
