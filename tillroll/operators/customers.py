"""What customers do over time, and which products go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.star import UNKNOWN_CUSTOMER_KEY, Star
from tillroll.session import broadcast_if_small, materialize


def _months(later, earlier):
    """Whole months between two first days of months."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def _identified(star: Star) -> DataFrame:
    return star.fact_sales.where(F.col("customer_key") != UNKNOWN_CUSTOMER_KEY)


def customer_cohorts(star: Star) -> DataFrame:
    """Per month of first purchase and months since: how many of these
    customers bought, their share, and their revenue.  Months in which none
    bought are kept, up to the month of the last sale."""
    month = month_start(F.to_date("invoice_timestamp"))
    # One row per customer and month with a sale.
    bought = _identified(star).groupBy("customer_key", month.alias("month")).agg(F.sum("revenue").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    active = materialize(
        bought.withColumn("cohort_month", first)
        .groupBy("cohort_month", _months(F.col("month"), F.col("cohort_month")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(38,4)").alias("revenue")),
        "cohorts",
    )
    last = star.fact_sales.agg(month_start(F.to_date(F.max("invoice_timestamp"))).alias("last_month"))
    sizes = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    grid = sizes.crossJoin(last).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), _months(F.col("last_month"), F.col("cohort_month")))).alias("months_since")
    )
    n = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", n.alias("active_customers"), (n / F.col("cohort_size")).alias("retention_rate"),
        F.coalesce("revenue", F.lit(0).cast("decimal(38,4)")).alias("revenue"),
    )


def _score(customers: DataFrame, value: str, n: int, name: str) -> DataFrame:
    """Each distinct ``value`` with its score: 1 and the whole part of five times
    the share of customers below it.  Values are counted in ranges, so that no
    task orders all of them."""
    counts = materialize(customers.groupBy(value).agg(F.count(F.lit(1)).alias("n")), "values")
    edges = counts.select(F.col(value).cast("double").alias("v")).approxQuantile("v", [i / 64 for i in range(1, 64)], 0.005)
    part = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e <= F.col(value).cast("double")))
    counts = counts.withColumn("part", part)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over at most 64 rows
    parts = counts.groupBy("part").agg(F.sum("n").alias("in_part")).select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("lower"))
    within = Window.partitionBy("part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("lower") + F.coalesce(F.sum("n").over(within), F.lit(0))
    return counts.join(F.broadcast(parts), "part").select(value, (1 + F.floor(5 * below / n)).cast("int").alias(name))


def customer_segments(star: Star) -> DataFrame:
    """Identified customers scored 1 to 5 by how recently, how often and for how
    much they bought; equal values share a score."""
    per_customer = _identified(star).groupBy("customer_key").agg(
        F.to_date(F.max("invoice_timestamp")).alias("last_sale_date"),
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
    )
    last = star.fact_sales.agg(F.to_date(F.max("invoice_timestamp")).alias("last_day"))
    scored = per_customer.crossJoin(last).withColumn("recency_days", F.datediff("last_day", "last_sale_date"))
    scored = materialize(scored.withColumn("days_from_end", -F.col("recency_days")), "customers")
    n = scored.count()
    customers = scored
    for value, name in (("days_from_end", "recency_score"), ("orders", "frequency_score"), ("revenue", "monetary_score")):
        scored = scored.join(_score(customers, value, n, name), value)
    return scored.join(star.dim_customer, "customer_key").select(
        "customer_id", "last_sale_date", "recency_days", "orders", "revenue", "recency_score", "frequency_score", "monetary_score"
    )


def products_bought_together(star: Star, min_support_percent: int = 1) -> DataFrame:
    """Pairs of products on at least ``min_support_percent`` of all orders.

    Both products of such a pair are on as many orders themselves, so only those
    are paired; there are at most a hundred times as many as an order has
    products on average."""
    baskets = materialize(star.fact_sales.select("invoice_no", "product_key").distinct(), "baskets")
    total = baskets.select("invoice_no").distinct().count()
    enough = lambda n: 100 * F.col(n) >= min_support_percent * total
    common = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("n")).where(enough("n"))
    common = broadcast_if_small(materialize(common.join(star.dim_product, "product_key").select("product_key", "stock_code", "n"), "common-products"))
    named = baskets.join(common, "product_key").select("invoice_no", "stock_code", "n")
    a, b = (named.select("invoice_no", F.col("stock_code").alias(f"stock_code_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = a.join(b, "invoice_no").where("stock_code_a < stock_code_b").groupBy("stock_code_a", "stock_code_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("orders_together"))
    together = F.col("orders_together")
    return pairs.where(enough("orders_together")).select(
        "stock_code_a", "stock_code_b", "orders_together", (together / F.lit(total)).alias("support"), (together / F.col("n_a")).alias("confidence_a_to_b"),
        (together / F.col("n_b")).alias("confidence_b_to_a"), ((together / F.col("n_a")) / (F.col("n_b") / F.lit(total))).alias("lift"),
    )
