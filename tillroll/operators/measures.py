"""Dashboard measures over a sliced star.

The seven measures of the sales dashboard, unrounded, evaluated over the fact
rows that pass the slicers (an inclusive sale-date range and a set of stored
country names), either over all rows in scope or per month or country.
Repeat customers are counted within each group: a customer is a repeat
customer of a month only with two invoices in that month.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, month_start
from tillroll.functions.rounding import ratio
from tillroll.operators.star import STAR_CTES, UNKNOWN_CUSTOMER_KEY, Star
from tillroll.session import materialize

MEASURE_COLUMNS = [
    "total_revenue",
    "total_orders",
    "units_sold",
    "average_order_value",
    "identified_customers",
    "repeat_customers",
    "repeat_customer_rate",
]


@dataclass(frozen=True)
class Slicers:
    date_from: date | None = None
    date_to: date | None = None
    countries: tuple[str, ...] | None = None


def sliced_fact(star: Star, slicers: Slicers = Slicers()) -> DataFrame:
    """Fact rows whose sale date and country pass the slicers.  The date test
    runs on the fact's date key; the country test is a semi join with the
    filtered location dimension, whose size is bounded by the caller's list."""
    f = star.fact_sales
    if slicers.date_from is not None:
        f = f.where(F.col("date_key") >= date_key(F.lit(slicers.date_from)))
    if slicers.date_to is not None:
        f = f.where(F.col("date_key") <= date_key(F.lit(slicers.date_to)))
    if slicers.countries is not None:
        chosen = star.dim_location.where(F.col("country").isin(list(slicers.countries))).select("location_key")
        f = f.join(F.broadcast(chosen), "location_key", "left_semi")
    return f


def measures(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The seven measures, over all of ``fact`` or per ``by`` group.

    Lines are first rolled up to (group, customer, invoice), which is what
    every distinct count needs; the per-customer invoice counts follow from
    that roll-up, which is stored, without another pass over the lines."""
    by = list(by or [])
    orders = materialize(
        fact.groupBy(*by, "customer_key", "invoice_no").agg(
            F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
        ),
        "customer-orders",
    )
    ident = F.col("customer_key") != UNKNOWN_CUSTOMER_KEY
    per_customer = (
        orders.where(ident)
        .groupBy(*by, "customer_key")
        .agg(F.count(F.lit(1)).alias("n_invoices"))
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("identified_customers"),
            F.count_if(F.col("n_invoices") > 1).alias("repeat_customers"),
        )
    )
    totals = orders.groupBy(*by).agg(
        F.sum("revenue").cast("decimal(38,4)").alias("total_revenue"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.sum("units").cast("bigint").alias("units_sold"),
    )
    if by:
        joined = totals.join(per_customer, by, "left")
    else:
        joined = totals.crossJoin(per_customer)
    joined = joined.withColumns(
        {
            "identified_customers": F.coalesce("identified_customers", F.lit(0)).cast("bigint"),
            "repeat_customers": F.coalesce("repeat_customers", F.lit(0)).cast("bigint"),
        }
    )
    return joined.select(
        *by,
        "total_revenue",
        "total_orders",
        "units_sold",
        ratio(F.col("total_revenue"), F.col("total_orders")).alias("average_order_value"),
        "identified_customers",
        "repeat_customers",
        ratio(F.col("repeat_customers"), F.col("identified_customers")).alias("repeat_customer_rate"),
    )


def dashboard_sliced(star: Star, slicers: Slicers = Slicers()) -> DataFrame:
    """One row of measures, also when nothing passes (counts 0, sums null)."""
    return measures(sliced_fact(star, slicers))


def dashboard_by_month(star: Star, slicers: Slicers = Slicers()) -> DataFrame:
    f = sliced_fact(star, slicers).withColumn("month_start", month_start(F.to_date("invoice_timestamp")))
    return measures(f, ["month_start"]).orderBy("month_start")


def dashboard_by_country(star: Star, slicers: Slicers = Slicers()) -> DataFrame:
    by_key = measures(sliced_fact(star, slicers), ["location_key"])
    return by_key.join(star.dim_location, "location_key").select("country", *MEASURE_COLUMNS).orderBy("country")


def dashboard_top_products(star: Star, slicers: Slicers = Slicers(), n: int = 10) -> DataFrame:
    per_key = sliced_fact(star, slicers).groupBy("product_key").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )
    named = per_key.join(star.dim_product, "product_key")
    top = named.orderBy(F.desc("revenue"), "stock_code").limit(n)
    return top.select(
        "stock_code",
        "product_description",
        "revenue",
        F.row_number().over(_rank_window("stock_code")).cast("int").alias("rank_no"),
    ).orderBy("rank_no")


def dashboard_top_customers(star: Star, slicers: Slicers = Slicers(), n: int = 10) -> DataFrame:
    per_key = (
        sliced_fact(star, slicers)
        .where(F.col("customer_key") != UNKNOWN_CUSTOMER_KEY)
        .groupBy("customer_key")
        .agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    )
    named = per_key.join(star.dim_customer, "customer_key")
    top = named.orderBy(F.desc("revenue"), "customer_id").limit(n)
    return top.select(
        "customer_id",
        "revenue",
        F.row_number().over(_rank_window("customer_id")).cast("int").alias("rank_no"),
    ).orderBy("rank_no")


def _rank_window(tie: str):
    # Runs over the at most n rows kept by the limit.
    return Window.orderBy(F.desc("revenue"), tie)


# ---- SQL statements of the same results, for cross-checking in DuckDB ----------
#
# Templates over the star; ``{where}`` receives the slicer predicate on
# ``fact`` joined to ``dim_location`` (``TRUE`` for no slicers).


def slicer_predicate(slicers: Slicers) -> str:
    """SQL predicate equivalent to :func:`sliced_fact`'s filters."""
    parts = []
    if slicers.date_from is not None:
        parts.append(f"f.date_key >= {slicers.date_from:%Y%m%d}")
    if slicers.date_to is not None:
        parts.append(f"f.date_key <= {slicers.date_to:%Y%m%d}")
    if slicers.countries is not None:
        names = ", ".join("'" + c.replace("'", "''") + "'" for c in slicers.countries)
        parts.append(f"l.country IN ({names})")
    return " AND ".join(parts) or "TRUE"


_SCOPE = """,
scope AS (
    SELECT f.*, l.country, CAST(date_trunc('month', CAST(f.invoice_timestamp AS DATE)) AS DATE) AS month_start
    FROM fact AS f JOIN dim_location AS l USING (location_key) WHERE {where}
)
"""


def _measures_sql(by: list[str]) -> str:
    keys = ", ".join(by)
    group = f"GROUP BY {keys}" if by else ""
    sel = f"{keys}, " if by else ""
    join = f"LEFT JOIN cust USING ({keys})" if by else "CROSS JOIN cust"
    return f""",
cust AS (
    SELECT {sel}count(*) AS identified_customers, count(*) FILTER (WHERE n > 1) AS repeat_customers
    FROM (SELECT {sel}customer_key, count(DISTINCT invoice_no) AS n FROM scope WHERE customer_key <> 0
          GROUP BY {sel}customer_key)
    {group}
),
tot AS (
    SELECT {sel}CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, count(DISTINCT invoice_no) AS total_orders,
           CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM scope {group}
)
SELECT {sel}total_revenue, total_orders, units_sold,
       CAST(total_revenue AS DOUBLE) / nullif(total_orders, 0) AS average_order_value,
       coalesce(identified_customers, 0) AS identified_customers, coalesce(repeat_customers, 0) AS repeat_customers,
       CAST(repeat_customers AS DOUBLE) / nullif(identified_customers, 0) AS repeat_customer_rate
FROM tot {join}
"""


DASHBOARD_SLICED_SQL_TEMPLATE = STAR_CTES + _SCOPE + _measures_sql([])
DASHBOARD_BY_MONTH_SQL_TEMPLATE = STAR_CTES + _SCOPE + _measures_sql(["month_start"])
DASHBOARD_BY_COUNTRY_SQL_TEMPLATE = STAR_CTES + _SCOPE + _measures_sql(["country"])
DASHBOARD_TOP_PRODUCTS_SQL_TEMPLATE = STAR_CTES + _SCOPE + """
SELECT p.stock_code, p.product_description, CAST(r.revenue AS DECIMAL(38,4)) AS revenue,
       CAST(row_number() OVER (ORDER BY r.revenue DESC, p.stock_code) AS INTEGER) AS rank_no
FROM (SELECT product_key, sum(revenue) AS revenue FROM scope GROUP BY 1) AS r JOIN dim_product AS p USING (product_key)
ORDER BY rank_no LIMIT 10
"""
DASHBOARD_TOP_CUSTOMERS_SQL_TEMPLATE = STAR_CTES + _SCOPE + """
SELECT c.customer_id, CAST(r.revenue AS DECIMAL(38,4)) AS revenue,
       CAST(row_number() OVER (ORDER BY r.revenue DESC, c.customer_id) AS INTEGER) AS rank_no
FROM (SELECT customer_key, sum(revenue) AS revenue FROM scope WHERE customer_key <> 0 GROUP BY 1) AS r
JOIN dim_customer AS c USING (customer_key)
ORDER BY rank_no LIMIT 10
"""
