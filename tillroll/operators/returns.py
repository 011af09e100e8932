"""Which purchase a cancellation or return takes back.

It is the customer's latest earlier purchase of the product of at least as many
units.  Every line is not compared with every other: equal purchases and equal
questions are merged first, and purchases are kept per day.  A question looks for
its purchase on its own day, and on the latest earlier day that had a large
enough one, which the days' largest purchases tell.  So a customer and product
with very many lines are spread over many tasks, and no list is longer than the
days of the ledger or the different purchases of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEANING_CTES, SALE
from tillroll.session import materialize

REVERSED = ["CANCELLATION", "RETURN"]
_BUYER = ["customer_id", "stock_code"]
_QUESTION = [*_BUYER, "asked_at", "units"]


def _purchases_by_day(staging: DataFrame) -> DataFrame:
    """Per customer, product and day: the different purchases (time, line,
    units) and the most units of one."""
    sold = staging.where((F.col("record_status") == SALE) & F.col("customer_id").isNotNull())
    # Of equal purchases the last line can be found; there are at most as many
    # different ones in a day as minutes times quantities.
    different = sold.groupBy(*_BUYER, "invoice_timestamp", "quantity").agg(F.max("source_line_id").alias("line"))
    purchase = F.struct(F.col("invoice_timestamp").alias("at"), "line", F.col("quantity").alias("units"))
    return different.groupBy(*_BUYER, F.to_date("invoice_timestamp").alias("day")).agg(
        F.collect_list(purchase).alias("purchases"), F.max("quantity").alias("most_units")
    )


def reversed_sales(staging: DataFrame) -> DataFrame:
    """One row per cancelled or returned line: its units and refund, the purchase
    that it takes back and the days between them.

    ``staging`` should be a stored table.  Of purchases at the same time the last
    ``source_line_id`` counts.  Lines without customer, product or time, and those
    that no purchase fits, have neither purchase nor days.  Several lines may take
    back the same purchase.
    """
    reversals = staging.where(F.col("record_status").isin(REVERSED) & (F.col("quantity") < 0)).select(
        "source_line_id",
        "record_status",
        (-F.col("quantity")).alias("units"),
        (-F.col("line_revenue")).cast("decimal(20,4)").alias("refund"),
        *_BUYER,
        F.col("invoice_timestamp").alias("asked_at"),
    )
    can_match = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("asked_at").isNotNull()
    questions = materialize(reversals.where(can_match).select(*_QUESTION).distinct(), "reversals")
    by_day = materialize(_purchases_by_day(staging), "purchases-by-day")

    days = by_day.groupBy(*_BUYER).agg(F.collect_list(F.struct("day", "most_units")).alias("days"))
    asked_on = F.to_date("asked_at")
    enough = F.filter("days", lambda d: (d["day"] < asked_on) & (d["most_units"] >= F.col("units")))
    earlier_day = F.array_max(F.transform(enough, lambda d: d["day"]))
    candidates = questions.join(materialize(days, "purchase-days"), _BUYER).select(
        *_QUESTION, F.explode(F.array_compact(F.array(asked_on, earlier_day))).alias("day")
    )
    fits = F.filter("purchases", lambda p: (p["at"] <= F.col("asked_at")) & (p["units"] >= F.col("units")))
    answers = (
        candidates.join(by_day, [*_BUYER, "day"])
        .select(*_QUESTION, F.array_max(fits).alias("purchase"))
        .groupBy(*_QUESTION)
        .agg(F.max("purchase").alias("purchase"))
        .where("purchase is not null")
    )
    found = reversals.where(can_match).join(materialize(answers, "reversed-purchases"), _QUESTION, "left")
    without = reversals.where(~can_match).withColumn("purchase", F.lit(None).cast(answers.schema["purchase"].dataType))
    return found.unionByName(without).select(
        "source_line_id",
        "record_status",
        "units",
        "refund",
        F.col("purchase.line").alias("sales_line_id"),
        F.date_diff(asked_on, F.to_date("purchase.at")).alias("days_to_return"),
    )


# SQL statement of the same result, for cross-checking in DuckDB.
REVERSED_SALES_SQL = CLEANING_CTES + """,
reversals AS (
    SELECT * FROM staging WHERE record_status IN ('CANCELLATION', 'RETURN') AND quantity < 0
)
SELECT r.source_line_id, r.record_status, -r.quantity AS units, CAST(-r.line_revenue AS DECIMAL(20,4)) AS refund,
       s.source_line_id AS sales_line_id,
       CAST(date_diff('day', CAST(s.invoice_timestamp AS DATE), CAST(r.invoice_timestamp AS DATE)) AS INTEGER)
           AS days_to_return
FROM reversals AS r
LEFT JOIN sales AS s
  ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
 AND s.invoice_timestamp <= r.invoice_timestamp AND s.quantity >= -r.quantity
QUALIFY row_number() OVER (PARTITION BY r.source_line_id
                           ORDER BY s.invoice_timestamp DESC NULLS LAST, s.source_line_id DESC NULLS LAST) = 1
"""
