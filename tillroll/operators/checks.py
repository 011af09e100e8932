"""Data checks: model invariants, declared constraints and their summary.

Checks are built from small reusable constructors over any DataFrame.  Each
table is scanned once: the counts every check on a table needs are fused into
one aggregate, and the one-row results are exploded into check rows
``(check_name, actual_value, expected_value, status)``.  Only the verdict
rows, never the data, reach the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import REJECT_FLAGS, SALE, STATUSES
from tillroll.operators.star import UNKNOWN_CUSTOMER_KEY, Star, fact_orphan_lines

PASS, FAIL = "PASS", "FAIL"

STAGING_BUSINESS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_timestamp",
    "unit_price",
    "customer_id",
    "country",
]


class ModelGateError(RuntimeError):
    """Raised when a gate (model checks, constraints, reconciliation,
    fingerprints) fails; the report has been written before."""


# ---- reusable constructors -------------------------------------------------


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def surplus(col: str) -> Column:
    """Rows beyond the first per value of ``col``, plus null rows."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(col))


def check_row(name: str, actual: Column, expected: Column, passed: Column | None = None) -> Column:
    ok = (actual == expected) if passed is None else passed
    return F.struct(
        F.lit(name).alias("check_name"),
        actual.cast("string").alias("actual_value"),
        expected.cast("string").alias("expected_value"),
        F.when(F.coalesce(ok, F.lit(False)), F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
    )


def explode_checks(one_row: DataFrame, rows: list[Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


# ---- model checks -----------------------------------------------------------


def _audit_pivot(audit: DataFrame) -> DataFrame:
    def pick(m: str, alias: str) -> Column:
        return F.max(F.when(F.col("metric") == m, F.col("metric_value"))).cast("bigint").alias(alias)

    return audit.agg(
        pick("starting_row_count", "a_start"),
        pick("duplicate_rows_removed", "a_dup"),
        pick("cleaned_staging_row_count", "a_staging"),
        pick("analytical_sales_row_count", "a_sales"),
    )


def model_checks(audit: DataFrame, staging: DataFrame, star: Star) -> DataFrame:
    """The twenty invariants of a stored model, ordered by name."""
    sale = F.col("record_status") == SALE
    s = staging.agg(
        F.count(F.lit(1)).alias("s_rows"),
        surplus("source_line_id").alias("s_id_surplus"),
        F.count_if(sale).alias("s_sales"),
        F.count_if(F.col("invoice_timestamp").isNull()).alias("s_null_ts"),
        F.count_if(~F.coalesce(F.col("record_status").isin(STATUSES), F.lit(False))).alias("s_bad_status"),
        F.count_if(sale & reduce(lambda a, b: a | b, [F.col(f) for f in REJECT_FLAGS])).alias("s_bad_sale"),
        F.sum(F.when(sale, F.col("line_revenue"))).alias("s_revenue"),
        F.count_if(sale & F.col("customer_id").isNull()).alias("s_anonymous"),
    )
    dup_groups = (
        staging.groupBy(*STAGING_BUSINESS)
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .agg(F.count(F.lit(1)).alias("s_dup_groups"))
    )
    f = star.fact_sales
    fact_cols = f.columns
    fa = f.agg(
        F.count(F.lit(1)).alias("f_rows"),
        surplus("sales_line_id").alias("f_id_surplus"),
        F.count_if(any_null(fact_cols)).alias("f_nulls"),
        F.count_if((F.col("quantity") <= 0) | (F.col("unit_price") <= 0) | (F.col("revenue") <= 0)).alias(
            "f_nonpositive"
        ),
        F.count_if(F.abs(F.col("revenue") - F.col("quantity") * F.col("unit_price")) > F.lit(0.0001)).alias(
            "f_formula"
        ),
        F.sum("revenue").alias("f_revenue"),
        F.to_date(F.min("invoice_timestamp")).alias("f_min_date"),
        F.to_date(F.max("invoice_timestamp")).alias("f_max_date"),
        F.count_if(F.col("customer_key") == UNKNOWN_CUSTOMER_KEY).alias("f_anonymous"),
    )
    rejected = staging.where(F.col("cancellation_flag") | F.col("return_flag")).select(
        F.col("source_line_id").alias("sales_line_id")
    )
    leaked = f.select("sales_line_id").join(rejected, "sales_line_id").agg(F.count(F.lit(1)).alias("f_leaked"))
    orphans = fact_orphan_lines(star).agg(F.count(F.lit(1)).alias("f_orphans"))
    dd = star.dim_date.agg(
        F.count(F.lit(1)).alias("d_rows"),
        surplus("date_key").alias("d_surplus"),
        F.min("date").alias("d_min"),
        F.max("date").alias("d_max"),
    )
    dc = star.dim_customer.agg((surplus("customer_key") + surplus("customer_id")).alias("c_surplus"))
    dp = star.dim_product.agg((surplus("product_key") + surplus("stock_code")).alias("p_surplus"))
    dl = star.dim_location.agg((surplus("location_key") + surplus("country")).alias("l_surplus"))

    one = reduce(
        lambda a, b: a.crossJoin(b),
        [_audit_pivot(audit), s, dup_groups, fa, leaked, orphans, dd, dc, dp, dl],
    )
    c = F.col
    zero = F.lit(0)
    rows = [
        check_row("raw_to_staging_row_reconciliation", c("s_rows") + c("a_dup"), c("a_start")),
        check_row("staging_row_count_matches_audit", c("s_rows"), c("a_staging")),
        check_row("fact_row_count_matches_audit", c("f_rows"), c("a_sales")),
        check_row("fact_rows_match_sale_status_rows", c("f_rows"), c("s_sales")),
        check_row("staging_source_line_id_is_unique", c("s_id_surplus"), zero),
        check_row("fact_sales_line_id_is_unique", c("f_id_surplus"), zero),
        check_row("staging_has_no_exact_business_duplicates", c("s_dup_groups"), zero),
        check_row("staging_dates_are_valid", c("s_null_ts"), zero),
        check_row("staging_statuses_cover_every_row", c("s_bad_status"), zero),
        check_row("valid_sale_definition_is_enforced", c("s_bad_sale"), zero),
        check_row("cancellations_and_returns_are_excluded_from_fact", c("f_leaked"), zero),
        check_row("fact_required_fields_are_not_null", c("f_nulls"), zero),
        check_row("fact_measures_are_positive", c("f_nonpositive"), zero),
        check_row("fact_revenue_formula_is_valid", c("f_formula"), zero),
        check_row(
            "fact_revenue_reconciles_to_staging_sales",
            F.round(c("f_revenue"), 2),
            F.round(c("s_revenue"), 2),
            F.abs(F.coalesce(c("f_revenue"), zero) - F.coalesce(c("s_revenue"), zero)) <= F.lit(0.01),
        ),
        check_row(
            "dimension_keys_and_natural_keys_are_unique",
            c("d_surplus") + c("c_surplus") + c("p_surplus") + c("l_surplus"),
            zero,
        ),
        check_row("fact_foreign_keys_resolve", c("f_orphans"), zero),
        check_row(
            "date_dimension_is_continuous",
            c("d_rows"),
            F.datediff(c("d_max"), c("d_min")) + 1,
        ),
        check_row(
            "fact_date_range_matches_date_dimension_bounds",
            F.concat_ws(" to ", c("f_min_date").cast("string"), c("f_max_date").cast("string")),
            F.concat_ws(" to ", c("d_min").cast("string"), c("d_max").cast("string")),
            (c("f_min_date") == c("d_min")) & (c("f_max_date") == c("d_max")),
        ),
        check_row("anonymous_sales_map_to_unknown_customer", c("f_anonymous"), c("s_anonymous")),
    ]
    return explode_checks(one, rows).orderBy("check_name")


def check_summary(checks: DataFrame) -> DataFrame:
    return checks.agg(
        F.count(F.lit(1)).alias("checks_executed"),
        F.count_if(F.col("status") == PASS).alias("checks_passed"),
        F.count_if(F.col("status") != PASS).alias("checks_failed"),
    ).withColumn(
        "overall_status", F.when(F.col("checks_failed") == 0, F.lit("PASSED")).otherwise(F.lit("FAILED"))
    )


def gate(checks: DataFrame, what: str, status_col: str = "status", bad: tuple[str, ...] = (FAIL,)) -> None:
    """Stop the build when any row of ``checks`` carries a bad status.  Only
    the failing rows are collected, for the error message."""
    failed = checks.where(F.col(status_col).isin(list(bad))).limit(20).collect()
    if failed:
        raise ModelGateError(f"{what} failed: " + "; ".join(str(r.asDict()) for r in failed))


# ---- declared constraints ---------------------------------------------------

# Declared constraints of the model tables: not-null columns, primary keys,
# unique natural keys and positive measures.
NOT_NULL = {
    "cleaning_audit": ["metric_value"],
    "staging_clean": [
        "source_line_id",
        "source_file",
        "source_sheet",
        "source_row_number",
        "cancellation_flag",
        "return_flag",
        "invalid_quantity_flag",
        "invalid_price_flag",
        "missing_required_flag",
        "customer_missing_flag",
        "description_missing_flag",
        "record_status",
    ],
    "dim_date": ["date_key", "date", "day", "month", "month_name", "quarter", "year", "weekday_name", "is_weekend"],
    "dim_customer": ["customer_key", "customer_id", "customer_type"],
    "dim_product": ["product_key", "stock_code", "product_description", "first_sale_date", "last_sale_date"],
    "dim_location": ["location_key", "country"],
    "fact_sales": [
        "sales_line_id",
        "invoice_no",
        "invoice_timestamp",
        "date_key",
        "customer_key",
        "product_key",
        "location_key",
        "quantity",
        "unit_price",
        "revenue",
    ],
}
PRIMARY_KEY = {
    "cleaning_audit": "metric",
    "dim_date": "date_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_location": "location_key",
}
UNIQUE = {"dim_customer": ["customer_id"], "dim_product": ["stock_code"], "dim_location": ["country"]}
POSITIVE = {"fact_sales": ["quantity", "unit_price", "revenue"]}


def table_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule, ``table.column.kind``, with the number of
    offending rows; one aggregate per table."""
    parts = []
    for table, df in tables.items():
        aggs = []
        for c in NOT_NULL.get(table, []):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"{table}.{c}.not_null"))
        if table in PRIMARY_KEY:
            k = PRIMARY_KEY[table]
            aggs.append(surplus(k).alias(f"{table}.{k}.primary_key"))
        for c in UNIQUE.get(table, []):
            aggs.append(surplus(c).alias(f"{table}.{c}.unique"))
        for c in POSITIVE.get(table, []):
            aggs.append(F.count_if(~F.coalesce(F.col(c) > 0, F.lit(False))).alias(f"{table}.{c}.positive"))
        if not aggs:
            continue
        one = df.agg(*aggs)
        names = [a for a in one.columns]
        parts.append(
            one.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(n).alias("rule_name"), F.col(f"`{n}`").cast("bigint").alias("violations"))
                            for n in names
                        ]
                    )
                ).alias("r")
            ).select("r.rule_name", "r.violations")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
