"""Cleaning: raw lines to the staging table.

The steps run as one lazy chain with a single shuffle on the business key:

1. normalize identifiers and text, parse times, quantities and prices;
2. keep the first copy of lines that are equal in all eight normalized
   business columns (nulls equal), first by file, sheet position and row;
3. raise seven quality flags, impute missing descriptions, classify each line
   (first matching rejection wins, else ``SALE``) and compute line revenue.

Rejected lines stay in staging with their status.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parse import parse_decimal_columns, parse_timestamp
from tillroll.functions.text import WHITESPACE, normalize_identifier_columns, normalize_text_columns
from tillroll.session import store_lines
from tillroll.sources.ledger import BUSINESS_COLUMNS

NO_DESCRIPTION = "[NO DESCRIPTION]"
FIRST_COPY_ORDER = ["source_file", "sheet_ordinal", "source_row_number"]

# Rejection flags in priority order, with the status each one gives.
STATUS_BY_FLAG = [
    ("cancellation_flag", "CANCELLATION"),
    ("return_flag", "RETURN"),
    ("missing_required_flag", "MISSING_REQUIRED"),
    ("invalid_quantity_flag", "INVALID_QUANTITY"),
    ("invalid_price_flag", "INVALID_PRICE"),
]
SALE = "SALE"
STATUSES = [s for _, s in STATUS_BY_FLAG] + [SALE]
REJECT_FLAGS = [f for f, _ in STATUS_BY_FLAG]

STAGING_COLUMNS = [
    "source_line_id",
    "source_file",
    "source_sheet",
    "source_row_number",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_timestamp",
    "unit_price",
    "customer_id",
    "country",
    "line_revenue",
    "cancellation_flag",
    "return_flag",
    "invalid_quantity_flag",
    "invalid_price_flag",
    "missing_required_flag",
    "customer_missing_flag",
    "description_missing_flag",
    "record_status",
]

NORMALIZED_COLUMNS = ["source_line_id"] + BUSINESS_COLUMNS


def normalize(raw: DataFrame) -> DataFrame:
    """Tidy and type the eight business columns, keeping lineage.  Built as
    short projections over named columns so every value is tidied once."""
    df = normalize_identifier_columns(raw, {"invoice_no": True, "stock_code": True, "customer_id": False})
    df = normalize_text_columns(df, {"description": True, "country": False})
    df = parse_decimal_columns(df, {"quantity": (18, 6), "unit_price": (18, 4)})
    return df.withColumn("invoice_timestamp", parse_timestamp("invoice_timestamp"))


def normalized_lines(raw: DataFrame) -> DataFrame:
    return normalize(raw).select(*NORMALIZED_COLUMNS)


def keep_first(normalized: DataFrame) -> DataFrame:
    """First copy of every group of equal business values, and how many
    ``copies`` there are.  An aggregate, so a hot group is cut down to one row a
    task before the shuffle."""
    first = F.struct(*FIRST_COPY_ORDER, "source_sheet", "source_line_id")
    return (
        normalized.groupBy(*BUSINESS_COLUMNS)
        .agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("_first.*", *BUSINESS_COLUMNS, "copies")
    )


def merge_kept(*kept: DataFrame) -> DataFrame:
    """:func:`keep_first` of all lines, from its results for parts of them."""
    first = F.struct(*FIRST_COPY_ORDER, "source_sheet", "source_line_id")
    return (
        reduce(DataFrame.unionByName, kept)
        .groupBy(*BUSINESS_COLUMNS)
        .agg(F.min(first).alias("_first"), F.sum("copies").alias("copies"))
        .select("_first.*", *BUSINESS_COLUMNS, "copies")
    )


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def removed_copies(normalized: DataFrame, kept: DataFrame) -> DataFrame:
    """Every removed line with the id of the copy that was kept.  The kept
    side has one row per group, so a skewed group only splits the line side
    (adaptive skew-join handling)."""
    k = kept.select(*BUSINESS_COLUMNS, F.col("source_line_id").alias("kept_line_id"))
    n = normalized.select("source_line_id", *BUSINESS_COLUMNS)
    return (
        n.join(k, _null_safe_on(n, k, BUSINESS_COLUMNS), "inner")
        .where(n["source_line_id"] != k["kept_line_id"])
        .select(n["source_line_id"], k["kept_line_id"])
    )


def is_fractional(q: Column) -> Column:
    """Whether a decimal has a fraction.  Rounding down costs a small part of what
    a decimal remainder does."""
    return q != F.floor(q)


def classify(kept: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Flags, imputed description, status and line revenue for kept lines.  A
    revenue of more than sixteen digits before the point is null.  ``also`` names
    further columns of ``kept`` to keep."""
    q = F.col("quantity")
    p = F.col("unit_price")
    flags = {
        "cancellation_flag": F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False)),
        "return_flag": F.coalesce(q < 0, F.lit(False)),
        "missing_required_flag": F.col("invoice_no").isNull()
        | F.col("stock_code").isNull()
        | F.col("invoice_timestamp").isNull()
        | F.col("country").isNull(),
        "invalid_quantity_flag": F.coalesce((q <= 0) | is_fractional(q), F.lit(True)),
        "invalid_price_flag": F.coalesce(p <= 0, F.lit(True)),
        "customer_missing_flag": F.col("customer_id").isNull(),
        "description_missing_flag": F.col("description").isNull(),
    }
    status = reduce(
        lambda acc, fs: acc.when(F.col(fs[0]), F.lit(fs[1])),
        STATUS_BY_FLAG[1:],
        F.when(F.col(STATUS_BY_FLAG[0][0]), F.lit(STATUS_BY_FLAG[0][1])),
    ).otherwise(F.lit(SALE))
    # Every kept line stands for at least one raw line.  Saying so ties the status to
    # the counted groups: a filter on it then tests finished lines, where it would
    # otherwise tidy and parse the raw cells once more for each place that names them.
    status = F.when(F.col("copies") > 0, status)
    return (
        kept.withColumns(flags)
        .withColumns(
            {
                "description": F.coalesce(F.col("description"), F.lit(NO_DESCRIPTION)),
                "record_status": status,
                "line_revenue": F.bround(q * p, 4).try_cast("decimal(20,4)"),
                "quantity": F.bround(q, 0).cast("bigint"),
            }
        )
        .select(*STAGING_COLUMNS, *also)
    )


def staging_clean(raw: DataFrame) -> DataFrame:
    """Raw lines to de-duplicated, typed and classified staging lines."""
    return classify(keep_first(normalize(raw)))


def staging_with_copies(raw: DataFrame) -> DataFrame:
    """:func:`classify_with_copies` of raw lines."""
    return classify_with_copies(keep_first(normalize(raw)))


def classify_with_copies(kept: DataFrame) -> DataFrame:
    """Staging lines with two columns for a build: ``copies``, the raw lines that
    each line stands for, and ``quarantined``: lines that the model cannot hold, as
    they have no valid time or a fractional quantity, which staging rounds.  None of
    them is a sale."""
    fractional = F.coalesce(is_fractional(F.col("quantity")), F.lit(False))
    quarantined = F.col("invoice_timestamp").isNull() | fractional
    return classify(kept.withColumn("quarantined", quarantined), ("copies", "quarantined"))


def valid_sales(staging: DataFrame) -> DataFrame:
    """Staging lines with status SALE, plus their calendar date."""
    return staging.where(F.col("record_status") == SALE).withColumn(
        "sale_date", F.to_date("invoice_timestamp")
    )


def line_fate(raw: DataFrame) -> DataFrame:
    """Every raw line with its fate: DUPLICATE (and the kept copy) or the
    status it has in staging."""
    norm = store_lines(normalize(raw), "normalized")
    kept = keep_first(norm)
    dup = removed_copies(norm, kept).select(
        "source_line_id", F.lit("DUPLICATE").alias("fate"), "kept_line_id"
    )
    staged = classify(kept).select(
        "source_line_id", F.col("record_status").alias("fate"), F.lit(None).cast("string").alias("kept_line_id")
    )
    return staged.unionByName(dup)


def dedupe_keep_first(raw: DataFrame) -> DataFrame:
    norm = store_lines(normalize(raw), "normalized")
    return removed_copies(norm, keep_first(norm))


def cleaning_summary(staging: DataFrame) -> DataFrame:
    """One row of input, duplicate, staging, sale and flag counts, the sales
    period and exact sales revenue, from :func:`staging_with_copies`."""
    sale = F.col("record_status") == SALE
    return staging.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("starting_row_count"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicate_rows_removed"),
        F.count(F.lit(1)).alias("cleaned_staging_row_count"),
        F.count_if(sale).alias("analytical_sales_row_count"),
        F.count_if(~sale).alias("excluded_from_analytical_sales"),
        F.count_if("description_missing_flag").alias("description_values_imputed"),
        F.count_if("customer_missing_flag").alias("customer_ids_left_missing"),
        F.count_if("cancellation_flag").alias("cancellation_rows"),
        F.count_if("return_flag").alias("return_rows"),
        F.count_if("invalid_quantity_flag").alias("invalid_quantity_rows"),
        F.count_if("invalid_price_flag").alias("invalid_price_rows"),
        F.count_if("missing_required_flag").alias("missing_required_rows"),
        F.min(F.when(sale, F.col("invoice_timestamp"))).alias("sales_date_min"),
        F.max(F.when(sale, F.col("invoice_timestamp"))).alias("sales_date_max"),
        F.sum(F.when(sale, F.col("line_revenue"))).cast("decimal(38,4)").alias("sales_revenue"),
    )


def status_counts(staging: DataFrame) -> DataFrame:
    return staging.groupBy("record_status").agg(F.count(F.lit(1)).alias("row_count")).orderBy("record_status")


AUDIT_METRICS = [
    "starting_row_count",
    "duplicate_rows_removed",
    "cleaned_staging_row_count",
    "analytical_sales_row_count",
]


def cleaning_audit(summary: DataFrame) -> DataFrame:
    """The four audited counts as text key/value rows."""
    return summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("metric_value"))
                    for m in AUDIT_METRICS
                ]
            )
        ).alias("kv")
    ).select("kv.metric", "kv.metric_value")


def rejects_by_sheet(staging: DataFrame) -> DataFrame:
    """Staging lines per source sheet and status."""
    return staging.groupBy("source_file", "source_sheet", "record_status").agg(
        F.count(F.lit(1)).alias("row_count")
    )


# ---- SQL statements of the same results, for cross-checking in DuckDB ----------
#
# They run over the ledger tables registered as views (invoice_lines,
# sheet_headers) and restate the cleaning rules independently of the
# DataFrame code above.

_WS = WHITESPACE
_SP = " " * len(WHITESPACE)
_BUSINESS = "invoice_no, stock_code, description, quantity, invoice_timestamp, unit_price, customer_id, country"


def _ident_sql(col: str, upper: bool) -> str:
    inner = f"nullif(regexp_replace(trim({col}, '{_WS}'), '\\.0+$', ''), '')"
    return f"upper({inner})" if upper else inner


def _text_sql(col: str, upper: bool) -> str:
    inner = f"nullif(trim(regexp_replace(translate({col}, '{_WS}', '{_SP}'), ' {{2,}}', ' ', 'g'), ' '), '')"
    return f"upper({inner})" if upper else inner


def decimal_sql(col: str, precision: int, scale: int) -> str:
    t = f"trim({col}, '{_WS}')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL({precision},{scale})) END"


def timestamp_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M') "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%m/%d/%Y %H:%M') END"
    )


# Shared WITH-chain: accepted sheets, raw lines, normalized lines, first
# copies, staging and valid sales.
CLEANING_CTES = f"""
WITH accepted AS (
    SELECT DISTINCT source_file, source_sheet FROM sheet_headers
    WHERE list_sort(list_distinct(header)) = list_sort(['Invoice', 'StockCode', 'Description', 'Quantity',
                                                       'InvoiceDate', 'Price', 'Customer ID', 'Country'])
),
raw AS (
    SELECT l.source_file || ':' || l.source_sheet || ':' || CAST(l.source_row_number AS VARCHAR) AS source_line_id,
           l.source_file, l.source_sheet, l.sheet_ordinal, l.source_row_number,
           l.invoice AS invoice_no, l.stock_code, l.description, l.quantity,
           l.invoice_date AS invoice_timestamp, l.price AS unit_price, l.customer_id, l.country
    FROM invoice_lines AS l SEMI JOIN accepted AS a USING (source_file, source_sheet)
),
norm AS (
    SELECT source_line_id, source_file, source_sheet, sheet_ordinal, source_row_number,
           {_ident_sql("invoice_no", True)} AS invoice_no,
           {_ident_sql("stock_code", True)} AS stock_code,
           {_text_sql("description", True)} AS description,
           {decimal_sql("quantity", 18, 6)} AS quantity,
           {timestamp_sql("invoice_timestamp")} AS invoice_timestamp,
           {decimal_sql("unit_price", 18, 4)} AS unit_price,
           {_ident_sql("customer_id", False)} AS customer_id,
           {_text_sql("country", False)} AS country
    FROM raw
),
ranked AS (
    SELECT *,
           row_number() OVER w AS copy_no,
           first_value(source_line_id) OVER w AS kept_line_id
    FROM norm
    WINDOW w AS (PARTITION BY {_BUSINESS} ORDER BY source_file, sheet_ordinal, source_row_number
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
flagged AS (
    SELECT *,
           coalesce(starts_with(invoice_no, 'C'), false) AS cancellation_flag,
           coalesce(quantity < 0, false) AS return_flag,
           (invoice_no IS NULL OR stock_code IS NULL OR invoice_timestamp IS NULL OR country IS NULL)
               AS missing_required_flag,
           (quantity IS NULL OR quantity <= 0 OR quantity <> floor(quantity)) AS invalid_quantity_flag,
           (unit_price IS NULL OR unit_price <= 0) AS invalid_price_flag,
           customer_id IS NULL AS customer_missing_flag,
           description IS NULL AS description_missing_flag
    FROM ranked WHERE copy_no = 1
),
staging AS (
    SELECT source_line_id, source_file, source_sheet, source_row_number, invoice_no, stock_code,
           coalesce(description, '[NO DESCRIPTION]') AS description,
           CAST(round_even(quantity, 0) AS BIGINT) AS quantity,
           invoice_timestamp, unit_price, customer_id, country,
           CAST(round_even(CAST(quantity AS DECIMAL(38,6)) * CAST(unit_price AS DECIMAL(38,4)), 4) AS DECIMAL(20,4))
               AS line_revenue,
           cancellation_flag, return_flag, invalid_quantity_flag, invalid_price_flag, missing_required_flag,
           customer_missing_flag, description_missing_flag,
           CASE WHEN cancellation_flag THEN 'CANCELLATION'
                WHEN return_flag THEN 'RETURN'
                WHEN missing_required_flag THEN 'MISSING_REQUIRED'
                WHEN invalid_quantity_flag THEN 'INVALID_QUANTITY'
                WHEN invalid_price_flag THEN 'INVALID_PRICE'
                ELSE 'SALE' END AS record_status
    FROM flagged
),
sales AS (
    SELECT *, CAST(invoice_timestamp AS DATE) AS sale_date FROM staging WHERE record_status = 'SALE'
)
"""

RAW_LINES_SQL = CLEANING_CTES + "SELECT * FROM raw"

NORMALIZED_LINES_SQL = CLEANING_CTES + f"SELECT source_line_id, {_BUSINESS} FROM norm"

DEDUPE_KEEP_FIRST_SQL = CLEANING_CTES + "SELECT source_line_id, kept_line_id FROM ranked WHERE copy_no > 1"

STAGING_CLEAN_SQL = CLEANING_CTES + "SELECT * FROM staging"

VALID_SALES_SQL = CLEANING_CTES + "SELECT * FROM sales"

CLEANING_SUMMARY_SQL = CLEANING_CTES + """
SELECT (SELECT count(*) FROM raw) AS starting_row_count,
       (SELECT count(*) FROM raw) - count(*) AS duplicate_rows_removed,
       count(*) AS cleaned_staging_row_count,
       count(*) FILTER (WHERE record_status = 'SALE') AS analytical_sales_row_count,
       count(*) FILTER (WHERE record_status <> 'SALE') AS excluded_from_analytical_sales,
       count(*) FILTER (WHERE description_missing_flag) AS description_values_imputed,
       count(*) FILTER (WHERE customer_missing_flag) AS customer_ids_left_missing,
       count(*) FILTER (WHERE cancellation_flag) AS cancellation_rows,
       count(*) FILTER (WHERE return_flag) AS return_rows,
       count(*) FILTER (WHERE invalid_quantity_flag) AS invalid_quantity_rows,
       count(*) FILTER (WHERE invalid_price_flag) AS invalid_price_rows,
       count(*) FILTER (WHERE missing_required_flag) AS missing_required_rows,
       min(invoice_timestamp) FILTER (WHERE record_status = 'SALE') AS sales_date_min,
       max(invoice_timestamp) FILTER (WHERE record_status = 'SALE') AS sales_date_max,
       CAST(sum(line_revenue) FILTER (WHERE record_status = 'SALE') AS DECIMAL(38,4)) AS sales_revenue
FROM staging
"""

STATUS_COUNTS_SQL = CLEANING_CTES + "SELECT record_status, count(*) AS row_count FROM staging GROUP BY 1 ORDER BY 1"

CLEANING_AUDIT_SQL = CLEANING_CTES + """
SELECT 'starting_row_count' AS metric, CAST((SELECT count(*) FROM raw) AS VARCHAR) AS metric_value
UNION ALL SELECT 'duplicate_rows_removed', CAST((SELECT count(*) FROM ranked WHERE copy_no > 1) AS VARCHAR)
UNION ALL SELECT 'cleaned_staging_row_count', CAST((SELECT count(*) FROM staging) AS VARCHAR)
UNION ALL SELECT 'analytical_sales_row_count', CAST((SELECT count(*) FROM sales) AS VARCHAR)
"""

LINE_FATE_SQL = CLEANING_CTES + """
SELECT r.source_line_id,
       CASE WHEN r.copy_no > 1 THEN 'DUPLICATE' ELSE s.record_status END AS fate,
       CASE WHEN r.copy_no > 1 THEN r.kept_line_id END AS kept_line_id
FROM ranked AS r LEFT JOIN staging AS s ON r.source_line_id = s.source_line_id
"""

REJECTS_BY_SHEET_SQL = CLEANING_CTES + """
SELECT source_file, source_sheet, record_status, count(*) AS row_count FROM staging GROUP BY ALL
"""
