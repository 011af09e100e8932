"""Declared types of the stored model tables, in column order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MODEL_DDL = {
    "cleaning_audit": "metric string, metric_value string",
    "staging_clean": (
        "source_line_id string, source_file string, source_sheet string, source_row_number bigint, "
        "invoice_no string, stock_code string, description string, quantity bigint, "
        "invoice_timestamp timestamp_ntz, unit_price decimal(18,4), customer_id string, country string, "
        "line_revenue decimal(20,4), cancellation_flag boolean, return_flag boolean, "
        "invalid_quantity_flag boolean, invalid_price_flag boolean, missing_required_flag boolean, "
        "customer_missing_flag boolean, description_missing_flag boolean, record_status string"
    ),
    "dim_date": (
        "date_key bigint, date date, day int, month int, month_name string, quarter int, year int, "
        "weekday_name string, is_weekend boolean"
    ),
    "dim_customer": "customer_key bigint, customer_id string, customer_type string",
    "dim_product": (
        "product_key bigint, stock_code string, product_description string, first_sale_date date, "
        "last_sale_date date"
    ),
    "dim_location": "location_key bigint, country string",
    "fact_sales": (
        "sales_line_id string, invoice_no string, invoice_timestamp timestamp_ntz, date_key bigint, "
        "customer_key bigint, product_key bigint, location_key bigint, quantity bigint, "
        "unit_price decimal(18,4), revenue decimal(20,4)"
    ),
}

MODEL_TABLES = list(MODEL_DDL)
STAR_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_location", "fact_sales"]


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(MODEL_DDL[table])


def cast_to(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name, cast to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])
