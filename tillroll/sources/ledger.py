"""Readers for the sales ledger as a spreadsheet reader hands it over.

A folder holds three Parquet tables:

* ``invoice_lines``: one row per sheet row, every cell as text, with lineage
  (``source_file``, ``source_sheet``, ``sheet_ordinal``, ``source_row_number``);
* ``sheet_headers``: the header cells of every sheet of every workbook;
* ``workbook_files``: the received workbook bytes and arrival times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import read_lines
from tillroll.sources.csv_io import read_csv

# The eight source column headers every sheet must carry, in workbook order.
REQUIRED_HEADERS = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
]

# Ledger text column -> standard business column name.
LEDGER_COLUMNS = {
    "invoice": "invoice_no",
    "stock_code": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoice_date": "invoice_timestamp",
    "price": "unit_price",
    "customer_id": "customer_id",
    "country": "country",
}

# Standard business column name -> source header.
HEADER_OF = dict(zip(LEDGER_COLUMNS.values(), REQUIRED_HEADERS))

TABLES = ["invoice_lines", "sheet_headers", "workbook_files"]

INVOICE_LINES_SCHEMA = (
    "source_file string, source_sheet string, sheet_ordinal int, source_row_number bigint, invoice string, "
    "stock_code string, description string, quantity string, invoice_date string, price string, "
    "customer_id string, country string"
)

BUSINESS_COLUMNS = list(LEDGER_COLUMNS.values())
LINEAGE_COLUMNS = ["source_file", "source_sheet", "sheet_ordinal", "source_row_number"]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_lines(spark, f"{folder.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "invoice_lines")


def invoice_lines_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines exported as headed CSV with the columns of ``invoice_lines``
    in that order; cells stay untouched text, an empty one is null."""
    return read_csv(spark, path, INVOICE_LINES_SCHEMA)


def sheet_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "sheet_headers")


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "workbook_files")
