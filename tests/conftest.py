"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

LEDGER_SCHEMA = (
    "source_file string, source_sheet string, sheet_ordinal int, source_row_number bigint, invoice string, "
    "stock_code string, description string, quantity string, invoice_date string, price string, "
    "customer_id string, country string"
)
HEADERS_SCHEMA = "source_file string, source_sheet string, sheet_ordinal int, header array<string>"
REQUIRED = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "2g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(data_root) -> str:
    return f"{data_root}/sf0.001"


def ledger(spark, rows, sheets=None):
    """(invoice_lines, sheet_headers) frames from rows of
    (sheet, row, invoice, stock, description, quantity, date, price, customer, country),
    all in one workbook file; sheet order is the order of first appearance."""
    order = sheets or list(dict.fromkeys(r[0] for r in rows))
    lines = [("book.xlsx", r[0], order.index(r[0]), r[1], *r[2:]) for r in rows]
    headers = [("book.xlsx", s, i, REQUIRED) for i, s in enumerate(order)]
    return spark.createDataFrame(lines, LEDGER_SCHEMA), spark.createDataFrame(headers, HEADERS_SCHEMA)
