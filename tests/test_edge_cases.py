"""Edge cases of cleaning, keys, periods, ranks and medians, each on a few
lines built in the test."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.conftest import ledger
from tillroll.operators import cleaning
from tillroll.sources.contract import raw_lines, schema_contract


def line(sheet, row, invoice="1", stock="S1", desc="THING", qty="1", when="2021-01-04 10:00:00", price="1.00",
         customer="7", country="UK"):
    return (sheet, row, invoice, stock, desc, qty, when, price, customer, country)


def staging_of(spark, rows, sheets=None):
    lines, headers = ledger(spark, rows, sheets)
    return cleaning.staging_clean(raw_lines(lines, headers))


def test_identifier_normalization(spark):
    rows = [
        line("S", 2, invoice=" 12.00 "),
        line("S", 3, invoice="12.50"),
        line("S", 4, invoice=".0", stock="S2"),
        line("S", 5, invoice="  ", stock="S3"),
    ]
    got = {r.source_row_number: r.invoice_no for r in staging_of(spark, rows).collect()}
    assert got == {2: "12", 3: "12.50", 4: None, 5: None}


def test_unicode_white_space_is_stripped_and_collapsed(spark):
    # Tab, no-break space and an ideographic space around and inside text.
    rows = [line("S", 2, desc="  mug\t  red 　", country="\tUnited  Kingdom ")]
    r = staging_of(spark, rows).first()
    assert (r.description, r.country) == ("MUG RED", "United Kingdom")


@pytest.mark.parametrize("qty", ["abc", "NaN", "0", "1.5", "inf", "1d", "12 pcs", ""])
def test_bad_quantities_are_invalid(spark, qty):
    r = staging_of(spark, [line("S", 2, qty=qty)]).first()
    assert r.record_status == "INVALID_QUANTITY"


def test_lower_case_cancellation_prefix(spark):
    r = staging_of(spark, [line("S", 2, invoice="c1", qty="3")]).first()
    assert r.record_status == "CANCELLATION"


def test_return_with_null_country_sets_three_flags(spark):
    r = staging_of(spark, [line("S", 2, qty="-2", country=None)]).first()
    assert r.record_status == "RETURN"
    assert (r.return_flag, r.missing_required_flag, r.invalid_quantity_flag) == (True, True, True)


@pytest.mark.parametrize("when", ["2023-02-30 10:00:00", "31/13/2022 9:00", "#VALUE!", "TBD", "2021-01-04 25:00"])
def test_impossible_or_unknown_dates_are_missing(spark, when):
    r = staging_of(spark, [line("S", 2, when=when)]).first()
    assert r.invoice_timestamp is None and r.record_status == "MISSING_REQUIRED"


def test_us_dates_parse_month_first(spark):
    r = staging_of(spark, [line("S", 2, when="2/8/2022 9:05")]).first()
    assert str(r.invoice_timestamp) == "2022-02-08 09:05:00"


def test_first_copy_follows_sheet_position_not_name(spark):
    rows = [line("Z", 2, customer=None), line("A", 2, customer=None)]
    st = staging_of(spark, rows, sheets=["Z", "A"])
    assert [r.source_line_id for r in st.collect()] == ["book.xlsx:Z:2"]


def test_near_copies_collapse_after_normalization(spark):
    rows = [line("S", 2, stock="ab1", customer="7.0"), line("S", 3, stock=" AB1 ", customer="7")]
    assert staging_of(spark, rows).count() == 1


def test_sheet_with_extra_or_missing_column_is_rejected(spark):
    headers = spark.createDataFrame(
        [("f", "Good", 0, ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]),
         ("f", "Bad", 1, ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Reason"])],
        "source_file string, source_sheet string, sheet_ordinal int, header array<string>",
    )
    bad = schema_contract(headers).where(~F.col("accepted")).collect()
    assert [(r.source_sheet, r.missing, r.extra) for r in bad] == [("Bad", ["Country"], ["Reason"])]
