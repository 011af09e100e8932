"""A small clean ledger that passes every gate: whole builds, what follows from
a build, and results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.conftest import ledger
from tillroll import jobs
from tillroll.plans import build
from tillroll.session import new_folder
from tillroll.sources import ledger as sources

ROWS = [
    ("Year", 2, "1", "A\nA", "MUG", "2", "2021-01-05 10:00", "3.00", "10", "UK"),
    ("Year", 3, "1", "B\r\nB", "CUP", "1", "2021-01-05 10:00", "4.00", "10", "UK"),
    ("Year", 4, "2", "A\nA", "MUG", "1", "2021-02-10 09:30", "3.00", "10", "France"),
    ("Year", 5, "3", "B\r\nB", "CUP", "5", "2021-02-28 12:00", "4.00", "11\r1", "France"),
    ("Year", 6, "C4", "A\nA", "MUG", "-1", "2021-02-11 10:00", "3.00", "10", "UK"),
]


def store(spark, rows, content=b"workbook"):
    folder = new_folder(spark, "ledger")
    lines, headers = ledger(spark, rows)
    files = spark.createDataFrame([("book.xlsx", datetime(2021, 3, 1), content)], "source_file string, received_at timestamp_ntz, content binary")
    for name, df in zip(sources.TABLES, (lines, headers, files)):
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    return store(spark, ROWS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_findings(spark, folder):
    assert sorted(rows(jobs.business_findings(spark, folder))) == [
        ("customer_concentration", None, 1.0, "100.0%"),
        ("geographic_concentration", "France", 0.69697, "69.7%"),
        ("peak_month", "February 2021", 23.0, "£23.00"),
        ("product_concentration", None, 1.0, "100.0%"),
        ("repeat_customers", None, 0.5, "50.0%"),
    ]


def test_analyses_by_month_country_and_invoice(spark, folder):
    jan, feb = date(2021, 1, 1), date(2021, 2, 1)
    assert rows(jobs.monthly_revenue(spark, folder)) == [
        (jan, Decimal("10.00"), 1, 3, None, None, None, True),
        (feb, Decimal("23.00"), 2, 6, Decimal("10.00"), Decimal("13.00"), 1.3, True),
    ]
    assert rows(jobs.peak_complete_month(spark, folder)) == [(feb, Decimal("23.00"), 2)]
    assert rows(jobs.top_country(spark, folder)) == [("France", Decimal("23.00"), 2, 6, 0.69697)]
    assert sorted(rows(jobs.invoice_totals(spark, folder))) == [
        (2021, "1", Decimal("10.0000"), 3, 2), (2021, "2", Decimal("3.0000"), 1, 1), (2021, "3", Decimal("20.0000"), 5, 1)]
    assert sorted(rows(jobs.monthly_country_revenue(spark, folder))) == [(jan, "UK", Decimal("10.00"), 1, 3), (feb, "France", Decimal("23.00"), 2, 6)]


def test_reconciliation_and_parity(spark, folder):
    assert {r.status for r in jobs.measure_parity(spark, folder).collect()} == {"PASS"}
    report = jobs.baseline_reconciliation(spark, folder).collect()
    assert len(report) == 21 and {r.status for r in report} == {"SKIPPED"}


def test_stored_tables_and_manifests(spark, folder):
    assert dict(rows(jobs.table_row_counts(spark, folder))) == {"staging_clean": 5, "dim_date": 55, "dim_customer": 3, "dim_product": 2, "dim_location": 2, "fact_sales": 4}
    assert len(rows(jobs.analysis_manifest(spark, folder))) == 8
    assert rows(jobs.check_summary(spark, folder)) == [(20, 20, 0, "PASSED")]


def test_odd_cells_do_not_stop_a_build(spark):
    odd = [
        ("Year", 2, "1", "A", "X", "999999999999", "2022-01-01 10:00:45", "99999.00", "1", "UK"),
        ("Year", 3, "2", "A", "X", "1", "2022-01-01 10:00:45\n", "1", "1", "UK"),
    ]
    one, two = jobs.staging_clean(spark, store(spark, odd)).orderBy("source_row_number").collect()
    assert one.record_status == "SALE" and one.line_revenue is None
    assert two.invoice_timestamp is None and two.record_status == "MISSING_REQUIRED"


def test_cohorts_segments_and_pairs(spark, folder):
    jan, feb = date(2021, 1, 1), date(2021, 2, 1)
    assert sorted(rows(jobs.customer_cohorts(spark, folder))) == [
        (jan, 0, 1, 1, 1.0, Decimal("10.0000")), (jan, 1, 1, 1, 1.0, Decimal("3.0000")), (feb, 0, 1, 1, 1.0, Decimal("20.0000"))]
    assert sorted(rows(jobs.customer_segments(spark, folder))) == [
        ("10", date(2021, 2, 10), 18, 2, Decimal("13.0000"), 1, 3, 1), ("11\r1", date(2021, 2, 28), 0, 1, Decimal("20.0000"), 3, 1, 3)]
    (pair,) = rows(jobs.products_bought_together(spark, folder))
    assert pair[2:] == (1, 1 / 3, 0.5, 0.5, 0.5 / (2 / 3))
