"""Reversals, forecasts, late sheets and CSV exports of ledgers made up here."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import  ledger
from tillroll.operators import cleaning, dashboard_store, forecast, returns
from tillroll.operators.measures import Slicers, dashboard_sliced
from tillroll.plans import refresh
from tillroll.schemas import MODEL_TABLES, schema_of
from tillroll.session import materialize, new_folder
from tillroll.sources import model_store
from tillroll.sources.contract import raw_lines


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def made_up_lines(n, seed, sheets=("Year", "Late", "Adjustments")):
    """Lines of a few customers and products, with copies, returns and gaps."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        if rows and rng.random() < 0.2:
            cells = rng.choice(rows)[2:]
        else:
            when = datetime(2022, 1, 30, 10) + timedelta(minutes=rng.randrange(4) * 700 + rng.randrange(3) * 40_000)
            units = rng.choice([1, 2, 2, 5, -1, -2, -3, 0])
            invoice = f"{'C' if units < 0 and rng.random() < 0.5 else ''}{rng.randrange(40)}"
            cells = (invoice, rng.choice("AAAB"), "MUG", str(units), f"{when:%Y-%m-%d %H:%M}", "1.50",
                     rng.choice(["7", "7", "8", None]), "UK")
            if rng.random() < 0.05:
                cells = (*cells[:4], "TBD", *cells[5:])
        rows.append((rng.choice(sheets), i + 2, *cells))
    return rows


# ---- reversals


def test_reversals_find_the_latest_large_enough_purchase(spark):
    lines, headers = ledger(spark, made_up_lines(900, 1))
    staged = materialize(cleaning.staging_clean(raw_lines(lines, headers)))
    rows = staged.collect()
    sales = [r for r in rows if r.record_status == "SALE"]
    want = {}
    for r in rows:
        if r.record_status in ("CANCELLATION", "RETURN") and r.quantity and r.quantity < 0:
            fits = [] if None in (r.customer_id, r.stock_code, r.invoice_timestamp) else [
                (s.invoice_timestamp, s.source_line_id) for s in sales
                if (s.customer_id, s.stock_code) == (r.customer_id, r.stock_code)
                and s.invoice_timestamp <= r.invoice_timestamp and s.quantity >= -r.quantity]
            at, line = max(fits, default=(None, None))
            days = at and (r.invoice_timestamp.date() - at.date()).days
            want[r.source_line_id] = (r.record_status, -r.quantity, -r.line_revenue, line, days)
    got = {r[0]: tuple(r)[1:] for r in returns.reversed_sales(staged).collect()}
    assert got == want and any(w[3] for w in want.values()) and not all(w[3] for w in want.values())


def test_reversals_of_an_empty_ledger(spark):
    assert returns.reversed_sales(spark.createDataFrame([], schema_of("staging_clean"))).count() == 0


# ---- forecasts


def monthly_sales(spark, units, last_day=28):
    """A sale a month and product from January 2021; ``units`` by product."""
    month = lambda i: date(2021 + i // 12, i % 12 + 1, last_day)
    rows = [(code, month(i), n) for code, months in units.items() for i, n in enumerate(months) if n]
    return spark.createDataFrame(rows, "stock_code string, sale_date date, quantity long")


def test_seasonal_and_steady_products_are_forecast(spark):
    season = [10, 30, 10, 50, 20, 60, 10, 40, 20, 70, 15, 90]
    units = {f"P{i}": [(i + 1) * n for n in season * 2 + season[:11]] for i in range(9)} | {"NEW": [0] * 34 + [5], "OLD": [3]}
    rows = forecast.demand_forecast(monthly_sales(spark, {**units, "END": [0] * 35 + [1]})).collect()
    latest, following = date(2023, 11, 1), date(2023, 12, 1)
    assert {(r.stock_code, r.month_start) for r in rows} == {(p, m) for p in units if p != "NEW" for m in (latest, following)}
    actual = {r.stock_code: r.actual_units for r in rows if r.month_start == latest}
    assert actual == {p: (u + [0] * 35)[34] for p, u in units.items() if p != "NEW"}
    for r in rows:
        assert r.forecast_units >= 0 and (r.actual_units is None) == (r.month_start == following)
    back = [(r.forecast_units, r.actual_units) for r in rows if r.month_start == latest and r.stock_code != "OLD"]
    assert all(abs(f - a) < a / 2 for f, a in back)  # the month before had nearly five times as much


@pytest.mark.parametrize("units", [{}, {"A": [5]}, {"A": [0, 0, 5]}])
def test_no_forecast_without_an_earlier_complete_month(spark, units):
    assert forecast.demand_forecast(monthly_sales(spark, units)).count() == 0


def test_a_forecast_does_not_see_its_own_month(spark):
    known = {"A": [4, 8, 6, 2], "B": [1, 0, 3, 9]}
    seen = [
        {(r.stock_code): r.forecast_units for r in forecast.demand_forecast(monthly_sales(spark, {p: [*u, n, 1] for p, u in known.items()})).where("actual_units is not null").collect()}
        for n in (1, 1000)
    ]
    assert seen[0] == seen[1]


# ---- late sheets


def test_a_refreshed_model_equals_one_built_at_once(spark):
    lines, headers = ledger(spark, made_up_lines(300, 3))
    raw = raw_lines(lines.where("invoice_date <> 'TBD'"), headers)
    late = F.col("source_sheet") == "Adjustments"
    refreshed, whole = new_folder(spark, "model"), new_folder(spark, "model")
    refresh.store_model(raw.where(~late), refreshed)
    before = model_store.read_table(spark, refreshed, "fact_sales")
    kept = before.count()
    refresh.refresh_model(raw.where(late), refreshed)
    refresh.store_model(raw, whole)
    for table in MODEL_TABLES:
        assert same(model_store.read_table(spark, refreshed, table), model_store.read_table(spark, whole, table)), table
    assert before.count() == kept  # readers of the old model still have it
    after = model_store.read_table(spark, refreshed, "fact_sales")
    figures = lambda fact: {r[0]: tuple(r)[1:] for r in fact.groupBy(F.trunc(F.to_date("invoice_timestamp"), "month")).agg(
        F.sum("revenue"), F.count_distinct("invoice_no"), F.sum("quantity")).collect()}
    a, b, none = figures(before), figures(after), (0, 0, 0)
    want = {m: (*a.get(m, none), *b.get(m, none)) for m in a | b if a.get(m) != b.get(m)}
    assert {r[0]: tuple(r)[1:] for r in refresh.restated_months(before, after).collect()} == want and want
    assert refresh.restated_months(after, after).count() == 0


def test_a_changed_workbook_gives_a_new_model(spark):
    folder, root = new_folder(spark, "ledger"), new_folder(spark, "model")
    lines, headers = ledger(spark, [r for r in made_up_lines(60, 4) if r[6] != "TBD"])
    headers.write.parquet(f"{folder}/sheet_headers.parquet")
    lines.write.parquet(f"{folder}/invoice_lines.parquet")
    files = lambda *rows: spark.createDataFrame(rows, "source_file string, received_at timestamp_ntz, content binary").write.mode("append").parquet(f"{folder}/workbook_files.parquet")
    files(("book.xlsx", None, b"1"))
    first = refresh.model_with_manifest(spark, folder, root).collect()
    load = model_store.current_load(spark, root)
    assert refresh.model_with_manifest(spark, folder, root).collect() == first
    assert model_store.current_load(spark, root) == load
    files(("empty.xlsx", None, b"2"))
    rows = {r.source_file: r for r in refresh.model_with_manifest(spark, folder, root).collect()}
    assert model_store.current_load(spark, root) != load
    assert rows["book.xlsx"] == first[0] and tuple(rows["empty.xlsx"])[2:] == (0, 0, 0, 0)
    facts = model_store.read_table(spark, root, "fact_sales").agg(F.count("*"), F.sum("revenue")).first()
    assert (first[0].raw_lines, first[0].sale_lines, first[0].sale_revenue) == (lines.count(), *facts)


# ---- dashboard store


# ---- CSV exports
