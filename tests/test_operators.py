"""Operators without an SQL statement, checked against brute force or
stated tolerances on small rows built here."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import ledger
from tillroll.functions.text import normalize_text, normalize_text_columns
from tillroll.operators import cleaning
from tillroll.operators.keys import dense_keys, lookup_many_to_one
from tillroll.sources import contract
from tillroll import jobs


def test_dense_keys_over_several_buckets_match_sorted_order(spark):
    rng = random.Random(3)
    values = sorted({"".join(rng.choice("ab9Zé") for _ in range(rng.randint(1, 6))) for _ in range(500)})
    df = spark.createDataFrame([(v,) for v in values], "k string")
    keyed = dense_keys(df, "k", "key", per_bucket=37)
    got = sorted((r.key, r.k) for r in keyed.collect())
    assert got == list(enumerate(values, start=1))


def test_lookup_fails_on_repeated_dimension_key(spark):
    fact = spark.createDataFrame([("a",), (None,)], "k string")
    dim = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v bigint")
    try:
        lookup_many_to_one(fact, dim, "k", "v").collect()
    except Exception as e:
        assert "repeats" in str(e)
    else:
        raise AssertionError("a repeated dimension key must fail the lookup")


def test_lookup_shuffle_path_spreads_missing_keys_and_fills_default(spark):
    fact = spark.createDataFrame([("a", "1"), (None, "2"), ("b", "3"), (None, "4")], "k string, id string")
    dim = spark.createDataFrame([("a", 10), ("b", 20)], "k string, v bigint")
    got = lookup_many_to_one(fact, dim, "k", "v", default=0, spread_by="id", max_broadcast_rows=0)
    assert sorted((r.id, r.v) for r in got.collect()) == [("1", 10), ("2", 0), ("3", 20), ("4", 0)]


def test_staging_does_not_depend_on_partitioning(spark, small_folder):
    raw = jobs.raw(spark, small_folder)
    from tillroll.operators import cleaning

    one = cleaning.staging_clean(raw.coalesce(1)).select("source_line_id", "record_status", "line_revenue")
    many = cleaning.staging_clean(raw.repartition(13)).select("source_line_id", "record_status", "line_revenue")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_lines_and_revenue_are_conserved(spark, small_folder):
    from tillroll.operators import cleaning

    raw = jobs.raw(spark, small_folder)
    staging = cleaning.staging_clean(raw)
    removed = cleaning.dedupe_keep_first(raw)
    assert staging.count() + removed.count() == raw.count()
    star = jobs.star(spark, small_folder)
    fact_total = star.fact_sales.agg(F.sum("revenue")).first()[0]
    sale_total = cleaning.valid_sales(staging).agg(F.sum("line_revenue")).first()[0]
    assert fact_total == sale_total


# ---- plans of large tables --------------------------------------------------------


def test_sales_are_found_among_finished_lines(spark):
    """A filter on the status must not tidy and parse the raw cells a second time."""
    staged = cleaning.staging_clean(contract.raw_lines(*ledger(spark, [("A", 1, "1", "P", "d", "1", "2022-01-01 10:00:00", "2", None, "UK")])))

    def work(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("translate(")

    assert 0 < work(cleaning.valid_sales(staged)) <= work(staged)
    assert cleaning.valid_sales(staged).count() == 1


def test_cells_are_tidied_alike_with_plain_and_other_white_space(spark):
    plain = "  Mug   blue 1 "
    texts = [plain, plain.replace(" ", " "), plain.replace(" ", "\t"), "\x1c Mug 　 blue 1\n", "   ", " ", "", None, "É  é "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    tidied = normalize_text_columns(df.withColumn("c", F.col("t")), {"t": True}).withColumn("c", normalize_text("c", True))
    rows = tidied.orderBy("i").collect()
    assert [r.t for r in rows] == ["MUG BLUE 1"] * 4 + [None] * 4 + ["É É"]
    assert [r.c for r in rows] == [r.t for r in rows]


def test_fractions_are_found_at_the_ends_of_the_range(spark):
    q = ["999999999999.999999", "999999999999", "-999999999999.999999", "-999999999999", "0.000001", "-0.000001", "0", None]
    df = spark.createDataFrame([(x and Decimal(x),) for x in q], "q decimal(18,6)")
    found = [r[0] for r in df.select(cleaning.is_fractional(F.col("q"))).collect()]
    assert found == [True, False, True, False, True, True, False, None]
