"""Writers and the stored model: CSV round trips, the constraint gate,
manifests, and whole build runs including a stopped and resumed one."""

from __future__ import annotations

import shutil

import pytest

from tillroll import session
from tillroll import jobs
from tillroll.operators import checks
from tillroll.plans import build
from tillroll.session import new_folder
from tillroll.sources import model_store


def test_written_staging_equals_staging(spark, small_folder):
    back = jobs.write_staging(spark, small_folder)
    staged = jobs.staging_clean(spark, small_folder)
    assert back.exceptAll(staged).count() == 0 and staged.exceptAll(back).count() == 0


def test_constraint_gate_blocks_the_load(spark, small_folder):
    tables = jobs._model_tables(spark, small_folder)
    report = checks.table_constraints(tables)
    assert report.where("violations > 0").count() == 0
    broken = dict(tables)
    broken["dim_location"] = tables["dim_location"].unionByName(tables["dim_location"].limit(1))
    root = new_folder(spark, "model")
    with pytest.raises(checks.ModelGateError):
        model_store.load_model(broken, root)
    from tillroll.session import path_exists

    assert not path_exists(spark, root)


def test_model_checks_fail_on_mutations(spark, small_folder):
    tables = jobs._model_tables(spark, small_folder)
    star = model_store.star_of(tables)
    base = {r.check_name: r.status for r in checks.model_checks(tables["cleaning_audit"], tables["staging_clean"], star).collect()}
    assert len(base) == 20
    # Dropping a fact line breaks the audit, sale-count and revenue checks.
    fewer = star.fact_sales.exceptAll(star.fact_sales.limit(1))
    mutated = model_store.Star(star.dim_date, star.dim_customer, star.dim_product, star.dim_location, fewer)
    got = {r.check_name: r.status for r in checks.model_checks(tables["cleaning_audit"], tables["staging_clean"], mutated).collect()}
    assert got["fact_row_count_matches_audit"] == "FAIL"
    assert got["fact_rows_match_sale_status_rows"] == "FAIL"


def test_star_export_counts_match_tables(spark, small_folder):
    manifest = {r.table_name: r.row_count for r in jobs.star_export(spark, small_folder).collect()}
    star = jobs.star(spark, small_folder)
    assert manifest == {name: df.count() for name, df in star.tables().items()}


def test_restarted_build_equals_uninterrupted_build(spark, small_folder):
    once = new_folder(spark, "build")
    whole = build.full_build(spark, small_folder, once).collect()
    twice = new_folder(spark, "build")
    with pytest.raises(build.BuildInterrupted):
        build.full_build(spark, small_folder, twice, build.BuildOptions(stop_after="clean"))
    assert not build.published(spark, twice, build.run_id_of(spark, small_folder))
    resumed = build.full_build(spark, small_folder, twice).collect()
    assert resumed == whole
    run = build.run_id_of(spark, small_folder)
    a = model_store.read_table(spark, build.latest_model_root(spark, once, run), "fact_sales")
    b = model_store.read_table(spark, build.latest_model_root(spark, twice, run), "fact_sales")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_task_reads_a_bounded_part_of_the_stored_lines(spark, monkeypatch):
    monkeypatch.setattr(session, "LINES_PART_BYTES", 1000)
    slots = spark.sparkContext.defaultParallelism
    lines = session.store_lines(spark.range(4 * slots).repartition(4 * slots), "lines")
    assert lines.rdd.getNumPartitions() == len(lines.inputFiles()) > slots
    assert lines.sparkSession is spark and spark.conf.get("spark.sql.files.maxPartitionBytes") != "1000"
    assert sorted(r.id for r in lines.collect()) == list(range(4 * slots))
