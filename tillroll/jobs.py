"""Ready-to-run jobs: each takes a Spark session and the folder holding the
ledger tables (``invoice_lines``, ``sheet_headers``, ``workbook_files``) and
returns a DataFrame.

They compose the operators of :mod:`tillroll.operators` in the order of the
batch build: raw lines of accepted sheets, cleaning to staging, the star
schema, then analyses, dashboard measures and checks.  Jobs that write
(staging files, model, exports, full builds) write under a fresh folder in
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import analyses, checks, cleaning, customers, forecast, measures, profiling, reconcile, returns
from tillroll.operators import dashboard_store as dashboards
from tillroll.operators import star as star_ops
from tillroll.plans import build, integrity, reanalysis, refresh
from tillroll.session import new_folder, store_lines
from tillroll.sources import contract, fingerprint, ledger, model_store
from tillroll.sources.csv_io import read_csv, write_csv
from tillroll.schemas import schema_of

# The sheets that arrive after the others.
LATE_SHEET = "Adjustments"

# Slicers used by the sliced dashboard jobs: calendar year 2022 in the three
# countries a sales manager looks at first.
DASHBOARD_SLICERS = measures.Slicers(
    date_from=date(2022, 1, 1),
    date_to=date(2022, 12, 31),
    countries=("United Kingdom", "Germany", "France"),
)

# SQL statements of the dashboard jobs' results under those slicers, for
# cross-checking in DuckDB.
_WHERE = measures.slicer_predicate(DASHBOARD_SLICERS)
DASHBOARD_MEASURES_SQL = measures.DASHBOARD_SLICED_SQL_TEMPLATE.replace("{where}", "TRUE")
DASHBOARD_SLICED_SQL = measures.DASHBOARD_SLICED_SQL_TEMPLATE.replace("{where}", _WHERE)
DASHBOARD_BY_MONTH_SQL = measures.DASHBOARD_BY_MONTH_SQL_TEMPLATE.replace("{where}", _WHERE)
DASHBOARD_BY_COUNTRY_SQL = measures.DASHBOARD_BY_COUNTRY_SQL_TEMPLATE.replace("{where}", _WHERE)
DASHBOARD_TOP_PRODUCTS_SQL = measures.DASHBOARD_TOP_PRODUCTS_SQL_TEMPLATE.replace("{where}", _WHERE)
DASHBOARD_TOP_CUSTOMERS_SQL = measures.DASHBOARD_TOP_CUSTOMERS_SQL_TEMPLATE.replace("{where}", _WHERE)


# ---- shared stages -----------------------------------------------------------


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return contract.raw_lines(ledger.invoice_lines(spark, folder), ledger.sheet_headers(spark, folder))


def staging(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.staging_clean(raw(spark, folder))


def star(spark: SparkSession, folder: str) -> star_ops.Star:
    """The star schema, built from staging stored once: filtering stored
    staging for SALE lines reads only what it needs, instead of pushing the
    status test down into the cleaning plan."""
    return star_ops.build_star(cleaning.valid_sales(store_lines(staging(spark, folder), "staging")))


# ---- sources -------------------------------------------------------------------


def schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    return contract.schema_contract(ledger.sheet_headers(spark, folder))


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return raw(spark, folder)


def source_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprint.source_fingerprint(ledger.workbook_files(spark, folder))


# ---- cleaning ------------------------------------------------------------------


def normalized_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalized_lines(raw(spark, folder))


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_keep_first(raw(spark, folder))


def staging_clean(spark: SparkSession, folder: str) -> DataFrame:
    return staging(spark, folder)


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.valid_sales(staging(spark, folder))


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_summary(cleaning.staging_with_copies(raw(spark, folder)))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.status_counts(staging(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_audit(cleaning_summary(spark, folder))


def line_fate(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.line_fate(raw(spark, folder))


def rejects_by_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.rejects_by_sheet(staging(spark, folder))


def reversed_sales(spark: SparkSession, folder: str) -> DataFrame:
    return returns.reversed_sales(store_lines(staging(spark, folder), "staging"))


# ---- profiling -----------------------------------------------------------------


def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_missing(raw(spark, folder))


def profile_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_sheets(ledger.invoice_lines(spark, folder), ledger.sheet_headers(spark, folder))


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_coverage(raw(spark, folder))


def approx_profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_profile_coverage(raw(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_duplicates(raw(spark, folder))


def profile_key_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_key_multiplicity(raw(spark, folder))


def profile_value_quality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_value_quality(raw(spark, folder))


def profile_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_cancellations(raw(spark, folder))


def profile_source(spark: SparkSession, folder: str) -> DataFrame:
    sheets = contract.schema_contract(ledger.sheet_headers(spark, folder)).where("accepted")
    return profiling.profile_source(raw(spark, folder), sheets)


# ---- star schema ---------------------------------------------------------------


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.dim_date(valid_sales(spark, folder))


def product_sale_span(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.product_sale_span(valid_sales(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.dim_product(valid_sales(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.dim_customer(valid_sales(spark, folder))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.dim_location(valid_sales(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).fact_sales


def fact_orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.fact_orphan_lines(star(spark, folder))


# ---- analyses ------------------------------------------------------------------


def core_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.core_kpis(star(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.monthly_revenue(star(spark, folder))


def country_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.country_performance(star(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.product_performance(star(spark, folder))


def customer_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.customer_performance(star(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.revenue_concentration(star(spark, folder))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.repeat_customers(star(spark, folder))


def yearly_order_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.yearly_order_behavior(star(spark, folder))


def peak_complete_month(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.peak_complete_month(analyses.monthly_revenue(star(spark, folder)))


def top_country(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_country(analyses.country_performance(star(spark, folder)))


def business_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the eight KPIs and the findings side by side and returns the
    findings as read back."""
    s = star(spark, folder)
    out = new_folder(spark, "findings")
    analyses.kpi_rows(analyses.core_kpis(s)).coalesce(1).write.json(f"{out}/kpis")
    findings = analyses.business_findings(s)
    findings.coalesce(1).write.option("ignoreNullFields", "false").json(f"{out}/findings")
    return spark.read.schema(findings.schema).json(f"{out}/findings")


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.invoice_totals(star(spark, folder))


def monthly_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.monthly_country_revenue(star(spark, folder))


def approx_median_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.approx_median_order_value(star(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohorts(star(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segments(star(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return customers.products_bought_together(star(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.demand_forecast(valid_sales(spark, folder))


# ---- dashboard -----------------------------------------------------------------


def dashboard_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.dashboard_sliced(star(spark, folder))


def dashboard_sliced(spark: SparkSession, folder: str) -> DataFrame:
    return measures.dashboard_sliced(star(spark, folder), DASHBOARD_SLICERS)


def dashboard_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.dashboard_by_month(star(spark, folder), DASHBOARD_SLICERS)


def dashboard_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return measures.dashboard_by_country(star(spark, folder), DASHBOARD_SLICERS)


def dashboard_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return measures.dashboard_top_products(star(spark, folder), DASHBOARD_SLICERS)


def dashboard_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return measures.dashboard_top_customers(star(spark, folder), DASHBOARD_SLICERS)


def dashboard_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the dashboard and answers every country and range of months from it."""
    path = new_folder(spark, "dashboard")
    dashboards.store_dashboard(star(spark, folder), path)
    return dashboards.month_ranges(spark.read.parquet(path))


def measure_parity(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.measure_parity(star(spark, folder))


# ---- checks --------------------------------------------------------------------


def _model_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven model tables; staging is stored once and every table is
    derived from the stored copy."""
    return refresh.model_tables(store_lines(cleaning.staging_with_copies(raw(spark, folder)), "staging"))


def model_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = _model_tables(spark, folder)
    t["fact_sales"] = store_lines(t["fact_sales"], "fact_sales")  # several checks read it
    return checks.model_checks(t["cleaning_audit"], t["staging_clean"], model_store.star_of(t))


def check_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the check report first, then summarizes it (the build stops on
    FAILED; here the summary is returned)."""
    report = model_checks(spark, folder)
    path = new_folder(spark, "model-checks")
    report.coalesce(1).write.json(path)
    return checks.check_summary(spark.read.schema(report.schema).json(path))


def table_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return checks.table_constraints(_model_tables(spark, folder))


def baseline_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    st = store_lines(cleaning.staging_with_copies(raw(spark, folder)), "staging")
    return reconcile.baseline_reconciliation(
        cleaning.cleaning_summary(st), star_ops.build_star(cleaning.valid_sales(st))
    )


# ---- storage -------------------------------------------------------------------


def write_staging(spark: SparkSession, folder: str) -> DataFrame:
    out = new_folder(spark, "staging-csv")
    write_csv(staging(spark, folder), out, compression="gzip")
    return read_csv(spark, out, schema_of("staging_clean"))


def write_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    out = new_folder(spark, "rejects-csv")
    write_csv(staging(spark, folder).where(f"record_status <> '{cleaning.SALE}'"), out, compression="gzip")
    return read_csv(spark, out, schema_of("staging_clean"))


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    return model_store.load_model(_model_tables(spark, folder), new_folder(spark, "model"))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = new_folder(spark, "model")
    model_store.load_model(_model_tables(spark, folder), root)
    return model_store.table_row_counts(spark, root)


def star_export(spark: SparkSession, folder: str) -> DataFrame:
    root = new_folder(spark, "model")
    model_store.load_model(_model_tables(spark, folder), root)
    return model_store.star_export(spark, root, new_folder(spark, "export"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the model without the adjustment sheets, which come late, brings
    them in and returns the months that this restated."""
    root = new_folder(spark, "model")
    late = F.col("source_sheet") == LATE_SHEET
    refresh.store_model(raw(spark, folder).where(~late), root)
    before = model_store.read_table(spark, root, "fact_sales")
    refresh.refresh_model(raw(spark, folder).where(late), root)
    return refresh.restated_months(before, model_store.read_table(spark, root, "fact_sales"))


def model_provenance(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.model_with_manifest(spark, folder, new_folder(spark, "model"))


# ---- whole runs ----------------------------------------------------------------


def full_build(spark: SparkSession, folder: str) -> DataFrame:
    return build.full_build(spark, folder, new_folder(spark, "build"))


def build_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A build stopped after loading the model, then started again with the
    same files and options: it resumes and publishes the same result."""
    out = new_folder(spark, "build")
    try:
        build.full_build(spark, folder, out, build.BuildOptions(stop_after="load"))
    except build.BuildInterrupted:
        pass
    return build.full_build(spark, folder, out)


def reanalysis_run(spark: SparkSession, folder: str) -> DataFrame:
    out = new_folder(spark, "build")
    build.full_build(spark, folder, out)
    model_root = build.latest_model_root(spark, out, build.run_id_of(spark, folder))
    return reanalysis.reanalysis_run(spark, model_root, new_folder(spark, "reanalysis"))


def analysis_manifest(spark: SparkSession, folder: str) -> DataFrame:
    root = new_folder(spark, "model")
    model_store.load_model(_model_tables(spark, folder), root)
    return reanalysis.analysis_manifest(spark, root, new_folder(spark, "analyses"))


def artifact_integrity(spark: SparkSession, folder: str) -> DataFrame:
    out = new_folder(spark, "build")
    build.full_build(spark, folder, out)
    return integrity.artifact_integrity(spark, build.Run.of(spark, out, build.run_id_of(spark, folder)).root)
