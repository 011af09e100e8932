"""The batch build: from received workbooks to a checked, exported star.

Stages, in order, each writing its output under the run folder
``<out>/runs/<run_id>/``:

1. fingerprint the received files (stop on a mismatch when digests are given);
2. check sheet headers and collect the lines of accepted sheets;
3. profile the raw lines (JSON reports);
4. clean to staging; write staging, rejects and quarantined lines as gzip CSV;
5. build the star and load the seven model tables after the constraint gate;
6. run the twenty model checks on the stored model (stop on a failure);
7. run the eight analyses, write each with a manifest, then KPIs and findings;
8. reconcile the baseline metrics (stop on a failure);
9. export the five star tables as CSV with a count manifest;
10. write the run summary, last.

Every stage is committed by Spark's writer (a ``_SUCCESS`` marker) and then
by a stage marker.  Started again on the same files with the same options after a stop, the
build reads finished stages back from the attempt that finished them and
redoes the rest in a new attempt folder; what a stopped stage left behind is
ignored, never overwritten.  A run counts as published only once its summary
exists, so readers never see a half-written run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import analyses, checks, cleaning, profiling, reconcile
from tillroll.operators import star as star_ops
from tillroll.schemas import STAR_TABLES
from tillroll.session import child_names, files_version, new_version_id, read_lines, rows_version, write_done
from tillroll.sources import contract, fingerprint, ledger, model_store
from tillroll.sources.csv_io import count_csv, write_csv

SUMMARY_SCHEMA = (
    "status string, source_rows bigint, staging_rows bigint, fact_rows bigint, checks_passed bigint, "
    "checks_failed bigint, analyses_written bigint, exports_written bigint"
)

RUN_INPUTS_SCHEMA = "source string, digests_given boolean, metrics_given boolean"

CLEANING_SUMMARY_SCHEMA = (
    "starting_row_count bigint, duplicate_rows_removed bigint, cleaned_staging_row_count bigint, "
    "analytical_sales_row_count bigint, excluded_from_analytical_sales bigint, description_values_imputed bigint, "
    "customer_ids_left_missing bigint, cancellation_rows bigint, return_rows bigint, invalid_quantity_rows bigint, "
    "invalid_price_rows bigint, missing_required_rows bigint, sales_date_min timestamp_ntz, "
    "sales_date_max timestamp_ntz, sales_revenue decimal(38,4)"
)

# The eight analyses of a build, written in name order.
ANALYSES: dict[str, Callable[[star_ops.Star], DataFrame]] = {
    "core_kpis": analyses.core_kpis,
    "country_performance": analyses.country_performance,
    "customer_performance": analyses.customer_performance,
    "monthly_revenue": analyses.monthly_revenue,
    "product_performance": analyses.product_performance,
    "repeat_customers": analyses.repeat_customers,
    "revenue_concentration": analyses.revenue_concentration,
    "yearly_order_behavior": analyses.yearly_order_behavior,
}


class BuildInterrupted(RuntimeError):
    """Raised when a build is asked to stop after a given stage."""


@dataclass
class BuildOptions:
    expected_digests: DataFrame | None = None
    expected_metrics: DataFrame | None = None
    country: str = reconcile.DEFAULT_COUNTRY
    run_id: str | None = None
    stop_after: str | None = None
    extra_analyses: dict[str, str] = field(default_factory=dict)


def source_version(spark: SparkSession, folder: str) -> str:
    """A digest of the ledger files in ``folder``."""
    return files_version(spark, [f"{folder.rstrip('/')}/{t}.parquet" for t in ledger.TABLES])


def run_id_of(spark: SparkSession, folder: str, options: BuildOptions | None = None) -> str:
    """The id of the run that builds ``folder`` as it is now with ``options``:
    other data, expectations or analyses make another run.  A ``run_id`` in the
    options is put in front."""
    o = options or BuildOptions()
    parts = [
        source_version(spark, folder),
        rows_version(o.expected_digests),
        rows_version(o.expected_metrics),
        o.country,
        repr(sorted(o.extra_analyses.items())),
    ]
    digest = hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]
    return f"{o.run_id}-{digest}" if o.run_id else digest


class Run:
    """Folder layout and stage bookkeeping of one build run.

    Each attempt writes into its own folder ``attempts/<attempt>``; a stage is
    finished once its marker ``stages/<stage>@<attempt>`` exists, and later
    attempts read that stage's outputs from the attempt that finished it.
    Nothing is overwritten or deleted; the summary ``summary@<attempt>`` is
    written last and publishes the run."""

    def __init__(self, spark: SparkSession, root: str, stop_after: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stop_after = stop_after
        self.attempt = new_version_id()
        self.finished: dict[str, str] = {}
        for name in child_names(spark, f"{self.root}/stages"):
            stage, _, attempt = name.partition("@")
            if attempt and stage not in self.finished and write_done(spark, f"{self.root}/stages/{name}"):
                self.finished[stage] = attempt

    @classmethod
    def of(cls, spark: SparkSession, out: str, run_id: str, stop_after: str | None = None) -> "Run":
        return cls(spark, f"{out.rstrip('/')}/runs/{run_id}", stop_after)

    def path(self, stage: str, *parts: str) -> str:
        attempt = self.finished.get(stage, self.attempt)
        return "/".join([self.root, "attempts", attempt, *parts])

    def done(self, stage: str) -> bool:
        return stage in self.finished

    def mark(self, stage: str) -> None:
        self.spark.range(1).write.json(f"{self.root}/stages/{stage}@{self.attempt}")
        self.finished[stage] = self.attempt
        if self.stop_after == stage:
            raise BuildInterrupted(f"stopped after stage {stage}")

    def json(self, stage: str, name: str, df: DataFrame) -> DataFrame:
        path = self.path(stage, "reports", name)
        df.coalesce(1).write.option("ignoreNullFields", "false").json(path)
        return self.spark.read.schema(df.schema).json(path)

    def report(self, stage: str, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.json(self.path(stage, "reports", name))

    def parquet(self, stage: str, name: str, df: DataFrame) -> DataFrame:
        path = self.path(stage, "work", name)
        df.write.parquet(path)
        return read_lines(self.spark, path)

    def summary_path(self) -> str | None:
        names = [n for n in child_names(self.spark, self.root) if n.startswith("summary@")]
        done = [n for n in names if write_done(self.spark, f"{self.root}/{n}")]
        return f"{self.root}/{done[0]}" if done else None


def published(spark: SparkSession, out: str, run_id: str) -> bool:
    return Run.of(spark, out, run_id).summary_path() is not None


def read_summary(spark: SparkSession, out: str, run_id: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).json(Run.of(spark, out, run_id).summary_path())


def _summary(spark: SparkSession, **values) -> DataFrame:
    cols = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(values.get(c) for c in cols)], SUMMARY_SCHEMA)


def full_build(spark: SparkSession, folder: str, out: str, options: BuildOptions | None = None) -> DataFrame:
    """Run (or resume) the build of the ledger in ``folder`` into ``out`` and
    return the published one-row run summary."""
    opts = options or BuildOptions()
    run_id = run_id_of(spark, folder, opts)
    if published(spark, out, run_id):
        return read_summary(spark, out, run_id)
    run = Run.of(spark, out, run_id, opts.stop_after)
    counts = dict.fromkeys(("source_rows", "staging_rows", "fact_rows", "checks_passed", "checks_failed"), 0)  # until reached

    def finish(status: str, analyses_written: int = 0, exports_written: int = 0) -> DataFrame:
        summary = _summary(
            spark,
            status=status,
            **counts,
            analyses_written=analyses_written,
            exports_written=exports_written,
        )
        summary.coalesce(1).write.json(f"{run.root}/summary@{run.attempt}")
        return read_summary(spark, out, run_id)

    # 1. Fingerprints, and what the run was asked to do.
    if not run.done("fingerprint"):
        asked = (source_version(spark, folder), opts.expected_digests is not None, opts.expected_metrics is not None)
        run.json("fingerprint", "run_inputs", spark.createDataFrame([asked], RUN_INPUTS_SCHEMA))
        report = fingerprint.source_fingerprint(ledger.workbook_files(spark, folder), opts.expected_digests)
        run.json("fingerprint", "fingerprint", report)
        run.mark("fingerprint")
    bad_files = run.report("fingerprint", "fingerprint").where(
        F.col("status").isin(list(fingerprint.BAD_STATUSES))
    )
    if bad_files.limit(1).count():
        return finish("FAILED")

    # 2-4. Header contract, profile, staging.
    lines, headers = ledger.invoice_lines(spark, folder), ledger.sheet_headers(spark, folder)
    raw = contract.raw_lines(lines, headers)
    if not run.done("ingest"):
        run.json("ingest", "schema_contract", contract.schema_contract(headers))
        run.mark("ingest")
    if not run.done("profile"):
        sheets = contract.schema_contract(headers).where("accepted")
        # The single-row profiles share one pass over the raw lines.
        row = run.parquet("profile", "raw_profile_row", profiling.raw_profile_row(raw))
        for name, df in {
            "profile_missing": profiling.profile_missing_from(row),
            "profile_sheets": profiling.profile_sheets(lines, headers),
            "profile_coverage": profiling.profile_coverage_from(row),
            "profile_duplicates": profiling.profile_duplicates(raw),
            "profile_key_multiplicity": profiling.profile_key_multiplicity(raw),
            "profile_value_quality": profiling.profile_value_quality_from(row),
            "profile_cancellations": profiling.profile_cancellations_from(row),
            "profile_source": profiling.profile_source(raw, sheets),
        }.items():
            run.json("profile", name, df)
        run.mark("profile")
    if not run.done("clean"):
        held = run.parquet("clean", "staging", cleaning.staging_with_copies(raw))
        staged = held.drop("copies", "quarantined")
        run.json("clean", "cleaning_summary", cleaning.cleaning_summary(held))
        run.json("clean", "status_counts", cleaning.status_counts(staged))
        write_csv(staged, run.path("clean", "staging_csv"), compression="gzip")
        rejects = staged.where(F.col("record_status") != cleaning.SALE)
        write_csv(rejects, run.path("clean", "rejects_csv"), compression="gzip")
        quarantined = held.where("quarantined").drop("copies", "quarantined")
        write_csv(quarantined, run.path("clean", "quarantine_csv"), compression="gzip")
        run.mark("clean")
    # The model and its audit leave out the quarantined lines.
    held = read_lines(spark, run.path("clean", "work", "staging"))
    staged = held.where("not quarantined").drop("copies", "quarantined")
    summary = run.report("clean", "cleaning_summary", CLEANING_SUMMARY_SCHEMA)
    left_out = F.lit(held.where("quarantined").count())
    audit = cleaning.cleaning_audit(
        summary.withColumns({c: F.col(c) - left_out for c in ("starting_row_count", "cleaned_staging_row_count")})
    )
    row = summary.select("starting_row_count", "cleaned_staging_row_count").first()
    counts["source_rows"] = row["starting_row_count"]
    counts["staging_rows"] = row["cleaned_staging_row_count"]

    # 5. Star and model load behind the constraint gate.
    if not run.done("load"):
        star = star_ops.build_star(cleaning.valid_sales(staged))
        tables = {"cleaning_audit": audit, "staging_clean": staged, **star.tables()}
        try:
            run.json("load", "load_model", model_store.load_model(tables, run.path("load", "model"), source_version(spark, folder)))
        except checks.ModelGateError:
            return finish("FAILED")
        run.mark("load")
    model_root = run.path("load", "model")
    model = model_store.read_model(spark, model_root)
    stored_star = model_store.star_of(model)
    counts["fact_rows"] = run.report("load", "load_model").where("table_name = 'fact_sales'").first()["row_count"]

    # 6. Model checks on the stored model.
    if not run.done("checks"):
        report = run.json(
            "checks", "model_checks", checks.model_checks(model["cleaning_audit"], model["staging_clean"], stored_star)
        )
        run.json("checks", "check_summary", checks.check_summary(report))
        run.mark("checks")
    check_row = run.report("checks", "check_summary").first()
    counts["checks_passed"] = check_row["checks_passed"]
    counts["checks_failed"] = check_row["checks_failed"]
    if check_row["checks_failed"]:
        return finish("FAILED")

    # 7. Analyses, KPIs and findings.
    if not run.done("analyses"):
        write_analyses(spark, stored_star, run.path("analyses", "analyses"), opts.extra_analyses, model_root)
        run.json("analyses", "kpis", analyses.kpi_rows(analyses.core_kpis(stored_star)))
        run.json("analyses", "business_findings", analyses.business_findings(stored_star))
        run.mark("analyses")

    # 8. Baseline reconciliation.
    if not run.done("reconcile"):
        rec = reconcile.baseline_reconciliation(summary, stored_star, opts.expected_metrics, opts.country)
        run.json("reconcile", "baseline_reconciliation", rec)
        run.mark("reconcile")
    if run.report("reconcile", "baseline_reconciliation").where("status = 'FAIL'").limit(1).count():
        return finish("FAILED", analyses_written=len(ANALYSES))

    # 9. Export.
    if not run.done("export"):
        model_store.star_export(spark, model_root, run.path("export", "exports"))
        run.mark("export")
    return finish("PASSED", analyses_written=len(ANALYSES), exports_written=len(STAR_TABLES))


def write_analyses(
    spark: SparkSession,
    star: star_ops.Star,
    out: str,
    extra_sql: dict[str, str] | None = None,
    model_root: str | None = None,
    results: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the eight analyses (or the given ``results``) plus optional user
    SQL over the stored tables, in name order; write each as headed CSV and a
    manifest of row counts."""
    if results is None:
        results = {name: fn(star) for name, fn in ANALYSES.items()}
    results = dict(results)
    if extra_sql:
        if model_root is None:
            raise ValueError("user SQL needs the stored model folder")
        for table, df in model_store.read_model(spark, model_root).items():
            df.createOrReplaceTempView(table)
        for name, sql in extra_sql.items():
            results[name] = spark.sql(sql)
    rows = []
    for name in sorted(results):
        path = f"{out.rstrip('/')}/{name}"
        write_csv(results[name], path)
        n = count_csv(spark, path)
        rows.append((name, n))
    manifest = spark.createDataFrame(rows, "analysis_name string, row_count bigint")
    manifest.coalesce(1).write.json(f"{out.rstrip('/')}/_manifest")
    return spark.read.schema("analysis_name string, row_count bigint").json(f"{out.rstrip('/')}/_manifest")


def latest_model_root(spark: SparkSession, out: str, run_id: str) -> str:
    run = Run.of(spark, out, run_id)
    if not run.done("load"):
        raise FileNotFoundError(f"no stored model in run {run.root}")
    return run.path("load", "model")
