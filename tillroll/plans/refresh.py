"""A stored model that late sheets are brought into, and that names its input.

Next to the seven model tables, a load holds the cleaned first copies of all
ledger lines.  Late sheets are cleaned and merged with those, so what was read
before is neither read nor cleaned again; dimensions, keys and facts then follow
from the merged lines, as in a build from all sheets at once.  The new tables are
published together as one more load, and what was opened before stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators import cleaning
from tillroll.operators import star as star_ops
from tillroll.session import files_version, materialize, store_lines
from tillroll.sources import contract, fingerprint, ledger, model_store

LINES = "ledger_lines"
MANIFEST = "workbook_manifest"


def model_tables(staged: DataFrame) -> dict[str, DataFrame]:
    """The seven model tables from stored lines of
    :func:`~tillroll.operators.cleaning.staging_with_copies`."""
    star = star_ops.build_star(cleaning.valid_sales(staged))
    audit = cleaning.cleaning_audit(cleaning.cleaning_summary(staged))
    return {"cleaning_audit": audit, "staging_clean": staged.drop("copies", "quarantined"), **star.tables()}


def store_model(raw: DataFrame, root: str) -> DataFrame:
    """Store the model of ``raw`` lines under ``root``, ready for
    :func:`refresh_model`; returns the tables' row counts."""
    return _store(cleaning.keep_first(cleaning.normalize(raw)), root)


def refresh_model(late: DataFrame, root: str) -> DataFrame:
    """Bring ``late`` raw lines, which the model under ``root`` doesn't have yet,
    into it; returns the tables' row counts."""
    stored = model_store.read_beside(late.sparkSession, root, LINES)
    return _store(cleaning.merge_kept(stored, cleaning.keep_first(cleaning.normalize(late))), root)


def _store(kept: DataFrame, root: str) -> DataFrame:
    kept = materialize(kept, LINES)
    staged = store_lines(cleaning.classify_with_copies(kept), "staging")
    return model_store.load_model(model_tables(staged), root, beside={LINES: kept})


def _by_month(fact: DataFrame, when: str) -> DataFrame:
    return fact.groupBy(month_start(F.to_date("invoice_timestamp")).alias("month_start")).agg(
        F.sum("revenue").cast("decimal(38,4)").alias(f"revenue_{when}"),
        F.count_distinct("invoice_no").alias(f"orders_{when}"),
        F.sum("quantity").alias(f"units_{when}"),
    )


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """The months whose revenue, orders or units differ between two versions of
    the sales fact, with both figures; 0 where a version has no sales."""
    figures = [f"{name}_{when}" for when in ("before", "after") for name in ("revenue", "orders", "units")]
    both = _by_month(before, "before").join(_by_month(after, "after"), "month_start", "full").fillna(0, figures)
    changed = F.lit(False)
    for name in ("revenue", "orders", "units"):
        changed = changed | (F.col(f"{name}_before") != F.col(f"{name}_after"))
    return both.where(changed).select("month_start", *[F.col(c).cast("decimal(38,4)").alias(c) if c.startswith("revenue") else c for c in figures])


# ---- provenance ------------------------------------------------------------------


def workbook_manifest(files: DataFrame, raw: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per workbook that was received or has lines: the digest of its
    content and how many raw, staging and sale lines it gave, with their revenue.
    A repeated line counts for the workbook that holds the kept copy."""
    sale = F.col("record_status") == cleaning.SALE
    kept = staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("staging_lines"),
        F.count_if(sale).alias("sale_lines"),
        F.sum(F.when(sale, F.col("line_revenue"))).cast("decimal(38,4)").alias("sale_revenue"),
    )
    read = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_lines"))
    digests = fingerprint.source_fingerprint(files).select("source_file", "sha256")
    counts = ["raw_lines", "staging_lines", "sale_lines", "sale_revenue"]
    joined = digests.join(read, "source_file", "full").join(kept, "source_file", "left").fillna(0, counts)
    return joined.select("source_file", "sha256", *counts[:3], F.col("sale_revenue").cast("decimal(38,4)").alias("sale_revenue"))


def model_with_manifest(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The manifest of the model of ``folder`` under ``root``, as stored with it.
    The model is built unless the stored one was made from the files as they are now."""
    version = files_version(spark, [f"{folder.rstrip('/')}/{t}.parquet" for t in ledger.TABLES])
    if model_store.has_model(spark, root) and model_store.model_source(spark, root) == version:
        return model_store.read_beside(spark, root, MANIFEST)
    raw = contract.raw_lines(ledger.invoice_lines(spark, folder), ledger.sheet_headers(spark, folder))
    staged = store_lines(cleaning.staging_with_copies(raw), "staging")
    manifest = workbook_manifest(ledger.workbook_files(spark, folder), raw, staged)
    model_store.load_model(model_tables(staged), root, version, beside={MANIFEST: manifest})
    return model_store.read_beside(spark, root, MANIFEST)
