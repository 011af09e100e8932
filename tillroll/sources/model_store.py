"""Storing and reopening the model tables, and exporting the star.

Tables are written by name with their declared types as Parquet folders.  A
constraint gate runs before anything is written, so a model with a broken
key or a null in a required column is never stored.  Counts are taken from
the stored copies, read back, not from the plans that produced them.

A model folder holds numbered loads, ``<root>/loads/<load id>/<table>``.  A
load replaces the whole model by adding a newer load and committing it with a
marker written after all seven tables; readers open the newest committed load.
Nothing is deleted, and a reader never sees a half-written model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.checks import ModelGateError, table_constraints
from tillroll.schemas import MODEL_TABLES, STAR_TABLES, cast_to, schema_of
from tillroll.session import child_names, new_version_id, read_lines, write_done
from tillroll.sources.csv_io import read_csv, write_csv
from tillroll.operators.star import Star


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _committed_loads(spark: SparkSession, root: str) -> list[str]:
    base = f"{root.rstrip('/')}/loads"
    return [f"{base}/{n}" for n in child_names(spark, base) if write_done(spark, f"{base}/{n}/_committed")]


def has_model(spark: SparkSession, root: str) -> bool:
    return bool(_committed_loads(spark, root))


def current_load(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed load under the model folder ``root``."""
    committed = _committed_loads(spark, root)
    if not committed:
        raise FileNotFoundError(f"no committed model under {root}")
    return committed[-1]


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(schema_of(table)).parquet(table_path(current_load(spark, root), table))


def read_model(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven stored model tables, by name."""
    return {t: read_table(spark, root, t) for t in MODEL_TABLES}


def star_of(model: dict[str, DataFrame]) -> Star:
    return Star(*(model[t] for t in STAR_TABLES))


def require_constraints(report: DataFrame) -> None:
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        raise ModelGateError("constraint violations: " + "; ".join(f"{r.rule_name}={r.violations}" for r in bad))


def count_rows(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """(table_name, row_count) of stored tables, counted from storage."""
    parts = [
        read_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_model(
    tables: dict[str, DataFrame], root: str, source: str | None = None, beside: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Check the declared constraints, then replace all seven tables under
    ``root``; returns each stored table's row count, read back.  ``source``, a
    digest of what the tables were made from, and the tables ``beside`` are
    published with them."""
    typed = {t: cast_to(tables[t], t) for t in MODEL_TABLES}
    require_constraints(table_constraints(typed))
    spark = next(iter(typed.values())).sparkSession
    load = f"{root.rstrip('/')}/loads/{new_version_id()}"
    for t in MODEL_TABLES:
        typed[t].write.parquet(table_path(load, t))
    for name, df in (beside or {}).items():
        df.write.parquet(table_path(load, name))
    marker = spark.createDataFrame([(source,)], "source string")
    marker.coalesce(1).write.option("ignoreNullFields", "false").json(f"{load}/_committed")
    return count_rows(spark, root, MODEL_TABLES)


def read_beside(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table that the current load was stored with."""
    return read_lines(spark, table_path(current_load(spark, root), name))


def model_source(spark: SparkSession, root: str) -> str | None:
    """The ``source`` that the current load was stored with."""
    return spark.read.schema("source string").json(f"{current_load(spark, root)}/_committed").first()["source"]


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row-count manifest of the stored tables other than the audit."""
    return count_rows(spark, root, [t for t in MODEL_TABLES if t != "cleaning_audit"])


def star_export(spark: SparkSession, model_root: str, out: str) -> DataFrame:
    """Each star table as a headed CSV folder under the new folder ``out``;
    the count manifest (rows written, counted by reading the CSV back) is
    written last."""
    counts = []
    for t in STAR_TABLES:
        path = table_path(out, t)
        write_csv(read_table(spark, model_root, t), path)
        counts.append(
            read_csv(spark, path, schema_of(t))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(t).alias("table_name"), "row_count")
        )
    manifest = reduce(lambda a, b: a.unionByName(b), counts)
    manifest.coalesce(1).write.json(f"{out.rstrip('/')}/_manifest")
    return spark.read.schema("table_name string, row_count bigint").json(f"{out.rstrip('/')}/_manifest")
