"""Surrogate keys and checked dimension lookups.

Dense keys 1..N in ascending code-point order of a natural key are assigned
without a single-task global sort: the distinct values are dealt into ordered
ranges, which are stored so that every later step sees the same ones, numbered
inside each range, and shifted by the running total of the smaller ranges.
Spark compares strings by UTF-8 bytes, which is code-point order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import BROADCAST_MAX_ROWS, materialize

# Target number of distinct values numbered by one task.
KEYS_PER_BUCKET = 1_000_000


def dense_keys(
    values: DataFrame, col: str, key: str, per_bucket: int = KEYS_PER_BUCKET, n: int | None = None
) -> DataFrame:
    """Add ``key`` = 1..N to ``values`` (one row per distinct non-null
    ``col``) in ascending order of ``col``.  ``values`` is stored first, unless its
    row count ``n`` is given and one task can number them, in which case it should
    be cheap and deterministic to recompute (an aggregate of a stored table)."""
    if n is None:
        values = materialize(values, "keys")
        n = values.count()
    buckets = math.ceil(n / per_bucket)
    if buckets > 1:
        ranged = values.repartitionByRange(buckets, col)
        bucketed = materialize(ranged.withColumn("_bucket", F.spark_partition_id()), "ranged-keys")
    else:
        bucketed = values.withColumn("_bucket", F.lit(0))
    numbered = bucketed.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(col)))
    # One row per range, so one for about a million keys.
    offsets = (
        numbered.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_bucket", "_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(key, (F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_bucket", "_rank", "_offset")
    )


def require_unique(dim: DataFrame, natural: str) -> None:
    """Stop when a natural key stands on more than one row of ``dim``."""
    repeated = dim.groupBy(natural).count().where("count > 1").first()
    if repeated is not None:
        raise ValueError(f"dimension key {natural} repeats: {repeated[0]}")


def lookup_many_to_one(
    fact: DataFrame,
    dim: DataFrame,
    natural: str,
    value: str,
    default: int | None = None,
    spread_by: str | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    dim_rows: int | None = None,
) -> DataFrame:
    """Left lookup of ``value`` by ``natural``; a repeated natural key in the
    dimension fails the job, and unmatched rows get ``default``.  ``dim`` should
    be a stored table: joined as it is, its keys can be split when many fact rows
    share one.

    A dimension of at most ``max_broadcast_rows`` rows (``dim_rows``, or
    counted first) is broadcast.  Otherwise both sides shuffle on the key; fact rows whose key is
    null cannot match, so they are spread over partitions by ``spread_by``
    instead of landing together in the partition of the null key."""
    require_unique(dim, natural)
    checked = dim.select(natural, value)
    small = (dim.count() if dim_rows is None else dim_rows) <= max_broadcast_rows
    fill = F.coalesce(F.col(value), F.lit(default)) if default is not None else F.col(value)
    if small:
        joined = fact.join(F.broadcast(checked), natural, "left")
        return joined.withColumn(value, fill)
    if spread_by is None:
        return fact.join(checked, natural, "left").withColumn(value, fill)
    # Absent keys can never match (the dimension side says not absent), so
    # their probe value only serves to spread them over partitions.
    probe = F.coalesce(F.col(natural), F.col(spread_by).cast("string"))
    keyed_fact = fact.withColumn("_probe", probe).withColumn("_absent", F.col(natural).isNull())
    keyed_dim = checked.select(
        F.col(natural).alias("_probe"), F.lit(False).alias("_absent"), F.col(value)
    )
    return (
        keyed_fact.join(keyed_dim, ["_probe", "_absent"], "left")
        .withColumn(value, fill)
        .drop("_probe", "_absent")
    )
