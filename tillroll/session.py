"""Session-level helpers: where durable intermediate data goes, cutting long
lineages, and size-checked broadcasts.

Intermediate tables are written under the folder named by the session's
``spark.checkpoint.dir``, which on a cluster points at shared storage.  Only a
local session without the setting gets a private folder.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension, in rows, that a fact lookup broadcasts to every task.
# Above it the lookup falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000

# Most bytes of stored ledger lines that one task reads.  A line takes some ten bytes in
# Parquet and several hundred where lines are grouped.
LINES_PART_BYTES = 32 * 2**20


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Where neither is set, a session that runs
    in one process gets a private one; on a cluster the job stops, as executors
    would not see each other's files."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not created)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once, store it as Parquet in a fresh folder under the
    checkpoint root and return a frame that reads it back.  This cuts the
    lineage: later actions neither recompute the upstream plan nor depend on
    executors that may have been lost."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def store_lines(df: DataFrame, name: str) -> DataFrame:
    """:func:`materialize` for ledger lines, read back by :func:`read_lines`."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return read_lines(df.sparkSession, path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet table at ``path``, read in parts of at most ``LINES_PART_BYTES``,
    so that a task can group its lines in memory however large the table is.  The
    settings of ``spark`` stay as they are."""
    reader, setting = spark.newSession(), "spark.sql.files.maxPartitionBytes"
    usual, given = reader.conf.getAll, spark.conf.getAll
    for name, value in given.items():
        if usual.get(name) != value:
            reader.conf.set(name, value)
    number, unit = re.match(r"(\d+)\s*([kmgtp]?)", spark.conf.get(setting).lower()).groups()
    reader.conf.set(setting, str(min(int(number) * 1024 ** " kmgtp".index(unit or " "), LINES_PART_BYTES)))
    table = reader.read.parquet(path)
    # The union with no rows makes it a table of ``spark`` again.
    none = spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema])
    return none.unionByName(table)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; ``df`` should be
    cheap to count (materialized or aggregated)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_done(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write into folder ``path`` committed (its ``_SUCCESS``
    marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame that arrives in fewer partitions than the cluster has
    task slots (a few large files) over all slots before CPU-heavy row work.
    Inputs that already have enough partitions are returned unchanged, so a
    large scan never pays for the extra shuffle."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of all files at
    ``paths``, which changes with their contents."""
    jvm = spark.sparkContext._jvm
    found = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def rows_version(df: DataFrame | None) -> str:
    """A digest of the rows of ``df``, whatever their order."""
    if df is None:
        return "none"
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()
    return f"{row[0]} {row[1]}"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def new_version_id() -> str:
    """A fresh id that sorts after every id made earlier."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
