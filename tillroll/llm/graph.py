"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to by any
    path, for every node of ``links`` (``a, b``, in any order).

    Alternates two steps that keep the components and flatten them: every node
    sends its larger, then its smaller neighbours to the smallest one.  Links
    are counted and joined, never gathered by node.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("a")).distinct()
            return links.unionByName(roots.withColumn("b", F.col("a"))).toDF("node", "component")
        before = now
