"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import job_dir


def connected_components(links: DataFrame) -> DataFrame:
    """links: ``a`` and ``b``, in any direction, repeats allowed. Returns each linked node with its
    component, the smallest node it reaches.

    Every round hangs the larger neighbours of each node, then its smaller ones, on the smallest of them, which
    shortens long chains by half or more; it ends when nothing changes. Each round's links are written
    to the shared folder, so that lineage stays short. Nodes without links don't appear.
    """
    spark = links.sparkSession
    out = job_dir(spark, "components")
    step = 0

    def written(table: DataFrame) -> tuple[DataFrame, tuple]:
        nonlocal step
        step += 1
        table.write.parquet(f"{out}/{step}")
        table = spark.read.parquet(f"{out}/{step}")
        return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, seen = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Larger neighbours of each node go to the smallest of its neighbours and itself.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Then each node and its smaller neighbours go to the smallest of these.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges, now = written(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        if now == seen:
            break
        seen = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
