"""Connected components of an undirected graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def release_shuffles(df: DataFrame) -> None:
    """Let Spark delete the files of shuffles that no DataFrame needs any more.

    Spark does so when the driver's JVM collects garbage, which a driver with little to do
    seldom does by itself.  Until then the executors' disks hold every step of a loop."""
    jvm = getattr(df.sparkSession, "_jvm", None)
    if jvm is not None:
        jvm.System.gc()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); a component is
    named by its smallest node.

    Alternates two steps until nothing changes: every node first links its larger
    neighbours, then its smaller ones, to the smallest node that it knows.  Chains
    shorten by half each time.  Each step deals the links by node once and takes the
    minimum where they lie, and what a round has shuffled is freed before the next, so
    the disk holds a few copies of the links however many rounds it takes.
    """
    known = F.min("v").over(Window.partitionBy("u"))
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        large = both.select("u", "v", known.alias("least")).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        small = large.select("u", "v", known.alias("least"))
        # A node's smaller neighbours and the node itself all go to the smallest of them.
        edges = (small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u != v")
                 .distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        release_shuffles(edges)
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
