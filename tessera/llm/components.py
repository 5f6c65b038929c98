"""Connected components of a link table, by distributed union-find.

Two steps alternate until every component is a star around its smallest node: every node
hooks its larger neighbours to its smallest one, then its smaller ones. Each step is one
aggregation with partial results and one join back, so a node with a third of all links
never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpointed


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete shuffle files that no table needs any more. It does so when the
    driver's JVM collects garbage, which may not happen before a long loop has filled the
    executors' disks."""
    spark.sparkContext._jvm.System.gc()


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the smallest of them and the node itself.

    ``links`` holds (a, b), in both directions if ``larger``, else with b < a."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = links.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = (joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                                 F.struct(F.col("a"), F.col("m").alias("b")))).alias("l"))
                 .select("l.a", "l.b"))
    return moved.where("a <> b")


def _all_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` only and no ``b`` is an ``a`` elsewhere."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("up"), F.lit(False).alias("root")),
        F.struct(F.col("b").alias("node"), F.lit(None).cast("long").alias("up"), F.lit(True).alias("root")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.min("e.up").alias("low"), F.max("e.up").alias("high"),
                                       F.bool_or("e.root").alias("root"))
    return nodes.where("low <> high or (low is not null and root)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while not _all_stars(links):
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"),
                                                                           F.col("a").alias("b")))).alias("l"))
        links = checkpointed(_hook(_hook(both.select("l.a", "l.b"), True), False).distinct())
        release_shuffles(links.sparkSession)
    return (links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("component")),
                                           F.struct(F.col("b").alias("id"), F.col("b").alias("component")))).alias("l"))
            .select("l.id", "l.component").distinct())
