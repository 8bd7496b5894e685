"""Connected components of a graph that only Spark can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder

#: Edges for each task: small graphs take few tasks, and leave few files.
TASK_EDGES = 1 << 15


def components(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is
    named after its least node.

    ``known`` is an earlier result, to which the edges are added.

    Each round first links all greater neighbours of a node to the least one
    among its neighbours and itself, then does the same with the lesser ones,
    until every node hangs on its component's least node.  That takes a number
    of rounds that grows with the logarithm of the longest path.  Rounds are
    written to the checkpoint folder; nothing is gathered per node.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")
    if known is not None:
        edges = edges.select("a", "b").unionByName(known.select(F.col("node").alias("a"), F.col("component").alias("b")))
    # Links go from a node to a lesser one.
    edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{folder}/0")
    turn = 0
    while True:
        down = spark.read.parquet(f"{folder}/{turn}")
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Done if no node has two links, or one and is linked to.
        if down.select("a", F.lit(1).alias("n")).unionByName(down.select(F.col("b").alias("a"), F.lit(0).alias("n")).distinct()).groupBy("a").agg(
                F.count("*").alias("rows"), F.sum("n").alias("links")).where("rows > 1 AND links > 0").isEmpty():
            break
        tasks = 1 + down.count() // TASK_EDGES
        # Star of the greater neighbours:
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a").coalesce(tasks)
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().coalesce(tasks))
        # Star of the lesser neighbours, the node itself among them:
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").coalesce(tasks).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where(F.col("a") != F.col("b")).distinct())
        turn += 1
        small.coalesce(tasks).write.parquet(f"{folder}/{turn}")
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
