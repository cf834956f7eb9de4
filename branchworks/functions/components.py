"""Connected components of a large edge table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchworks.session import cut_lineage


def _stars(edges: DataFrame) -> DataFrame:
    """One contraction step on edges (node, low) with low < node.

    Every node's larger neighbours, then its smaller ones, are tied to the smallest node it knows.
    Both steps keep the components and shorten the paths to each component's smallest node.
    """
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    up = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    up = up.where("node <> low").distinct()
    least = up.groupBy("node").agg(F.min("low").alias("least"))
    down = up.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return down.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) of every node that is not itself a root.

    ``edges`` has two columns of comparable type, in any order and with repeats; loops and edges with a
    null end are ignored. Rounds are logarithmic in the longest path; each is cut by a checkpoint.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges, before = cut_lineage(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("low").alias("root"))
        edges, before = cut_lineage(_stars(edges)), state
