"""Connected components of a graph of 64-bit node keys by alternating star contraction.

Each round hangs larger neighbours, then smaller ones, on the smallest neighbour.
Both steps are grouped minimums, combined before their shuffle, and joins that
adaptive execution can split, so a node with very many links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioflow.session import checkpoint_root


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link; ``root`` is the component's smallest node.

    ``edges`` has columns ``a, b``; direction, repeats and loops do not matter. Roots
    are nodes too but have no row of their own.
    """
    checkpoint_root(edges.sparkSession)
    graph = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct().checkpoint()
    while not _is_stars(graph):
        both = graph.union(graph.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").filter("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        graph = small.union(least.select("u", F.col("least").alias("v"))).distinct().checkpoint()
    return graph.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _is_stars(graph: DataFrame) -> bool:
    """Whether every node either hangs on one root or is a root."""
    ends = graph.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        graph.select("v", F.lit(0), F.lit(1))
    )
    tangled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up + down > 1")
    return tangled.isEmpty()
