"""Connected components of a bipartite graph by repeated min-label propagation.

Nodes on the left (here flares) link through shared right-hand keys (here
linked activities). Each round sends every left node's label to its keys and
back, keeping the smallest, then lets every node take its label's label
(pointer jumping), which shortens long chains by half each round; rounds repeat
until no label changes. Every round is a few joins and grouped ``min``
aggregates, combined map-side, so a key shared by very many nodes is reduced per
task before its shuffle. Lineage is cut after each round with a reliable
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioflow.session import checkpoint_root


def propagate_min_labels(edges: DataFrame, node: str, key: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` holds distinct ``(node, key)`` pairs. Returns ``node, label``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.select(node, key).distinct().checkpoint()
    labels = edges.select(node).distinct().withColumn("label", F.col(node))
    while True:
        key_labels = edges.join(labels, node).groupBy(key).agg(F.min("label").alias("label"))
        pulled = edges.join(key_labels, key).groupBy(node).agg(F.min("label").alias("pulled"))
        merged = labels.join(pulled, node, "left").select(
            node,
            F.col("label").alias("previous"),
            F.least(F.col("label"), F.coalesce(F.col("pulled"), F.col("label"))).alias("label"),
        )
        hops = merged.select(F.col(node).alias("label"), F.col("label").alias("hop"))
        step = (
            merged.join(hops, "label", "left")
            .select(node, "previous", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = step.filter(F.col("label") < F.col("previous")).count()
        labels = step.select(node, "label")
        if changed == 0:
            return labels
