"""Flare chains: flares connected through shared linked activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow.operators.graph import propagate_min_labels
from helioflow.plans.analytics import _winning_activities


def flare_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flare with linked activities, its chain (smallest flare id in it), the
    chain's size and how many distinct activities the chain references."""
    edges = _winning_activities(spark, data_dir).select("flr_id", "activity_id")
    labels = propagate_min_labels(edges, "flr_id", "activity_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("chain_size"))
    acts = (
        edges.join(labels, "flr_id")
        .groupBy("label")
        .agg(F.countDistinct("activity_id").alias("activities"))
    )
    return (
        labels.join(sizes, "label")
        .join(acts, "label")
        .select(
            "flr_id",
            F.col("label").alias("chain_id"),
            F.col("chain_size").cast("bigint").alias("chain_size"),
            F.col("activities").cast("bigint").alias("activities"),
        )
    )
