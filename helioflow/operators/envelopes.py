"""Topic envelopes: decode, route by record-type key, and encode for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioflow import schemas


def decode(topic: DataFrame, *keep: str) -> DataFrame:
    """Key and value as UTF-8 text next to partition and offset; other broker
    metadata is dropped unless named in ``keep``."""
    return topic.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
        *keep,
    )


def route(decoded: DataFrame, key: str) -> DataFrame:
    """Messages whose key is exactly ``key`` (case- and space-sensitive)."""
    return decoded.filter(F.col("key") == F.lit(key))


def routed(topic: DataFrame, key: str, *keep: str) -> DataFrame:
    """Decoded messages of one record type, routed on the raw key bytes.

    Comparing the UTF-8 bytes is the same test as comparing the decoded text, and
    a Parquet scan can take it as a pushed filter.
    """
    raw = topic.filter(F.col("key") == F.lit(bytearray(key.encode("utf-8"))))
    return decode(raw, *keep)


def unrouted(decoded: DataFrame) -> DataFrame:
    """Messages that no route takes: NULL keys and keys other than the two types."""
    routed = F.col("key").isin(schemas.FLARE_KEY, schemas.NOTIFICATION_KEY)
    return decoded.filter(F.col("key").isNull() | ~routed).select("partition", "offset", "key")


def encode(records: DataFrame, key: str, value: str = "value") -> DataFrame:
    """Tag JSON records with a record-type key, both as UTF-8 bytes."""
    return records.withColumn("key", F.encode(F.lit(key), "UTF-8")).withColumn(
        "value", F.encode(F.col(value), "UTF-8")
    )
