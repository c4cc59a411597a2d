"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, text, label`` of at most ``most_rows`` documents for each label 0 and 1.

    Chosen by a hash of the key, so a larger table gives another fair sample of the same
    size. NULL keys and labels are left out; a key with several labels takes the largest.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    chosen = [known.filter(F.col("label") == y).orderBy(F.xxhash64(key), key).limit(most_rows) for y in (0, 1)]
    wanted = chosen[0].union(chosen[1])
    # At most 2 * most_rows pairs of key and label.
    return docs.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(wanted), key)


def held_out(key: str, parts: int, part: int):
    """Whether a row belongs to the part of keys (by CRC-32 of the key as text) kept from training."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))
