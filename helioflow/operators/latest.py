"""Keep one current row per key: the row with the highest ordering values.

Expressed as ``row_number() = 1`` so that Spark plans a partial group limit
before the shuffle: every map task forwards at most one row per key, which keeps
a key that holds a large share of all rows from landing in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``, descending.

    Ties between identical rows collapse; NULL ordering values sort last.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    window = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in cols])
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)
