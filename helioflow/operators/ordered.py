"""What came before each row, over a whole table in one order, without a task for all rows.

The table is dealt into ranges of its order. Each range is summed up in one row, the rows
of ranges are combined into those of 2, 4, 8, ... neighbouring ranges, and every range
takes the few that make up all ranges before it. Only the last step looks at single rows,
inside their range. Neither a long table nor a frequent key ends in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioflow.session import checkpoint_root

_RANGE = "__range"
_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}
_MERGES = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "max": F.greatest,
    "min": F.least,
}


def with_earlier(df: DataFrame, order: list[str], ranges: int | None = None, **earlier: tuple[str, Column]) -> DataFrame:
    """Add, for each name in ``earlier``, an aggregate over all rows before the row.

    ``order`` names columns that together tell rows apart; rows that share all of them
    cannot be dealt to several tasks. NULL sorts first. An aggregate is ``("sum" | "max" |
    "min", value)``; it skips NULL values and is NULL where no row came before. The result
    does not depend on ``ranges``, by default the session's shuffle partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = {name: f"__value_{name}" for name in earlier}
    dealt = df.withColumns({values[name]: value for name, (_, value) in earlier.items()})
    # Boundaries are sampled, so the rows and their range numbers are written down together.
    dealt = dealt.repartitionByRange(n, *order).withColumn(_RANGE, F.spark_partition_id()).checkpoint()

    def summed(rows: DataFrame, *keys: str | Column) -> DataFrame:
        return rows.groupBy(*keys).agg(*[_AGGREGATES[kind](values[name]).alias(values[name]) for name, (kind, _) in earlier.items()])

    per_range = summed(dealt, _RANGE)
    levels = per_range.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(n.bit_length()))))
    levels = levels.withColumn("block", F.expr(f"shiftright({_RANGE}, level)"))
    blocks = summed(levels, "level", "block")
    # The ranges before range r: for each bit of r that is set, the block before r's own.
    wanted = levels.filter("block % 2 = 1").select(_RANGE, "level", (F.col("block") - 1).alias("block"))
    before = summed(wanted.join(blocks, ["level", "block"]), _RANGE)
    before = before.withColumnsRenamed({values[name]: f"__before_{name}" for name in earlier})
    inside = Window.partitionBy(_RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = {
        name: _MERGES[kind](F.col(f"__before_{name}"), _AGGREGATES[kind](values[name]).over(inside))
        for name, (kind, _) in earlier.items()
    }
    return dealt.join(before, _RANGE, "left").select(*df.columns, *[value.alias(name) for name, value in found.items()])


def with_run(df: DataFrame, keys: list[str], at: str, same_as: Column | None, ranges: int | None = None) -> DataFrame:
    """Find runs: rows of equal ``keys``, neighbours by ``at``, whose value ``same_as`` is equal.

    Adds ``run``, the ``at`` of the run's first row, and ``previous_run``, that of the run
    before it with the same keys (NULL for the first), filled on the first row of a run only.
    ``keys`` and ``at`` together tell rows apart. NULL equals NULL.
    """
    order = [*keys, at]
    marked = df.withColumn("__same", same_as)
    marked = with_earlier(marked, order, ranges, __last=("max", F.struct(*order, "__same")))
    same_keys = _equal("__last", keys)
    starts = ~(same_keys & F.col("__last.__same").eqNullSafe(F.col("__same")))
    marked = marked.withColumn("__starts", F.coalesce(starts, F.lit(True))).drop("__last", "__same")
    marked = with_earlier(marked, order, ranges, __begun=("max", F.when(F.col("__starts"), F.struct(*order))))
    begun = F.when(_equal("__begun", keys), F.col(f"__begun.{at}"))
    run = F.when(F.col("__starts"), F.col(at)).otherwise(begun)
    return marked.select(*df.columns, run.alias("run"), F.when(F.col("__starts"), begun).alias("previous_run"))


def _equal(struct: str, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{struct}.{k}").eqNullSafe(F.col(k)) for k in keys], F.col(struct).isNotNull())


def latest_before(asked: DataFrame, facts: DataFrame, at: str, ranges: int | None = None) -> DataFrame:
    """As-of join: for each time in ``asked``, the latest fact at or before it.

    ``facts`` has columns ``at`` and ``fact`` (a struct); of several facts at one time the
    smallest counts. Adds ``fact_at`` and ``fact`` to the rows of ``asked``, NULL where no
    fact came before. Times meet as single rows, so a busy day or instant is no hot spot.
    """
    times = facts.filter(F.col(at).isNotNull()).select(at, F.struct(F.col(at).alias("at"), "fact").alias("known"), F.lit(False).alias("asked"))
    times = times.unionByName(asked.filter(F.col(at).isNotNull()).select(at, F.lit(True).alias("asked")), allowMissingColumns=True)
    times = times.groupBy(at).agg(F.min("known").alias("known"), F.max("asked").alias("asked"))
    times = with_earlier(times, [at], ranges, last=("max", F.col("known"))).filter("asked")
    latest = times.select(at, F.coalesce("known", "last").alias("__known"))
    return asked.join(latest, at, "left").select(*asked.columns, F.col("__known.at").alias("fact_at"), F.col("__known.fact").alias("fact"))
