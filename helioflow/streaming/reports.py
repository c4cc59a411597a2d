"""Running reports over the topic stream.

Streaming aggregates run in update mode: each micro-batch appends the groups it
changed to its own ``batch_id=N`` folder, and readers take the newest version
of every group. State lives in the query's checkpoint, so a restart carries the
running totals on.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from helioflow import functions as hf
from helioflow import schemas
from helioflow.operators import envelopes, records
from helioflow.operators.latest import latest_per_key
from helioflow.schemas import FLARES
from helioflow.streaming.loaders import BATCH_COLUMN, batch_path, ensure_dir, read_batches


@dataclass
class UpdatedAggregate:
    """A streaming aggregate kept as appended group versions under ``path``."""

    path: str
    keys: list[str]
    checkpoint: str
    schema: T.StructType | None = None

    def start(self, aggregate: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        ensure_dir(self.path)
        self.schema = aggregate.schema
        path = self.path

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(batch_path(path, batch_id))

        return (
            aggregate.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest version of every group."""
        versions = read_batches(spark, self.path, self.schema)
        return latest_per_key(versions, self.keys, [BATCH_COLUMN]).drop(BATCH_COLUMN)


def accepted_flares(topic_stream: DataFrame, fields: list[str], *keep: str) -> DataFrame:
    """Flare messages with an id, parsed for ``fields``, keeping ``keep`` columns."""
    routed = envelopes.routed(topic_stream, schemas.FLARE_KEY, *keep)
    return records.accepted(records.parse(routed, FLARES, fields), FLARES)


def class_counts_per_flare(topic_stream: DataFrame) -> DataFrame:
    """Running message count and peak score per (class letter, flare id).

    Distinct counts are not available on streams, so the stream keeps one group
    per flare and class; the report sums them per class.
    """
    msgs = accepted_flares(topic_stream, ["flrID", "classType"])
    class_type = F.col("record.classType")
    return msgs.groupBy(
        hf.class_letter(class_type).alias("class_letter"), F.col("record.flrID").alias("flr_id")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(hf.class_score(class_type).cast("float")).alias("max_score"),
    )


def class_counts_report(per_flare: DataFrame) -> DataFrame:
    """Messages, distinct flares and peak score per class letter from the per-flare counts."""
    return per_flare.groupBy("class_letter").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.count(F.lit(1)).cast("bigint").alias("flares"),
        F.max("max_score").cast("double").alias("max_score"),
    )


def hourly_volume(topic_stream: DataFrame) -> DataFrame:
    """Messages per record-type key and UTC hour of message time; late rows still count."""
    decoded = envelopes.decode(topic_stream, "timestamp")
    return decoded.groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("messages")
    )


def partition_ranges(topic_stream: DataFrame) -> DataFrame:
    """Messages read and the offset range seen per topic partition."""
    return topic_stream.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


FIRST_SEEN = T.StructType(
    [
        T.StructField("flr_id", T.StringType()),
        T.StructField("first_partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("first_timestamp", T.TimestampType()),
    ]
)


@dataclass
class FirstSeen:
    """Emits each flare id once, at its lowest-offset message, across restarts.

    Micro-batch ``N`` drops ids that batches before ``N`` already emitted, so a
    replayed batch emits exactly what it emitted the first time. If messages arrive out of
    offset order and a later batch brings a lower offset, it writes a correction, and
    :meth:`emitted` serves the lowest: the result does not depend on how the topic is cut
    into micro-batches or in which order they come.
    """

    path: str
    checkpoint: str

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch.groupBy(F.col("record.flrID").alias("flr_id")).agg(
            F.min(F.struct("offset", "partition", "timestamp")).alias("first")
        )
        firsts = firsts.select(
            "flr_id",
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
            F.col("first.timestamp").alias("first_timestamp"),
        )
        place = F.struct("first_offset", "first_partition")
        earlier = read_batches(spark, self.path, FIRST_SEEN, before=batch_id)
        seen = earlier.groupBy("flr_id").agg(F.min(place).alias("seen"))
        fresh = firsts.join(seen, "flr_id", "left").filter(F.col("seen").isNull() | (place < F.col("seen")))
        fresh.drop("seen").write.mode("overwrite").parquet(batch_path(self.path, batch_id))

    def start(self, topic_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        ensure_dir(self.path)
        msgs = accepted_flares(topic_stream, ["flrID"], "timestamp")
        return (
            msgs.writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def emitted(self, spark: SparkSession) -> DataFrame:
        """One row per flare id: its lowest-offset message so far."""
        row = F.struct("first_offset", "first_partition", "first_timestamp")
        lowest = read_batches(spark, self.path, FIRST_SEEN).groupBy("flr_id").agg(F.min(row).alias("row"))
        return lowest.select("flr_id", "row.first_partition", "row.first_offset", "row.first_timestamp")


def under(root: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders of job ``name`` under ``root``."""
    return os.path.join(root, name), os.path.join(root, "_checkpoints", name)
