"""Scheduled feed ingest: landed responses in, admitted records out to the topic.

A stream over the landed-response folder runs once per poll cycle (every 60
seconds) or, for a backfill, over everything landed and stops. Each
micro-batch admits records as :mod:`helioflow.operators.admission` describes,
treating ids stored in the sink tables and ids that earlier micro-batches
published as known, and publishes them as topic messages. Responses must land
in poll order for the first-poll-wins rule to hold across micro-batches.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from helioflow import schemas
from helioflow.operators import admission, envelopes
from helioflow.operators.ordered import with_earlier
from helioflow.sources.topic import bounded, stream_location
from helioflow.streaming.loaders import BATCH_COLUMN, Connector, batch_path, ensure_dir, read_batches

POLL_CYCLE = "60 seconds"

# All records of one type go to one topic partition.
PARTITION_OF = {schemas.NOTIFICATION_KEY: 0, schemas.FLARE_KEY: 1}

ADMITTED = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
    ]
)


def with_offsets(admitted: DataFrame, first: int = 0) -> DataFrame:
    """Add ``offset``: consecutive numbers from ``first`` in order of poll, then position."""
    numbered = with_earlier(admitted, ["poll_id", "pos"], before=("sum", F.lit(1)))
    return numbered.withColumn("offset", F.lit(first) + F.coalesce("before", F.lit(0))).drop("before")


def topic_messages(admitted: DataFrame, key: str, topic: str, first: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Admitted elements as messages with the broker schema, numbered from offset ``first``;
    columns named in ``keep`` stay in front."""
    encoded = envelopes.encode(with_offsets(admitted, first), key)
    return encoded.select(
        *keep,
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.lit(PARTITION_OF[key]).alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


@dataclass
class FeedIngest:
    """Admit and publish records of both feeds from a stream of landed responses.

    With ``broker``, messages go there instead of to files. A micro-batch that is repeated
    after a failure may then publish messages twice; the tables keep one row per id.
    """

    flare_store: DataFrame
    alert_store: DataFrame
    admitted_path: str
    topic_path: str
    checkpoint: str
    topic: str = "solar-flares"
    broker: Connector | None = None
    #: Offset of the first message, behind what the topic already holds.
    first_offset: int = 0

    def _known(self, spark: SparkSession, batch_id: int, feed: str, store: DataFrame, key: str) -> DataFrame:
        earlier = read_batches(spark, self.admitted_path, ADMITTED, before=batch_id)
        published = earlier.filter(F.col("feed") == F.lit(feed)).select(F.col("id").alias(key))
        return store.select(key).unionByName(published)

    def _next_offset(self, spark: SparkSession, batch_id: int, key: str) -> int:
        """The offset after the last one that earlier micro-batches published; the same on a retry."""
        earlier = read_batches(spark, self.topic_path, schemas.TOPIC, before=batch_id)
        last = earlier.filter(F.col("partition") == PARTITION_OF[key]).agg(F.max("offset")).first()[0]
        return self.first_offset if last is None else last + 1

    def write_batch(self, polls: DataFrame, batch_id: int) -> None:
        spark = polls.sparkSession
        polls = polls.persist()
        try:
            known_notes = self._known(spark, batch_id, schemas.NOTIFICATION_FEED, self.alert_store, "message_id")
            known_flares = self._known(spark, batch_id, schemas.FLARE_FEED, self.flare_store, "flr_id")
            # Notifications of a cycle are handled before its flares.
            notes = admission.admit_notifications(polls, known_notes, "value")
            flares = admission.admit_flares(polls, known_flares, "value")
            admitted = (
                notes.select(F.lit(schemas.NOTIFICATION_FEED).alias("feed"), "poll_id", "pos", "id", "value")
                .unionByName(flares.select(F.lit(schemas.FLARE_FEED).alias("feed"), "poll_id", "pos", "id", "value"))
                .persist()
            )
            try:
                is_note = F.col("feed") == F.lit(schemas.NOTIFICATION_FEED)
                note_key, flare_key = schemas.NOTIFICATION_KEY, schemas.FLARE_KEY
                messages = topic_messages(
                    admitted.filter(is_note), note_key, self.topic, self._next_offset(spark, batch_id, note_key)
                ).unionByName(
                    topic_messages(admitted.filter(~is_note), flare_key, self.topic, self._next_offset(spark, batch_id, flare_key))
                )
                if self.broker:
                    self.broker.append(messages.select("key", "value"))
                else:
                    messages.write.mode("overwrite").parquet(batch_path(self.topic_path, batch_id))
                admitted.select("feed", "poll_id", F.col("pos").cast("int").alias("pos"), "id").write.mode(
                    "overwrite"
                ).parquet(batch_path(self.admitted_path, batch_id))
            finally:
                admitted.unpersist()
        finally:
            polls.unpersist()

    def start(self, polls_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """``trigger`` defaults to one run per poll cycle; pass ``{"availableNow": True}`` to backfill."""
        ensure_dir(self.admitted_path)
        ensure_dir(self.topic_path)
        return (
            polls_stream.writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"processingTime": POLL_CYCLE}))
            .start()
        )

    def admitted(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.admitted_path, ADMITTED).drop(BATCH_COLUMN)

    def published(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.topic_path, schemas.TOPIC).drop(BATCH_COLUMN)


def feed_ingest_under(flare_store: DataFrame, alert_store: DataFrame, root: str, **more) -> FeedIngest:
    """A feed ingest whose outputs and checkpoint live under ``root``."""
    return FeedIngest(
        flare_store=flare_store,
        alert_store=alert_store,
        admitted_path=os.path.join(root, "admitted"),
        topic_path=os.path.join(root, "topic"),
        checkpoint=os.path.join(root, "_checkpoints", "feed_ingest"),
        **more,
    )


def read_polls_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed poll rows (Parquet with the poll schema) from a folder or file."""
    folder, pattern = stream_location(spark, path)
    reader = bounded(spark.readStream.schema(schemas.FEED_POLLS), max_files_per_trigger)
    return (reader.option("pathGlobFilter", pattern) if pattern else reader).parquet(folder)
