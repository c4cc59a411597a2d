"""Streaming jobs over a folder of tables.

Each job runs its streams to completion over what has landed (``availableNow``)
in a fresh folder under the session's checkpoint root, then returns what the
served tables hold. The same loaders run with a processing-time trigger in
production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from helioflow.plans.tables import current_stored_rows
from helioflow.schemas import FLARES, NOTIFICATIONS, REJECTS, RecordSpec
from helioflow.session import work_dir
from helioflow.sources.tables import Tables
from helioflow.sources.topic import read_topic_stream
from helioflow.streaming import landing
from helioflow.streaming.ingest import feed_ingest_under, read_polls_stream
from helioflow.streaming.loaders import FailingLoader, TableLoader, await_all, loader_for
from helioflow.streaming.reports import (
    FirstSeen,
    UpdatedAggregate,
    class_counts_per_flare,
    class_counts_report,
    hourly_volume,
    partition_ranges,
    under,
)

# Messages per micro-batch when a large backlog is loaded.
BACKFILL_BATCH_MESSAGES = 5000


def _topic_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return read_topic_stream(spark, Tables(spark, data_dir).path("topic_messages"), max_files)


def load_table(spark: SparkSession, data_dir: str, spec: RecordSpec) -> TableLoader:
    """Run one loader over the whole topic and return it for reading."""
    loader = loader_for(spec, work_dir(spark, f"load_{spec.table}"))
    await_all([loader.start(_topic_stream(spark, data_dir))])
    return loader


def flare_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the flare table and serve one current row per flare id."""
    return load_table(spark, data_dir, FLARES).current(spark)


def notification_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the notification table and serve one current row per message id."""
    return load_table(spark, data_dir, NOTIFICATIONS).current(spark)


def flare_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flare messages without an id, which the loader sets apart while it fills the table."""
    return load_table(spark, data_dir, FLARES).rejected(spark).select(*REJECTS.names)


def notification_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications without an id, which the loader sets apart while it fills the table."""
    return load_table(spark, data_dir, NOTIFICATIONS).rejected(spark).select(*REJECTS.names)


def topic_to_both_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both loaders side by side on one topic source, with separate checkpoints; reports
    which message each stored row came from."""
    root = work_dir(spark, "both_tables")
    flares, notes = loader_for(FLARES, root), loader_for(NOTIFICATIONS, root)
    stream = _topic_stream(spark, data_dir)
    await_all([flares.start(stream), notes.start(stream)])

    def sources(loader: TableLoader) -> DataFrame:
        return loader.current(spark, "source_partition", "source_offset").select(
            F.lit(loader.spec.table).alias("target"),
            F.col(loader.spec.key_column).alias("id"),
            F.col("source_partition").alias("partition"),
            F.col("source_offset").alias("offset"),
        )

    return sources(flares).unionByName(sources(notes))


def _segmented_topic(spark: SparkSession, data_dir: str, root: str, max_records: int) -> list[str]:
    staging = os.path.join(root, "_staging")
    landing.land_segments(Tables(spark, data_dir).topic(), staging, max_records, ("partition", "offset"))
    return landing.data_files(spark, staging)


def stream_resume_drill(spark: SparkSession, data_dir: str, spec: RecordSpec) -> DataFrame:
    """Load the topic with a crash inside the first micro-batch, restart from the checkpoint,
    and once more when there is nothing left; serve what the table holds at the end."""
    loader = loader_for(spec, work_dir(spark, f"resume_{spec.table}"), FailingLoader, fail_at={0})
    try:
        await_all([loader.start(_topic_stream(spark, data_dir))])
    except StreamingQueryException:
        pass
    for _ in range(2):
        await_all([loader.start(_topic_stream(spark, data_dir))])
    return loader.current(spark)


def flare_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flare table after a load that was stopped, crashed and restarted."""
    return stream_resume_drill(spark, data_dir, FLARES)


def notification_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification table after a load that was stopped, crashed and restarted."""
    return stream_resume_drill(spark, data_dir, NOTIFICATIONS)


def rate_limited_backfill(
    spark: SparkSession, data_dir: str, max_messages: int = BACKFILL_BATCH_MESSAGES
) -> DataFrame:
    """Load the flare table from the whole topic, at most ``max_messages`` per micro-batch."""
    root = work_dir(spark, "backfill")
    segments = _segmented_topic(spark, data_dir, root, max_messages)
    watched = os.path.join(root, "topic")
    landing.publish(spark, segments, watched)
    loader = loader_for(FLARES, root)
    await_all([loader.start(read_topic_stream(spark, watched, max_files_per_trigger=1))])
    return loader.current(spark)


def topic_replay_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new consumer reads every retained message from the oldest on; per partition, how
    many it read and the offset range."""
    root = work_dir(spark, "replay")
    path, checkpoint = under(root, "partition_ranges")
    agg = UpdatedAggregate(path, ["partition"], checkpoint)
    await_all([agg.start(partition_ranges(_topic_stream(spark, data_dir)))])
    return agg.current(spark).select(
        "partition",
        F.col("messages").cast("bigint").alias("messages"),
        "first_offset",
        "last_offset",
    )


def flare_class_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of accepted flare messages per class letter over the topic stream."""
    root = work_dir(spark, "class_counts")
    path, checkpoint = under(root, "per_flare")
    agg = UpdatedAggregate(path, ["class_letter", "flr_id"], checkpoint)
    await_all([agg.start(class_counts_per_flare(_topic_stream(spark, data_dir)))])
    return class_counts_report(agg.current(spark))


def topic_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages per record-type key and UTC hour, counted as they stream in."""
    root = work_dir(spark, "volume")
    path, checkpoint = under(root, "hourly")
    agg = UpdatedAggregate(path, ["window_start", "key"], checkpoint)
    await_all([agg.start(hourly_volume(_topic_stream(spark, data_dir)))])
    return agg.current(spark).select("window_start", "key", F.col("messages").cast("bigint").alias("messages"))


def flare_first_seen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flare id once, at its first accepted message on the topic."""
    root = work_dir(spark, "first_seen")
    path, checkpoint = under(root, "first_seen")
    job = FirstSeen(path, checkpoint)
    await_all([job.start(_topic_stream(spark, data_dir))])
    return job.emitted(spark)


def query_failure_surfacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both table loaders where the flare loader fails in its first micro-batch; the
    job stops the other query and reports the error instead of hanging on."""
    root = work_dir(spark, "failure")
    flares, notes = loader_for(FLARES, root, FailingLoader, fail_at={0}), loader_for(NOTIFICATIONS, root)
    stream = _topic_stream(spark, data_dir)
    queries = {"solar_data": flares.start(stream), "notifications": notes.start(stream)}
    error = ""
    try:
        await_all(list(queries.values()))
    except StreamingQueryException as e:
        error = str(e).splitlines()[0]
    rows = [
        (name, "failed" if q.exception() is not None else "ended", error if q.exception() is not None else "")
        for name, q in queries.items()
    ]
    return spark.createDataFrame(rows, "query string, status string, error string")


def _polls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_polls_stream(spark, Tables(spark, data_dir).path("feed_polls"))


def scheduled_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed responses, then run the next cycle, which finds none; publishes
    admitted records to a topic and returns the admitted rows of both feeds."""
    tables = Tables(spark, data_dir)
    job = feed_ingest_under(tables.flare_store(), tables.alert_store(), work_dir(spark, "feed_ingest"))
    for _ in range(2):
        await_all([job.start(_polls_stream(spark, data_dir), {"availableNow": True})])
    return job.admitted(spark)


def feed_to_table_stream(spark: SparkSession, data_dir: str, spec: RecordSpec) -> DataFrame:
    """End to end: landed responses are admitted and published to a topic by the ingest
    stream, the loader streams that topic into the table, and readers see the stored
    rows plus the loaded ones, one current row per id."""
    tables = Tables(spark, data_dir)
    root = work_dir(spark, f"feed_to_{spec.table}")
    ingest_job = feed_ingest_under(tables.flare_store(), tables.alert_store(), root)
    await_all([ingest_job.start(_polls_stream(spark, data_dir), {"availableNow": True})])
    loader = loader_for(spec, root)
    await_all([loader.start(read_topic_stream(spark, os.path.join(ingest_job.topic_path, "batch_id=*")))])
    return current_stored_rows(tables.store(spec), spec).unionByName(loader.current(spark))


def feed_to_flare_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flare table after landed flare responses flow through admission, the topic
    and the loader, on top of the stored rows."""
    return feed_to_table_stream(spark, data_dir, FLARES)


def feed_to_notification_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification table after landed notification responses flow through
    admission, the topic and the loader, on top of the stored rows."""
    return feed_to_table_stream(spark, data_dir, NOTIFICATIONS)
