"""Single pipeline steps as jobs over the tables, for inspecting what each step does.

The topic-to-table pipeline is route -> parse -> flatten -> project -> derive ->
conform -> keep latest; ingest is status filter -> explode -> type filter ->
first element -> id filter -> anti join -> encode. Each function here stops
after one step, over the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow import functions as hf
from helioflow import schemas
from helioflow.operators import admission, envelopes, records
from helioflow.schemas import FLARES, NOTIFICATIONS, RecordSpec
from helioflow.session import work_dir
from helioflow.sinks import tables as sinks
from helioflow.sources.tables import Tables
from helioflow.sources.topic import read_topic_stream
from helioflow.streaming.ingest import topic_messages
from helioflow.streaming.loaders import await_all


def _routed(spark: SparkSession, data_dir: str, spec: RecordSpec) -> DataFrame:
    return envelopes.routed(Tables(spark, data_dir).topic(), spec.topic_key)


def route_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded topic messages whose key is exactly ``data``."""
    return _routed(spark, data_dir, FLARES)


def route_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded topic messages whose key is exactly ``notifications``."""
    return _routed(spark, data_dir, NOTIFICATIONS)


def _flattened(spark: SparkSession, data_dir: str, spec: RecordSpec) -> DataFrame:
    parsed = records.parse(_routed(spark, data_dir, spec), spec)
    return parsed.select("partition", "offset", "record.*")


def flare_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flare message parsed against the fixed flare schema, fields as columns."""
    return _flattened(spark, data_dir, FLARES)


def notification_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every notification message parsed against the fixed notification schema."""
    return _flattened(spark, data_dir, NOTIFICATIONS)


def flare_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flare records with an id, kept fields renamed and typed, before deriving."""
    parsed = records.accepted(records.parse_stored(_routed(spark, data_dir, FLARES), FLARES), FLARES)
    r = F.col("record")
    return parsed.select(
        "partition",
        "offset",
        r.flrID.alias("flr_id"),
        hf.feed_time(r.beginTime).alias("begin_time"),
        hf.feed_time(r.endTime).alias("end_time"),
        hf.feed_time(r.peakTime).alias("peak_time"),
        r.classType.alias("class_type"),
        r.sourceLocation.alias("source_location"),
        r.activeRegionNum.alias("active_region_num"),
        r.link.alias("link"),
    )


def notification_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification records with an id, kept fields renamed and typed, body unchanged."""
    parsed = records.accepted(
        records.parse_stored(_routed(spark, data_dir, NOTIFICATIONS), NOTIFICATIONS), NOTIFICATIONS
    )
    r = F.col("record")
    return parsed.select(
        "partition",
        "offset",
        r.messageID.alias("message_id"),
        r.messageURL.alias("message_url"),
        hf.feed_time(r.messageIssueTime).alias("message_issue_time"),
        r.messageBody.alias("message_body"),
    )


def non_null_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flare messages that carry an id and so can be stored."""
    parsed = records.parse(_routed(spark, data_dir, FLARES), FLARES, ["flrID"])
    return records.accepted(parsed, FLARES).select("partition", "offset", F.col("record.flrID").alias("flr_id"))


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted flare message as a typed table row with its offset, before the
    latest row per id is chosen."""
    routed = envelopes.routed(Tables(spark, data_dir).topic(), FLARES.topic_key)
    return records.to_rows(records.parse_stored(routed, FLARES), FLARES, "partition", "offset")


def feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three time texts of every flare message with the instants they parse to."""
    parsed = records.parse(_routed(spark, data_dir, FLARES), FLARES, ["beginTime", "peakTime", "endTime"])
    r = F.col("record")
    return parsed.select(
        "partition",
        "offset",
        r.beginTime.alias("begin_text"),
        hf.feed_time(r.beginTime).alias("begin_time"),
        r.peakTime.alias("peak_text"),
        hf.feed_time(r.peakTime).alias("peak_time"),
        r.endTime.alias("end_text"),
        hf.feed_time(r.endTime).alias("end_time"),
    )


def flare_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in seconds of every accepted flare message."""
    rows = conform_to_table(spark, data_dir)
    return rows.select("partition", "offset", "flr_id", "duration")


def flare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class letter and score of every accepted flare message."""
    rows = conform_to_table(spark, data_dir)
    return rows.select("partition", "offset", "flr_id", "class_type", "class_letter", "class_type_encoded")


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extracted summary of every accepted notification message."""
    routed = envelopes.routed(Tables(spark, data_dir).topic(), NOTIFICATIONS.topic_key)
    rows = records.to_rows(records.parse_stored(routed, NOTIFICATIONS), NOTIFICATIONS, "partition", "offset")
    return rows.select("partition", "offset", "message_id", "message_body")


def poll_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of either feed that returned status 200."""
    polls = Tables(spark, data_dir).feed_polls()
    return polls.filter(F.col("status") == 200).select("poll_id", "feed", "fetched_at", "status", "body")


def notification_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of successful notification responses whose type is exactly ``FLR``."""
    elements = admission.poll_elements(Tables(spark, data_dir).feed_polls(), schemas.NOTIFICATION_FEED)
    typed = elements.select(
        "poll_id",
        F.col("pos").cast("int").alias("pos"),
        hf.text_field(F.col("value"), "messageType").alias("message_type"),
        hf.text_field(F.col("value"), "messageID").alias("message_id"),
    )
    return typed.filter(F.col("message_type") == F.lit(schemas.FLARE_MESSAGE_TYPE))


def first_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful notification response, its first flare notification by position."""
    firsts = admission.first_flare_notifications(Tables(spark, data_dir).feed_polls())
    return firsts.select("poll_id", F.col("pos").cast("int").alias("pos"), F.col("id").alias("message_id"), "value")


def admitted_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flare elements admitted per successful flare response, repeats included, 0 when none."""
    tables = Tables(spark, data_dir)
    polls = tables.feed_polls()
    counts = admission.admit_flares(polls, tables.flare_store()).groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    valid = admission.valid_polls(polls, schemas.FLARE_FEED).select("poll_id")
    return valid.join(counts, "poll_id", "left").select(
        "poll_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("admitted")
    )


def stored_key_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored key of both tables as text, one row per table and distinct key."""
    tables = Tables(spark, data_dir)
    flares = admission.known_ids(tables.flare_store(), "flr_id").select(F.lit(FLARES.table).alias("table"), "id")
    notes = admission.known_ids(tables.alert_store(), "message_id").select(
        F.lit(NOTIFICATIONS.table).alias("table"), "id"
    )
    return flares.unionByName(notes)


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the admitted records of both feeds to a landed-file topic with the broker
    schema, all records of one type on one partition; returns what the topic holds."""
    tables = Tables(spark, data_dir)
    polls = tables.feed_polls()
    notes = topic_messages(
        admission.admit_notifications(polls, tables.alert_store(), "value"), schemas.NOTIFICATION_KEY, "solar-flares"
    )
    flares = topic_messages(admission.admit_flares(polls, tables.flare_store(), "value"), schemas.FLARE_KEY, "solar-flares")
    folder = os.path.join(work_dir(spark, "publish"), "topic")
    notes.unionByName(flares).write.parquet(folder)
    return spark.read.schema(schemas.TOPIC).parquet(folder)


def topic_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic as a stream from its oldest message and land what arrives,
    decoded, through the exactly-once file sink."""
    root = work_dir(spark, "subscribe")
    stream = read_topic_stream(spark, Tables(spark, data_dir).path("topic_messages"))
    out = os.path.join(root, "messages")
    query = (
        envelopes.decode(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start(out)
    )
    await_all([query])
    return spark.read.parquet(out)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the namespace and both Snappy Parquet sink tables (idempotently), load the
    stored rows into them, and list them with their row counts."""
    root = work_dir(spark, "catalog")
    database = f"helioflow_{os.path.basename(root).replace('-', '_')}"
    sinks.create_tables(spark, database, root)
    sinks.create_tables(spark, database, root)
    tables = Tables(spark, data_dir)
    tables.flare_store().write.insertInto(f"{database}.{FLARES.table}")
    tables.alert_store().write.insertInto(f"{database}.{NOTIFICATIONS.table}")
    counts = [
        (name, spark.table(f"{database}.{name}").count()) for name in (FLARES.table, NOTIFICATIONS.table)
    ]
    return spark.createDataFrame(counts, "table string, rows bigint")


def serving_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both current-row views and report how many rows each serves to SQL."""
    from helioflow.plans.tables import register_views

    tables = Tables(spark, data_dir)
    register_views(spark, tables.flare_store(), tables.alert_store())
    return spark.sql(
        f"SELECT '{FLARES.table}' AS view, count(*) AS rows FROM {FLARES.table} "
        f"UNION ALL SELECT '{NOTIFICATIONS.table}', count(*) FROM {NOTIFICATIONS.table}"
    )
