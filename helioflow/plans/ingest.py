"""Feed ingest: landed responses to admitted records, topic envelopes and tables.

Every function here reads landed poll rows and the sink tables' keys. See
:mod:`helioflow.operators.admission` for the admission rule and how it is
distributed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow import functions as hf
from helioflow import schemas
from helioflow.operators import admission, envelopes, records
from helioflow.plans.tables import current_stored_rows
from helioflow.schemas import FLARES, NOTIFICATIONS, RecordSpec
from helioflow.session import work_dir
from helioflow.sources.feeds import scan_feed
from helioflow.sources.tables import Tables
from helioflow.streaming.ingest import topic_messages


def canonical_json(text):
    """JSON text with keys sorted and numbers normalised, so that records equal as
    JSON values compare equal; text that cannot be normalised is kept as is."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def admitted_rows(polls: DataFrame, store: DataFrame, spec: RecordSpec) -> DataFrame:
    """The stored version of each admitted id, parsed and derived as table rows."""
    if spec is FLARES:
        candidates = admission.flare_elements(polls).select("poll_id", "pos", "id", "value")
    else:
        candidates = admission.first_flare_notifications(polls).select("poll_id", "pos", "id", "value")
    winners = admission.admitted_versions(candidates, admission.known_ids(store, spec.key_column))
    return records.to_rows(records.parse_stored(winners, spec), spec)


def feed_to_table(polls: DataFrame, store: DataFrame, spec: RecordSpec) -> DataFrame:
    """The table after ingesting ``polls`` on top of ``store``: one current row per id.

    Admitted ids are new by construction, so stored and admitted rows never
    share a key and a union is the merge.
    """
    return current_stored_rows(store, spec).unionByName(admitted_rows(polls, store, spec))


def publish_feed(polls: DataFrame, store: DataFrame, spec: RecordSpec, root: str, topic: str = "solar-flares") -> DataFrame:
    """Publish the new records of one feed under ``root`` and return what was published.

    Messages go to ``topic/<key>``, all on one topic partition, with the poll and position they
    came from; ``report/<key>`` gets the outcome and the admitted count of every poll. The
    admitted records are written first, so that a retry numbers the same rows.
    """
    spark = polls.sparkSession
    key = spec.topic_key
    admit, feed = (
        (admission.admit_flares, schemas.FLARE_FEED)
        if spec is FLARES
        else (admission.admit_notifications, schemas.NOTIFICATION_FEED)
    )
    admitted_path, topic_path, report_path = (os.path.join(root, part, key) for part in ("admitted", "topic", "report"))
    admit(polls, store, "value").write.parquet(admitted_path)
    admitted = spark.read.parquet(admitted_path)
    topic_messages(admitted, key, topic, keep=("poll_id", "pos", "id")).write.parquet(topic_path)
    admission.label_polls(polls.filter(F.col("feed") == F.lit(feed)), admitted).write.parquet(report_path)
    return spark.read.parquet(topic_path).withColumn("pos", F.col("pos").cast("int"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def flare_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed flare-feed responses as poll rows, whatever their status."""
    return scan_feed(Tables(spark, data_dir).feed_polls(), schemas.FLARE_FEED)


def notification_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed notification-feed responses as poll rows, whatever their status."""
    return scan_feed(Tables(spark, data_dir).feed_polls(), schemas.NOTIFICATION_FEED)


def poll_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per array element of every successful response, both feeds."""
    elements = admission.poll_elements(Tables(spark, data_dir).feed_polls())
    return elements.select(
        "feed",
        "poll_id",
        F.col("pos").cast("int").alias("pos"),
        admission.element_id().alias("record_id"),
        "value",
    )


def flare_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new flare elements (first poll wins) with a count per poll; returns what was published."""
    tables = Tables(spark, data_dir)
    root = work_dir(spark, "flare_feed_ingest")
    published = publish_feed(tables.feed_polls(), tables.flare_store(), FLARES, root)
    return published.select("poll_id", "pos", F.col("id").alias("flr_id"))


def notification_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish at most one new flare notification per response with an outcome per poll;
    returns what was published."""
    tables = Tables(spark, data_dir)
    root = work_dir(spark, "notification_feed_ingest")
    published = publish_feed(tables.feed_polls(), tables.alert_store(), NOTIFICATIONS, root)
    return published.select("poll_id", "pos", F.col("id").alias("message_id"))


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed request labelled sent, already noted or failed, stamped with the run time."""
    tables = Tables(spark, data_dir)
    outcomes = admission.poll_outcomes(tables.feed_polls(), tables.flare_store(), tables.alert_store())
    return outcomes.select(
        "poll_id",
        "feed",
        "outcome",
        F.col("admitted").cast("int").alias("admitted"),
        F.current_timestamp().alias("reported_at"),
    )


def feed_to_flare_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flare table after ingesting every landed flare response on top of the store."""
    tables = Tables(spark, data_dir)
    return feed_to_table(tables.feed_polls(), tables.flare_store(), FLARES)


def feed_to_notification_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification table after ingesting every landed notification response."""
    tables = Tables(spark, data_dir)
    return feed_to_table(tables.feed_polls(), tables.alert_store(), NOTIFICATIONS)


def multiplexed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new records of both feeds to one topic as keyed UTF-8 JSON messages, one topic
    partition per record type; returns the messages."""
    tables = Tables(spark, data_dir)
    polls, root = tables.feed_polls(), work_dir(spark, "multiplexed_envelopes")
    flares = publish_feed(polls, tables.flare_store(), FLARES, root)
    notes = publish_feed(polls, tables.alert_store(), NOTIFICATIONS, root)
    return flares.unionByName(notes).select("poll_id", "pos", "key", "value")


def feed_history_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flare id over the whole landed history: first poll, winning position,
    how many polls carried it and how many copies there were."""
    elements = admission.flare_elements(Tables(spark, data_dir).feed_polls()).filter(F.col("id").isNotNull())
    per_poll = elements.groupBy("id", "poll_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("pos").alias("max_pos")
    )
    per_id = per_poll.groupBy("id").agg(
        F.min(F.struct("poll_id", "max_pos")).alias("first"),
        F.count(F.lit(1)).alias("polls_seen"),
        F.sum("copies").alias("copies"),
    )
    return per_id.select(
        F.col("id").alias("flr_id"),
        F.col("first.poll_id").alias("first_poll_id"),
        F.col("first.max_pos").cast("int").alias("pos"),
        F.col("polls_seen").cast("bigint").alias("polls_seen"),
        F.col("copies").cast("bigint").alias("copies"),
    )


def ingest_rerun_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flare ingest run a second time over the same responses, against the store
    the first run left behind; admits nothing."""
    tables = Tables(spark, data_dir)
    polls = tables.feed_polls()
    first_run = admission.admit_flares(polls, tables.flare_store()).select(F.col("id").alias("flr_id"))
    after = tables.flare_store().select("flr_id").unionByName(first_run)
    again = admission.admit_flares(polls, after)
    return again.select("poll_id", F.col("pos").cast("int").alias("pos"), F.col("id").alias("flr_id"))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each newly admitted flare's begin time to the fetch that admitted it."""
    tables = Tables(spark, data_dir)
    elements = admission.flare_elements(tables.feed_polls())
    candidates = elements.select(
        "poll_id", "pos", "id", "fetched_at", hf.text_field(F.col("value"), "beginTime").alias("begin_text")
    )
    winners = admission.admitted_versions(candidates, admission.known_ids(tables.flare_store(), "flr_id"))
    lag = F.floor((F.unix_micros("fetched_at") - F.unix_micros("begin_time")) / F.lit(1_000_000.0))
    return winners.select(
        F.col("id").alias("flr_id"), "poll_id", "fetched_at", hf.feed_time(F.col("begin_text")).alias("begin_time")
    ).withColumn("lag_seconds", lag.cast("bigint"))


def poll_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each flare response repeats ids that earlier responses delivered.

    All counts come from one grouping of the exploded responses by ``(poll_id, id)``
    (empty and failed responses and NULL ids included), so bodies are parsed once and
    the grouping's shuffle is shared by the per-poll and per-id reductions.
    """
    parsed = admission.parse_polls(Tables(spark, data_dir).feed_polls(), schemas.FLARE_FEED)
    items = F.transform(
        F.col(admission.ELEMENTS), lambda x: F.struct(hf.text_field(x, schemas.FLARES.id_field).alias("id"))
    )
    exploded = parsed.select(
        "poll_id",
        F.col(admission.ELEMENTS).isNotNull().alias("valid"),
        F.posexplode_outer(items).alias("pos", "item"),
    ).select("poll_id", "valid", "pos", F.col("item.id").alias("id"))
    grouped = exploded.filter(F.col("poll_id").isNotNull()).groupBy("poll_id", "id").agg(
        F.count("pos").alias("n"), F.max("valid").alias("valid")
    )
    per_poll = grouped.groupBy("poll_id").agg(
        F.max("valid").alias("valid"),
        F.sum("n").alias("elements"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
    )
    # Every branch reads the same grouped columns, so Spark runs the grouping once. Elements
    # without an id say nothing here and would meet on one key: a condition that also reads
    # the count drops them after the grouping.
    named = grouped.filter(F.when(F.col("id").isNotNull(), F.col("n")) > 0)
    first = named.groupBy(F.col("id").alias("first_id")).agg(
        F.min(F.struct("poll_id", "n", "valid")).getField("poll_id").alias("first_poll")
    )
    known = F.col("id").isNotNull() & F.col("valid")
    marked = (
        named.join(first, named["id"].eqNullSafe(first["first_id"]))
        .groupBy("poll_id")
        .agg(
            F.sum(F.when(known & (F.col("poll_id") > F.col("first_poll")), F.col("n")).otherwise(0)).alias("seen_before"),
            F.count_if(known & (F.col("poll_id") == F.col("first_poll"))).alias("new_ids"),
        )
    )
    out = per_poll.filter(F.col("valid")).join(marked, "poll_id", "left")
    return out.select(
        "poll_id",
        F.col("elements").cast("int").alias("elements"),
        F.col("null_ids").cast("int").alias("null_ids"),
        F.coalesce(F.col("seen_before"), F.lit(0)).cast("int").alias("seen_before"),
        F.coalesce(F.col("new_ids"), F.lit(0)).cast("int").alias("new_ids"),
    )


def dropped_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flare id, the later feed versions that first-poll-wins admission never stores.

    Everything is read from one grouping of the elements by ``(id, poll_id)``, so the
    response bodies are parsed once and the grouping's shuffle is shared.
    """
    elements = admission.flare_elements(Tables(spark, data_dir).feed_polls())
    grouped = admission.group_by_poll(
        elements.select("id", "poll_id", "pos", canonical_json(F.col("value")).alias("version"))
    )
    first = grouped.groupBy("id").agg(
        F.min(F.struct("poll_id", F.array_max("copies").getField("version").alias("kept"))).alias("first")
    )
    first = first.select("id", F.col("first.poll_id").alias("first_poll"), F.col("first.kept").alias("kept"))
    versions = (
        grouped.select("id", "poll_id", F.explode("copies.version").alias("version"))
        .groupBy("id", "version")
        .agg(F.max("poll_id").alias("last_poll"))
    )
    later = versions.join(first, "id").filter(
        (F.col("last_poll") > F.col("first_poll")) & (F.col("version") != F.col("kept"))
    )
    return later.groupBy("id").agg(
        F.count(F.lit(1)).alias("later_versions"), F.max("last_poll").alias("last_poll_id")
    ).select(F.col("id").alias("flr_id"), "later_versions", "last_poll_id")


def feed_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flare ids that only the landed feed, or only the topic, holds."""
    tables = Tables(spark, data_dir)
    feed_ids = admission.flare_elements(tables.feed_polls()).select(F.col("id").alias("flr_id"))
    feed_ids = feed_ids.filter(F.col("flr_id").isNotNull()).distinct().withColumn("in_feed", F.lit(True))
    routed = envelopes.routed(tables.topic(), schemas.FLARE_KEY)
    topic_ids = records.parse(routed, FLARES, ["flrID"]).select(F.col("record.flrID").alias("flr_id"))
    topic_ids = topic_ids.filter(F.col("flr_id").isNotNull()).distinct().withColumn("in_topic", F.lit(True))
    both = feed_ids.join(topic_ids, "flr_id", "full_outer")
    return both.filter(F.col("in_feed").isNull() | F.col("in_topic").isNull()).select(
        "flr_id", F.when(F.col("in_feed"), F.lit("feed_only")).otherwise(F.lit("topic_only")).alias("side")
    )


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC day: requests, failures, empty responses, records and the longest body."""
    parsed = admission.parse_polls(Tables(spark, data_dir).feed_polls())
    valid = F.col(admission.ELEMENTS).isNotNull()
    return (
        parsed.groupBy("feed", hf.utc_day(F.col("fetched_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(~valid).alias("failed"),
            F.count_if(valid & (F.size(admission.ELEMENTS) == 0)).alias("empty"),
            F.coalesce(F.sum(F.when(valid, F.size(admission.ELEMENTS))), F.lit(0)).cast("bigint").alias("elements"),
            F.max(F.length("body")).cast("int").alias("max_body_chars"),
        )
    )


def notification_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification-feed elements per message type, showing what the flare-only filter removes."""
    elements = admission.poll_elements(Tables(spark, data_dir).feed_polls(), schemas.NOTIFICATION_FEED)
    typed = elements.select(
        hf.text_field(F.col("value"), "messageType").alias("message_type"),
        hf.text_field(F.col("value"), "messageID").alias("message_id"),
    )
    return typed.groupBy("message_type").agg(
        F.count(F.lit(1)).alias("elements"), F.countDistinct("message_id").alias("ids")
    )


def feed_ingest_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted rows of both feeds together: ``feed, poll_id, pos, id``."""
    tables = Tables(spark, data_dir)
    polls = tables.feed_polls()
    flares = admission.admit_flares(polls, tables.flare_store()).select(
        F.lit(schemas.FLARE_FEED).alias("feed"), "poll_id", "pos", "id"
    )
    notes = admission.admit_notifications(polls, tables.alert_store()).select(
        F.lit(schemas.NOTIFICATION_FEED).alias("feed"), "poll_id", "pos", "id"
    )
    return flares.unionByName(notes).withColumn("pos", F.col("pos").cast("int"))
