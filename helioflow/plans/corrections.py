"""Jobs that repair what the ingest rules leave behind: open flares, missed notifications, new fields."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow import schemas
from helioflow.operators import admission, records
from helioflow.operators.latest import latest_per_key
from helioflow.plans.tables import merged_rows
from helioflow.schemas import FLARES, NOTIFICATIONS
from helioflow.session import work_dir
from helioflow.sinks.tables import current_rows, stamp
from helioflow.sources.tables import Tables

#: Offset of rows that did not come from the topic; any message about the same id is newer.
NO_OFFSET = -1


def newest_reports(polls: DataFrame) -> DataFrame:
    """Each flare as the last valid response that holds it reports it, with ``fetched_at``.

    Of several copies in that response the one at the highest position counts.
    """
    elements = admission.flare_elements(polls).filter(F.col("id").isNotNull())
    newest = latest_per_key(elements, ["id"], ["poll_id", "pos"])
    return records.to_rows(records.parse_stored(newest, FLARES), FLARES, "fetched_at")


def corrected_flares(polls: DataFrame, store: DataFrame) -> DataFrame:
    """The flare table with each flare's feed version where that is newer than the stored row.

    The first response that shows a flare decides what ingest stores, and that flare is
    often still in progress. One version wins whole; at equal times the stored one. Returns
    the columns of the stored table; rows from the feed carry offset ``NO_OFFSET`` unless a
    stored row lends them its own, so that later messages still replace them.
    """
    stored = current_rows(store, FLARES).withColumn("from_store", F.lit(1)).withColumn("at", F.col("written_at"))
    found = newest_reports(polls).withColumnRenamed("fetched_at", "at").withColumn("from_store", F.lit(0))
    both = stored.unionByName(found, allowMissingColumns=True)
    # At most two rows an id are left here.
    offsets = both.groupBy("flr_id").agg(F.max("source_offset").alias("offset"))
    latest = latest_per_key(both, ["flr_id"], ["at", "from_store"]).join(offsets, "flr_id")
    return latest.select(
        *FLARES.column_names, F.coalesce("offset", F.lit(NO_OFFSET)).cast("bigint").alias("source_offset"), F.col("at").alias("written_at")
    )


def missed_notifications(polls: DataFrame, alert_store: DataFrame, current: DataFrame) -> DataFrame:
    """Flare notifications that responses held but ingest never considered.

    Ingest looks at one notification a response. Returns the others whose id neither it
    admits nor ``current`` holds: the table's columns from the first response and position
    that show them, ``first_poll_id`` and ``polls_seen``.
    """
    elements = admission.poll_elements(polls, schemas.NOTIFICATION_FEED)
    read = F.from_json("value", "struct<messageType:string,messageID:string>")
    elements = elements.select("poll_id", "pos", "value", F.inline_outer(F.array(read)))
    elements = elements.filter((F.col("messageType") == schemas.FLARE_MESSAGE_TYPE) & F.col("messageID").isNotNull())
    per_poll = elements.groupBy(F.col("messageID").alias("id"), "poll_id").agg(F.min(F.struct("pos", "value")).alias("first"))
    per_id = per_poll.groupBy("id").agg(F.min(F.struct("poll_id", "first")).alias("seen"), F.count("*").alias("polls_seen"))
    admitted = admission.admit_notifications(polls, alert_store).select("id")
    known = admitted.unionByName(admission.known_ids(current, NOTIFICATIONS.key_column)).distinct()
    missed = per_id.join(known, "id", "left_anti")
    missed = missed.select(F.col("seen.first.value").alias("value"), F.col("seen.poll_id").alias("first_poll_id"), "polls_seen")
    return records.to_rows(records.parse_stored(missed, NOTIFICATIONS), NOTIFICATIONS, "first_poll_id", "polls_seen")


def json_kind(value: Column) -> Column:
    """The JSON type of a variant."""
    kind = F.schema_of_variant(value)
    names = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
    found = F.when(kind.isNull(), F.lit("null"))
    for prefix, name in names.items():
        found = found.when(kind.startswith(prefix), F.lit(name))
    return found.otherwise(F.lit("number"))


def sent_fields(polls: DataFrame) -> DataFrame:
    """Every field name and JSON type in the elements of each feed, how often and when.

    ``declared`` tells whether the fixed schema of the feed has a field of exactly that
    name. Only an element's own fields count; of a name repeated in one element, its last
    value does. Elements other than objects have no fields.
    """
    elements = admission.poll_elements(polls).filter(F.col("value").startswith("{"))
    fields = F.try_variant_get(F.try_parse_json("value"), "$", "map<string,variant>")
    sent = elements.select("feed", "poll_id", F.explode(fields).alias("field", "sent"))
    wire = {spec.feed: [f.name for f in spec.wire.fields] for spec in (FLARES, NOTIFICATIONS)}
    declared = [(F.col("feed") == feed) & F.col("field").isin(names) for feed, names in wire.items()]
    return (
        sent.groupBy("feed", "field", json_kind(F.col("sent")).alias("json_type"))
        .agg(F.count("*").alias("elements"), F.min("poll_id").alias("first_poll_id"), F.max("poll_id").alias("last_poll_id"))
        .withColumn("declared", declared[0] | declared[1])
    )


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def flare_table_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flare table with every flare's newest version, and return it."""
    tables = Tables(spark, data_dir)
    path = os.path.join(work_dir(spark, "flare_correction"), FLARES.table)
    corrected_flares(tables.feed_polls(), tables.flare_store()).write.parquet(path)
    return spark.read.schema(FLARES.store).parquet(path).select(*FLARES.column_names)


def missed_notification_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the notifications that ingest misses to the notification table, and return them."""
    tables = Tables(spark, data_dir)
    root = work_dir(spark, "missed_notifications")
    table, found = os.path.join(root, NOTIFICATIONS.table), os.path.join(root, "recovered")
    stamp(merged_rows(tables.alert_store(), tables.topic(), NOTIFICATIONS)).write.parquet(table)
    current = spark.read.schema(NOTIFICATIONS.store).parquet(table)
    missed_notifications(tables.feed_polls(), tables.alert_store(), current).write.parquet(found)
    recovered = spark.read.parquet(found)
    rows = recovered.select(*NOTIFICATIONS.column_names, F.lit(NO_OFFSET).cast("bigint").alias("source_offset"))
    stamp(rows).write.mode("append").parquet(table)
    return recovered


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names and types that the feeds send, since when, and whether they are declared."""
    return sent_fields(Tables(spark, data_dir).feed_polls())
