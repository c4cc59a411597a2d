"""Topic to tables: route, parse, enrich and keep the current row per key.

The sink tables are append-only: every write adds a row with the offset it came
from, and readers see the row with the highest offset per key. The functions
here are the batch forms; :mod:`helioflow.streaming.loaders` runs the same
transforms as checkpointed streams.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow.functions.json import parse_one
from helioflow.operators import envelopes, records
from helioflow.operators.latest import latest_per_key
from helioflow.schemas import FLARES, NOTIFICATIONS, RecordSpec
from helioflow.sources.tables import Tables

# Lineage kept on topic-derived rows so that the current row can be chosen.
LINEAGE = ("partition", "offset")


def topic_table_rows(topic: DataFrame, spec: RecordSpec) -> DataFrame:
    """Accepted topic messages of one record type as table rows plus ``partition, offset``."""
    return records.to_rows(records.parse_stored(envelopes.routed(topic, spec.topic_key), spec), spec, *LINEAGE)


def current_topic_rows(topic: DataFrame, spec: RecordSpec, *keep: str) -> DataFrame:
    """One row per id: the message with the highest offset, then partition, wins whole."""
    rows = topic_table_rows(topic, spec)
    latest = latest_per_key(rows, [spec.key_column], ["offset", "partition"])
    return latest.select(*spec.column_names, *keep)


def current_stored_rows(store: DataFrame, spec: RecordSpec, *keep: str) -> DataFrame:
    """One row per id of a sink table: the row with the highest ``source_offset``."""
    latest = latest_per_key(store, [spec.key_column], ["source_offset"])
    return latest.select(*spec.column_names, *keep)


def topic_rejects(topic: DataFrame, spec: RecordSpec) -> DataFrame:
    """Messages of one record type that cannot be stored because they lack an id."""
    routed = envelopes.routed(topic, spec.topic_key)
    return records.rejects(records.parse(routed, spec, [spec.id_field]), spec)


def merged_rows(store: DataFrame, topic: DataFrame, spec: RecordSpec) -> DataFrame:
    """Stored rows merged with the topic's rows of one type, newest write per id.

    Stored and topic offsets share one sequence; at equal offsets the topic row
    wins. Returns the table columns plus ``source_offset``.
    """
    stored = store.select(
        *spec.column_names,
        F.col("source_offset"),
        F.lit(0).alias("from_topic"),
        F.lit(None).cast("int").alias("partition"),
    )
    fresh = topic_table_rows(topic, spec).select(
        *spec.column_names,
        F.col("offset").alias("source_offset"),
        F.lit(1).alias("from_topic"),
        F.col("partition"),
    )
    both = stored.unionByName(fresh)
    latest = latest_per_key(both, [spec.key_column], ["source_offset", "from_topic", "partition"])
    return latest.select(*spec.column_names, "source_offset")


def both_tables_sources(topic: DataFrame) -> DataFrame:
    """For both record types in one scan: which message each stored row came from.

    Returns ``target, id, partition, offset``.
    """
    decoded = envelopes.decode(topic)
    routed = decoded.filter(F.col("key").isin(FLARES.topic_key, NOTIFICATIONS.topic_key))
    is_flare = F.col("key") == F.lit(FLARES.topic_key)
    message_id = (
        F.when(is_flare, parse_one(F.col("value"), "struct<flrID:string>").getField("flrID"))
        .otherwise(parse_one(F.col("value"), "struct<messageID:string>").getField("messageID"))
    )
    # The id comes out of a one-row generator so that the filter below does not parse again.
    ids = routed.select(
        F.when(is_flare, F.lit(FLARES.table)).otherwise(F.lit(NOTIFICATIONS.table)).alias("target"),
        "partition",
        "offset",
        F.inline_outer(F.array(F.struct(message_id.alias("id")))),
    ).filter(F.col("id").isNotNull())
    return latest_per_key(ids, ["target", "id"], ["offset", "partition"]).select("target", "id", "partition", "offset")


def register_views(spark: SparkSession, flare_store: DataFrame, alert_store: DataFrame) -> None:
    """Serve both sink tables to SQL clients as one current row per key, under
    the names ``solar_data`` and ``notifications``."""
    current_stored_rows(flare_store, FLARES).createOrReplaceTempView(FLARES.table)
    current_stored_rows(alert_store, NOTIFICATIONS).createOrReplaceTempView(NOTIFICATIONS.table)


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages with key and value decoded to text, keeping partition and offset."""
    return envelopes.decode(Tables(spark, data_dir).topic())


def unrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that neither the flare nor the notification route takes."""
    return envelopes.unrouted(envelopes.decode(Tables(spark, data_dir).topic()))


def flare_table_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flare table the topic produces: one current row per flare id (batch form)."""
    return current_topic_rows(Tables(spark, data_dir).topic(), FLARES)


def notification_table_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification table the topic produces: one current row per message id (batch form)."""
    return current_topic_rows(Tables(spark, data_dir).topic(), NOTIFICATIONS)


def flare_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flare messages without an id, quarantined with a reason."""
    return topic_rejects(Tables(spark, data_dir).topic(), FLARES)


def notification_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification messages without an id, quarantined with a reason."""
    return topic_rejects(Tables(spark, data_dir).topic(), NOTIFICATIONS)


def flare_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flare table as SQL clients see it: ``SELECT * FROM solar_data``."""
    tables = Tables(spark, data_dir)
    register_views(spark, tables.flare_store(), tables.alert_store())
    return spark.sql(f"SELECT * FROM {FLARES.table}")


def notification_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification table as SQL clients see it: ``SELECT * FROM notifications``."""
    tables = Tables(spark, data_dir)
    register_views(spark, tables.flare_store(), tables.alert_store())
    return spark.sql(f"SELECT * FROM {NOTIFICATIONS.table}")


def known_flare_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flare ids already stored, for admission checks."""
    return Tables(spark, data_dir).flare_store().select("flr_id").distinct()


def known_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct notification ids already stored, for admission checks."""
    return Tables(spark, data_dir).alert_store().select("message_id").distinct()


def flare_store_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flare rows merged with the topic's, newest write per flare id."""
    tables = Tables(spark, data_dir)
    return merged_rows(tables.flare_store(), tables.topic(), FLARES).select(*FLARES.column_names)


def notification_store_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored notification rows merged with the topic's, newest write per id."""
    tables = Tables(spark, data_dir)
    return merged_rows(tables.alert_store(), tables.topic(), NOTIFICATIONS).select(*NOTIFICATIONS.column_names)


def topic_to_both_tables_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning message per stored row of both tables, from one scan of the topic."""
    return both_tables_sources(Tables(spark, data_dir).topic())



def upsert_store(spark: SparkSession, data_dir: str, spec: RecordSpec) -> DataFrame:
    """Merge the topic's rows into the stored table and write the merged table, each
    row keeping the offset it came from so that a later merge can compare against it.
    Returns the merged table as readers see it."""
    from helioflow.session import work_dir
    from helioflow.sinks.tables import stamp

    tables = Tables(spark, data_dir)
    target = os.path.join(work_dir(spark, f"upsert_{spec.table}"), spec.table)
    stamp(merged_rows(tables.store(spec), tables.topic(), spec)).write.parquet(target)
    return spark.read.schema(spec.store).parquet(target).select(*spec.column_names)


def flare_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flare table after merging the topic's rows into it, written anew."""
    return upsert_store(spark, data_dir, FLARES)


def notification_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification table after merging the topic's rows into it, written anew."""
    return upsert_store(spark, data_dir, NOTIFICATIONS)
