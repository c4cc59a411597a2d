"""Jobs that move data through external systems: HTTP feeds, a message broker and a
wide-column database, plus table maintenance.

Connectors that need a package or a server that is not present fall back to the
file transports the rest of the library uses, and say which one they used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow.operators import envelopes
from helioflow.plans.tables import current_stored_rows
from helioflow.schemas import FLARES, NOTIFICATIONS, RecordSpec
from helioflow.session import ship_library, work_dir
from helioflow.sinks import tables as sinks
from helioflow.sources import live
from helioflow.sources.tables import Tables
from helioflow.sources.topic import kafka_options, publish_kafka, read_kafka_stream, read_topic_stream
from helioflow.streaming import landing
from helioflow.streaming.loaders import await_all

# Settings that name the external systems; without them the file transports are used.
KAFKA_SERVERS = "spark.helioflow.kafka.bootstrapServers"
KAFKA_TOPIC = "spark.helioflow.kafka.topic"
CASSANDRA_KEYSPACE = "spark.helioflow.cassandra.keyspace"
CASSANDRA_CONNECTOR_CLASS = "com.datastax.spark.connector.cql.CassandraConnector"


def live_feed_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every landed response again through the HTTP reader, from files it serves
    as ``file://`` URLs, yielding poll rows."""
    ship_library(spark)
    polls = Tables(spark, data_dir).feed_polls().filter(F.col("status") == 200)
    requests = landing.land_response_files(polls, os.path.join(work_dir(spark, "live"), "responses"))
    return live.fetch_responses(requests)


def broker_topic_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the topic's messages to a broker and read them back from the earliest offset.

    Uses Kafka when ``spark.helioflow.kafka.bootstrapServers`` is set, otherwise a
    landed-file topic with the same schema. Returns the decoded messages read back.
    """
    topic = Tables(spark, data_dir).topic()
    servers = spark.conf.get(KAFKA_SERVERS, None)
    if servers:
        name = spark.conf.get(KAFKA_TOPIC, "solar-flares")
        publish_kafka(topic.select("key", "value"), servers, name)
        stream = read_kafka_stream(spark, kafka_options(servers, name))
    else:
        folder = os.path.join(work_dir(spark, "broker"), "topic")
        topic.write.parquet(folder)
        stream = read_topic_stream(spark, folder)
    out = os.path.join(work_dir(spark, "broker_read"), "messages")
    query = (
        envelopes.decode(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", out + "_checkpoint")
        .trigger(availableNow=True)
        .start(out)
    )
    await_all([query])
    return spark.read.parquet(out)


def _write_current(spark: SparkSession, store: DataFrame, spec: RecordSpec, keyspace: str | None, root: str) -> tuple:
    """Write the current row per key, with the offset it came from, through the
    connector when it is there, else to a Parquet table read as latest per key."""
    rows = current_stored_rows(store, spec, "source_offset")
    if keyspace:
        if not sinks.connector_available(spark, CASSANDRA_CONNECTOR_CLASS):
            raise RuntimeError(f"{CASSANDRA_KEYSPACE} is set, but the connector is not on the class path")
        sinks.write_wide_column(rows.drop("source_offset"), keyspace, spec.table)
        return spec.table, sinks.CASSANDRA_FORMAT, rows.count()
    path = os.path.join(root, spec.table)
    sinks.append_parquet(sinks.stamp(rows), path)
    return spec.table, "parquet", current_stored_rows(spark.read.schema(spec.store).parquet(path), spec).count()


def wide_column_sink_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both tables through the Cassandra connector, whose primary key keeps the
    latest write per key; without the connector, append to Parquet tables read as
    latest per key. Returns per table the format used and the rows it serves."""
    tables = Tables(spark, data_dir)
    keyspace = spark.conf.get(CASSANDRA_KEYSPACE, None)
    root = work_dir(spark, "wide_column")
    rows = [
        _write_current(spark, tables.flare_store(), FLARES, keyspace, root),
        _write_current(spark, tables.alert_store(), NOTIFICATIONS, keyspace, root),
    ]
    return spark.createDataFrame(rows, "table string, format string, current_rows bigint")


def _compacted(spark: SparkSession, data_dir: str, spec: RecordSpec, source: str) -> DataFrame:
    root = work_dir(spark, f"compact_{spec.table}")
    name = f"helioflow_{os.path.basename(root).replace('-', '_')}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    sinks.create_table(spark, name, spec, Tables(spark, data_dir).path(source))
    sinks.compact(spark, name, spec, root)
    return spark.table(name)


def flare_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flare table rewritten to one current row per flare id, swapped in atomically."""
    return _compacted(spark, data_dir, FLARES, "flare_store")


def alert_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification table rewritten to one current row per id, swapped in atomically."""
    return _compacted(spark, data_dir, NOTIFICATIONS, "alert_store")

