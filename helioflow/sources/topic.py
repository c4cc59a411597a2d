"""The multiplexed topic as a batch or streaming DataFrame with the broker schema.

Offline the topic is landed Parquet with the broker source schema; online it is
a Kafka topic. Both give ``(key, value, topic, partition, offset, timestamp,
timestampType)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from helioflow import schemas


#: Bytes of new files that one micro-batch takes when no limit on files is given.
BYTES_PER_TRIGGER = 64 << 30


def bounded(reader: DataStreamReader, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """A file stream reader with a limit on what one micro-batch takes, so a backlog is
    loaded in portions."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", str(BYTES_PER_TRIGGER))


def read_topic_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed topic files from ``path``, oldest first.

    Files that disappear before they are read (expired segments) are skipped.
    """
    reader = (
        spark.readStream.schema(schemas.TOPIC)
        .option("ignoreMissingFiles", "true")
        .option("latestFirst", "false")
    )
    reader = bounded(reader, max_files_per_trigger)
    folder, pattern = stream_location(spark, path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single file is read as its folder plus a name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka consumer that starts at the oldest retained message and
    carries on past expired offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka package)."""
    return spark.readStream.format("kafka").options(**options).load()


def read_kafka_batch(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a Kafka topic's retained messages as a batch."""
    batch = {k: v for k, v in options.items() if k != "maxOffsetsPerTrigger"}
    batch.setdefault("endingOffsets", "latest")
    return spark.read.format("kafka").options(**batch).load()


def publish_kafka(envelopes: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``(key, value)`` envelopes to a Kafka topic (batch)."""
    (
        envelopes.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
