"""Readers of landed responses, the topic and the stored tables."""

from helioflow.sources.feeds import read_landed_files, scan_feed
from helioflow.sources.tables import Tables, read_table, table_path
from helioflow.sources.topic import kafka_options, read_kafka_batch, read_kafka_stream, read_topic_stream

__all__ = [
    "Tables",
    "kafka_options",
    "read_kafka_batch",
    "read_kafka_stream",
    "read_landed_files",
    "read_table",
    "read_topic_stream",
    "scan_feed",
    "table_path",
]
