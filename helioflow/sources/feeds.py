"""Landed feed responses as poll rows ``(poll_id, fetched_at, status, body)``.

Responses land either as rows of a table (one row per request) or as one file
per request whose whole text is the body, in folders
``feed=<feed>/poll_id=<id>/status=<code>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow.session import ship_library
from helioflow.sources.responses import ResponseFiles

POLL_COLUMNS = ["poll_id", "fetched_at", "status", "body"]


def scan_feed(polls: DataFrame, feed: str) -> DataFrame:
    """Poll rows of one feed, whatever their status or body."""
    return polls.filter(F.col("feed") == F.lit(feed)).select(*POLL_COLUMNS)


def _poll_rows(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("poll_id").cast("bigint").alias("poll_id"),
        F.col("feed").cast("string").alias("feed"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("status").cast("int").alias("status"),
        F.col("content").cast("string").alias("body"),
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one-file-per-response landings as poll rows with a ``feed`` column.

    The body is the file's whole content as UTF-8 text, '' for an empty file;
    ``fetched_at`` is the file's modification time.
    """
    ship_library(spark)
    spark.dataSource.register(ResponseFiles)
    return _poll_rows(spark.read.format(ResponseFiles.name()).load(path))


def read_landed_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming form of :func:`read_landed_files`: each new response file becomes a
    poll row as it lands. Spark's file stream skips empty files; read the folder as a
    batch to see them."""
    schema = "path string, modificationTime timestamp, length bigint, content binary, feed string, poll_id bigint, status int"
    reader = spark.readStream.format("binaryFile").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _poll_rows(reader.load(path))
