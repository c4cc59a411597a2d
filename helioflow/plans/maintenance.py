"""Jobs that keep both tables complete and small while they are in use."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow import schemas
from helioflow.schemas import FLARES, NOTIFICATIONS, RecordSpec
from helioflow.session import work_dir
from helioflow.sources.tables import Tables
from helioflow.sources.topic import read_topic_stream
from helioflow.streaming.ingest import feed_ingest_under, read_polls_stream
from helioflow.streaming.loaders import TableLoader, await_all, ensure_dir, loader_for

#: What a report shows of a row of either table: its time and its text.
_SHOWN = {FLARES: ("begin_time", "class_type"), NOTIFICATIONS: ("message_issue_time", "message_body")}


def _shown(spec: RecordSpec) -> list[Column]:
    time, text = _SHOWN[spec]
    return [F.lit(spec.table).alias("target"), F.col(spec.key_column).alias("id"), F.col(time).alias("event_time"), F.col(text).alias("detail")]


def compact_while_loading(loaders: list[TableLoader], stream: DataFrame) -> None:
    """Load both tables from ``stream`` and compact them again and again until it ends."""
    spark = stream.sparkSession
    queries = [loader.start(stream) for loader in loaders]
    try:
        while any(q.isActive for q in queries):
            for loader in loaders:
                loader.compact(spark)
            queries[0].awaitTermination(1)
    finally:
        await_all(queries)
    for loader in loaders:
        loader.compact(spark)


def catch_up(spark: SparkSession, data_dir: str, root: str) -> list[TableLoader]:
    """Load the topic's backlog into both tables, then admit landed responses through the topic.

    Everything is kept under ``root``, and a run that failed goes on where it ended when it
    is called again with the same ``root``. The loaders read two streams in one query: the
    topic as it is, and what the feed ingest publishes behind its last message.
    """
    tables = Tables(spark, data_dir)
    loaders = [loader_for(spec, root) for spec in (FLARES, NOTIFICATIONS)]
    for loader in loaders:
        loader.begin_with(tables.store(loader.spec))
    published = os.path.join(root, "topic")
    ensure_dir(published, spark)

    def load() -> None:
        more = spark.readStream.schema(schemas.TOPIC).option("recursiveFileLookup", "true").parquet(published)
        stream = read_topic_stream(spark, tables.path("topic_messages")).unionByName(more)
        await_all([loader.start(stream) for loader in loaders])
        for loader in loaders:
            loader.compact(spark)

    load()
    known = [_once(loader.current(spark).select(loader.spec.key_column), os.path.join(root, "known", loader.spec.table)) for loader in loaders]
    ingest = feed_ingest_under(*known, root, first_offset=last_offset(tables.topic()) + 1)
    await_all([ingest.start(read_polls_stream(spark, tables.path("feed_polls")), {"availableNow": True})])
    load()
    return loaders


def _once(rows: DataFrame, path: str) -> DataFrame:
    """Rows as they were when this was first called with ``path``."""
    rows.write.mode("ignore").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def last_offset(topic: DataFrame) -> int:
    """The highest offset of a topic; -1 if it is empty."""
    last = topic.agg(F.max("offset")).first()[0]
    return -1 if last is None else last


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def live_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into both tables while compactions run; what their files hold in the end."""
    tables = Tables(spark, data_dir)
    root = work_dir(spark, "live_compaction")
    loaders = [loader_for(spec, root) for spec in (FLARES, NOTIFICATIONS)]
    for loader in loaders:
        loader.begin_with(tables.store(loader.spec))
    compact_while_loading(loaders, read_topic_stream(spark, tables.path("topic_messages")))
    found = []
    for loader in loaders:
        loader.remove_superseded(spark)
        key = loader.spec.key_column
        held = loader.loaded(spark).groupBy(F.col(key).alias("id")).agg(F.count("*").alias("stored_rows"))
        rows = loader.current(spark, "source_offset").select(*_shown(loader.spec), "source_offset")
        found.append(rows.join(held, "id").select("target", "id", "source_offset", "event_time", "detail", "stored_rows"))
    return found[0].unionByName(found[1])


def outage_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables after the topic's backlog and all landed responses, with each row's origin."""
    backlog_end = last_offset(Tables(spark, data_dir).topic())
    loaders = catch_up(spark, data_dir, work_dir(spark, "catch_up"))
    origin = (
        F.when(F.col("source_partition").isNull(), F.lit("store"))
        .when(F.col("source_offset") > backlog_end, F.lit("feed"))
        .otherwise(F.lit("topic"))
    )
    flares, notes = (
        loader.current(spark, "source_offset", "source_partition").select(*_shown(loader.spec), origin.alias("origin"))
        for loader in loaders
    )
    return flares.unionByName(notes).select("target", "id", "origin", "event_time", "detail")
