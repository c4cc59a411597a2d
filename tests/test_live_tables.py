"""Tables stay small and whole while they are loaded, compacted, read and restarted."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import data_dir
from helioflow import schemas
from helioflow.plans import maintenance, tables
from helioflow.session import work_dir
from helioflow.sources.tables import Tables
from helioflow.sources.topic import read_topic_stream
from helioflow.streaming.ingest import feed_ingest_under, read_polls_stream
from helioflow.streaming.loaders import Connector, FailingLoader, TableLoader, await_all, loader_for

SF = data_dir("sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def topic(spark):
    """The topic as five files with old and new messages in each."""
    path = os.path.join(work_dir(spark, "live_tables"), "topic")
    for low in range(5):
        part = Tables(spark, SF).topic().filter(F.pmod(F.hash("offset"), F.lit(5)) == low)
        part.coalesce(1).write.mode("append").parquet(path)
    return path


class Watched(TableLoader):
    """Compacts and reads the table after every micro-batch."""

    def write_rejects(self, rejects, batch_id):
        spark = rejects.sparkSession
        before = rows(self.current(spark, "source_offset"))
        if batch_id % 2:
            self.compact(spark)
        assert rows(self.current(spark, "source_offset")) == before
        seen = {r[0]: r[-1] for r in before}
        assert len(seen) == len(before)
        assert all(seen[key] >= offset for key, offset in getattr(self, "seen", {}).items())
        self.seen = seen


def test_readers_never_lose_or_repeat_a_row(spark, topic):
    loader = loader_for(schemas.FLARES, work_dir(spark, "watched"), Watched)
    source = Tables(spark, SF)
    loader.begin_with(source.flare_store())
    await_all([loader.start(read_topic_stream(spark, topic, max_files_per_trigger=1))])
    loader.compact(spark)
    want = rows(tables.flare_store_merged(spark, SF))
    assert rows(loader.current(spark)) == want
    assert loader.loaded(spark).count() == len(want)
    loader.compact(spark)
    loader.remove_superseded(spark)
    assert rows(loader.current(spark)) == want
    assert [f for f in os.listdir(loader.table_path) if "=" in f] == ["upto=4"]


def test_files_of_other_runs_are_not_removed(spark, topic):
    root = work_dir(spark, "other_run")
    await_all([loader_for(schemas.FLARES, root).start(read_topic_stream(spark, topic))])
    later = loader_for(schemas.FLARES, root)
    later.compact(spark)
    later.remove_superseded(spark)
    assert sorted(f for f in os.listdir(later.table_path) if "=" in f) == ["batch_id=0", "upto=0"]


def test_half_written_batches_are_not_read(spark, topic):
    loader = loader_for(schemas.FLARES, work_dir(spark, "half"), FailingLoader, fail_at={1})
    with pytest.raises(StreamingQueryException):
        await_all([loader.start(read_topic_stream(spark, topic, max_files_per_trigger=1))])
    os.remove(os.path.join(loader.table_path, "batch_id=1", "_SUCCESS"))
    once = loader.loaded(spark).count()
    loader.compact(spark)
    await_all([loader.start(read_topic_stream(spark, topic, max_files_per_trigger=1))])
    assert loader.loaded(spark).count() > once
    assert rows(loader.current(spark)) == rows(tables.flare_table_from_topic(spark, SF))


def test_catch_up_goes_on_after_a_failure(spark, monkeypatch):
    root = work_dir(spark, "catch_up_test")
    plain = maintenance.read_polls_stream

    def broken(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(maintenance, "read_polls_stream", broken)
    with pytest.raises(OSError):
        maintenance.catch_up(spark, SF, root)
    monkeypatch.setattr(maintenance, "read_polls_stream", plain)
    first = [rows(loader.current(spark)) for loader in maintenance.catch_up(spark, SF, root)]
    again = maintenance.catch_up(spark, SF, root)
    assert [rows(loader.current(spark)) for loader in again] == first
    # Bounded: one stored row for each key.
    assert [loader.loaded(spark).count() for loader in again] == list(map(len, first))


def test_rows_and_messages_can_go_to_other_systems(spark):
    """Folders of JSON files stand in for a broker and a database."""
    root = work_dir(spark, "connectors")
    broker, database = (Connector("json", {"path": os.path.join(root, name)}) for name in ("broker", "database"))
    polls = os.path.join(root, "polls")
    body = json.dumps([{"flrID": "a", "classType": "C1"}, {"flrID": "a", "classType": "M1"}])
    spark.createDataFrame([(1, "flare", None, 200, body)], schemas.FEED_POLLS).write.parquet(polls)
    source = Tables(spark, SF)
    ingest = feed_ingest_under(source.flare_store().limit(0), source.alert_store().limit(0), root, broker=broker)
    await_all([ingest.start(read_polls_stream(spark, polls), {"availableNow": True})])
    sent = broker.read(spark, schemas.TOPIC).selectExpr("cast(key as string) key", "cast(value as string) value").collect()
    assert [(r.key, json.loads(r.value)["classType"]) for r in sorted(sent)] == [("data", "C1"), ("data", "M1")]
    loader = loader_for(schemas.FLARES, root, store=database)
    messages = [("data", r.value, 0, i) for i, r in enumerate(sorted(sent))]
    loader.write_batch(spark.createDataFrame(messages, "key string, value string, partition int, offset long"), 0)
    assert [(r.flr_id, r.class_type) for r in loader.current(spark).collect()] == [("a", "M1")]
