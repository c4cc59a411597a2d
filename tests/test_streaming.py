"""Recovery properties of the streaming jobs."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from helioflow import schemas
from helioflow.operators import envelopes
from helioflow.plans import streams
from helioflow.session import work_dir
from helioflow.sources.tables import Tables
from helioflow.sources.topic import read_topic_stream
from helioflow.streaming.loaders import FailingLoader, await_all, loader_for
from helioflow.streaming.reports import FirstSeen

SF = data_dir("sf0.01")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replayed_micro_batch_changes_nothing(spark):
    loader = loader_for(schemas.FLARES, work_dir(spark, "replay_test"))
    batch = envelopes.route(envelopes.decode(Tables(spark, SF).topic()), schemas.FLARE_KEY)
    loader.write_batch(batch, 0)
    first = rows(loader.current(spark))
    loaded = loader.loaded(spark).count()
    loader.write_batch(batch, 0)
    assert rows(loader.current(spark)) == first
    assert loader.loaded(spark).count() == loaded


def test_crash_inside_batch_then_restart(spark):
    root = work_dir(spark, "crash_test")
    loader = loader_for(schemas.NOTIFICATIONS, root, FailingLoader, fail_at={0})
    stream = read_topic_stream(spark, Tables(spark, SF).path("topic_messages"))
    try:
        await_all([loader.start(stream)])
        raise AssertionError("the injected failure did not surface")
    except Exception as e:
        assert "injected failure" in str(e)
    await_all([loader.start(stream)])
    expected = streams.notification_topic_to_table(spark, SF)
    assert rows(loader.current(spark)) == rows(expected)
    assert loader.rejected(spark).count() == Tables(spark, SF).topic().filter(
        F.col("key").cast("string") == "notifications"
    ).count() - loader.loaded(spark).count()


def test_failure_of_either_query_stops_the_job(spark):
    got = {r.query: r.status for r in streams.query_failure_surfacing(spark, SF).collect()}
    assert got == {"solar_data": "failed", "notifications": "ended"}


def test_first_seen_does_not_emit_again(spark):
    root = work_dir(spark, "first_seen_test")
    job = FirstSeen(os.path.join(root, "out"), os.path.join(root, "cp"))
    stream = read_topic_stream(spark, Tables(spark, SF).path("topic_messages"))
    await_all([job.start(stream)])
    once = rows(job.emitted(spark))
    await_all([job.start(stream)])
    assert rows(job.emitted(spark)) == once
    assert len({r[0] for r in once}) == len(once)


def test_backfill_is_independent_of_batch_size(spark):
    small = rows(streams.rate_limited_backfill(spark, SF, max_messages=700))
    large = rows(streams.rate_limited_backfill(spark, SF, max_messages=100000))
    assert small == large
