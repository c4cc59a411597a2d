"""Restarts, late files and appends during maintenance lose and repeat nothing."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from helioflow import schemas
from helioflow.cli import main
from helioflow.plans.ingest import publish_feed
from helioflow.schemas import FLARES, NOTIFICATIONS
from helioflow.session import work_dir
from helioflow.sinks import tables as sinks
from helioflow.sources.live import FeedStreamReader
from helioflow.sources.topic import read_topic_stream
from helioflow.streaming.loaders import await_all
from helioflow.streaming.reports import FirstSeen

WHEN = dt.datetime(2024, 1, 1)


def test_poll_ids_never_repeat_across_restarts(spark, tmp_path):
    """Responses made up for the test, fetched by three runs on one checkpoint."""
    body = tmp_path / "feed.json"
    body.write_text("[]")
    for _ in range(3):
        main(["poll", "--once", "--checkpoints", str(tmp_path / "cp"), "--landing", str(tmp_path / "landed"),
              "--flare-url", body.as_uri(), "--notification-url", body.as_uri()])
    polls = spark.read.parquet(str(tmp_path / "landed")).collect()
    assert len(polls) == 6 and len({p.poll_id for p in polls}) == 6
    assert sorted(p.feed for p in polls) == ["flare"] * 3 + ["notification"] * 3


def test_one_fetch_per_feed_however_long_the_pause():
    options = {"feeds": json.dumps([{"feed": "a", "url": "u"}, {"feed": "b", "url": "v"}])}
    before, after = FeedStreamReader(options), FeedStreamReader(options)
    first = before.latestOffset()
    second = before.latestOffset()
    assert second["cycle"] > first["cycle"]
    requests = [r.poll_id for r in before.partitions(first, second)]
    assert len(requests) == 2
    assert requests == [r.poll_id for r in after.partitions(first, second)]


def test_rows_appended_during_compaction_survive(spark, tmp_path, monkeypatch):
    """Rows made up for the test; a writer appends while the rewrite is being planned."""
    def row(key, offset):
        values = {f.name: None for f in FLARES.store.fields} | {"flr_id": key, "source_offset": offset}
        return spark.createDataFrame([tuple(values.values())], FLARES.store)

    location = str(tmp_path / "table")
    sinks.append_parquet(row("a", 1).unionByName(row("a", 2)), location)
    sinks.create_table(spark, "compaction_appends", FLARES, location)
    plain = sinks.current_rows

    def with_append(rows, spec):
        sinks.append_parquet(row("b", 3), location)
        return plain(rows, spec)

    monkeypatch.setattr(sinks, "current_rows", with_append)
    try:
        sinks.compact(spark, "compaction_appends", FLARES, str(tmp_path))
        got = sorted((r.flr_id, r.source_offset) for r in spark.table("compaction_appends").collect())
        assert got == [("a", 2), ("b", 3)]
    finally:
        spark.sql("DROP TABLE compaction_appends")


def test_first_seen_is_the_lowest_offset_in_any_file_order(spark):
    """Messages made up for the test: the lowest offset of ``x`` arrives last."""
    root = work_dir(spark, "first_seen_order")
    job = FirstSeen(os.path.join(root, "out"), os.path.join(root, "cp"))
    topic = os.path.join(root, "topic")
    for offset, flare in ((7, "x"), (8, "y"), (9, "x"), (2, "x")):
        value = json.dumps({"flrID": flare}).encode()
        message = [(bytearray(b"data"), bytearray(value), "t", 0, offset, WHEN, 0)]
        spark.createDataFrame(message, schemas.TOPIC).write.mode("append").parquet(topic)
        await_all([job.start(read_topic_stream(spark, topic, max_files_per_trigger=1))])
    assert sorted((r.flr_id, r.first_offset) for r in job.emitted(spark).collect()) == [("x", 2), ("y", 8)]


def test_publishing_a_feed_leaves_messages_and_a_report(spark):
    """Responses made up for the test: a new flare, a known one, one without an id, a failure."""
    root = work_dir(spark, "publish_feed")
    flares = json.dumps([{"flrID": "new", "extra": None}, {"flrID": "old"}, {"note": 1}])
    notes = json.dumps([{"messageType": "CME", "messageID": "c"}, {"messageType": "FLR", "messageID": "seen"}])
    polls = spark.createDataFrame(
        [(1, "flare", WHEN, 200, flares), (2, "flare", WHEN, 500, "down"), (3, "notification", WHEN, 200, notes),
         (4, "notification", WHEN, 200, "[]"), (5, "flare", WHEN, 200, flares)],
        schemas.FEED_POLLS,
    )
    published = publish_feed(polls, spark.createDataFrame([("old",)], "flr_id string"), FLARES, root).collect()
    assert [(r.poll_id, r.pos, r.id, r.partition, r.offset) for r in published] == [(1, 0, "new", 1, 0)]
    assert bytes(published[0].key) == b"data" and json.loads(published[0].value) == {"flrID": "new", "extra": None}
    assert publish_feed(polls, spark.createDataFrame([("seen",)], "message_id string"), NOTIFICATIONS, root).count() == 0

    def report(key):
        rows = spark.read.parquet(os.path.join(root, "report", key)).orderBy("poll_id")
        return [(r.poll_id, r.outcome, r.admitted) for r in rows.select("poll_id", "outcome", F.col("admitted")).collect()]

    assert report("data") == [(1, "sent", 1), (2, "failed", 0), (5, "sent", 0)]
    assert report("notifications") == [(3, "already_noted", 0), (4, "failed", 0)]
