"""Results do not depend on how the input is partitioned."""

from pyspark.sql import functions as F

from conftest import data_dir
from helioflow import schemas
from helioflow.operators import admission
from helioflow.plans.ingest import feed_to_table
from helioflow.plans.tables import current_topic_rows, merged_rows
from helioflow.sources.tables import Tables

SF = data_dir("sf0.01")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def layouts(df):
    return [df.coalesce(1), df.repartition(7), df.repartition(5, F.col(df.columns[0]))]


def test_topic_table_independent_of_partitioning(spark):
    topic = Tables(spark, SF).topic()
    results = [rows(current_topic_rows(t, schemas.FLARES)) for t in layouts(topic)]
    assert results[0] == results[1] == results[2]


def test_merge_independent_of_partitioning(spark):
    tables = Tables(spark, SF)
    results = [
        rows(merged_rows(store, topic, schemas.NOTIFICATIONS))
        for store, topic in zip(layouts(tables.alert_store()), layouts(tables.topic()))
    ]
    assert results[0] == results[1] == results[2]


def test_admission_independent_of_partitioning(spark):
    tables = Tables(spark, SF)
    results = [
        (
            rows(admission.admit_flares(polls, tables.flare_store()).select("poll_id", "pos", "id")),
            rows(feed_to_table(polls, tables.alert_store(), schemas.NOTIFICATIONS)),
        )
        for polls in layouts(tables.feed_polls())
    ]
    assert results[0] == results[1] == results[2]


def test_hot_key_current_row(spark):
    """Made-up rows: one id holds a third of all rows, spread over every partition, with a
    tie on offset across partitions, identical copies and NULL ids."""
    import random

    from helioflow.operators.latest import latest_per_key

    offsets = list(range(3000))
    random.Random(7).shuffle(offsets)
    data = []
    for i, off in enumerate(offsets):
        key = "HOT" if i % 3 == 0 else (None if i % 97 == 0 else f"k{i % 200}")
        data.append((key, off, i % 2, f"v{i}"))
    data += [("HOT", 10_000, 0, "low-partition"), ("HOT", 10_000, 1, "winner"), ("HOT", 10_000, 1, "winner")]
    df = spark.createDataFrame(data, "id string, offset long, partition int, v string").repartition(24)
    got = {r.id: r.v for r in latest_per_key(df, ["id"], ["offset", "partition"]).collect()}
    want = {}
    for key, off, part, v in data:
        if key not in want or (off, part) > want[key][0]:
            want[key] = ((off, part), v)
    assert got == {k: v for k, (_, v) in want.items()}
    assert got["HOT"] == "winner"


def test_hot_id_admission(spark):
    """Made-up polls where one flare id recurs in every response."""
    import datetime as dt
    import json

    polls = []
    for p in range(40):
        elements = [{"flrID": "HOT", "v": p}] * 3 + [{"flrID": f"f{p}"}, {"flrID": None}]
        polls.append((p, "flare", dt.datetime(2024, 1, 1), 200, json.dumps(elements)))
    df = spark.createDataFrame(polls, schemas.FEED_POLLS).repartition(8)
    store = spark.createDataFrame([("f5",)], "flr_id string")
    got = sorted((r.poll_id, r.pos, r.id) for r in admission.admit_flares(df, store).collect())
    want = [(0, 0, "HOT"), (0, 1, "HOT"), (0, 2, "HOT")] + [(p, 3, f"f{p}") for p in range(40) if p != 5]
    assert got == sorted(want)
