"""Jobs that compare rows with what came before them, on small tables with known answers.

The answers must not depend on how many ranges a table is dealt into. All rows are made up.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helioflow import schemas
from helioflow.operators.ordered import with_earlier, with_run
from helioflow.plans import corrections, history

RANGES = pytest.mark.parametrize("ranges", [1, 3, 50])


def at(minute):
    return dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minute)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@RANGES
def test_earlier_rows_are_summed_over_all_ranges(spark, ranges):
    values = [(i, None if i % 7 == 0 else i * 37 % 101) for i in range(200)]
    df = spark.createDataFrame(values, "i long, v long").repartition(5)
    found = with_earlier(df, ["i"], ranges, total=("sum", F.col("v")), most=("max", F.col("v")), least=("min", F.struct("v", "i")))
    seen, want = [], []
    for i, v in values:
        known = [x for _, x in seen if x is not None]
        want.append((i, v, sum(known) if known else None, max(known, default=None), min(seen, key=lambda s: (s[1] is not None, s[1]), default=None)))
        seen.append((i, v))
    got = [(r.i, r.v, r.total, r.most, r.least and (r.least.i, r.least.v)) for r in found.orderBy("i").collect()]
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert got[50][4] == (0, None)


def test_no_task_gets_the_whole_table(spark):
    found = with_earlier(spark.range(10), ["id"], n=("sum", F.lit(1)))
    assert "SinglePartition" not in found._jdf.queryExecution().executedPlan().toString()


@RANGES
def test_runs_end_where_the_value_or_the_key_changes(spark, ranges):
    values = [("a", 1, "x"), ("a", 2, "x"), ("a", 4, None), ("a", 5, None), ("a", 6, "x"), ("b", 0, "x"), ("b", 9, "x")]
    found = with_run(spark.createDataFrame(values, "k string, t int, v string"), ["k"], "t", F.col("v"), ranges)
    assert [(r.k, r.t, r.run, r.previous_run) for r in found.orderBy("k", "t").collect()] == [
        ("a", 1, 1, None), ("a", 2, 1, None), ("a", 4, 4, 1), ("a", 5, 4, None), ("a", 6, 6, 4), ("b", 0, 0, None), ("b", 9, 0, None),
    ]


@RANGES
def test_notifications_find_the_flare_begun_last(spark, ranges):
    flares = [("f2", at(10), "C1"), ("f1", at(10), None), ("f3", at(30), "M1"), ("open", None, "X1")]
    notes = [("early", at(9)), ("same", at(10)), ("between", at(29)), ("late", at(10_000)), ("twin", at(10_000)), ("untimed", None)]
    found = history.latest_flares(
        spark.createDataFrame(notes, "message_id string, message_issue_time timestamp"),
        spark.createDataFrame(flares, "flr_id string, begin_time timestamp, class_type string"),
        ranges,
    )
    assert {r.message_id: (r.flr_id, r.class_type, r.lag_seconds) for r in found.collect()} == {
        "early": (None, None, None), "same": ("f1", None, 0), "between": ("f1", None, 1140),
        "late": ("f3", "M1", 598_200), "twin": ("f3", "M1", 598_200),
    }


@RANGES
def test_outages_span_failed_requests_of_one_feed(spark, ranges):
    said = {"+": (200, "[]"), "-": (500, None), "?": (200, "[1]] junk"), "0": (None, "[]")}
    polls = [(2 * i, "flare", at(i), *said[c]) for i, c in enumerate("-?+--+0")]
    polls += [(2 * i + 1, "notification", at(i), *said[c]) for i, c in enumerate("+++++-")]
    found = history.outages(spark.createDataFrame(polls, schemas.FEED_POLLS), ranges)
    assert rows(found) == rows(spark.createDataFrame([
        ("flare", 0, 2, 2, None, at(2)), ("flare", 6, 8, 2, at(2), at(5)), ("flare", 12, 12, 1, at(5), None),
        ("notification", 11, 11, 1, at(4), None),
    ], found.schema))


def stored(flr_id, offset, **values):
    return {c: None for c in schemas.FLARES.store_names} | {"flr_id": flr_id, "source_offset": offset, "written_at": at(offset)} | values


@RANGES
def test_revisions_name_changed_columns(spark, ranges):
    nan = float("nan")
    store = [
        stored("a", 1, class_type_encoded=nan), stored("a", 1, class_type_encoded=nan), stored("a", 3, class_type_encoded=nan),
        stored("a", 4, end_time=at(1), duration=60), stored("b", 2, link="l"), stored("b", 9, link="L"),
    ]
    found = history.revisions(spark.createDataFrame(store, schemas.FLARE_STORE), ranges)
    assert found.columns == [*schemas.FLARES.store_names, "version", "changed"]
    assert [(r.flr_id, r.source_offset, r.version, r.changed) for r in found.orderBy("flr_id", "source_offset").collect()] == [
        ("a", 1, 1, None), ("a", 3, 2, []), ("a", 4, 3, ["end_time", "class_type_encoded", "duration"]), ("b", 2, 1, None), ("b", 9, 2, ["link"]),
    ]


@RANGES
def test_touching_flares_share_a_period(spark, ranges):
    flares = [("a", 0, 10, 1.0), ("b", 10, 20, 3.0), ("c", 5, 7, 3.0), ("d", 30, 30, None), ("e", 31, 40, None), ("f", 32, 33, None), ("g", 50, 45, 9.0), ("h", 60, None, 9.0)]
    df = spark.createDataFrame([(i, at(b), e and at(e), s) for i, b, e, s in flares], "flr_id string, begin_time timestamp, end_time timestamp, class_type_encoded float")
    found = history.periods(df, ranges).orderBy("period_start").collect()
    assert [tuple(r) for r in found] == [
        (at(0), at(20), 3, 2, "b", None), (at(30), at(30), 1, 1, "d", 600), (at(31), at(40), 2, 2, "e", 60),
    ]


def polls_of(*bodies, first=0):
    return [(first + i, "flare", at(first + i), 200 if body is not None else 500, json.dumps(body)) for i, body in enumerate(bodies)]


BODIES = [
    [{"flrID": "a", "classType": "C1"}, {"flrID": "b"}],
    [{"flrID": "a", "classType": "M1"}, {"flrID": "a", "classType": "C1", "link": None}],
    None,
    [{"flrID": "b"}, "a", None],
    [{"flrID": "a", "classType": "M1"}, {"flrID": None}],
    [{"flrID": "a", "classType": "C1"}],
]


@pytest.mark.parametrize("cut", [0, 2, 5])
def test_history_goes_on_where_it_ended(spark, cut):
    parts = polls_of(*BODIES[:cut]), polls_of(*BODIES[cut:], first=cut)
    old, new = (history.reported_versions(spark.createDataFrame(p, schemas.FEED_POLLS)) for p in parts)
    found = history.history(history.history(old).unionByName(new, allowMissingColumns=True))
    got = [(r.flr_id, r.class_type, r.first_poll_id, r.polls, r.valid_from, r.valid_to) for r in found.orderBy("flr_id", "first_poll_id").collect()]
    assert got == [
        ("a", "C1", 0, 2, at(0), at(4)), ("a", "M1", 4, 1, at(4), at(5)), ("a", "C1", 5, 1, at(5), None), ("b", None, 0, 2, at(0), None),
    ]
    assert {(r.flr_id, r.class_type) for r in history.flares_at(found, F.lit(at(4))).collect()} == {("a", "M1"), ("b", None)}


def test_newer_side_wins_whole(spark):
    polls = spark.createDataFrame(polls_of(*BODIES), schemas.FEED_POLLS)
    store = spark.createDataFrame([stored("a", 5, link="kept"), stored("b", 2, link="old"), stored("only", 1)], schemas.FLARE_STORE)
    found = corrections.corrected_flares(polls, store)
    # At equal times the stored row stays.
    assert sorted((r.flr_id, r.link, r.source_offset) for r in found.collect() if r.link) == [("a", "kept", 5)]
    assert {r.flr_id: r.source_offset for r in found.collect()} == {"a": 5, "b": 2, "only": 1}
    fresh = corrections.corrected_flares(polls, store.limit(0)).collect()
    assert {(r.flr_id, r.class_type, r.source_offset) for r in fresh} == {("a", "C1", -1), ("b", None, -1)}


def test_missed_notifications_are_recovered_once(spark):
    def note(i, kind="FLR"):
        return {"messageType": kind, "messageID": i, "messageBody": "## Summary: s ## Notes:"}

    bodies = [[note("x", "CME"), note("a"), note("b"), note("c")], [note("b"), note("a")], [note("c"), note("d"), note("d")], [note(None)]]
    polls = spark.createDataFrame([(i, "notification", at(i), 200, json.dumps(b)) for i, b in enumerate(bodies)], schemas.FEED_POLLS)
    store = spark.createDataFrame([], schemas.ALERT_STORE)
    # The first flare notification of each response is admitted: a, b and c.
    found = corrections.missed_notifications(polls, store, store)
    assert [(r.message_id, r.message_body, r.first_poll_id, r.polls_seen) for r in found.collect()] == [("d", " s ", 2, 1)]
    assert corrections.missed_notifications(polls, store, found.select("message_id")).isEmpty()


def test_sent_fields_have_their_types(spark):
    # Deliberately odd elements: a repeated name, a nested field, values that are no objects.
    bodies = ['[{"flrID": 1, "flrID": "a", "new": {"link": 1}}, "{\\"x\\": 1}", 7, null]', '[{"flrid": null, "link": 1.5, "instruments": [true], "ok": true}]']
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    polls = spark.createDataFrame([(i, "flare", at(i), 200, b) for i, b in enumerate(bodies)], schemas.FEED_POLLS)
    assert {(r.field, r.json_type, r.first_poll_id, r.declared) for r in corrections.sent_fields(polls).collect()} == {
        ("flrID", "string", 0, True), ("new", "object", 0, False), ("flrid", "null", 1, False), ("link", "number", 1, True),
        ("instruments", "array", 1, True), ("ok", "boolean", 1, False),
    }
