"""The admission rules on a small made-up poll history.

All feed content here is made up for the test. Flare versions: ``a1`` is id
``a``, version 1. Notification and flare polls alternate, notifications first.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helioflow import schemas
from helioflow.operators import admission
from helioflow.plans.ingest import feed_to_table


def flare(fid, version):
    return {"flrID": fid, "beginTime": "2024-02-22T22:08Z", "endTime": "2024-02-22T22:43Z", "classType": "M1.5", "v": version}


def note(mid, version, mtype="FLR"):
    return {"messageType": mtype, "messageID": mid, "messageBody": f"x ## Summary: s{version} ## Notes: n"}


T0 = dt.datetime(2024, 3, 1, 0, 0)

# (poll_id, feed, status, elements or raw body)
POLLS = [
    (1, "notification", 200, [note("m", 1), note("n", 1)]),
    (2, "flare", 200, [flare("a", 1), flare("b", 1), flare("b", 2), {"flrID": None}]),
    (3, "notification", 200, [note("m", 2), note("p", 1)]),
    (4, "flare", 200, [flare("a", 2), flare("c", 1)]),
    (5, "notification", 200, [{"messageType": "FLR", "messageID": None}, note("p", 1)]),
    (6, "flare", 200, [flare("a", 2), flare("c", 1)]),
    (7, "notification", 200, []),
    (8, "flare", 200, []),
    (9, "notification", 200, [note("q", 1, "CME"), note("p", 1), note("m", 2)]),
    (10, "flare", 503, "<html>unavailable</html>"),
    (11, "flare", 200, '[{"flrID": "d"'),
]


def polls_df(spark, polls=POLLS):
    rows = [
        (pid, feed, T0 + dt.timedelta(minutes=pid), status, body if isinstance(body, str) else json.dumps(body))
        for pid, feed, status, body in polls
    ]
    return spark.createDataFrame(rows, schemas.FEED_POLLS)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_flare_admission(spark):
    got = admission.admit_flares(polls_df(spark), empty(spark, schemas.FLARE_STORE))
    assert sorted((r.poll_id, r.pos, r.id) for r in got.collect()) == [(2, 0, "a"), (2, 1, "b"), (2, 2, "b"), (4, 1, "c")]


def test_known_ids_are_not_admitted(spark):
    store = spark.createDataFrame([("b",), ("c ",)], "flr_id string")
    got = admission.admit_flares(polls_df(spark), store)
    assert sorted((r.poll_id, r.pos, r.id) for r in got.collect()) == [(2, 0, "a"), (4, 1, "c")]


def test_notification_admission_takes_first_flare_notification(spark):
    got = admission.admit_notifications(polls_df(spark), empty(spark, schemas.ALERT_STORE))
    assert sorted((r.poll_id, r.pos, r.id) for r in got.collect()) == [(1, 0, "m"), (9, 1, "p")]


def test_poll_outcomes(spark):
    got = admission.poll_outcomes(polls_df(spark), empty(spark, schemas.FLARE_STORE), empty(spark, schemas.ALERT_STORE))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "notification", "sent", 1),
        (2, "flare", "sent", 3),
        (3, "notification", "already_noted", 0),
        (4, "flare", "sent", 1),
        (5, "notification", "already_noted", 0),
        (6, "flare", "sent", 0),
        (7, "notification", "failed", 0),
        (8, "flare", "sent", 0),
        (9, "notification", "sent", 1),
        (10, "flare", "failed", 0),
        (11, "flare", "failed", 0),
    ]


def test_final_tables(spark):
    flares = feed_to_table(polls_df(spark), empty(spark, schemas.FLARE_STORE), schemas.FLARES)
    got = {r.flr_id: r for r in flares.collect()}
    assert sorted(got) == ["a", "b", "c"]
    assert got["a"].duration == 2100 and got["a"].class_type_encoded == pytest.approx(41.5)
    notes = feed_to_table(polls_df(spark), empty(spark, schemas.ALERT_STORE), schemas.NOTIFICATIONS)
    assert sorted((r.message_id, r.message_body) for r in notes.collect()) == [("m", " s1 "), ("p", " s1 ")]


def test_poll_by_poll_equals_one_run(spark):
    """Admitting one poll per run, with the store updated between runs, admits the same elements."""
    store = empty(spark, schemas.FLARE_STORE).select("flr_id")
    one_by_one = []
    for poll in POLLS:
        got = admission.admit_flares(polls_df(spark, [poll]), store).collect()
        one_by_one += [(r.poll_id, r.pos, r.id) for r in got]
        if got:
            store = store.unionByName(spark.createDataFrame([(r.id,) for r in got], "flr_id string"))
    at_once = admission.admit_flares(polls_df(spark), empty(spark, schemas.FLARE_STORE))
    assert sorted(one_by_one) == sorted((r.poll_id, r.pos, r.id) for r in at_once.collect())


def test_rerun_admits_nothing(spark):
    polls = polls_df(spark)
    first = admission.admit_flares(polls, empty(spark, schemas.FLARE_STORE)).select(F.col("id").alias("flr_id"))
    assert admission.admit_flares(polls, first).count() == 0
