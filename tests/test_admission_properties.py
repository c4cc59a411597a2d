"""Admission against a plain Python version of the rules on generated poll histories.

The generated polls are made up for the test: small id alphabets so that ids recur,
NULL ids, non-object elements, failed and broken responses.
"""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from helioflow import schemas
from helioflow.operators import admission

IDS = st.sampled_from(["a", "b", "c", "d", None])
TYPES = st.sampled_from(["FLR", "FLR", "CME", None])


def element(feed):
    if feed == "flare":
        return st.one_of(IDS.map(lambda i: {"flrID": i}), st.just(7), st.just("text"))
    return st.one_of(
        st.tuples(IDS, TYPES).map(lambda t: {"messageID": t[0], "messageType": t[1]}), st.just([1])
    )


def poll(feed):
    body = st.one_of(
        st.lists(element(feed), max_size=5).map(json.dumps),
        st.just('[{"flrID": "a"'),
        st.just('{"flrID": "a"}'),
        st.none(),
    )
    return st.tuples(st.sampled_from([200, 200, 200, 503, None]), body)


def plain_admission(polls, known, feed):
    """Walk the polls in order, exactly as the rules read."""
    known = set(known)
    out = []
    for poll_id, f, status, body in sorted(polls):
        if f != feed or status != 200 or body is None:
            continue
        try:
            items = json.loads(body)
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        if feed == "notification":
            firsts = [(p, e) for p, e in enumerate(items) if isinstance(e, dict) and e.get("messageType") == "FLR"]
            items_ids = [(p, e.get("messageID")) for p, e in firsts[:1]]
        else:
            items_ids = [(p, e.get("flrID") if isinstance(e, dict) else None) for p, e in enumerate(items)]
        fresh = {i for _, i in items_ids if i is not None and i not in known}
        out += [(poll_id, p, i) for p, i in items_ids if i in fresh]
        known |= fresh
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["flare", "notification"]), st.integers(0, 3)), min_size=1, max_size=8),
    st.lists(poll("flare"), min_size=8, max_size=8),
    st.lists(poll("notification"), min_size=8, max_size=8),
    st.lists(IDS.filter(lambda i: i is not None), max_size=2),
)
def test_admission_matches_plain_rules(spark, order, flare_polls, note_polls, known):
    polls = []
    for poll_id, (feed, _) in enumerate(order):
        status, body = (flare_polls if feed == "flare" else note_polls)[poll_id]
        polls.append((poll_id, feed, status, body))
    df = spark.createDataFrame(
        [(p, f, dt.datetime(2024, 1, 1), s, b) for p, f, s, b in polls], schemas.FEED_POLLS
    )
    store_f = spark.createDataFrame([(k,) for k in known], "flr_id string")
    store_n = spark.createDataFrame([(k,) for k in known], "message_id string")
    got_f = sorted((r.poll_id, r.pos, r.id) for r in admission.admit_flares(df, store_f).collect())
    got_n = sorted((r.poll_id, r.pos, r.id) for r in admission.admit_notifications(df, store_n).collect())
    assert got_f == plain_admission(polls, known, "flare")
    assert got_n == plain_admission(polls, known, "notification")
