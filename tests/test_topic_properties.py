"""The flare table against a plain Python reading of the rules, on generated messages.

All messages are made up for the test: a few ids so that revisions and ties recur,
mistyped fields, nested JSON in text fields, bad times and classes, broken JSON.
"""

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from helioflow import schemas
from helioflow.plans.tables import current_topic_rows

TIMES = st.sampled_from(
    ["2024-02-22T22:08Z", "2024-02-22T22:43:30Z", "2024-02-22T23:08+01:00", "2024-02-22 22:08", "junk", None, 5]
)
CLASSES = st.sampled_from(["M1.5", "X28", "C3.2", "M 1.5", "m1.0", "Z1.0", "MX1.0", "1.5", "", None, "B9.9 ", 7])
REGIONS = st.sampled_from([13001, "13", 1.5, None, 2**40])
IDS = st.sampled_from(["a", "b", "c", 7, None, {"x": 1}])


def record():
    return st.fixed_dictionaries(
        {"flrID": IDS, "beginTime": TIMES, "endTime": TIMES, "peakTime": TIMES, "classType": CLASSES,
         "activeRegionNum": REGIONS, "sourceLocation": st.sampled_from(["N1E2", "", None]),
         "link": st.sampled_from(["https://example.org/1", None]), "extra": st.sampled_from([1, "z"])}
    )


def message():
    return st.one_of(record().map(json.dumps), st.sampled_from(['{"flrID": "a"', "[1]", "", None]))


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def parse_time(t):
    if not isinstance(t, str):
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})", t)
    if not m:
        return None
    zone = "+00:00" if m.group(3) == "Z" else m.group(3)
    return dt.datetime.fromisoformat(m.group(1) + (m.group(2) or ":00") + zone)


def score(c):
    base = {"A": 10, "B": 20, "C": 30, "M": 40, "X": 50}
    if not isinstance(c, str) or not c or c[0] not in base:
        return None
    rest = c[1:].strip()
    try:
        return base[c[0]] + float(rest) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", rest) else None
    except ValueError:
        return None


def expected(messages):
    best = {}
    for partition, offset, value in messages:
        try:
            rec = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(rec, dict) or rec.get("flrID") is None:
            continue
        fid = as_text(rec["flrID"])
        if fid not in best or (offset, partition) > best[fid][0]:
            best[fid] = ((offset, partition), rec)
    out = {}
    for fid, (_, rec) in best.items():
        b, e = parse_time(rec.get("beginTime")), parse_time(rec.get("endTime"))
        c = rec.get("classType")
        c = as_text(c)
        region = rec.get("activeRegionNum")
        region = region if isinstance(region, int) and not isinstance(region, bool) and -(2**31) <= region < 2**31 else None
        letter = None if c is None else (re.search(r"[A-Za-z]+", c).group(0) if re.search(r"[A-Za-z]+", c) else "")
        s = score(c)
        out[fid] = (
            b, e, letter, c, None if s is None else round(s, 3), region,
            None if b is None or e is None else int(e.timestamp()) - int(b.timestamp()),
        )
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 6), message()), min_size=1, max_size=25))
def test_flare_table_matches_plain_rules(spark, msgs):
    rows = [(b"data", None if v is None else v.encode("utf-8"), "t", p, o, dt.datetime(2024, 1, 1), 0) for p, o, v in msgs]
    # Identical (partition, offset) pairs are copies on a real topic; keep the first of each.
    seen, topic_rows, kept = set(), [], []
    for r, m in zip(rows, msgs):
        if (r[3], r[4]) not in seen:
            seen.add((r[3], r[4]))
            topic_rows.append(r)
            kept.append(m)
    topic = spark.createDataFrame(topic_rows, schemas.TOPIC)
    got = {
        r.flr_id: (
            r.begin_time and r.begin_time.replace(tzinfo=dt.timezone.utc),
            r.end_time and r.end_time.replace(tzinfo=dt.timezone.utc),
            r.class_letter, r.class_type,
            None if r.class_type_encoded is None else round(r.class_type_encoded, 3),
            r.active_region_num, r.duration,
        )
        for r in current_topic_rows(topic, schemas.FLARES).collect()
    }
    assert got == expected(kept)


BODIES = st.sampled_from(
    ["hdr## Summary:\nhit\n## Notes: n", "## Summary: abc", "0123456789abc## Notes: n", "short", "",
     "## Notes: n ## Summary: s", "\U0001f600## Summary:é\U0001f600## Notes:", None, 12]
)


def note():
    return st.fixed_dictionaries(
        {"messageType": st.sampled_from(["FLR", "CME", None]), "messageID": IDS,
         "messageURL": st.sampled_from(["https://example.org/a/1", None]),
         "messageIssueTime": TIMES, "messageBody": BODIES}
    )


def plain_summary(body):
    start = body.find("## Summary:") + 11
    end = body.find("## Notes:")
    return body[start:end]


def expected_notes(messages):
    best = {}
    for partition, offset, value in messages:
        try:
            rec = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(rec, dict) or rec.get("messageID") is None:
            continue
        mid = as_text(rec["messageID"])
        if mid not in best or (offset, partition) > best[mid][0]:
            best[mid] = ((offset, partition), rec)
    out = {}
    for mid, (_, rec) in best.items():
        body = as_text(rec.get("messageBody"))
        out[mid] = (as_text(rec.get("messageURL")), parse_time(rec.get("messageIssueTime")),
                    None if body is None else plain_summary(body))
    return out


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(0, 6), st.one_of(note().map(json.dumps), st.sampled_from(["{", "[]", None]))),
        min_size=1,
        max_size=25,
    )
)
def test_notification_table_matches_plain_rules(spark, msgs):
    seen, topic_rows, kept = set(), [], []
    for p, o, v in msgs:
        if (p, o) not in seen:
            seen.add((p, o))
            topic_rows.append((b"notifications", None if v is None else v.encode("utf-8"), "t", p, o, dt.datetime(2024, 1, 1), 0))
            kept.append((p, o, v))
    topic = spark.createDataFrame(topic_rows, schemas.TOPIC)
    got = {
        r.message_id: (
            r.message_url,
            r.message_issue_time and r.message_issue_time.replace(tzinfo=dt.timezone.utc),
            r.message_body,
        )
        for r in current_topic_rows(topic, schemas.NOTIFICATIONS).collect()
    }
    assert got == expected_notes(kept)
