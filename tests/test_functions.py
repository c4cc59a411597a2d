"""Edge cases of the column functions and of record parsing."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helioflow import functions as hf
from helioflow import schemas
from helioflow.operators import records

CLASS_CASES = [
    ("A1.0", "A", 11.0),
    ("B9.9", "B", 29.9),
    ("C3.2", "C", 33.2),
    ("M1.5", "M", 41.5),
    ("X6.3", "X", 56.3),
    ("X28", "X", 78.0),
    ("M10.0", "M", 50.0),
    ("M 1.5", "M", 41.5),
    ("M", "M", None),
    ("m1.0", "m", None),
    ("Z1.0", "Z", None),
    ("MX1.0", "MX", None),
    ("1.5", "", None),
    ("C1.5e", "C", None),
    ("", "", None),
    (None, None, None),
]


def test_class_letter_and_score(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CLASS_CASES], "c string")
    got = df.select("c", hf.class_letter(F.col("c")).alias("l"), hf.class_score(F.col("c")).alias("s")).collect()
    for row, (c, letter, score) in zip(got, CLASS_CASES):
        assert row.l == letter, c
        assert (row.s is None) == (score is None), c
        if score is not None:
            assert row.s == pytest.approx(score), c


def plain_rule_score(c):
    """The rule stated plainly in Python: band base plus the rest as a number."""
    base = {"A": 10, "B": 20, "C": 30, "M": 40, "X": 50}
    if not c or c[0] not in base:
        return None
    rest = c[1:].strip()
    if not rest or "_" in rest or rest.lower().lstrip("+-") in ("inf", "infinity", "nan"):
        return None
    try:
        return base[c[0]] + float(rest)
    except ValueError:
        return None


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(alphabet="ABCMXZm 0123456789.e+-", max_size=7),
            st.from_regex(r"[ABCMX][0-9]{1,2}\.[0-9]", fullmatch=True),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_class_score_matches_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r.s for r in df.select(hf.class_score(F.col("c")).alias("s")).collect()]
    for text, value in zip(texts, got):
        want = plain_rule_score(text)
        assert (value is None) == (want is None), repr(text)
        if want is not None:
            assert value == pytest.approx(want), repr(text)


DURATION_CASES = [
    ("2024-02-22T22:08Z", "2024-02-22T22:43Z", 2100),
    ("2024-02-28T23:50Z", "2024-03-01T00:10Z", 87600),
    ("2024-02-22T22:08Z", "2024-02-22T22:08Z", 0),
    ("2024-02-22T22:08Z", "2024-02-22T22:00Z", -480),
    ("2024-02-22T22:08Z", None, None),
    ("2024-03-10T01:30Z", "2024-03-10T03:30Z", 7200),
    ("2024-02-22T22:08Z", "2024-02-22T22:08:30Z", 30),
    ("2024-02-22T22:08Z", "junk", None),
    ("2024-02-22T22:08Z", "2024-02-22 22:10", None),
    ("2024-02-22T22:08+01:00", "2024-02-22T22:08Z", 3600),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_duration_is_zone_independent(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(b, e) for b, e, _ in DURATION_CASES], "b string, e string")
        got = df.select(
            hf.duration_seconds(hf.feed_time(F.col("b")), hf.feed_time(F.col("e"))).alias("d")
        ).collect()
        assert [r.d for r in got] == [d for _, _, d in DURATION_CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_feed_time_parses_to_instant(spark):
    df = spark.createDataFrame([("2024-02-22T22:08:30.123456Z",), ("2024-02-22T22:08-05:00",)], "t string")
    got = [r.t for r in df.select(F.unix_micros(hf.feed_time(F.col("t"))).alias("t")).collect()]
    base = dt.datetime(2024, 2, 22, 22, 8, tzinfo=dt.timezone.utc).timestamp()
    assert got == [int((base + 30.123456) * 1_000_000), int((base + 5 * 3600) * 1_000_000)]


# Made-up notification bodies for the summary rule.
SUMMARY_CASES = [
    ("hdr## Summary:\n\nhit\n\n## Notes: n", "\n\nhit\n\n"),
    ("## Summary: abc", " ab"),
    ("0123456789abc## Notes: n", "abc"),
    ("0123456789abcdef", "abcde"),
    ("## Notes: n ## Summary: s", ""),
    ("## Summary:## Notes:", ""),
    ("## Summary:a## Notes:## Summary:b## Notes:", "a"),
    ("\U0001f600## Summary:é\U0001f600## Notes:", "é\U0001f600"),
    ("short", ""),
    ("", ""),
    (None, None),
]


def test_summary_cases(spark):
    df = spark.createDataFrame([(b,) for b, _ in SUMMARY_CASES], "b string")
    got = [r.s for r in df.select(hf.summary(F.col("b")).alias("s")).collect()]
    assert got == [s for _, s in SUMMARY_CASES]


def python_summary(body):
    start = body.find("## Summary:") + 11
    end = body.find("## Notes:")
    return body[start:end]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["## Summary:", "## Notes:", "a", "b", "\n", "é", " "]), max_size=12),
        min_size=1,
        max_size=15,
    )
)
def test_summary_matches_slicing_rule(spark, pieces):
    bodies = ["".join(p) for p in pieces]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r.s for r in df.select(hf.summary(F.col("b")).alias("s")).collect()]
    assert got == [python_summary(b) for b in bodies]


JSON_CASES = [
    ('{"flrID":"a","activeRegionNum":1,"extra":true}', "a", 1, None),
    ('{"flrID":"a","instruments":[{"name":"g"}],"activeRegionNum":1}', "a", 1, None),
    ('{"flrID":"a","activeRegionNum":"13"}', "a", None, None),
    ('{"flrID":7}', "7", None, None),
    ('{"flrid":"a"}', None, None, "no_id"),
    ('[{"flrID":"a"}]', None, None, "bad_json"),
    ("{bad", None, None, "bad_json"),
    ("", None, None, "bad_json"),
    (None, None, None, "bad_json"),
]


def test_flare_json_parsing_and_rejects(spark):
    df = spark.createDataFrame(
        [(i, v) for i, (v, _, _, _) in enumerate(JSON_CASES)], "offset long, value string"
    ).withColumn("partition", F.lit(0))
    parsed = records.parse(df, schemas.FLARES)
    got = {
        r.offset: (r.id, r.arn)
        for r in parsed.select("offset", F.col("record.flrID").alias("id"), F.col("record.activeRegionNum").alias("arn")).collect()
    }
    rejects = {r.offset: r.reason for r in records.rejects(parsed, schemas.FLARES).collect()}
    for i, (_, flr_id, arn, reason) in enumerate(JSON_CASES):
        assert got[i] == (flr_id, arn), JSON_CASES[i]
        assert rejects.get(i) == reason, JSON_CASES[i]


def test_utc_buckets_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2024-01-31T23:30Z",)], "t string").select(hf.feed_time(F.col("t")).alias("ts"))
        r = df.select(
            hf.utc_day(F.col("ts")).alias("d"), hf.utc_month(F.col("ts")).alias("m"), F.unix_seconds(hf.utc_hour(F.col("ts"))).alias("h")
        ).first()
        assert r.d == dt.date(2024, 1, 31)
        assert r.m == dt.date(2024, 1, 1)
        assert r.h == int(dt.datetime(2024, 1, 31, 23, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_checkpoint_paths_are_plain():
    from helioflow.session import _local

    assert _local("file:/tmp/a/b") == "/tmp/a/b"
    assert _local("file:///tmp/a") == "/tmp/a"
    assert _local("hdfs://nn/cp") == "hdfs://nn/cp"
    assert _local("/tmp/x") == "/tmp/x"
