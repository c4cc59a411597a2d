"""Values that look almost like JSON or feed times are not taken for them."""

import json

import pytest
from pyspark.sql import functions as F

from helioflow.functions.json import array_elements, text_field
from helioflow.functions.times import feed_time
from helioflow.operators import records
from helioflow.plans.analytics import record_version
from helioflow.schemas import FLARES
from helioflow.session import REPEATED_KEYS
from helioflow.streaming.ingest import with_offsets
from helioflow.streaming.loaders import ensure_dir, read_batches
from pyspark.sql import types as T

# Made-up messages, most of them deliberately broken.
MESSAGES = [
    ('{"flrID": "a"}', "a"),
    ('{"flrID": "a", "activeRegionNum": "x"}', "a"),
    (' {"flrID": "a"}\n', "a"),
    ('{"flrID": "a"} junk', None),
    ('{"flrID": "a"}{"flrID": "b"}', None),
    ('{"flrID": "a"}, {"flrID": "b"}', None),
    ('{"flrID": "a"}] junk', None),
    ('{"flrID": "a"}} junk', None),
    ('{"flrID": "a"}]', None),
    ("{'flrID': 'b'}", None),
    ('{"flrID": "a", "activeRegionNum": NaN}', None),
    ("", None),
    (None, None),
]


def test_only_single_standard_json_records_parse(spark):
    df = spark.createDataFrame(MESSAGES, "value string, want string")
    rows = records.parse(df, FLARES).select("value", "want", records.record_id(FLARES).alias("got")).collect()
    assert [(r.value, r.got) for r in rows] == [(r.value, r.want) for r in rows]


@pytest.mark.parametrize("body, count", [("[]", 0), ('[{"a":1},2]', 2), ("[1] trailing", None), ("[1]] junk", None), ("[1]} junk", None), ("[1][]", None), ("[1],[2]", None), ('{"a":1}', None), ("", None), (None, None)])
def test_only_whole_arrays_are_bodies(spark, body, count):
    elements = spark.createDataFrame([(body,)], "body string").select(array_elements(F.col("body")).alias("e")).first().e
    assert (None if elements is None else len(elements)) == count


def test_elements_keep_their_json_type(spark):
    # Deliberately odd: a string that looks like a record, a repeated key, a very long number.
    body = '["{\\"flrID\\": \\"ghost\\"}", "x", null, 1.50, {"flrID": "b", "flrID": "a"}, [1]]'
    spark.conf.set(REPEATED_KEYS, "true")
    row = spark.createDataFrame([(body,), ('[{"n": 1234567890123456789012345678901234567890123}]',)], "body string")
    odd, plain = (r.e for r in row.select(array_elements(F.col("body")).alias("e")).collect())
    assert [json.loads(e) for e in odd] == json.loads(body)
    assert json.loads(plain[0]) == {"n": 1234567890123456789012345678901234567890123}
    ids = spark.createDataFrame([(e,) for e in odd], "e string").select(text_field(F.col("e"), "flrID").alias("id"))
    assert [r.id for r in ids.collect()] == [None, None, None, None, "a", None]


def test_rejects_tell_objects_from_broken_text(spark):
    # Made-up messages without an id; all but the last two are broken on purpose.
    values = ['{"x": 1} junk', '{"x": 1}] junk', "[1]", "", '{"x": 1}', '{"x": 1, "x": null}']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    found = records.rejects(records.parse(df, FLARES), FLARES).orderBy("offset").collect()
    assert [r.reason for r in found] == ["bad_json"] * 4 + ["no_id"] * 2


def test_equal_records_are_one_version(spark):
    one = '{"flrID": "a", "instruments": [{"a": 1, "b": 2}], "linkedEvents": [{"x": "1", "activityID": "c"}]}'
    two = '{"extra": 1, "linkedEvents": [{"activityID": "c", "x": "1"}], "instruments": [{"b": 2, "a":1}], "flrID": "a", "link": null}'
    twice = '{"flrID": "a", "linkedEvents": [{"activityID": "c", "activityID": "d"}]}'
    df = spark.createDataFrame([(one,), (two,), (twice,)], "value string")
    versions = records.parse(df, FLARES).select(record_version(F.col("record")).alias("v"))
    assert versions.distinct().count() == 2


@pytest.mark.parametrize("text, known", [("2024-02-22T22:08Z", True), ("2024-02-22T22:08:01.5+01:00", True), ("2024-02-22t22:08z", False), ("+12024-02-22T22:08Z", False), ("2024-02-30T22:08Z", False)])
def test_times_have_one_shape(spark, text, known):
    assert (spark.createDataFrame([(text,)], "t string").select(feed_time(F.col("t"))).first()[0] is not None) == known


def test_missing_folder_named_by_uri_reads_as_empty(spark, tmp_path):
    root = f"file://{tmp_path}/new/table"
    assert read_batches(spark, root, T.StructType([T.StructField("id", T.StringType())])).count() == 0
    ensure_dir(root)
    assert (tmp_path / "new" / "table").is_dir()


def test_published_messages_get_consecutive_offsets(spark):
    polls = [(1708639200000000, 3), (1708639200000000, 1), (5, 0), (9, 2_000_000)]
    df = spark.createDataFrame(polls, "poll_id long, pos int")
    got = with_offsets(df, 7).orderBy("offset").select("poll_id", "pos", "offset").collect()
    assert [tuple(r) for r in got] == [(p, n, 7 + i) for i, (p, n) in enumerate(sorted(polls))]
