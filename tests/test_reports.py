"""Reports without a SQL statement: sketches against exact answers, chains against a
brute-force union-find, and the remaining report shapes."""

import json
import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helioflow.operators.graph import propagate_min_labels
from helioflow.plans import analytics, chains, connectors, ingest
from helioflow.plans.analytics import winning_flare_messages
from helioflow.sources.tables import Tables



@pytest.fixture(params=["sf0.01", "odd"])
def SF(request):
    """The sample tables, and a copy with NULLs, repeated rows and repeated keys."""
    return data_dir(request.param)


def test_quantiles_within_rank_error(spark, SF):
    rows = analytics.current_flares(Tables(spark, SF)).filter(F.col("duration").isNotNull())
    by_class = defaultdict(list)
    for r in rows.select("class_letter", "duration").collect():
        by_class[r.class_letter].append(r.duration)
    got = {r.class_letter: r for r in analytics.duration_quantiles_approx(spark, SF).collect()}
    assert set(got) == set(by_class)
    for letter, values in by_class.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        assert got[letter].flares == n
        for q, value in ((0.5, got[letter].p50), (0.9, got[letter].p90), (0.99, got[letter].p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack


def test_distinct_counts_within_five_percent(spark, SF):
    rows = analytics.current_flares(Tables(spark, SF))
    exact = {
        r.month: r.n
        for r in rows.filter(F.col("begin_time").isNotNull() & F.col("active_region_num").isNotNull())
        .groupBy(F.trunc(F.to_date("begin_time"), "month").alias("month"))
        .agg(F.countDistinct("active_region_num").alias("n"))
        .collect()
    }
    for r in analytics.distinct_regions_approx(spark, SF).collect():
        assert abs(r.regions - exact[r.month]) <= 0.05 * exact[r.month]
    per_day = analytics.accepted_flare_messages(Tables(spark, SF).topic(), ["flrID"], "timestamp")
    exact_days = {
        r.day: (r.m, r.n)
        for r in per_day.groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("m"), F.countDistinct("record.flrID").alias("n"))
        .collect()
    }
    for r in analytics.distinct_flares_per_day_approx(spark, SF).collect():
        m, n = exact_days[r.day]
        assert r.messages == m and abs(r.flares - n) <= 0.05 * n


def test_top_republished_flares(spark, SF):
    msgs = analytics.accepted_flare_messages(Tables(spark, SF).topic(), ["flrID"])
    counts = Counter(r.id for r in msgs.select(F.col("record.flrID").alias("id")).collect())
    total = sum(counts.values())
    got = analytics.top_republished_flares_approx(spark, SF).collect()
    assert len(got) <= 10 and [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.messages - counts[r.flr_id]) <= 0.001 * total
    heavy = {k for k, v in counts.items() if v > 0.01 * total}
    assert heavy <= {r.flr_id for r in got}


def union_find_labels(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, key in edges:
        a, b = find(("n", node)), find(("k", key))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    for node, _ in edges:
        groups[find(("n", node))].add(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_min_label_propagation_small_graph(spark):
    # A made-up chain of eight flares linked pairwise, plus an isolated pair.
    edges = [(f"f{i}", f"k{i}") for i in range(8)] + [(f"f{i + 1}", f"k{i}") for i in range(7)] + [("z1", "q"), ("z2", "q")]
    df = spark.createDataFrame(edges, "flr_id string, activity_id string")
    got = {r.flr_id: r.label for r in propagate_min_labels(df, "flr_id", "activity_id").collect()}
    assert got == union_find_labels(edges)


def test_flare_chains_on_topic(spark, SF):
    winners = winning_flare_messages(Tables(spark, SF).topic()).collect()
    edges = set()
    for w in winners:
        for e in json.loads(w.value).get("linkedEvents") or []:
            if isinstance(e, dict) and e.get("activityID") is not None:
                edges.add((w.flr_id, e["activityID"]))
    labels = union_find_labels(sorted(edges))
    got = {r.flr_id: r for r in chains.flare_chains(spark, SF).collect()}
    assert {k: v.chain_id for k, v in got.items()} == labels
    sizes = Counter(labels.values())
    assert all(got[k].chain_size == sizes[labels[k]] for k in got)


def test_instrument_and_linked_activity_counts(spark, SF):
    winners = winning_flare_messages(Tables(spark, SF).topic()).collect()
    names, kinds, links = defaultdict(set), defaultdict(set), defaultdict(set)
    for w in winners:
        rec = json.loads(w.value)
        for item in rec.get("instruments") or []:
            if isinstance(item, str):
                names[item].add(w.flr_id)
            elif isinstance(item, dict) and isinstance(item.get("displayName"), str):
                names[item["displayName"]].add(w.flr_id)
        for e in rec.get("linkedEvents") or []:
            aid = e.get("activityID") if isinstance(e, dict) else None
            if aid is None:
                continue
            kind = next((p for p in str(aid).split("-") if p and p.isascii() and p.isalpha() and p.isupper()), None)
            kinds[kind].add(w.flr_id)
            links[kind].add((w.flr_id, aid))
    got = {r.instrument: r.flares for r in analytics.instrument_usage(spark, SF).collect()}
    assert got == {k: len(v) for k, v in names.items()}
    got = {r.kind: (r.flares, r.links) for r in analytics.linked_activity_counts(spark, SF).collect()}
    assert got == {k: (len(kinds[k]), len(links[k])) for k in kinds}


def parsed_flare(rec):
    """A flare record read by the fixed schema: undeclared fields dropped, text fields as
    text, integers only when they fit, lists of text and of text maps."""

    def text(v):
        return v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))

    def region(v):
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        return v if ok else None

    out = {k: text(rec.get(k)) for k in ("flrID", "beginTime", "peakTime", "endTime", "classType", "sourceLocation", "link")}
    out["activeRegionNum"] = region(rec.get("activeRegionNum"))
    inst = rec.get("instruments")
    out["instruments"] = [text(i) for i in inst] if isinstance(inst, list) else None
    links = rec.get("linkedEvents")
    out["linkedEvents"] = (
        [None if not isinstance(e, dict) else {k: text(v) for k, v in e.items()} for e in links]
        if isinstance(links, list)
        else None
    )
    return json.dumps(out, sort_keys=True)


def test_republished_flares_versions(spark, SF):
    con = duckdb.connect()
    path = f"{SF}/topic_messages.parquet"
    rows = con.sql(f"SELECT decode(value) FROM '{path}' WHERE decode(key) = 'data'").fetchall()
    per_id = defaultdict(list)
    for (v,) in rows:
        try:
            rec = json.loads(v)
        except (TypeError, ValueError):
            continue
        if isinstance(rec, dict) and rec.get("flrID") is not None:
            fid = rec["flrID"] if isinstance(rec["flrID"], str) else json.dumps(rec["flrID"], separators=(",", ":"))
            per_id[fid].append(parsed_flare(rec))
    got = {r.flr_id: (r.messages, r.versions) for r in analytics.republished_flares(spark, SF).collect()}
    want = {k: (len(v), len(set(v))) for k, v in per_id.items() if len(v) >= 2}
    assert got == want


def test_dropped_revisions_against_plain_python(spark, SF):
    polls = Tables(spark, SF).feed_polls().filter("feed = 'flare' AND status = 200").collect()
    history = []
    for p in polls:
        try:
            arr = json.loads(p.body)
        except (TypeError, ValueError):
            continue
        if isinstance(arr, list):
            for pos, el in enumerate(arr):
                fid = el.get("flrID") if isinstance(el, dict) else None
                if fid is not None:
                    history.append((str(fid), p.poll_id, pos, json.dumps(el, sort_keys=True)))
    first = {}
    for fid, poll, pos, v in history:
        if fid not in first or (poll, -pos) < (first[fid][0], -first[fid][1]):
            first[fid] = (poll, pos, v)
    later = defaultdict(dict)
    for fid, poll, pos, v in history:
        if poll > first[fid][0] and v != first[fid][2]:
            later[fid][v] = max(poll, later[fid].get(v, poll))
    want = {k: (len(v), max(v.values())) for k, v in later.items()}
    got = {r.flr_id: (r.later_versions, r.last_poll_id) for r in ingest.dropped_revisions(spark, SF).collect()}
    assert got == want


def test_field_completeness_counts_every_flare_message(spark, SF):
    got = {r.field: (r.messages, r.missing) for r in analytics.flare_field_completeness(spark, SF).collect()}
    assert len(got) == 10 and len({m for m, _ in got.values()}) == 1
    assert all(0 <= missing <= messages for messages, missing in got.values())


def test_poll_records_round_trip(spark, SF):
    got = ingest.poll_records(spark, SF).collect()
    polls = {p.poll_id: p for p in Tables(spark, SF).feed_polls().collect()}
    by_poll = defaultdict(list)
    for r in got:
        by_poll[r.poll_id].append(r)
    for poll_id, rows in by_poll.items():
        arr = json.loads(polls[poll_id].body)
        assert [json.loads(r.value) for r in sorted(rows, key=lambda r: r.pos)] == arr


def test_multiplexed_envelopes_parse_back(spark, SF):
    env = ingest.multiplexed_envelopes(spark, SF).collect()
    admitted = {(r.poll_id, r.pos) for r in ingest.flare_feed_ingest(spark, SF).collect()}
    admitted |= {(r.poll_id, r.pos) for r in ingest.notification_feed_ingest(spark, SF).collect()}
    assert {(r.poll_id, r.pos) for r in env} == admitted
    polls = {p.poll_id: p for p in Tables(spark, SF).feed_polls().collect()}
    for r in env:
        assert bytes(r.key) in (b"data", b"notifications")
        assert json.loads(bytes(r.value).decode("utf-8")) == json.loads(polls[r.poll_id].body)[r.pos]


def test_live_reader_returns_landed_bodies(spark, SF):
    got = {r.poll_id: r for r in connectors.live_feed_reader(spark, SF).collect()}
    want = {p.poll_id: p for p in Tables(spark, SF).feed_polls().filter("status = 200").collect()}
    assert set(got) == set(want)
    assert all(got[k].body == (want[k].body or "") and got[k].status == 200 for k in got)


def test_poll_outcomes_cover_every_poll(spark, SF):
    before = ingest.poll_outcomes(spark, SF).agg(F.min("reported_at")).first()[0]
    rows = ingest.poll_outcomes(spark, SF).collect()
    assert len(rows) == Tables(spark, SF).feed_polls().count()
    assert all(r.reported_at >= before for r in rows)
    assert {r.outcome for r in rows} <= {"sent", "already_noted", "failed"}


def test_queries_read_a_folder_of_response_files(spark, tmp_path):
    # Made-up responses, one file each.
    bodies = {("flare", 1, "200"): b'[{"flrID": "a"}]', ("flare", 2, "503"): b"", ("flare", 3, "200"): b"\xff[", ("notification", 4, "200"): b"[]"}
    for (feed, poll, status), body in bodies.items():
        folder = tmp_path / "responses" / f"feed={feed}" / f"poll_id={poll}" / f"status={status}"
        folder.mkdir(parents=True)
        (folder / "body.json").write_bytes(body)
        (folder / ".body.json.crc").write_bytes(b"hidden")
    rows = ingest.flare_feed_scan(spark, str(tmp_path)).sort("poll_id").collect()
    assert [(r.poll_id, r.status) for r in rows] == [(1, 200), (2, 503), (3, 200)]
    assert rows[0].body == '[{"flrID": "a"}]' and rows[1].body == "" and all(r.fetched_at for r in rows)
    assert [(r.feed, r.poll_id, r.record_id) for r in ingest.poll_records(spark, str(tmp_path)).collect()] == [("flare", 1, "a")]


def test_first_notification_and_published_topic(spark, SF):
    from helioflow.plans import steps

    firsts = steps.first_notification(spark, SF).collect()
    assert len({r.poll_id for r in firsts}) == len(firsts)
    assert all(json.loads(r.value)["messageType"] == "FLR" for r in firsts)
    published = steps.topic_publish(spark, SF).collect()
    by_key = defaultdict(set)
    for r in published:
        by_key[bytes(r.key)].add(r.partition)
    assert all(len(parts) == 1 for parts in by_key.values())
    assert len(published) == len(ingest.multiplexed_envelopes(spark, SF).collect())
