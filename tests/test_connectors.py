"""Connector settings and fallbacks."""

import pandas as pd
from conftest import data_dir
from helioflow.plans import connectors
from helioflow.sinks.tables import connector_available
from helioflow.sources import live
from helioflow.sources.tables import Tables
from helioflow.sources.topic import kafka_options

SF = data_dir("sf0.01")


def test_kafka_consumer_starts_earliest_and_survives_lost_offsets():
    opts = kafka_options("broker:9092", "solar-flares", 5000)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "solar-flares",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5000",
    }
    assert "maxOffsetsPerTrigger" not in kafka_options("broker:9092", "t")


def test_wide_column_write_falls_back_to_parquet(spark):
    assert not connector_available(spark, connectors.CASSANDRA_CONNECTOR_CLASS)
    got = {r.table: (r.format, r.current_rows) for r in connectors.wide_column_sink_write(spark, SF).collect()}
    tables = Tables(spark, SF)
    assert got == {
        "solar_data": ("parquet", tables.flare_store().select("flr_id").distinct().count()),
        "notifications": ("parquet", tables.alert_store().select("message_id").distinct().count()),
    }


def test_broker_round_trip_without_a_broker(spark):
    got = sorted(tuple(r) for r in connectors.broker_topic_io(spark, SF).select("partition", "offset", "key").collect())
    want = sorted(
        (r.partition, r.offset, None if r.key is None else bytes(r.key).decode("utf-8"))
        for r in Tables(spark, SF).topic().collect()
    )
    assert got == want


def test_fetched_responses_are_handed_on_in_portions(tmp_path):
    # Made-up responses of 40 characters each.
    for i in range(10):
        (tmp_path / f"{i}.json").write_text("x" * 40)
    requests = pd.DataFrame({"poll_id": range(10), "feed": "flare", "url": [f"file://{tmp_path}/{i}.json" for i in range(10)]})
    portions = list(live.fetch_in_portions(iter([requests[:7], requests[7:]]), 5, most_chars=100))
    assert [len(p) for p in portions] == [3, 3, 3, 1]
    assert [i for p in portions for i in p["poll_id"]] == list(range(10))
    assert all(body == "x" * 40 for p in portions for body in p["body"])
