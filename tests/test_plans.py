"""Physical plans: pruned scans, map-side reduction before shuffles, no Python in transforms."""

from conftest import data_dir
from helioflow.operators import admission
from helioflow.plans import analytics, ingest, tables
from helioflow.sources.tables import Tables

SF = data_dir("sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_rows_reduce_before_the_shuffle(spark):
    text = plan(tables.flare_table_from_topic(spark, SF))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_known_ids_scan_reads_one_column(spark):
    text = plan(tables.known_flare_ids(spark, SF))
    assert "ReadSchema: struct<flr_id:string>" in text


def test_feed_scan_pushes_the_feed_filter(spark):
    text = plan(ingest.flare_feed_scan(spark, SF))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,flare)]" in text


def test_no_python_in_transforms(spark):
    for job in (
        tables.flare_table_from_topic,
        tables.notification_table_from_topic,
        ingest.feed_to_flare_table,
        ingest.poll_outcomes,
        analytics.flares_per_class_month,
        analytics.instrument_usage,
    ):
        text = plan(job(spark, SF))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_admission_combines_map_side(spark):
    source = Tables(spark, SF)
    text = plan(admission.admit_flares(source.feed_polls(), source.flare_store()))
    assert "partial_min" in text


def test_outcomes_parse_responses_once(spark):
    """One branch tells what each response holds; the others only admit records."""
    source = Tables(spark, SF)
    admitted = spark.createDataFrame([(1,)], "poll_id bigint")
    assert plan(admission.label_polls(source.feed_polls(), admitted)).count("FileScan") == 1
