"""Dashboards fed from a written merged table equal the dashboards computed directly."""

from conftest import data_dir
from helioflow.plans import analytics
from helioflow.plans.tables import upsert_store
from helioflow.schemas import FLARES, NOTIFICATIONS

SF = data_dir("sf0.01")

FLARE_REPORTS = [
    "flares_per_class_month",
    "strongest_flares_top10",
    "active_region_activity",
    "daily_flare_summary",
    "duration_stats_by_class",
    "rise_time_by_class",
    "rotation_rolling_counts",
    "duration_quantiles_approx",
    "distinct_regions_approx",
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dashboards_from_written_merge(spark):
    flares = upsert_store(spark, SF, FLARES)
    for name in FLARE_REPORTS:
        direct = getattr(analytics, name)(spark, SF)
        from_table = getattr(analytics, f"{name}_of")(flares)
        assert rows(direct) == rows(from_table), name
    notes = upsert_store(spark, SF, NOTIFICATIONS)
    assert rows(analytics.notifications_per_day(spark, SF)) == rows(analytics.notifications_per_day_of(notes))
