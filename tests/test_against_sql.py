"""Every deterministic job against its DuckDB statement, on sample and odd tables."""

import pytest

from compare import diff
from conftest import data_dir
from helioflow.plans import analytics, connectors, corrections, duckdb_sql as sql, history, ingest, maintenance, steps, streams, tables

CASES = {
    "decode_envelopes": (tables.decode_envelopes, sql.DECODED_ENVELOPES_SQL),
    "unrouted_messages": (tables.unrouted_messages, sql.UNROUTED_MESSAGES_SQL),
    "flare_table_batch": (tables.flare_table_from_topic, sql.FLARE_TABLE_FROM_TOPIC_SQL),
    "notification_table_batch": (tables.notification_table_from_topic, sql.NOTIFICATION_TABLE_FROM_TOPIC_SQL),
    "flare_table_stream": (streams.flare_topic_to_table, sql.FLARE_TABLE_FROM_TOPIC_SQL),
    "notification_table_stream": (streams.notification_topic_to_table, sql.NOTIFICATION_TABLE_FROM_TOPIC_SQL),
    "flare_rejects_stream": (streams.flare_rejects, sql.FLARE_REJECTS_SQL),
    "notification_rejects_stream": (streams.notification_rejects, sql.NOTIFICATION_REJECTS_SQL),
    "flare_rejects": (tables.flare_rejects, sql.FLARE_REJECTS_SQL),
    "notification_rejects": (tables.notification_rejects, sql.NOTIFICATION_REJECTS_SQL),
    "flare_current_view": (tables.flare_current_view, sql.FLARE_CURRENT_VIEW_SQL),
    "notification_current_view": (tables.notification_current_view, sql.NOTIFICATION_CURRENT_VIEW_SQL),
    "known_flare_ids": (tables.known_flare_ids, sql.KNOWN_FLARE_IDS_SQL),
    "known_message_ids": (tables.known_message_ids, sql.KNOWN_MESSAGE_IDS_SQL),
    "flare_store_merged": (tables.flare_store_merged, sql.FLARE_STORE_MERGED_SQL),
    "notification_store_merged": (tables.notification_store_merged, sql.NOTIFICATION_STORE_MERGED_SQL),
    "flare_store_upsert": (tables.flare_store_upsert, sql.FLARE_STORE_MERGED_SQL),
    "notification_store_upsert": (tables.notification_store_upsert, sql.NOTIFICATION_STORE_MERGED_SQL),
    "both_tables_batch": (tables.topic_to_both_tables_batch, sql.BOTH_TABLES_SOURCES_SQL),
    "both_tables_stream": (streams.topic_to_both_tables, sql.BOTH_TABLES_SOURCES_SQL),
    "flare_feed_scan": (ingest.flare_feed_scan, sql.FLARE_FEED_SCAN_SQL),
    "notification_feed_scan": (ingest.notification_feed_scan, sql.NOTIFICATION_FEED_SCAN_SQL),
    "flare_feed_ingest": (ingest.flare_feed_ingest, sql.FLARE_FEED_INGEST_SQL),
    "notification_feed_ingest": (ingest.notification_feed_ingest, sql.NOTIFICATION_FEED_INGEST_SQL),
    "feed_to_flare_table": (ingest.feed_to_flare_table, sql.FEED_TO_FLARE_TABLE_SQL),
    "feed_to_notification_table": (ingest.feed_to_notification_table, sql.FEED_TO_NOTIFICATION_TABLE_SQL),
    "feed_to_flare_table_stream": (streams.feed_to_flare_table, sql.FEED_TO_FLARE_TABLE_SQL),
    "feed_to_notification_table_stream": (streams.feed_to_notification_table, sql.FEED_TO_NOTIFICATION_TABLE_SQL),
    "feed_history_first_seen": (ingest.feed_history_first_seen, sql.FEED_HISTORY_FIRST_SEEN_SQL),
    "ingest_rerun_noop": (ingest.ingest_rerun_noop, sql.INGEST_RERUN_NOOP_SQL),
    "ingest_latency": (ingest.ingest_latency, sql.INGEST_LATENCY_SQL),
    "poll_overlap": (ingest.poll_overlap, sql.POLL_OVERLAP_SQL),
    "feed_topic_reconciliation": (ingest.feed_topic_reconciliation, sql.FEED_TOPIC_RECONCILIATION_SQL),
    "feed_poll_health": (ingest.feed_poll_health, sql.FEED_POLL_HEALTH_SQL),
    "notification_type_counts": (ingest.notification_type_counts, sql.NOTIFICATION_TYPE_COUNTS_SQL),
    "feed_ingest_union": (ingest.feed_ingest_union, sql.SCHEDULED_FEED_INGEST_SQL),
    "scheduled_feed_ingest": (streams.scheduled_feed_ingest, sql.SCHEDULED_FEED_INGEST_SQL),
    "flares_per_class_month": (analytics.flares_per_class_month, sql.FLARES_PER_CLASS_MONTH_SQL),
    "strongest_flares_top10": (analytics.strongest_flares_top10, sql.STRONGEST_FLARES_TOP10_SQL),
    "active_region_activity": (analytics.active_region_activity, sql.ACTIVE_REGION_ACTIVITY_SQL),
    "daily_flare_summary": (analytics.daily_flare_summary, sql.DAILY_FLARE_SUMMARY_SQL),
    "duration_stats_by_class": (analytics.duration_stats_by_class, sql.DURATION_STATS_BY_CLASS_SQL),
    "rise_time_by_class": (analytics.rise_time_by_class, sql.RISE_TIME_BY_CLASS_SQL),
    "rotation_rolling_counts": (analytics.rotation_rolling_counts, sql.ROTATION_ROLLING_COUNTS_SQL),
    "notifications_per_day": (analytics.notifications_per_day, sql.NOTIFICATIONS_PER_DAY_SQL),
    "open_flares": (analytics.open_flares, sql.OPEN_FLARES_SQL),
    "invalid_class_flares": (analytics.invalid_class_flares, sql.INVALID_CLASS_FLARES_SQL),
    "negative_duration_flares": (analytics.negative_duration_flares, sql.NEGATIVE_DURATION_FLARES_SQL),
    "summary_marker_cases": (analytics.summary_marker_cases, sql.SUMMARY_MARKER_CASES_SQL),
    "flare_derivation_audit": (analytics.flare_derivation_audit, sql.FLARE_DERIVATION_AUDIT_SQL),
    "flare_resume_drill": (streams.flare_stream_resume, sql.FLARE_TABLE_FROM_TOPIC_SQL),
    "notification_resume_drill": (streams.notification_stream_resume, sql.NOTIFICATION_TABLE_FROM_TOPIC_SQL),
    "rate_limited_backfill": (streams.rate_limited_backfill, sql.FLARE_TABLE_FROM_TOPIC_SQL),
    "topic_replay_earliest": (streams.topic_replay_earliest, sql.TOPIC_PARTITION_RANGES_SQL),
    "flare_class_counts_stream": (streams.flare_class_counts_stream, sql.FLARE_CLASS_COUNTS_SQL),
    "topic_volume_by_hour": (streams.topic_volume_by_hour, sql.TOPIC_VOLUME_BY_HOUR_SQL),
    "flare_first_seen_stream": (streams.flare_first_seen_stream, sql.FLARE_FIRST_SEEN_SQL),
    "flare_store_compaction": (connectors.flare_store_compaction, sql.FLARE_STORE_COMPACTED_SQL),
    "alert_store_compaction": (connectors.alert_store_compaction, sql.ALERT_STORE_COMPACTED_SQL),
    "topic_stream_scan": (steps.topic_stream_scan, sql.DECODED_ENVELOPES_SQL),
    "stored_key_scan": (steps.stored_key_scan, sql.STORED_KEY_SCAN_SQL),
    "create_tables": (steps.create_tables, sql.CREATED_TABLES_SQL),
    "serving_views": (steps.serving_views, sql.SERVING_VIEWS_SQL),
    "route_flares": (steps.route_flares, sql.ROUTE_FLARES_SQL),
    "route_notifications": (steps.route_notifications, sql.ROUTE_NOTIFICATIONS_SQL),
    "flare_project": (steps.flare_project, sql.FLARE_PROJECT_SQL),
    "notification_project": (steps.notification_project, sql.NOTIFICATION_PROJECT_SQL),
    "notification_type_filter": (steps.notification_type_filter, sql.NOTIFICATION_TYPE_FILTER_SQL),
    "non_null_key_filter": (steps.non_null_key_filter, sql.NON_NULL_KEY_FILTER_SQL),
    "poll_status_filter": (steps.poll_status_filter, sql.POLL_STATUS_FILTER_SQL),
    "conform_to_table": (steps.conform_to_table, sql.CONFORMED_FLARE_ROWS_SQL),
    "admitted_count": (steps.admitted_count, sql.ADMITTED_COUNT_SQL),
    "notification_json_parse": (steps.notification_json_parse, sql.NOTIFICATION_JSON_PARSE_SQL),
    "feed_times": (steps.feed_times, sql.FEED_TIMES_SQL),
    "flare_durations": (steps.flare_durations, sql.FLARE_DURATIONS_SQL),
    "flare_classes": (steps.flare_classes, sql.FLARE_CLASSES_SQL),
    "summaries": (steps.summaries, sql.SUMMARIES_SQL),
    "class_revision_drift": (analytics.class_revision_drift, sql.CLASS_REVISION_DRIFT_SQL),
    "rejected_message_share_by_day": (analytics.rejected_message_share_by_day, sql.REJECTED_MESSAGE_SHARE_BY_DAY_SQL),
    "notification_latest_flare": (history.notification_latest_flare, sql.NOTIFICATION_LATEST_FLARE_SQL),
    "feed_outages": (history.feed_outages, sql.FEED_OUTAGES_SQL),
    "flare_revision_timeline": (history.flare_revision_timeline, sql.FLARE_REVISION_TIMELINE_SQL),
    "flaring_periods": (history.flaring_periods, sql.FLARING_PERIODS_SQL),
    "flare_history_table": (history.flare_history_table, sql.FLARE_HISTORY_SQL),
    "flare_table_correction": (corrections.flare_table_correction, sql.FLARE_TABLE_CORRECTION_SQL),
    "missed_notification_recovery": (corrections.missed_notification_recovery, sql.MISSED_NOTIFICATIONS_SQL),
    "feed_schema_drift": (corrections.feed_schema_drift, sql.FEED_SCHEMA_DRIFT_SQL),
    "live_table_compaction": (maintenance.live_table_compaction, sql.LIVE_TABLE_COMPACTION_SQL),
    "outage_catch_up": (maintenance.outage_catch_up, sql.OUTAGE_CATCH_UP_SQL),
    "poll_outcomes_without_clock": (
        lambda spark, path: ingest.poll_outcomes(spark, path).drop("reported_at"),
        sql.POLL_OUTCOMES_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, statement = CASES[name]
    path = data_dir(folder)
    problem = diff(job(spark, path), path, statement)
    assert problem is None, problem
