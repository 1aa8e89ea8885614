"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from metricwatch.cli.batch_commands import get_named_queries
from metricwatch.queries import (
    alerts,
    fleet,
    lines,
    messages,
    samples,
    streams,
    thresholds,
    topics,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    alerts.cpu_alerts: alerts.CPU_ALERTS_SQL,
    alerts.cpu_alerts_incremental: alerts.CPU_ALERTS_INCREMENTAL_SQL,
    alerts.breach_count: alerts.BREACH_COUNT_SQL,
    alerts.breach_alerts: alerts.BREACH_ALERTS_SQL,
    alerts.encode_alerts: alerts.ENCODE_ALERTS_SQL,
    alerts.per_metric_alerts: alerts.PER_METRIC_ALERTS_SQL,
    alerts.event_time_alerts: alerts.EVENT_TIME_ALERTS_SQL,
    alerts.alert_episodes: alerts.ALERT_EPISODES_SQL,
    alerts.hysteresis_transitions: alerts.HYSTERESIS_TRANSITIONS_SQL,
    alerts.time_over_limit: alerts.TIME_OVER_LIMIT_SQL,
    alerts.host_incidents: alerts.HOST_INCIDENTS_SQL,
    alerts.alert_cause_audit: alerts.ALERT_CAUSE_AUDIT_SQL,
    alerts.daily_alert_report: alerts.DAILY_ALERT_REPORT_SQL,
    alerts.noisiest_hosts: alerts.NOISIEST_HOSTS_SQL,
    alerts.alert_storms: alerts.ALERT_STORMS_SQL,
    streams.cpu_alerts_stream: streams.CPU_ALERTS_STREAM_SQL,
    streams.cpu_alerts_live_thresholds: streams.CPU_ALERTS_LIVE_THRESHOLDS_SQL,
    streams.cpu_alerts_warm_start: streams.CPU_ALERTS_WARM_START_SQL,
    streams.stream_count_window: streams.STREAM_COUNT_WINDOW_SQL,
    streams.enriched_samples_stream: streams.ENRICHED_SAMPLES_STREAM_SQL,
    streams.constant_key_lookup: streams.CONSTANT_KEY_LOOKUP_SQL,
    streams.line_enrichment_stream: streams.LINE_ENRICHMENT_STREAM_SQL,
    streams.enrich_ordered_stream: streams.ENRICH_ORDERED_STREAM_SQL,
    streams.line_sink_stream: streams.LINE_SINK_STREAM_SQL,
    streams.stream_alert_transitions: streams.STREAM_ALERT_TRANSITIONS_SQL,
    streams.stream_alert_cooldown: streams.STREAM_ALERT_COOLDOWN_SQL,
    streams.stream_latest_status: streams.STREAM_LATEST_STATUS_SQL,
    streams.stream_silent_series: streams.STREAM_SILENT_SERIES_SQL,
    streams.stream_dedup_samples: streams.STREAM_DEDUP_SAMPLES_SQL,
    streams.stream_cpu_rollup: streams.STREAM_CPU_ROLLUP_SQL,
    messages.decode_samples: messages.DECODE_SAMPLES_SQL,
    messages.replace_malformed: messages.REPLACE_MALFORMED_SQL,
    messages.enriched_samples: messages.ENRICHED_SAMPLES_SQL,
    messages.number_records: messages.NUMBER_RECORDS_SQL,
    messages.message_quarantine: messages.MESSAGE_QUARANTINE_SQL,
    messages.agent_feed_quality: messages.AGENT_FEED_QUALITY_SQL,
    messages.message_schema_drift: messages.MESSAGE_SCHEMA_DRIFT_SQL,
    messages.sample_archive_upsert: messages.SAMPLE_ARCHIVE_UPSERT_SQL,
    samples.normalize_readings: samples.NORMALIZE_READINGS_SQL,
    samples.sort_values: samples.SORT_VALUES_SQL,
    samples.count_window: samples.COUNT_WINDOW_SQL,
    samples.window_apply: samples.WINDOW_APPLY_SQL,
    samples.stuck_readings: samples.STUCK_READINGS_SQL,
    thresholds.add_default_threshold: thresholds.ADD_DEFAULT_THRESHOLD_SQL,
    thresholds.threshold_lookup: thresholds.THRESHOLD_LOOKUP_SQL,
    thresholds.last_match_lookup: thresholds.LAST_MATCH_LOOKUP_SQL,
    thresholds.night_threshold: thresholds.NIGHT_THRESHOLD_SQL,
    thresholds.threshold_table_merge: thresholds.THRESHOLD_TABLE_MERGE_SQL,
    thresholds.threshold_history: thresholds.THRESHOLD_HISTORY_SQL,
    thresholds.threshold_table_audit: thresholds.THRESHOLD_TABLE_AUDIT_SQL,
    thresholds.threshold_what_if: thresholds.THRESHOLD_WHAT_IF_SQL,
    thresholds.threshold_edit_impact: thresholds.THRESHOLD_EDIT_IMPACT_SQL,
    thresholds.threshold_for_alert_budget: thresholds.THRESHOLD_FOR_ALERT_BUDGET_SQL,
    lines.length_filter: lines.LENGTH_FILTER_SQL,
    lines.count_matching: lines.COUNT_MATCHING_SQL,
    lines.line_sink: lines.LINE_SINK_SQL,
    lines.enrich_ordered: lines.ENRICH_ORDERED_SQL,
    lines.enrich_unordered: lines.ENRICH_UNORDERED_SQL,
    lines.enrich_timeout: lines.ENRICH_TIMEOUT_SQL,
    fleet.approx_cpu_percentiles: fleet.APPROX_CPU_PERCENTILES_SQL,
    fleet.failover_groups: fleet.FAILOVER_GROUPS_SQL,
    fleet.learned_thresholds: fleet.LEARNED_THRESHOLDS_SQL,
    fleet.reading_anomalies: fleet.READING_ANOMALIES_SQL,
    fleet.cpu_trend_forecast: fleet.CPU_TREND_FORECAST_SQL,
    streams.stream_window_apply: streams.STREAM_WINDOW_APPLY_SQL,
    lines.enrich_typed_records: lines.ENRICH_TYPED_RECORDS_SQL,
    samples.cpu_resample: samples.CPU_RESAMPLE_SQL,
    samples.sample_archive_retention: samples.SAMPLE_ARCHIVE_RETENTION_SQL,
    topics.topic_partition_audit: topics.TOPIC_PARTITION_AUDIT_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql_on_stored_tables(spark, data_root, query):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql_on_edge_cases_with_hot_key_splitting(
    spark, odd_dir, query
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, SQL_BY_QUERY[query])


def test_only_approximate_model_and_byte_decoding_queries_lack_reference_sql():
    assert {
        name for name, query in get_named_queries().items() if query not in SQL_BY_QUERY
    } == {
        "alert_db_context",
        "alert_early_warning",
        "approx_active_series",
        "chatty_senders",
        "co_alerting_host_groups",
        "co_located_guest_groups",
        "cpu_hourly_forecast",
        "host_load_clusters",
        "kafka_text_source",
        "topic_monitor_stream",
    }
