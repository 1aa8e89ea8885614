"""Queries for batch alerting and alert reports."""

from pyspark.sql import DataFrame, SparkSession

from metricwatch.plans import alert_jobs, alert_reports, alerts
from metricwatch.queries import sql_parts as sql
from metricwatch.schemas import SERIES_KEY
from metricwatch.sources.replay import delivery_ranges
from metricwatch.sources.scratch import create_scratch_directory, scratch_paths
from metricwatch.sources.tables import (
    load_table,
    load_tables,
    read_batches,
    write_table,
)

_RULE_INPUTS = ("metric_samples", "host_threshold")


def cpu_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages, write their alerts as JSON lines, and return each with its message's ``seq``."""
    lines_path, records_path = scratch_paths(spark, "lines", "records")
    messages, thresholds = load_tables(spark, data_dir, "os_messages", "host_threshold")
    alert_jobs.replay_alerts(messages, thresholds, lines_path, records=records_path)
    return spark.read.parquet(records_path)


CPU_ALERTS_SQL = f"""
WITH {sql.REPLACED}, {sql.THRESHOLDS}
SELECT seq, {sql.alert_json("reading::VARCHAR")} AS alert_json
FROM {sql.judged(sql.with_thresholds("replaced"))} WHERE alerting"""


def cpu_alerts_incremental(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Process the samples incrementally in ``deliveries`` consecutive batches and return the alert table."""
    output_path, state_path = scratch_paths(spark, "alerts", "state")
    samples, thresholds = load_tables(spark, data_dir, *_RULE_INPUTS)
    for batch_filter in delivery_ranges(samples, "seq", deliveries):
        alert_jobs.alert_on_new_samples(
            samples.filter(batch_filter), thresholds, output_path, state_path
        )
    return read_batches(spark, output_path)


CPU_ALERTS_INCREMENTAL_SQL = f"""
WITH {sql.EVALUATED} SELECT seq, proc_ts::DATE AS proc_date, oracle_sid, hostname, reading FROM judged WHERE alerting"""


def breach_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each sample's window frame that are at or above its alert limit."""
    evaluated = alerts.evaluate_samples(*load_tables(spark, data_dir, *_RULE_INPUTS))
    return alerts.breach_count(evaluated).select(
        "seq", "frame_size", "alert_limit", "breaches"
    )


BREACH_COUNT_SQL = f"""
WITH {sql.EVALUATED}
SELECT seq, least(row_number() OVER series, 3)::INT AS frame_size, alert_limit,
       (reading >= alert_limit)::INT + coalesce(lag(reading, 1) OVER series >= alert_limit, false)::INT
       + coalesce(lag(reading, 2) OVER series >= alert_limit, false)::INT AS breaches
FROM judged {sql.SERIES_WINDOW}"""


def breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed alert for each stored sample that completes three consecutive breaches."""
    alerts_df = alerts.breach_alerts(
        alerts.evaluate_samples(*load_tables(spark, data_dir, *_RULE_INPUTS))
    )
    return alerts_df.select(
        "seq", *SERIES_KEY, "sample_value", "sample_tm", "last_reading", "level"
    )


BREACH_ALERTS_SQL = f"""
WITH {sql.EVALUATED}
SELECT seq, oracle_sid, hostname, reading::VARCHAR AS sample_value, metric_tm AS sample_tm,
       reading AS last_reading, 3 AS level
FROM judged WHERE alerting"""


def encode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every stored sample in the alert JSON format."""
    samples = load_table(spark, data_dir, "metric_samples")
    renamed = samples.withColumnsRenamed(
        {"metric_value": "sample_value", "metric_tm": "sample_tm"}
    )
    return alerts.encode_alerts(renamed).select("seq", "alert_json")


ENCODE_ALERTS_SQL = (
    f"SELECT seq, {sql.alert_json('metric_value')} AS alert_json FROM metric_samples"
)


def per_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts with a separate window per metric, using only parseable values."""
    return alerts.per_metric_alerts(*load_tables(spark, data_dir, *_RULE_INPUTS))


_METRIC_WINDOW = (
    "WINDOW series AS (PARTITION BY oracle_sid, hostname, metric_type ORDER BY seq)"
)

PER_METRIC_ALERTS_SQL = f"""
WITH {sql.THRESHOLDS}, readable AS (SELECT * FROM metric_samples WHERE {sql.PARSED_VALUE} IS NOT NULL)
SELECT seq, oracle_sid, hostname, metric_type, reading
FROM {sql.judged(sql.with_thresholds("readable"), _METRIC_WINDOW)} WHERE alerting"""


def event_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts in the order of measurement, marking those that arrival order missed."""
    return alerts.event_time_alerts(*load_tables(spark, data_dir, *_RULE_INPUTS))


_EVENT_TIME_WINDOW = (
    "WINDOW series AS (PARTITION BY oracle_sid, hostname ORDER BY sample_ts, seq)"
)

EVENT_TIME_ALERTS_SQL = f"""
WITH {sql.EVALUATED},
last_versions AS (
    SELECT * FROM (SELECT *, {sql.VALID_TIME} AS sample_ts FROM metric_samples) WHERE sample_ts IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY oracle_sid, hostname, metric_type, metric_tm))
SELECT seq, oracle_sid, hostname, sample_ts, reading, seq NOT IN (SELECT seq FROM judged WHERE alerting) AS missed_live
FROM {sql.judged(sql.with_thresholds("last_versions"), _EVENT_TIME_WINDOW, "sample_ts")} WHERE alerting"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into episodes and report each one's length and peak reading."""
    return alert_reports.alert_episodes(*load_tables(spark, data_dir, *_RULE_INPUTS))


ALERT_EPISODES_SQL = f"""
WITH {sql.EVALUATED},
placed AS (
    SELECT *, row_number() OVER series AS place, lead(seq) OVER series IS NULL AS is_last
    FROM judged {sql.SERIES_WINDOW}),
runs AS (SELECT *, place - row_number() OVER series AS run FROM placed WHERE alerting {sql.SERIES_WINDOW})
SELECT min(seq) AS first_seq, max(seq) AS last_seq, oracle_sid, hostname, min_by(proc_ts, seq) AS started_at,
       max_by(proc_ts, seq) AS ended_at, count(*) AS alerts, max(reading) AS peak_reading,
       bool_or(is_last) AS still_open
FROM runs GROUP BY oracle_sid, hostname, run"""


def hysteresis_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert state transitions per series. A reading at least ten below the limit clears the alert."""
    return alert_reports.hysteresis_transitions(
        *load_tables(spark, data_dir, *_RULE_INPUTS)
    )


HYSTERESIS_TRANSITIONS_SQL = f"""
WITH {sql.EVALUATED},
states AS (
    SELECT *, coalesce(last_value(CASE WHEN alerting THEN 'raised' WHEN reading <= alert_limit - 10 THEN 'cleared' END
                                  IGNORE NULLS) OVER series, 'cleared') AS transition
    FROM judged {sql.SERIES_WINDOW})
SELECT seq, oracle_sid, hostname, reading, transition FROM states {sql.SERIES_WINDOW}
QUALIFY transition <> lag(transition, 1, 'cleared') OVER series"""


def time_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes observed and the minutes at or above the limit per series and day."""
    return alert_reports.time_over_limit(*load_tables(spark, data_dir, *_RULE_INPUTS))


TIME_OVER_LIMIT_SQL = f"""
WITH {sql.CPU}, {sql.THRESHOLDS},
spans AS (
    SELECT *, greatest(lag(proc_ts) OVER series, proc_ts - INTERVAL 1 HOUR) AS since,
           reading >= threshold::BIGINT + {sql.is_night()}::INT AS is_over, proc_ts::DATE::TIMESTAMP AS midnight
    FROM {sql.with_thresholds("cpu")} {sql.SERIES_WINDOW} QUALIFY lag(proc_ts) OVER series < proc_ts),
parts AS (
    SELECT *, proc_ts::DATE AS proc_date, epoch(proc_ts - greatest(since, midnight)) / 60 AS length FROM spans
    UNION ALL SELECT *, since::DATE, epoch(midnight - since) / 60 FROM spans)
SELECT proc_date, oracle_sid, hostname, sum(length) AS observed_minutes, sum(length * is_over::INT) AS minutes_over
FROM parts WHERE length > 0 GROUP BY ALL"""


def host_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's alerts into incidents separated by gaps of more than 90 minutes."""
    return alert_reports.host_incidents(*load_tables(spark, data_dir, *_RULE_INPUTS))


HOST_INCIDENTS_SQL = f"""
WITH {sql.EVALUATED},
gaps AS (
    SELECT *, proc_ts > lag(proc_ts) OVER (PARTITION BY hostname ORDER BY proc_ts) + INTERVAL 90 MINUTES AS after_gap
    FROM judged WHERE alerting AND hostname IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY hostname ORDER BY proc_ts) AS incident FROM gaps)
SELECT hostname, min(proc_ts) AS started_at, max(proc_ts) AS ended_at, count(*) AS alerts,
       count(DISTINCT [oracle_sid]) AS instances, max(reading) AS peak_reading
FROM numbered GROUP BY hostname, incident"""


def alert_cause_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each alert depends on unparseable values, non-CPU metrics, duplicates or a zero threshold."""
    return alert_reports.classify_alert_causes(
        *load_tables(spark, data_dir, *_RULE_INPUTS)
    )


ALERT_CAUSE_AUDIT_SQL = f"""
WITH {sql.EVALUATED},
causes AS (
    SELECT seq, hostname, threshold, (3 - count({sql.PARSED_VALUE}) OVER frame)::INT AS unparsed,
           (3 - count(*) FILTER (metric_type = 'cpu_usage') OVER frame)::INT AS other_metrics,
           count(DISTINCT to_json([metric_type, metric_value, metric_tm])::VARCHAR) OVER frame < 3 AS has_resend
    FROM judged WINDOW frame AS (PARTITION BY oracle_sid, hostname ORDER BY seq ROWS 2 PRECEDING) QUALIFY alerting)
SELECT *, unparsed = 0 AND other_metrics = 0 AND NOT has_resend AND threshold > 0 AS sound FROM causes"""


def daily_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-host report partitioned by date and return the stored table."""
    report = alert_reports.daily_alert_report(
        *load_tables(spark, data_dir, *_RULE_INPUTS)
    )
    return write_table(
        report,
        f"{create_scratch_directory(spark).path}/daily_report",
        partition_by="proc_date",
    )


DAILY_ALERT_REPORT_SQL = f"""
WITH {sql.EVALUATED}
SELECT proc_ts::DATE AS proc_date, hostname, count(*) AS samples, count(*) FILTER (reading >= alert_limit) AS breaches,
       count(*) FILTER (alerting) AS alerts, alerts / samples AS alert_share,
       min(proc_ts) FILTER (alerting) AS first_alert_at
FROM judged GROUP BY proc_date, hostname"""


def noisiest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by alert count for each day."""
    return alert_reports.noisiest_hosts(*load_tables(spark, data_dir, *_RULE_INPUTS))


NOISIEST_HOSTS_SQL = f"""
WITH {sql.EVALUATED},
counts AS (
    SELECT proc_ts::DATE AS proc_date, hostname, count(*) AS alerts
    FROM judged WHERE alerting AND hostname IS NOT NULL GROUP BY ALL)
SELECT proc_date, row_number() OVER (PARTITION BY proc_date ORDER BY alerts DESC, hostname)::INT AS place,
       hostname, alerts, alerts / sum(alerts) OVER (PARTITION BY proc_date) AS day_share
FROM counts QUALIFY place <= 10"""


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting and alerting hosts per hour and flag alert storms."""
    return alert_reports.alert_storms(*load_tables(spark, data_dir, *_RULE_INPUTS))


ALERT_STORMS_SQL = f"""
WITH {sql.EVALUATED},
hours AS (
    SELECT hostname, date_trunc('hour', proc_ts) AS hour_start, bool_or(alerting) AS alerting
    FROM judged WHERE hostname IS NOT NULL GROUP BY ALL)
SELECT h.hour_start, count(*) AS reporting_hosts, count(*) FILTER (h.alerting) AS alerting_hosts,
       count(*) FILTER (h.alerting AND earlier.alerting IS NOT TRUE) AS new_hosts,
       alerting_hosts >= 2 AND alerting_hosts * 5 >= reporting_hosts AS is_storm
FROM hours h LEFT JOIN hours earlier
    ON earlier.hostname = h.hostname AND earlier.hour_start = h.hour_start - INTERVAL 1 HOUR
GROUP BY h.hour_start"""
