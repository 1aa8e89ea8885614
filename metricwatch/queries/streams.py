"""Queries that replay a stored table through a streaming job and return the job's output.

Each replay runs ``deliveries`` micro-batches and restarts the job between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metricwatch.example_services import label_service, reverse_service
from metricwatch.functions.formats import RESPONSE_PREFIX
from metricwatch.plans.alerts import high_members
from metricwatch.plans.samples import normalize_readings
from metricwatch.queries import sql_parts as sql
from metricwatch.queries.alerts import CPU_ALERTS_SQL
from metricwatch.queries.lines import ENRICH_ORDERED_SQL, LINE_SINK_SQL
from metricwatch.queries.samples import COUNT_WINDOW_SQL, WINDOW_APPLY_SQL
from metricwatch.schemas import SAMPLE_FIELDS, SERIES_KEY
from metricwatch.sources.broker import topic_messages
from metricwatch.sources.lines import append_lines, read_lines
from metricwatch.sources.replay import replay
from metricwatch.sources.scratch import scratch_paths
from metricwatch.sources.tables import append_rows, load_table, read_batches
from metricwatch.streaming import alerts, enrichment, monitoring, notifications
from metricwatch.streaming.batches import TableLoader


def cpu_alerts_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Replay stored messages through the streaming alert job. The alerts match those of the batch job."""
    return _replay_alert_stream(spark, data_dir, deliveries).select("seq", "alert_json")


CPU_ALERTS_STREAM_SQL = CPU_ALERTS_SQL


def cpu_alerts_live_thresholds(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Run the streaming alert job with point-in-time thresholds from the edit log."""
    edits_loader = partial(load_table, spark, data_dir, "threshold_edits")
    alerts_df = _replay_alert_stream(spark, data_dir, deliveries, edits=edits_loader)
    return alerts_df.select("seq", *SERIES_KEY, "reading", "threshold")


CPU_ALERTS_LIVE_THRESHOLDS_SQL = f"""
WITH {sql.REPLACED}, {sql.THRESHOLDS},
in_force AS (
    SELECT s.* REPLACE (CASE WHEN e.edit_id IS NULL THEN s.threshold WHEN e.is_delete THEN 85
                             ELSE coalesce(e.threshold, 0) END AS threshold)
    FROM {sql.with_thresholds("replaced")} s ASOF LEFT JOIN (
        SELECT * FROM threshold_edits QUALIFY edit_id = max(edit_id) OVER (PARTITION BY hostname, edited_at)) e
    ON e.hostname = s.hostname AND e.edited_at <= s.proc_ts)
SELECT seq, oracle_sid, hostname, reading, threshold FROM {sql.judged("in_force")} WHERE alerting"""


def cpu_alerts_warm_start(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Run the streaming alert job with its window state initialized from the stored samples."""
    alerts_df = _replay_alert_stream(
        spark,
        data_dir,
        deliveries,
        archive=load_table(spark, data_dir, "metric_samples"),
    )
    return alerts_df.select("seq", *SERIES_KEY, "reading", "from_history")


_HISTORY_FIRST_WINDOW = (
    "WINDOW series AS (PARTITION BY oracle_sid, hostname ORDER BY archived DESC, seq)"
)

CPU_ALERTS_WARM_START_SQL = f"""
WITH {sql.REPLACED}, {sql.THRESHOLDS},
everything AS (SELECT *, 1 AS archived FROM metric_samples UNION ALL BY NAME SELECT *, 0 AS archived FROM replaced)
SELECT seq, oracle_sid, hostname, reading, lag(archived, 1) OVER series + lag(archived, 2) OVER series AS from_history
FROM {sql.judged(sql.with_thresholds("everything"), _HISTORY_FIRST_WINDOW)} {_HISTORY_FIRST_WINDOW}
QUALIFY alerting AND archived = 0"""


def stream_count_window(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Compute sliding count windows over the sample stream. The result matches the batch query."""
    output_dir, state_dir = scratch_paths(spark, "frames", "state")
    replay(
        load_table(spark, data_dir, "metric_samples"),
        "seq",
        lambda samples: alerts.frame_stream(samples, output_dir, state_dir),
        deliveries,
    )
    return read_batches(spark, output_dir)


STREAM_COUNT_WINDOW_SQL = COUNT_WINDOW_SQL


def stream_window_apply(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Apply a custom rule to each sliding window: emit its readings of 85 or more if there are at least two."""
    output_dir, state_dir = scratch_paths(spark, "emitted", "state")
    window_options = {
        "keys": SERIES_KEY,
        "order": ["seq"],
        "members": ["seq", "reading"],
        "size": 3,
    }
    columns = ["seq", "frame_slot", "member_seq", "reading"]
    replay(
        load_table(spark, data_dir, "metric_samples"),
        "seq",
        lambda samples: alerts.window_apply_stream(
            normalize_readings(samples),
            high_members,
            output_dir,
            state_dir,
            columns=columns,
            **window_options,
        ),
        deliveries,
    )
    return read_batches(spark, output_dir)


STREAM_WINDOW_APPLY_SQL = WINDOW_APPLY_SQL


def enriched_samples_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return the enrichment job's formatted output line for each message."""
    lines_dir, records_dir, state_dir = scratch_paths(
        spark, "lines", "records", "state"
    )
    loader = _threshold_loader(spark, data_dir)
    replay(
        load_table(spark, data_dir, "os_messages"),
        "seq",
        lambda messages: enrichment.enriched_sample_stream(
            messages, loader, lines_dir, state_dir, records=records_dir
        ),
        deliveries,
    )
    return read_batches(spark, records_dir)


ENRICHED_SAMPLES_STREAM_SQL = f"""
WITH {sql.REPLACED}, {sql.THRESHOLDS}
SELECT seq, threshold,
       'CpuStatExt(' || coalesce(oracle_sid, 'null') || ',' || coalesce(hostname, 'null') || ','
       || coalesce(metric_type, 'null') || ',' || coalesce(metric_value, 'null') || ','
       || coalesce(metric_tm, 'null') || ',' || threshold || ')' AS printed
FROM {sql.with_thresholds("replaced")}"""


def kafka_text_source(
    spark: SparkSession, data_dir: str, topic: str = "dbmetric", deliveries: int = 3
) -> DataFrame:
    """Read one topic of the stored broker records as a text stream."""
    output_dir, state_dir = scratch_paths(spark, "messages", "state")
    replay(
        load_table(spark, data_dir, "broker_records"),
        "log_offset",
        lambda records: append_rows(
            topic_messages(records, topic), output_dir, state_dir
        ),
        deliveries,
    )
    return spark.read.parquet(output_dir)


def constant_key_lookup(
    spark: SparkSession,
    data_dir: str,
    topic: str = "dbmetric",
    name: str = "quorvane",
    deliveries: int = 3,
) -> DataFrame:
    """Look up the constant key ``name`` in the person table for each message in a topic."""
    lines_dir, records_dir, state_dir = scratch_paths(
        spark, "lines", "records", "state"
    )
    person_loader = partial(load_table, spark, data_dir, "person")
    replay(
        load_table(spark, data_dir, "broker_records"),
        "log_offset",
        lambda stream: enrichment.directory_lookup_stream(
            topic_messages(stream, topic),
            person_loader,
            name,
            lines_dir,
            state_dir,
            records=records_dir,
        ),
        deliveries,
    )
    return read_batches(spark, records_dir)


CONSTANT_KEY_LOOKUP_SQL = """
SELECT partition_no, log_offset, coalesce((SELECT max(name) FROM person WHERE name = 'quorvane'), 'default') AS answer
FROM broker_records WHERE topic = 'dbmetric'"""


def line_enrichment_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Run the line enrichment job with a service that labels each line by its sequence number."""
    output_dir, records_dir, state_dir = scratch_paths(
        spark, "lines", "records", "state"
    )
    replay(
        load_table(spark, data_dir, "text_lines"),
        "line_id",
        lambda lines: enrichment.line_answer_stream(
            lines, label_service, output_dir, state_dir, records=records_dir
        ),
        deliveries,
    )
    return read_batches(spark, records_dir)


LINE_ENRICHMENT_STREAM_SQL = """
SELECT line_id, feed, 'out put: result_' || row_number() OVER (PARTITION BY feed ORDER BY line_id) AS printed
FROM text_lines"""


def enrich_ordered_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Call a service to reverse each streamed line, preserving per-feed response order across batches."""
    output_dir, state_dir = scratch_paths(spark, "answers", "state")
    replay(
        load_table(spark, data_dir, "text_lines"),
        "line_id",
        lambda lines: enrichment.ordered_answer_stream(
            lines,
            reverse_service,
            output_dir,
            state_dir,
            arguments=["line_text"],
            keys=["feed"],
            order=["line_id"],
        ),
        deliveries,
    )
    return read_batches(spark, output_dir).select(
        "line_id", "feed", "answer", "emit_no"
    )


ENRICH_ORDERED_STREAM_SQL = ENRICH_ORDERED_SQL


def line_sink_stream(
    spark: SparkSession,
    data_dir: str,
    prefix: str = RESPONSE_PREFIX,
    deliveries: int = 3,
) -> DataFrame:
    """Prefix each streamed line, append it to a text sink and return the written lines."""
    output_dir, state_dir = scratch_paths(spark, "lines", "state")
    replay(
        load_table(spark, data_dir, "text_lines"),
        "line_id",
        lambda lines: append_lines(lines, "line_text", output_dir, state_dir, prefix),
        deliveries,
    )
    return read_lines(spark, output_dir).toDF("printed")


LINE_SINK_STREAM_SQL = LINE_SINK_SQL


def stream_alert_transitions(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return the samples at which a series enters or leaves the alerting state."""
    output_dir, state_dir = scratch_paths(spark, "transitions", "state")
    replay(
        load_table(spark, data_dir, "metric_samples"),
        "seq",
        lambda df: notifications.transition_stream(
            df, _threshold_loader(spark, data_dir), output_dir, state_dir
        ),
        deliveries,
    )
    return read_batches(spark, output_dir)


STREAM_ALERT_TRANSITIONS_SQL = f"""
WITH {sql.EVALUATED}
SELECT seq, oracle_sid, hostname, reading, CASE WHEN alerting THEN 'raised' ELSE 'cleared' END AS transition
FROM judged {sql.SERIES_WINDOW} QUALIFY alerting <> lag(alerting, 1, false) OVER series"""


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return the alerts sent with a two-hour cooldown per series."""
    output_dir, state_dir = scratch_paths(spark, "sent", "state")
    replay(
        load_table(spark, data_dir, "metric_samples"),
        "seq",
        lambda df: notifications.cooldown_stream(
            df, _threshold_loader(spark, data_dir), output_dir, state_dir
        ),
        deliveries,
    )
    return read_batches(spark, output_dir)


STREAM_ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE {sql.EVALUATED},
raised AS MATERIALIZED (
    SELECT *, min(seq) OVER series AS series_id, row_number() OVER series AS alert_no
    FROM judged WHERE alerting {sql.SERIES_WINDOW}),
sent AS (
    SELECT series_id, alert_no, proc_ts, 0::BIGINT AS suppressed_before FROM raised WHERE alert_no = 1
    UNION ALL
    SELECT series_id, min(r.alert_no), min_by(r.proc_ts, r.alert_no), min(r.alert_no - s.alert_no - 1)
    FROM sent s JOIN raised r USING (series_id)
    WHERE r.alert_no > s.alert_no AND r.proc_ts >= s.proc_ts + INTERVAL 120 MINUTES GROUP BY series_id)
SELECT seq, oracle_sid, hostname, reading, suppressed_before FROM sent JOIN raised USING (series_id, alert_no)"""


def stream_latest_status(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return the latest status of each series after all samples are processed."""
    output_dir, state_dir = scratch_paths(spark, "status", "state")
    replay(
        load_table(spark, data_dir, "metric_samples"),
        "seq",
        lambda df: notifications.status_stream(
            df, _threshold_loader(spark, data_dir), output_dir, state_dir
        ),
        deliveries,
    )
    return notifications.status_table(spark, output_dir).read()


STREAM_LATEST_STATUS_SQL = f"""
WITH {sql.EVALUATED}
SELECT oracle_sid, hostname, max(seq) AS last_seq, max_by(proc_ts, seq) AS last_seen,
       max_by(reading, seq) AS last_reading, max_by(j.alerting, seq) AS alerting,
       count(*) AS samples, count(*) FILTER (j.alerting) AS alerts
FROM judged j GROUP BY oracle_sid, hostname"""


def stream_silent_series(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return the gaps in which a series had no samples for more than three hours."""
    output_dir, state_dir = scratch_paths(spark, "silences", "state")
    replay(
        load_table(spark, data_dir, "metric_samples"),
        "seq",
        lambda samples: monitoring.silence_stream(samples, output_dir, state_dir),
        deliveries,
    )
    return monitoring.read_silences(spark, output_dir)


STREAM_SILENT_SERIES_SQL = f"""
SELECT seq AS last_seq, oracle_sid, hostname, proc_ts AS silent_from, lead(proc_ts) OVER series AS resumed_at
FROM metric_samples {sql.SERIES_WINDOW}
QUALIFY coalesce(resumed_at, max(proc_ts) OVER ()) > proc_ts + INTERVAL 180 MINUTES"""


def stream_dedup_samples(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Deduplicate samples within each processing day."""
    output_dir, state_dir = scratch_paths(spark, "samples", "state")
    replay(
        load_table(spark, data_dir, "os_messages"),
        "seq",
        lambda messages: monitoring.dedup_stream(messages, output_dir, state_dir),
        deliveries,
    )
    return read_batches(spark, output_dir).select("seq", *SAMPLE_FIELDS)


STREAM_DEDUP_SAMPLES_SQL = f"""
WITH {sql.DECODED}
SELECT min(seq) AS seq, oracle_sid, hostname, metric_type, metric_value, metric_tm FROM decoded WHERE defect IS NULL
GROUP BY oracle_sid, hostname, metric_type, metric_value, metric_tm, proc_ts::DATE"""


def stream_cpu_rollup(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return hourly CPU statistics per host after all samples are processed."""
    output_dir, rejected_dir, state_dir = scratch_paths(
        spark, "hours", "set_aside", "state"
    )
    replay(
        load_table(spark, data_dir, "metric_samples"),
        "seq",
        lambda samples: monitoring.cpu_rollup_stream(
            samples, output_dir, rejected_dir, state_dir
        ),
        deliveries,
    )
    return monitoring.read_cpu_rollup(spark, output_dir)


STREAM_CPU_ROLLUP_SQL = f"""
WITH {sql.CPU}
SELECT hostname, date_trunc('hour', sample_ts) AS hour_start, count(*) AS samples, avg(reading) AS avg_reading,
       max(reading) AS max_reading, count(*) FILTER (reading >= 85) AS high_samples
FROM (SELECT *, {sql.VALID_TIME} AS sample_ts FROM cpu)
WHERE sample_ts BETWEEN proc_ts - INTERVAL 120 MINUTES AND proc_ts + INTERVAL 10 MINUTES GROUP BY ALL"""


def _threshold_loader(spark: SparkSession, data_dir: str) -> TableLoader:
    return partial(load_table, spark, data_dir, "host_threshold")


def _replay_alert_stream(
    spark: SparkSession,
    data_dir: str,
    deliveries: int,
    edits: TableLoader | None = None,
    archive: DataFrame | None = None,
) -> DataFrame:
    lines_dir, records_dir, state_dir = scratch_paths(
        spark, "lines", "records", "state"
    )
    loader = _threshold_loader(spark, data_dir)
    replay(
        load_table(spark, data_dir, "os_messages"),
        "seq",
        lambda messages: alerts.alert_stream(
            messages,
            loader,
            lines_dir,
            state_dir,
            records=records_dir,
            clock="proc_ts",
            edits=edits,
            archive=archive,
        ),
        deliveries,
    )
    return read_batches(spark, records_dir)
