"""Queries on the values and sliding windows of stored samples."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from metricwatch.operators import frames
from metricwatch.plans import alerts, feed_quality, samples
from metricwatch.plans.retention import SampleHistory
from metricwatch.queries import sql_parts as sql
from metricwatch.rule import DEFAULT_RULE
from metricwatch.schemas import SERIES_KEY
from metricwatch.sources.scratch import create_scratch_directory
from metricwatch.sources.tables import load_table


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's integer reading and whether its value parsed successfully."""
    return samples.normalize_readings(
        load_table(spark, data_dir, "metric_samples")
    ).select("seq", "parsed", "reading")


NORMALIZE_READINGS_SQL = f"""
SELECT seq, {sql.PARSED_VALUE} IS NOT NULL AS parsed, coalesce({sql.PARSED_VALUE}, 120) AS reading
FROM metric_samples"""


def sort_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all numeric values globally in ascending order."""
    return samples.sort_values(load_table(spark, data_dir, "metric_samples"))


SORT_VALUES_SQL = r"""
WITH numbers AS (
    SELECT seq, regexp_extract(metric_value, '^[\x00-\x20]*([+-]?[0-9]+(\.[0-9]+)?)[\x00-\x20]*$', 1) AS digits
    FROM metric_samples)
SELECT seq, digits::DOUBLE + 0 AS sort_value, row_number() OVER (ORDER BY digits::DOUBLE + 0, seq) AS sort_position
FROM numbers WHERE digits <> ''"""


def count_window(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_RULE.window_size
) -> DataFrame:
    """Return each sample's value with up to ``size - 1`` preceding values from its series."""
    samples_df = load_table(spark, data_dir, "metric_samples")
    windowed = frames.count_window(
        samples_df, SERIES_KEY, ["seq"], ["seq", "metric_value"], size
    )
    return alerts.frame_values(windowed, size)


COUNT_WINDOW_SQL = f"""
SELECT seq, least(row_number() OVER series, 3)::INT AS frame_size,
       coalesce(lag(seq, 2) OVER series, lag(seq, 1) OVER series, seq) AS oldest_seq, metric_value AS own_value,
       lag(metric_value, 1) OVER series AS back1_value, lag(metric_value, 2) OVER series AS back2_value
FROM metric_samples {sql.SERIES_WINDOW}"""


def window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom rule to each window frame: emit its readings of 85 or more if there are at least two."""
    readings = samples.normalize_readings(load_table(spark, data_dir, "metric_samples"))
    windowed = frames.count_window(
        readings, SERIES_KEY, ["seq"], ["seq", "reading"], DEFAULT_RULE.window_size
    )
    high_readings = frames.window_apply(windowed, SERIES_KEY, alerts.high_members)
    return high_readings.select("seq", "frame_slot", "member_seq", "reading")


WINDOW_APPLY_SQL = f"""
WITH numbered AS (
    SELECT *, coalesce({sql.PARSED_VALUE}, 120) AS reading, row_number() OVER series AS place
    FROM metric_samples {sql.SERIES_WINDOW}),
slots AS (SELECT *, unnest(generate_series(greatest(place - 2, 1), place)) AS member_place FROM numbered)
SELECT f.seq, (m.place - greatest(f.place - 3, 0))::INT AS frame_slot, m.seq AS member_seq, m.reading
FROM slots f JOIN numbered m ON m.place = f.member_place
    AND m.oracle_sid IS NOT DISTINCT FROM f.oracle_sid AND m.hostname IS NOT DISTINCT FROM f.hostname
WHERE m.reading >= 85 QUALIFY count(*) OVER (PARTITION BY f.seq) >= 2"""


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more consecutive identical CPU readings in each series."""
    return feed_quality.stuck_readings(load_table(spark, data_dir, "metric_samples"))


STUCK_READINGS_SQL = f"""
WITH {sql.CPU},
runs AS (
    SELECT *, row_number() OVER series - row_number() OVER (PARTITION BY oracle_sid, hostname, reading ORDER BY seq) run
    FROM cpu {sql.SERIES_WINDOW})
SELECT min(seq) AS first_seq, oracle_sid, hostname, reading, count(*) AS samples,
       min_by(proc_ts, seq) AS started_at, max_by(proc_ts, seq) AS ended_at
FROM runs GROUP BY oracle_sid, hostname, reading, run HAVING count(*) >= 4"""


def cpu_resample(
    spark: SparkSession,
    data_dir: str,
    step_minutes: int = 15,
    max_gap_minutes: int = 180,
) -> DataFrame:
    """Resample each host's CPU usage to a fixed interval, linearly interpolating across short gaps."""
    return samples.resample_cpu(
        load_table(spark, data_dir, "metric_samples"), step_minutes, max_gap_minutes
    )


CPU_RESAMPLE_SQL = f"""
WITH {sql.CPU},
points AS (
    SELECT hostname, {sql.VALID_TIME} AS ts, max_by(reading, seq) AS reading FROM cpu WHERE ts NOT NULL GROUP BY ALL),
gaps AS (
    SELECT *, date_diff('minute', ts, lead(ts) OVER host) AS gap, lead(reading) OVER host - reading AS rise
    FROM points WINDOW host AS (PARTITION BY hostname ORDER BY ts))
SELECT hostname, ts + to_minutes(step) AS grid_ts, reading + coalesce(rise * step / gap, 0) AS cpu,
       CASE WHEN step > 0 THEN gap ELSE 0 END::INT AS gap_minutes
FROM (SELECT *, unnest(range(CASE WHEN gap <= 180 THEN gap ELSE 1 END)) AS step FROM gaps)
WHERE minute(grid_ts) % 15 = 0"""


def sample_archive_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 9)
) -> DataFrame:
    """Archive all samples, roll up those before ``cutoff`` into daily summaries, and return the archive totals."""
    archive = SampleHistory(spark, f"{create_scratch_directory(spark).path}/archive")
    archive.create(load_table(spark, data_dir, "metric_samples"))
    archive.expire(datetime.combine(cutoff, time()))
    return archive.totals()


SAMPLE_ARCHIVE_RETENTION_SQL = f"""
WITH marked AS (
    SELECT *, {sql.PARSED_VALUE} AS reading, proc_ts < '2025-05-09' AND lead(seq, 2) OVER series NOT NULL AS expired
    FROM metric_samples {sql.SERIES_WINDOW})
SELECT max(seq) AS last_seq, CASE WHEN expired THEN 'daily' ELSE 'raw' END AS tier, oracle_sid, hostname, metric_type,
       proc_ts::DATE AS proc_date, count(*) AS samples, count(reading) AS parsed_samples, min(reading) AS min_reading,
       max(reading) AS max_reading, sum(reading)::BIGINT AS sum_reading
FROM marked GROUP BY expired, oracle_sid, hostname, metric_type, proc_date, CASE WHEN NOT expired THEN seq END"""
