"""Queries that profile the fleet and train models on its historical samples."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metricwatch.plans import cpu_profiles, early_warning, fleet, forecasts
from metricwatch.queries import sql_parts as sql
from metricwatch.sources.scratch import create_scratch_directory
from metricwatch.sources.tables import load_table, load_tables, write_table

# Train/test split: models are trained on samples before this date and evaluated on the rest.
TEST_FROM = date(2025, 5, 10)


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distinct host and series counts and the cumulative distinct series count."""
    return fleet.active_series(load_table(spark, data_dir, "metric_samples"))


def approx_cpu_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p95 and p99 CPU usage per host."""
    return cpu_profiles.cpu_percentiles(load_table(spark, data_dir, "metric_samples"))


APPROX_CPU_PERCENTILES_SQL = f"""
WITH {sql.CPU},
hosts AS (SELECT hostname, count(*) AS samples, list(reading ORDER BY reading) AS readings FROM cpu GROUP BY hostname)
SELECT hostname, samples, readings[(samples * 50 + 99) // 100] AS p50, readings[(samples * 95 + 99) // 100] AS p95,
       readings[(samples * 99 + 99) // 100] AS p99
FROM hosts"""


def failover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of hosts linked by shared database instances."""
    return fleet.failover_groups(load_table(spark, data_dir, "metric_samples"))


FAILOVER_GROUPS_SQL = """
WITH RECURSIVE runs AS MATERIALIZED (
    SELECT hostname, oracle_sid FROM metric_samples WHERE hostname IS NOT NULL AND oracle_sid <> ''
    GROUP BY ALL HAVING count(*) >= 3),
reaches AS (
    SELECT DISTINCT hostname, hostname AS other FROM metric_samples WHERE hostname IS NOT NULL
    UNION
    SELECT r.hostname, b.hostname FROM reaches r JOIN runs a ON a.hostname = r.other JOIN runs b USING (oracle_sid))
SELECT hostname, min(other) AS group_host, count(*) AS group_size FROM reaches GROUP BY hostname"""


def co_alerting_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts whose alerts repeatedly co-occur."""
    return fleet.co_alerting_host_groups(
        *load_tables(spark, data_dir, "metric_samples", "host_threshold")
    )


def co_located_guest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group virtual hosts whose correlated overloads suggest that they share a physical machine."""
    return fleet.co_alerting_host_groups(
        *load_tables(spark, data_dir, "guest_samples", "host_threshold")
    )


def host_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into four clusters by daily CPU profile."""
    return cpu_profiles.host_load_clusters(
        load_table(spark, data_dir, "metric_samples")
    )


def learned_thresholds(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Write learned day and night thresholds for each host and return the stored table."""
    thresholds = cpu_profiles.learned_thresholds(
        load_table(spark, data_dir, "metric_samples"), test_from
    )
    return write_table(
        thresholds, f"{create_scratch_directory(spark).path}/learned_thresholds"
    )


LEARNED_THRESHOLDS_SQL = f"""
WITH {sql.CPU},
shifts AS (SELECT *, {sql.is_night()} AS is_night, proc_ts < '{TEST_FROM}' AS trains FROM cpu),
learned AS (
    SELECT hostname, is_night, count(*) FILTER (trains) AS train_samples, CASE WHEN train_samples < 20 THEN 85
        ELSE (list(reading ORDER BY reading DESC) FILTER (trains))[train_samples // 20 + 1] + 1 END AS threshold
    FROM shifts GROUP BY hostname, is_night)
SELECT hostname, is_night, train_samples, threshold, count(*) FILTER (NOT trains) AS test_samples,
       count(*) FILTER (NOT trains AND reading >= threshold) AS test_breaches
FROM shifts JOIN learned USING (hostname, is_night) GROUP BY ALL"""


def reading_anomalies(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return the test-period CPU readings that are outliers for their host and time of day."""
    return cpu_profiles.reading_anomalies(
        load_table(spark, data_dir, "metric_samples"), test_from
    )


READING_ANOMALIES_SQL = f"""
WITH {sql.CPU},
quarters AS (SELECT *, hour(proc_ts) // 6 AS quarter, proc_ts < '{TEST_FROM}' AS trains FROM cpu),
medians AS (
    SELECT hostname, quarter, list(reading ORDER BY reading)[(count(*) + 1) // 2] AS usual
    FROM quarters WHERE trains GROUP BY hostname, quarter HAVING count(*) >= 10),
levels AS (
    SELECT hostname, quarter, usual, greatest(list_sort(list(abs(reading - usual)))[(count(*) + 1) // 2], 2) AS spread
    FROM quarters JOIN medians USING (hostname, quarter) WHERE trains GROUP BY hostname, quarter, usual)
SELECT seq, hostname, reading, usual, spread FROM quarters JOIN levels USING (hostname, quarter)
WHERE NOT trains AND abs(reading - usual) > 5 * spread"""


def cpu_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear CPU trend per host and flag hosts whose 30-day forecast reaches their threshold."""
    return forecasts.cpu_trend_forecast(
        *load_tables(spark, data_dir, "metric_samples", "host_threshold")
    )


CPU_TREND_FORECAST_SQL = f"""
WITH {sql.CPU}, {sql.THRESHOLDS},
days AS (SELECT *, (epoch_us(proc_ts) - max(epoch_us(proc_ts)) OVER (PARTITION BY hostname)) / 86400e6 AS day FROM cpu),
lines AS (
    SELECT hostname, count(*) AS samples, regr_slope(reading, day) AS slope_per_day,
           regr_intercept(reading, day) + 30 * slope_per_day AS forecast
    FROM days GROUP BY hostname HAVING count(*) >= 20 AND min(day) <= -1)
SELECT *, forecast >= threshold AS at_risk FROM {sql.with_thresholds("lines")}"""


def cpu_hourly_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return forecast, baseline and actual hourly CPU usage per host for the test period."""
    return forecasts.cpu_hourly_forecast(
        load_table(spark, data_dir, "metric_samples"), test_from
    )


def alert_early_warning(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Score the risk that a quiet series alerts within its next three samples, using a saved and reloaded model."""
    samples, thresholds = load_tables(
        spark, data_dir, "metric_samples", "host_threshold"
    )
    return early_warning.alert_early_warning(
        samples, thresholds, test_from, f"{create_scratch_directory(spark).path}/model"
    )
