"""Queries for threshold lookup, maintenance and tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators.lookup import lookup_join
from metricwatch.plans import alerts, thresholds, tuning
from metricwatch.queries import sql_parts as sql
from metricwatch.rule import DEFAULT_RULE
from metricwatch.sources.scratch import create_scratch_directory
from metricwatch.sources.tables import load_table, load_tables, write_table


def add_default_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the default threshold to each stored sample, before any per-host lookup."""
    return thresholds.add_default_threshold(
        load_table(spark, data_dir, "metric_samples")
    )


ADD_DEFAULT_THRESHOLD_SQL = "SELECT *, 85 AS threshold FROM metric_samples"


def threshold_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's threshold and whether its host matched the threshold table."""
    enriched_df = thresholds.attach_thresholds(
        *load_tables(spark, data_dir, "metric_samples", "host_threshold")
    )
    return enriched_df.select("seq", "hostname", "matched", "threshold")


THRESHOLD_LOOKUP_SQL = f"""
WITH {sql.THRESHOLDS}
SELECT seq, hostname, t.threshold IS NOT NULL AS matched, coalesce(t.threshold, 85) AS threshold
FROM metric_samples LEFT JOIN thresholds t USING (hostname)"""


def last_match_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's threshold resolved two ways: by latest version and by highest value."""
    samples_df, thresholds_df = load_tables(
        spark, data_dir, "metric_samples", "host_threshold"
    )
    resolved_df = thresholds_df.groupBy("hostname").agg(
        F.count("*").alias("candidates"),
        thresholds.latest_threshold("version").alias("by_version"),
        thresholds.latest_threshold(None).alias("by_value"),
    )
    default_threshold = DEFAULT_RULE.default_threshold
    return (
        lookup_join(samples_df, resolved_df, ["hostname"], spread_by=["seq"])
        .select("seq", "candidates", "by_version", "by_value")
        .fillna(
            {
                "candidates": 0,
                "by_version": default_threshold,
                "by_value": default_threshold,
            }
        )
    )


LAST_MATCH_LOOKUP_SQL = f"""
WITH {sql.THRESHOLDS},
hosts AS (SELECT hostname, count(*) AS n, max(coalesce(threshold, 0)) AS greatest FROM host_threshold GROUP BY hostname)
SELECT seq, coalesce(n, 0) AS candidates, threshold AS by_version, coalesce(greatest, 85) AS by_value
FROM {sql.with_thresholds("metric_samples")} LEFT JOIN hosts USING (hostname)"""


def night_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's effective alert limit and whether it arrived at night."""
    enriched_df = thresholds.attach_thresholds(
        *load_tables(spark, data_dir, "metric_samples", "host_threshold")
    )
    return alerts.with_alert_limit(enriched_df).select(
        "seq", alerts.is_night().alias("is_night"), "alert_limit"
    )


NIGHT_THRESHOLD_SQL = f"WITH {sql.EVALUATED} SELECT seq, {sql.is_night()} AS is_night, alert_limit FROM judged"


def threshold_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the threshold table, merge the edit log into it and return the result."""
    table = thresholds.ThresholdTable(
        spark, f"{create_scratch_directory(spark).path}/thresholds"
    )
    table.create(load_table(spark, data_dir, "host_threshold"))
    table.merge(load_table(spark, data_dir, "threshold_edits"))
    return table.read()


THRESHOLD_TABLE_MERGE_SQL = (
    f"WITH {sql.THRESHOLDS} SELECT * FROM {sql.edited_thresholds()}"
)


def threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each host's threshold history (SCD Type 2) and return the stored table."""
    history_df = thresholds.threshold_history(
        *load_tables(spark, data_dir, "host_threshold", "threshold_edits")
    )
    return write_table(
        history_df, f"{create_scratch_directory(spark).path}/threshold_history"
    )


THRESHOLD_HISTORY_SQL = f"""
WITH {sql.THRESHOLDS},
hosts AS (SELECT hostname FROM thresholds UNION SELECT hostname FROM threshold_edits WHERE hostname IS NOT NULL),
changes AS (
    SELECT hostname, threshold, NULL::TIMESTAMP AS valid_from FROM {sql.with_thresholds("hosts")}
    UNION ALL
    SELECT hostname, CASE WHEN is_delete THEN 85 ELSE coalesce(threshold, 0) END, edited_at
    FROM threshold_edits WHERE hostname IS NOT NULL
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY hostname, edited_at)),
starts AS (
    SELECT * FROM changes
    QUALIFY threshold IS DISTINCT FROM lag(threshold) OVER (PARTITION BY hostname ORDER BY valid_from NULLS FIRST))
SELECT hostname, row_number() OVER host AS period_no, threshold, valid_from, lead(valid_from) OVER host AS valid_to
FROM starts WINDOW host AS (PARTITION BY hostname ORDER BY valid_from NULLS FIRST)"""


def threshold_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each host's entry in the threshold table for configuration problems."""
    return thresholds.audit_thresholds(
        *load_tables(spark, data_dir, "metric_samples", "host_threshold")
    )


THRESHOLD_TABLE_AUDIT_SQL = f"""
WITH {sql.THRESHOLDS},
configured AS (
    SELECT hostname, count(*) AS config_rows, count(DISTINCT coalesce(threshold, 0)) FILTER (is_newest) AS newest_values
    FROM (SELECT *, version = max(version) OVER (PARTITION BY hostname) AS is_newest FROM host_threshold) GROUP BY ALL),
hosts AS (
    SELECT *, translate(regexp_replace(hostname, '^ +| +$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM configured FULL JOIN (SELECT hostname, count(*) AS samples FROM metric_samples GROUP BY ALL) USING (hostname)
    WHERE hostname IS NOT NULL)
SELECT hostname, coalesce(h.config_rows, 0) AS config_rows, coalesce(h.samples, 0) AS samples, threshold, CASE
    WHEN h.samples IS NULL THEN 'unused'
    WHEN h.config_rows IS NULL AND spelling IN (SELECT spelling FROM hosts WHERE config_rows > 0) THEN 'near_miss'
    WHEN h.config_rows IS NULL THEN 'default'
    WHEN newest_values > 1 THEN 'ambiguous'
    WHEN threshold <= 0 THEN 'always_fires'
    WHEN threshold > 100 THEN 'unreachable' ELSE 'ok' END AS finding
FROM {sql.with_thresholds("hosts")} h"""


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert counts over a grid of fleet-wide thresholds and window sizes."""
    return tuning.threshold_what_if(load_table(spark, data_dir, "metric_samples"))


THRESHOLD_WHAT_IF_SQL = f"""
WITH settings AS (
    SELECT *, unnest([2, 3, 5]) AS window_size FROM (SELECT unnest([70, 75, 80, 85, 90, 95]) AS threshold)),
frames AS (
    SELECT oracle_sid, hostname, proc_ts, window_size, count(*) OVER frame AS members,
           min(coalesce({sql.PARSED_VALUE}, 120)) OVER frame AS least_reading
    FROM (SELECT *, unnest([2, 3, 5]) AS window_size FROM metric_samples)
    WINDOW frame AS (PARTITION BY oracle_sid, hostname, window_size ORDER BY seq ROWS window_size - 1 PRECEDING))
SELECT s.threshold, s.window_size, count(members) AS alerts,
       count(DISTINCT [oracle_sid, hostname]) FILTER (members IS NOT NULL) AS alerting_series
FROM settings s LEFT JOIN frames f
    ON f.window_size = s.window_size AND members = s.window_size
    AND least_reading::BIGINT - {sql.is_night()}::INT >= s.threshold
GROUP BY ALL"""


def threshold_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each edited host's alert counts under its old and new thresholds."""
    tables = load_tables(
        spark, data_dir, "metric_samples", "host_threshold", "threshold_edits"
    )
    return tuning.threshold_edit_impact(*tables)


THRESHOLD_EDIT_IMPACT_SQL = f"""
WITH {sql.EVALUATED},
edited AS (
    SELECT s.*, coalesce(t.threshold, 85) AS threshold
    FROM metric_samples s LEFT JOIN {sql.edited_thresholds()} t USING (hostname))
SELECT o.hostname, o.threshold AS old_threshold, n.threshold AS new_threshold,
       count(*) FILTER (o.alerting) AS old_alerts, count(*) FILTER (n.alerting) AS new_alerts
FROM judged o JOIN {sql.judged("edited")} n USING (seq) WHERE o.threshold <> n.threshold GROUP BY ALL"""


def threshold_for_alert_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest threshold per host at which at most 1% of samples alert."""
    return tuning.threshold_for_alert_budget(
        load_table(spark, data_dir, "metric_samples")
    )


THRESHOLD_FOR_ALERT_BUDGET_SQL = f"""
WITH frames AS (
    SELECT hostname, proc_ts, count(*) OVER frame AS members,
           min(coalesce({sql.PARSED_VALUE}, 120)) OVER frame AS least_reading
    FROM metric_samples WHERE hostname IS NOT NULL
    WINDOW frame AS (PARTITION BY oracle_sid, hostname ORDER BY seq ROWS 2 PRECEDING)),
trials AS (
    SELECT hostname, trial::INT AS trial, count(*) AS samples,
           count(*) FILTER (members = 3 AND least_reading >= trial + {sql.is_night()}::INT) AS raised
    FROM (SELECT *, unnest(generate_series(50, 121)) AS trial FROM frames) GROUP BY ALL)
SELECT hostname, samples, min(trial) FILTER (raised * 100 <= samples) AS suggested_threshold,
       min_by(raised, trial) FILTER (raised * 100 <= samples) AS alerts
FROM trials GROUP BY ALL"""
