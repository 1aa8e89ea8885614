"""Queries on the raw metric messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.formats import format_record_label
from metricwatch.operators.running import with_row_number
from metricwatch.plans import alert_jobs, decode, feed_quality, thresholds
from metricwatch.plans.archive import SampleArchive
from metricwatch.queries import sql_parts as sql
from metricwatch.schemas import SAMPLE_FIELDS
from metricwatch.sources.scratch import create_scratch_directory, scratch_paths
from metricwatch.sources.tables import load_table, write_table


def decode_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its five sample fields and flag whether it is well formed."""
    decoded = decode.decode_samples(load_table(spark, data_dir, "os_messages"))
    return decoded.select(
        "seq", F.col("defect").isNull().alias("well_formed"), *SAMPLE_FIELDS
    )


DECODE_SAMPLES_SQL = f"""
WITH {sql.DECODED}
SELECT seq, defect IS NULL AS well_formed, oracle_sid, hostname, metric_type, metric_value, metric_tm FROM decoded"""


def replace_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages, replace malformed ones with the sentinel sample, and add the default threshold."""
    samples = decode.replace_malformed(load_table(spark, data_dir, "os_messages"))
    return thresholds.add_default_threshold(samples).select(
        "seq", *SAMPLE_FIELDS, "threshold"
    )


REPLACE_MALFORMED_SQL = (
    f"WITH {sql.REPLACED} SELECT * EXCLUDE (proc_ts), 85 AS threshold FROM replaced"
)


def enriched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message as a sample enriched with its host's threshold and return the stored table."""
    messages = load_table(spark, data_dir, "os_messages")
    enriched = alert_jobs.enrich_messages(
        messages, load_table(spark, data_dir, "host_threshold")
    )
    return write_table(
        enriched, f"{create_scratch_directory(spark).path}/enriched_samples"
    )


ENRICHED_SAMPLES_SQL = f"WITH {sql.REPLACED}, {sql.THRESHOLDS} SELECT * FROM {sql.with_thresholds('replaced')}"


def number_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sender's messages ``result_1``, ``result_2`` and so on, in arrival order."""
    numbered = with_row_number(
        load_table(spark, data_dir, "os_messages"), ["sender"], ["seq"]
    )
    return numbered.select(
        "seq", "sender", format_record_label(F.col("position")).alias("record_label")
    )


NUMBER_RECORDS_SQL = """
SELECT seq, sender, 'result_' || row_number() OVER (PARTITION BY sender ORDER BY seq) AS record_label
FROM os_messages"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid samples and rejected messages to separate tables and return the rejected messages."""
    messages = load_table(spark, data_dir, "os_messages")
    _, rejected = feed_quality.quarantine_messages(
        messages, *scratch_paths(spark, "accepted", "quarantine")
    )
    return rejected


MESSAGE_QUARANTINE_SQL = f"""
WITH {sql.DECODED}
SELECT * FROM (
    SELECT seq, sender, payload, CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN coalesce(hostname, '') = '' THEN 'no_host'
        WHEN {sql.PARSED_VALUE} IS NULL THEN 'bad_reading'
        WHEN {sql.VALID_TIME} IS NULL THEN 'bad_time' END AS reason
    FROM decoded)
WHERE reason IS NOT NULL"""


def agent_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, unparseable, late and duplicate messages per sender."""
    return feed_quality.agent_feed_quality(load_table(spark, data_dir, "os_messages"))


AGENT_FEED_QUALITY_SQL = f"""
WITH {sql.DECODED}
SELECT sender, count(*) AS messages, count(defect) AS malformed,
       count(*) FILTER (defect IS NULL AND {sql.PARSED_VALUE} IS NULL) AS bad_readings,
       count(*) FILTER (defect IS NULL AND {sql.VALID_TIME} IS NULL) AS bad_times,
       count(*) FILTER ({sql.VALID_TIME} < proc_ts - INTERVAL 10 MINUTES) AS late,
       count(payload) - count(DISTINCT payload) AS resent
FROM decoded GROUP BY sender"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and JSON types observed in agent messages."""
    return feed_quality.message_schema_drift(load_table(spark, data_dir, "os_messages"))


MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH {sql.DECODED},
fields AS (SELECT *, unnest(json_keys(document)) AS field_name FROM documents WHERE json_type(document) = 'OBJECT')
SELECT field_name,
       CASE json_type(document, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_kind,
       count(*) AS messages, count(DISTINCT sender) AS senders, min(proc_ts) AS first_seen, max(proc_ts) AS last_seen
FROM fields GROUP BY ALL"""


def chatty_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the senders that account for at least 0.1% of a day's messages, with estimated counts."""
    return feed_quality.chatty_senders(load_table(spark, data_dir, "os_messages"))


def sample_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored samples, upsert the messages into the archive, and return its contents."""
    archive = SampleArchive(spark, f"{create_scratch_directory(spark).path}/archive")
    archive.create(load_table(spark, data_dir, "metric_samples"))
    archive.merge(load_table(spark, data_dir, "os_messages"))
    return archive.read()


SAMPLE_ARCHIVE_UPSERT_SQL = f"""
WITH {sql.DECODED},
versions AS (
    SELECT *, false AS is_message FROM metric_samples
    UNION ALL BY NAME SELECT *, true AS is_message FROM decoded WHERE defect IS NULL)
SELECT oracle_sid, hostname, metric_type, metric_tm, metric_value, proc_ts,
       CASE WHEN NOT is_message THEN 'kept' WHEN bool_and(is_message) OVER same THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM versions WINDOW same AS (PARTITION BY oracle_sid, hostname, metric_type, metric_tm)
QUALIFY row_number() OVER (same ORDER BY is_message DESC, seq DESC) = 1"""
