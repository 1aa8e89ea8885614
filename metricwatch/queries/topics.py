"""Queries over stored Kafka records."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.plans import topics
from metricwatch.plans.alert_jobs import judged_messages
from metricwatch.sources.broker import topic_messages
from metricwatch.sources.replay import replay
from metricwatch.sources.scratch import scratch_paths
from metricwatch.sources.tables import load_table, load_tables
from metricwatch.streaming import topic_monitor
from metricwatch.streaming.topics import TopicFeed


def topic_monitor_stream(
    spark: SparkSession, data_dir: str, topic: str = "dbmetric", deliveries: int = 3
) -> DataFrame:
    """Return the topic monitor's output per record. Records are replayed by offset range, so some partitions lag."""
    output_dir, state_dir = scratch_paths(spark, "monitors", "state")
    records = load_table(spark, data_dir, "broker_records")
    threshold_loader = partial(load_table, spark, data_dir, "host_threshold")
    end_offsets = dict(
        topic_messages(records, topic)
        .groupBy("partition_no")
        .agg(F.max("log_offset"))
        .collect()
    )

    def build_writer(stream: DataFrame):
        feed = TopicFeed(topic_messages(stream, topic), wait_for=end_offsets)
        return topic_monitor.topic_monitor_stream(
            feed, threshold_loader, output_dir, state_dir
        )

    replay(records, "log_offset", build_writer, deliveries)
    return topic_monitor.read_topic_monitor(spark, output_dir)


def alert_db_context(
    spark: SparkSession, data_dir: str, topic: str = "dbmetric", minutes: int = 60
) -> DataFrame:
    """Enrich each alert from the stored messages with its host's database metrics in the preceding ``minutes``."""
    messages, thresholds, records = load_tables(
        spark, data_dir, "os_messages", "host_threshold", "broker_records"
    )
    with judged_messages(messages, thresholds) as evaluated_df:
        alerts_df = evaluated_df.filter("alerting")
        return topics.database_context(
            alerts_df, topic_messages(records, topic), timedelta(minutes=minutes)
        )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for skew, redeliveries, out-of-order records and keys split across partitions."""
    return topics.audit_partitions(load_table(spark, data_dir, "broker_records"))


TOPIC_PARTITION_AUDIT_SQL = """
WITH different AS (SELECT *, count(*) AS copies FROM broker_records GROUP BY ALL),
marked AS (
    SELECT *, record_ts < max(record_ts) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS late,
           count(DISTINCT partition_no) OVER (PARTITION BY topic, record_key) AS homes,
           count(record_key) OVER (PARTITION BY topic, partition_no, record_key) AS key_records
    FROM different)
SELECT topic, partition_no, count(*) AS records, sum(copies - 1) AS redeliveries,
       count(*) - count(record_key) AS keyless, count(*) FILTER (late) AS out_of_order,
       count(DISTINCT record_key) FILTER (homes > 1) AS split_keys, max(key_records) AS top_key_records,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM marked GROUP BY topic, partition_no"""
