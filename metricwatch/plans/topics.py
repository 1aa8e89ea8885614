"""Reports on stored broker records."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.readings import parse_integer
from metricwatch.operators.running import running_aggregate
from metricwatch.operators.trailing import aggregate_trailing_window
from metricwatch.plans.decode import well_formed_samples
from metricwatch.sources.scratch import materialize

_PARTITION_KEY = ["topic", "partition_no"]


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report skew, redeliveries, out-of-order records and keys that span partitions for each topic partition.

    The alert rule can rely on offset order only when ``keyless`` and ``split_keys`` are both zero.
    """
    deduplicated = records.groupBy(
        *_PARTITION_KEY, "log_offset", "record_ts", "record_key"
    ).count()
    with_latest_ts = running_aggregate(
        deduplicated.withColumn("latest", F.col("record_ts")),
        _PARTITION_KEY,
        ["log_offset"],
        "latest",
        F.max,
    )
    key_stats = with_latest_ts.groupBy(*_PARTITION_KEY, "record_key").agg(
        F.count("*").alias("records"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
        F.count_if(F.col("record_ts") < F.col("latest")).alias("out_of_order"),
    )
    # Both windows run on aggregated data: each group has at most one row per topic partition.
    has_key = F.col("record_key").isNotNull()
    records = F.col("records")
    return (
        key_stats.withColumn(
            "homes", F.count("*").over(Window.partitionBy("topic", "record_key"))
        )
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.sum(records).alias("records"),
            F.sum("redeliveries").alias("redeliveries"),
            F.sum(F.when(has_key, 0).otherwise(records)).alias("keyless"),
            F.sum("out_of_order").alias("out_of_order"),
            F.count_if(has_key & (F.col("homes") > 1)).alias("split_keys"),
            F.max(F.when(has_key, records).otherwise(0)).alias("top_key_records"),
        )
        .withColumn(
            "topic_share", records / F.sum(records).over(Window.partitionBy("topic"))
        )
    )


def database_context(
    alerts: DataFrame, messages: DataFrame, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Aggregate each database metric from an alert's host over the ``lookback`` period before the alert.

    ``alerts`` must have ``seq``, ``hostname`` and ``proc_ts`` columns. ``messages`` holds the ``topic_messages``
    of the database topic. An alert with no matching samples produces one row with a null metric.
    """
    alerts = materialize(alerts.select("seq", "hostname", "proc_ts"))
    decoded = well_formed_samples(
        messages.withColumnRenamed("message", "payload")
    ).select(
        F.col("record_ts").alias("proc_ts"),
        "partition_no",
        "log_offset",
        parse_integer(F.col("metric_value")).alias("peak_value"),
        "hostname",
        F.col("metric_type").alias("db_metric"),
    )
    latest_struct = F.struct(
        "proc_ts",
        "partition_no",
        "log_offset",
        F.col("peak_value").alias("latest_value"),
    )
    samples = materialize(decoded.dropna().distinct()).withColumns(
        {"samples": F.lit(1), "latest": latest_struct}
    )
    aggregations = {"samples": F.sum, "peak_value": F.max, "latest": F.max}
    metric_stats = aggregate_trailing_window(
        alerts, samples, ["hostname"], ["db_metric"], "proc_ts", lookback, aggregations
    )
    metric_stats = metric_stats.select(
        "seq", "db_metric", "samples", "peak_value", "latest.latest_value"
    )
    return (
        alerts.drop("proc_ts").join(metric_stats, "seq", "left").fillna({"samples": 0})
    )
