"""Run all monitors for a metric topic in one job that reads, decodes and evaluates each record once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricwatch.operators.frames import count_window, frame_lag
from metricwatch.plans.alerts import (
    breach_alerts,
    encode_alerts,
    host_blocks,
    evaluate_samples,
)
from metricwatch.plans.decode import replace_malformed
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import SERIES_KEY
from metricwatch.sources.tables import (
    batch_path,
    next_batch_id,
    read_batches,
    write_table,
)
from metricwatch.streaming.batches import (
    BATCH_ORDER,
    TableLoader,
    foreach_batch_with_history,
    is_current_batch,
    write_text_batch,
    snapshot,
)
from metricwatch.streaming.notifications import cooldown_step, transition_step
from metricwatch.streaming.topics import TopicFeed

_ORDER = (BATCH_ORDER, "seq")
_SAMPLE_COLUMNS = (
    "seq",
    "partition_no",
    "log_offset",
    "proc_ts",
    *SERIES_KEY,
    "metric_tm",
)


def topic_monitor_stream(
    topic: TopicFeed,
    thresholds: TableLoader,
    output: str,
    state_dir: str,
    rule: AlertRule = DEFAULT_RULE,
    wait: timedelta = timedelta(hours=2),
    silence: timedelta = timedelta(hours=3),
) -> DataStreamWriter:
    """Build a stream writer that appends to these directories under ``output``:

    - ``samples``: each record's sample, its alert status and whether it ends a gap longer than ``silence``;
    - ``alerts`` and ``alert_records``: the JSON alerts, as text lines and as rows keyed by ``seq``;
    - ``transitions``: the samples at which a series starts or stops alerting;
    - ``notices``: the alerts sent after applying a per-series cooldown of ``wait``.
    """
    write_transitions = transition_step(
        topic.sparkSession, f"{output}/transitions", state_dir
    )
    write_notifications = cooldown_step(
        topic.sparkSession, f"{output}/notices", state_dir, wait
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        blocks = host_blocks(df, _ORDER)
        gap = F.col("proc_ts") - frame_lag(1)["proc_ts"]
        df = count_window(df, SERIES_KEY, _ORDER, ["proc_ts"], 2, blocks)
        df = df.withColumn(
            "ends_silence", F.coalesce(gap > F.lit(silence), F.lit(False))
        ).drop("frame")
        with snapshot(thresholds) as thresholds_df:
            evaluated_df = evaluate_samples(
                df, thresholds_df, rule, order=_ORDER, blocks=blocks
            ).filter(is_current_batch())
            evaluated_df = evaluated_df.select(
                *_SAMPLE_COLUMNS, "reading", "alerting", "ends_silence"
            )
            evaluated_df = write_table(
                evaluated_df, batch_path(f"{output}/samples", batch_id)
            )
        alerts_df = encode_alerts(breach_alerts(evaluated_df, rule)).select(
            "seq", "alert_json"
        )
        write_text_batch(
            alerts_df,
            "alert_json",
            batch_id,
            f"{output}/alerts",
            f"{output}/alert_records",
        )
        for step in (write_transitions, write_notifications):
            step(
                evaluated_df.select(
                    "seq", "proc_ts", *SERIES_KEY, "reading", "alerting"
                ),
                batch_id,
            )

    samples = topic.transform(replace_malformed).select(
        *_SAMPLE_COLUMNS, "metric_value"
    )
    return foreach_batch_with_history(
        samples,
        [output],
        state_dir,
        process_batch,
        keys=SERIES_KEY,
        order=["seq"],
        remembered=max(rule.window_size - 1, 1),
    )


def read_topic_monitor(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per record in the completed batches, joined with the results of all monitors."""
    end_batch_id = next_batch_id(spark, f"{output}/notices")
    samples_df, alerts_df, transitions_df, notifications_df = (
        read_batches(spark, f"{output}/{name}", before=end_batch_id)
        for name in ("samples", "alert_records", "transitions", "notices")
    )
    result_cols = ("alert_json", "transition", "notified", "ends_silence")
    return (
        samples_df.join(alerts_df, "seq", "left")
        .join(transitions_df.select("seq", "transition"), "seq", "left")
        .join(
            notifications_df.select("seq", F.lit(True).alias("notified")), "seq", "left"
        )
        .fillna({"notified": False})
        .select(
            "partition_no",
            "log_offset",
            F.col("proc_ts").alias("arrived_at"),
            *SERIES_KEY,
            *result_cols,
        )
    )
