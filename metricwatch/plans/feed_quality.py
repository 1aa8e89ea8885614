"""Data quality checks for agent feeds: quarantine, per-agent metrics, schema drift, stuck probes and high volume."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.clock import agent_time
from metricwatch.functions.json_values import (
    has_trailing_text,
    json_type,
    starts_with_json_object,
)
from metricwatch.functions.readings import parse_integer
from metricwatch.operators.blocks import Blocks
from metricwatch.operators.frames import count_window, frame_lag
from metricwatch.operators.running import running_aggregate
from metricwatch.plans.decode import decode_samples
from metricwatch.plans.samples import cpu_samples
from metricwatch.schemas import SERIES_KEY
from metricwatch.sources.scratch import cached
from metricwatch.sources.tables import write_table

_SKETCH_SHARDS = 256


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``reading``, ``sample_ts`` and a rejection ``reason`` (null if valid).

    The reason is the payload's defect, or else ``no_host``, ``bad_reading`` or ``bad_time``. Trailing text after
    the JSON object is treated as ``not_json`` here, because a second, concatenated sample would be lost.
    """
    typed = decode_samples(messages).withColumns(
        {
            "reading": parse_integer(F.col("metric_value")),
            "sample_ts": agent_time(F.col("metric_tm")),
        }
    )
    field_error = (
        F.when(F.col("hostname").isNull() | (F.col("hostname") == ""), "no_host")
        .when(F.col("reading").isNull(), "bad_reading")
        .when(F.col("sample_ts").isNull(), "bad_time")
    )
    trailing_text_error = F.when(
        starts_with_json_object(F.col("payload")) & has_trailing_text(F.col("payload")),
        "not_json",
    )
    return typed.withColumn(
        "reason", F.coalesce(trailing_text_error, "defect", field_error)
    )


def quarantine_messages(
    messages: DataFrame, accepted_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid messages as typed samples and quarantine the rest with their payload and rejection reason.

    Returns the accepted and quarantine tables. Each message is decoded only once.
    """
    is_rejected = F.col("reason").isNotNull()
    sample_columns = [
        "seq",
        "proc_ts",
        "sender",
        *SERIES_KEY,
        "metric_type",
        "reading",
        "sample_ts",
    ]
    payload_if_rejected = F.when(is_rejected, F.col("payload")).alias("payload")
    with cached(
        validate_messages(messages).select(
            *sample_columns, payload_if_rejected, "reason"
        )
    ) as validated:
        return (
            write_table(
                validated.filter(~is_rejected).select(*sample_columns), accepted_path
            ),
            write_table(
                validated.filter(is_rejected).select(
                    "seq", "sender", "payload", "reason"
                ),
                quarantine_path,
            ),
        )


def agent_feed_quality(
    messages: DataFrame, late_after: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count total, malformed, late and duplicate messages, and invalid readings and timestamps, per sender."""
    is_decoded = F.col("defect").isNull()
    count_conditions = {
        "messages": F.lit(True),
        "malformed": ~is_decoded,
        "bad_readings": is_decoded & F.col("reading").isNull(),
        "bad_times": is_decoded & F.col("sample_ts").isNull(),
        "late": F.col("proc_ts") - F.col("sample_ts") > F.lit(late_after),
    }
    # Group by SHA-256 digest to find duplicates without shuffling the payloads.
    per_payload = (
        validate_messages(messages)
        .groupBy("sender", F.unhex(F.sha2("payload", 256)).alias("digest"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    duplicate_count = F.when(
        F.col("digest").isNotNull(), F.col("messages") - 1
    ).otherwise(0)
    totals = [F.sum(name).alias(name) for name in count_conditions]
    return per_payload.groupBy("sender").agg(
        *totals, F.sum(duplicate_count).alias("resent")
    )


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Profile object payloads by top-level field and JSON type: message and sender counts, first and last seen."""
    fields = F.try_parse_json("payload").try_cast("map<string, variant>")
    return (
        messages.select(
            "sender", "proc_ts", F.explode(fields).alias("field_name", "value")
        )
        .groupBy("field_name", json_type(F.col("value")).alias("json_kind"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("sender").alias("senders"),
            F.min("proc_ts").alias("first_seen"),
            F.max("proc_ts").alias("last_seen"),
        )
    )


def stuck_readings(samples: DataFrame, min_samples: int = 4) -> DataFrame:
    """Find runs of at least ``min_samples`` consecutive identical CPU readings in each series.

    A stuck probe repeats its last value and a saturated host stays at 100. The alert rule misses the
    former and cannot distinguish the latter from any other overload.
    """
    blocks = Blocks.plan(samples, SERIES_KEY, ["seq"])
    windowed = count_window(
        cpu_samples(samples),
        SERIES_KEY,
        ["seq"],
        ["seq", "proc_ts", "reading"],
        2,
        blocks,
    )
    is_repeat = frame_lag(1)["reading"].eqNullSafe(F.col("reading"))
    # Gaps and islands: the running change count identifies a run, which starts one sample before its first repeat.
    return (
        running_aggregate(
            windowed.withColumn("changes", (~is_repeat).cast("long")),
            SERIES_KEY,
            ["seq"],
            "changes",
            blocks=blocks,
        )
        .filter(is_repeat)
        .groupBy(*SERIES_KEY, "changes", "reading")
        .agg(
            F.min(frame_lag(1)["seq"]).alias("first_seq"),
            (F.count("*") + 1).alias("samples"),
            F.min_by(frame_lag(1)["proc_ts"], "seq").alias("started_at"),
            F.max_by("proc_ts", "seq").alias("ended_at"),
        )
        .filter(F.col("samples") >= min_samples)
        .select(
            "first_seq", *SERIES_KEY, "reading", "samples", "started_at", "ended_at"
        )
    )


def chatty_senders(messages: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find senders that account for at least ``1 / share_denominator`` of a day's messages.

    Each day is aggregated into a frequent-items sketch to avoid shuffling per-sender counts. The sketch
    is sized to keep its error within a quarter of that share. No qualifying sender is missed, and none
    with less than half the share is reported.
    """
    # A sketch with n counters has a maximum error of 3.5 / n of the total message count.
    num_counters = F.lit(14 * share_denominator)
    # Merge sketches in two stages so that no single task receives a sketch from every scan task.
    shard = F.pmod(F.spark_partition_id(), F.lit(_SKETCH_SHARDS))
    daily_sketches = (
        messages.filter(F.col("sender").isNotNull())
        .select(F.to_date("proc_ts").alias("proc_date"), shard.alias("shard"), "sender")
        .groupBy("proc_date", "shard")
        .agg(
            F.count("*").alias("day_messages"),
            F.call_function(
                "approx_top_k_accumulate", F.col("sender"), num_counters
            ).alias("sketch"),
        )
        .groupBy("proc_date")
        .agg(
            F.sum("day_messages").alias("day_messages"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), num_counters
            ).alias("sketch"),
        )
    )
    top_senders = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * share_denominator)
    )
    return (
        daily_sketches.select(
            "proc_date",
            "day_messages",
            F.inline(top_senders).alias("sender", "messages"),
        )
        .filter(F.col("messages") * share_denominator >= F.col("day_messages"))
        .select("proc_date", "sender", "day_messages", "messages")
    )
