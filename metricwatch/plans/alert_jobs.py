"""Batch jobs that write alerts and enriched samples."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.clock import start_of_day
from metricwatch.operators.blocks import BLOCK_COL, Blocks
from metricwatch.operators.frames import get_last_rows
from metricwatch.operators.running import as_of_lookup
from metricwatch.plans.alerts import breach_alerts, encode_alerts, evaluate_samples
from metricwatch.plans.decode import replace_malformed
from metricwatch.plans.thresholds import attach_thresholds
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import SAMPLE_FIELDS, SENTINEL, SERIES_KEY, Sample
from metricwatch.sources.files import partition_values, require_empty_directory
from metricwatch.sources.lines import write_lines
from metricwatch.sources.scratch import cached
from metricwatch.sources.tables import (
    batch_path,
    distinct_partition_values,
    write_table,
)
from metricwatch.sources.versioned import VersionedTable


def enrich_messages(
    messages: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    sentinel: Sample = SENTINEL,
) -> DataFrame:
    """Decode each stored message into one sample and add its host's threshold."""
    enriched = attach_thresholds(
        replace_malformed(messages, sentinel), thresholds, rule, count=messages.count
    )
    return enriched.select("seq", "proc_ts", *SAMPLE_FIELDS, "threshold")


@contextmanager
def judged_messages(
    messages: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    sentinel: Sample = SENTINEL,
) -> Iterator[DataFrame]:
    """Decode stored messages and yield the result of ``evaluate_samples``. Consume it inside the ``with`` block.

    Decoding is the most expensive step. Hot-host detection decodes only the few messages it samples, and the
    decoded samples are cached only if a host is split into blocks, which requires reading them twice.
    """
    decoded = replace_malformed(messages, sentinel).select(
        "seq", "proc_ts", *SERIES_KEY, "metric_value", "metric_tm"
    )
    blocks = Blocks.plan(decoded, ["hostname"], ["seq"], total=messages.count())
    with cached(decoded) if blocks.cuts else nullcontext(decoded) as samples:
        yield evaluate_samples(samples, thresholds, rule, blocks=blocks).drop(BLOCK_COL)


def replay_alerts(
    messages: DataFrame,
    thresholds: DataFrame,
    output_path: str,
    *,
    records: str | None = None,
    rule: AlertRule = DEFAULT_RULE,
    sentinel: Sample = SENTINEL,
) -> None:
    """Replay stored messages and write the alerts the streaming job would raise as JSON lines, overwriting on rerun.

    If ``records`` is set, each line is also written to a table at that path with the ``seq`` of its message.
    """
    with judged_messages(messages, thresholds, rule, sentinel) as evaluated:
        alerts = encode_alerts(breach_alerts(evaluated, rule)).select(
            "seq", "alert_json"
        )
        write_lines(
            write_table(alerts, records) if records else alerts,
            "alert_json",
            output_path,
        )


def alert_on_new_samples(
    samples: DataFrame,
    thresholds: DataFrame,
    output_path: str,
    state_dir: str,
    rule: AlertRule = DEFAULT_RULE,
) -> None:
    """Run one incremental batch, appending alerts for unprocessed samples to the table at ``output_path``.

    Each run commits by saving the latest samples of every series as state for the next run. A run that fails
    before the commit can safely be retried, and redelivered samples are ignored.

    Each run also records its ``seq`` range. Out-of-order deliveries are rejected because the window frames have
    already advanced past them; use ``backfill_alerts`` to recompute the affected days.
    """
    samples = samples.select("seq", "proc_ts", *SERIES_KEY, "metric_value")
    state_table = VersionedTable(samples.sparkSession, state_dir, samples.schema)
    run_id = state_table.next_version()
    previous_samples = state_table.read()
    if run_id == 0:
        # The job saves an empty state before its first output, so output without state belongs to another job.
        require_empty_directory(samples.sparkSession, output_path)
        state_table.write(previous_samples)
        run_id = 1
    ranges = VersionedTable(
        samples.sparkSession, f"{state_dir}/ranges", "first_seq BIGINT, last_seq BIGINT"
    )
    high_watermark = previous_samples.agg(F.max("seq")).first()[0]
    seen_ranges = ranges.read(before=run_id)
    is_new = F.lit(True) if high_watermark is None else F.col("seq") > high_watermark
    _validate_no_skipped_samples(samples.filter(~is_new).select("seq"), seen_ranges)
    if run_id > 1 and samples.filter(is_new).isEmpty():
        return

    combined_samples = previous_samples.unionByName(samples.filter(is_new))
    alerts = evaluate_samples(combined_samples, thresholds, rule).filter(
        F.col("alerting") & is_new
    )
    dated_alerts = alerts.select(
        "seq", F.to_date("proc_ts").alias("proc_date"), *SERIES_KEY, "reading"
    )
    write_table(dated_alerts, batch_path(output_path, run_id))
    ranges.write(
        seen_ranges.union(samples.filter(is_new).agg(F.min("seq"), F.max("seq")))
        .dropna()
        .coalesce(1),
        run_id,
    )
    state_table.write(
        get_last_rows(
            combined_samples, SERIES_KEY, ["seq"], max(rule.window_size - 1, 1)
        ),
        run_id,
    )


def write_alert_table(
    samples: DataFrame, thresholds: DataFrame, path: str, rule: AlertRule = DEFAULT_RULE
) -> None:
    """Write all alerts with the threshold that applied to each, partitioned by ``proc_date``."""
    write_table(
        _build_dated_alerts(samples, thresholds, rule), path, partition_by="proc_date"
    )


def read_alert_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_alert_table``."""
    schema = "seq BIGINT, hostname STRING, reading INT, threshold INT, proc_date DATE"
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select("seq", "proc_date", "hostname", "reading", "threshold")
    )


def backfill_alerts(
    samples: DataFrame,
    thresholds: DataFrame,
    path: str,
    start: date,
    end: date,
    rule: AlertRule = DEFAULT_RULE,
) -> None:
    """Recompute only the partitions from ``start`` to ``end`` (inclusive) of a ``write_alert_table`` table.

    Partitions that no longer have any alerts are emptied. The backfill is idempotent.
    """
    if start > end:
        raise ValueError(f"the range from {start} to {end} is empty")
    alerts = _build_dated_alerts(
        _select_samples_for_days(samples, start, end, rule), thresholds, rule
    )
    with cached(alerts.filter(F.col("proc_date").between(start, end))) as alerts:
        writer = alerts.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, partitionBy="proc_date")
        stored_days = set(partition_values(samples.sparkSession, path, "proc_date"))
        for day in stored_days - distinct_partition_values(alerts, "proc_date"):
            if start <= date.fromisoformat(day) <= end:
                write_table(
                    alerts.drop("proc_date").limit(0), f"{path}/proc_date={day}"
                )


def _validate_no_skipped_samples(
    old_samples: DataFrame, seen_ranges: DataFrame
) -> None:
    """Raise if a sample at or below the high watermark is outside every previously processed ``seq`` range."""
    if old_samples.isEmpty():
        return
    with_range = as_of_lookup(
        old_samples, seen_ranges, [], ["seq"], ["first_seq"], "last_seq"
    )
    skipped = with_range.filter(
        F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
    )
    first, last = skipped.agg(F.min("seq"), F.max("seq")).first()
    if first is not None:
        raise ValueError(
            f"no run has seen the samples from seq {first} to {last}, but later ones are already judged"
        )


def _build_dated_alerts(
    samples: DataFrame, thresholds: DataFrame, rule: AlertRule
) -> DataFrame:
    alerts = evaluate_samples(samples, thresholds, rule).filter("alerting")
    return alerts.select(
        "seq",
        F.to_date("proc_ts").alias("proc_date"),
        "hostname",
        "reading",
        "threshold",
    )


def _select_samples_for_days(
    samples: DataFrame, start: date, end: date, rule: AlertRule
) -> DataFrame:
    """Select only the samples needed to build the window frames for a date range.

    This includes every sample between the range's lowest and highest ``seq``, regardless of its timestamp,
    plus the preceding ``rule.window_size - 1`` samples of each series as lookback.
    """
    in_range = (F.col("proc_ts") >= start_of_day(start)) & (
        F.col("proc_ts") < start_of_day(end + timedelta(days=1))
    )
    min_seq, max_seq = samples.filter(in_range).agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return samples.limit(0)
    lookback = get_last_rows(
        samples.filter(F.col("seq") < min_seq),
        SERIES_KEY,
        ["seq"],
        rule.window_size - 1,
    )
    return lookback.unionByName(samples.filter(F.col("seq").between(min_seq, max_seq)))
