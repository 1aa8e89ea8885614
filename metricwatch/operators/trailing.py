"""Trailing time-window aggregates that avoid a range join between rows and events."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.clock import epoch_micros, to_micros
from metricwatch.operators.blocks import Blocks
from metricwatch.operators.running import running_aggregate
from metricwatch.sources.scratch import materialize


def aggregate_trailing_window(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    clock: str,
    span: timedelta,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each row and group, aggregate the events with the same key between ``clock - span`` and ``clock``.

    Both bounds are inclusive, null keys never match, and groups with no events in the window are omitted. Rows
    must be distinct. ``aggregations`` maps columns of ``events`` to functions that ``running_aggregate`` supports.

    Time is split into buckets of length ``span``, so each window covers a prefix of one bucket and a suffix of
    the previous one. Forward and backward running aggregates compute both, so the work scales with rows + events.
    """
    if span <= timedelta(0):
        raise ValueError(f"the span must be positive, not {span}")
    time = epoch_micros(F.col(clock))
    span_us = to_micros(span)
    is_backward = F.col("_backwards")
    bucket_start = time - F.pmod(time, F.lit(span_us))
    directions = F.explode(F.lit([False, True]))
    bucketed_events = events.withColumn("_backwards", directions).withColumns(
        {
            "_slot": F.when(is_backward, bucket_start + span_us).otherwise(
                bucket_start
            ),
            "_time": F.when(is_backward, -time).otherwise(time),
        }
    )
    partition_cols = [*keys, *group_cols, "_slot", "_backwards"]
    probes = (
        rows.select(
            *keys, clock, bucket_start.alias("_slot"), F.struct("*").alias("_row")
        )
        .join(bucketed_events.select(*partition_cols).distinct(), [*keys, "_slot"])
        .select(
            *partition_cols,
            F.when(is_backward, span_us - time).otherwise(time).alias("_time"),
            "_row",
        )
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    event_aggs = bucketed_events.groupBy(*partition_cols, "_time").agg(*agg_exprs)

    # Events have a null _row and nulls sort first, so a probe sorts after events with the same timestamp.
    timeline = materialize(event_aggs.unionByName(probes, allowMissingColumns=True))
    order = ["_time", "_row"]
    blocks = Blocks.plan(timeline, partition_cols, order)
    for name, agg_func in aggregations.items():
        timeline = running_aggregate(
            timeline, partition_cols, order, name, agg_func, blocks
        )
    matched_probes = timeline.filter(F.col("_row").isNotNull()).dropna(
        how="all", subset=list(aggregations)
    )
    return (
        matched_probes.groupBy("_row", *group_cols)
        .agg(*agg_exprs)
        .select("_row.*", *group_cols, *aggregations)
    )
