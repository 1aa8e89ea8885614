"""Rate-limit events to at most one per key per wait interval."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.clock import epoch_micros, to_micros
from metricwatch.operators.blocks import get_hot_key_threshold
from metricwatch.operators.running import as_of_lookup, running_aggregate
from metricwatch.sources.scratch import materialize


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    clock: str,
    wait: timedelta,
    checkpoint: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Keep the first event per key, then each event whose ``clock`` is at least ``wait`` after the last kept event.

    ``clock`` names a TIMESTAMP_NTZ column. Only events with a later timestamp than all preceding events are
    candidates, so candidates can be ordered by timestamp alone. If no key has more candidates than
    ``get_hot_key_threshold``, each key's candidates are collected into an array and folded. Otherwise pointer
    doubling selects the events in parallel, so that no task has to process an entire key.
    """
    if wait <= timedelta(0):
        raise ValueError(f"the wait must be positive, not {wait}")
    event = F.struct(*order, *events.drop(*order).columns)
    candidates = checkpoint(
        running_aggregate(
            events.withColumn("_latest", F.col(clock)), keys, order, "_latest", F.max
        )
        .filter(F.col(clock) == F.col("_latest"))
        .groupBy(F.struct(*keys).alias("key"), epoch_micros(F.col(clock)).alias("time"))
        .agg(F.min(event).alias("event"))
    )
    if (
        candidates.groupBy("key")
        .count()
        .filter(F.col("count") > get_hot_key_threshold(events.sparkSession))
        .isEmpty()
    ):
        selected = _throttle_by_fold(candidates, to_micros(wait))
    else:
        selected = _throttle_by_pointer_doubling(
            candidates.drop("event"), to_micros(wait), checkpoint
        )
    return (
        candidates.join(selected, ["key", "time"], "left_semi")
        .select("event.*")
        .select(*events.columns)
    )


def _throttle_by_fold(candidates: DataFrame, wait_us: int) -> DataFrame:
    def append_if_due(acc: Column, time: Column) -> Column:
        return F.when(time < F.try_element_at(acc, F.lit(-1)) + wait_us, acc).otherwise(
            F.array_append(acc, time)
        )

    times = candidates.groupBy("key").agg(
        F.sort_array(F.collect_list("time")).alias("times")
    )
    return times.select(
        "key",
        F.explode(F.aggregate("times", F.slice("times", 1, 0), append_if_due)).alias(
            "time"
        ),
    )


def _throttle_by_pointer_doubling(
    candidates: DataFrame, wait_us: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Link each candidate to the first one at least ``wait_us`` later, then double the hop count on each iteration.

    A chain of ``n`` selected events takes ``log2(n)`` iterations: seven for a week with a two-hour wait.
    """
    # Negating the time turns the backward as-of lookup into a forward one (first candidate at or after a time).
    time = F.col("time")
    targets = candidates.select("key", (-time).alias("at"), time.alias("jump"))
    pointers = as_of_lookup(
        candidates.withColumn("due", -time - wait_us),
        targets,
        ["key"],
        ["due"],
        ["at"],
        "jump",
    )
    pointers = checkpoint(pointers.select("key", "time", "jump").dropna(subset="jump"))
    selected = checkpoint(candidates.groupBy("key").agg(F.min("time").alias("time")))
    while not pointers.isEmpty():
        selected = checkpoint(
            selected.union(
                selected.join(pointers, ["key", "time"]).select("key", "jump")
            )
        )
        doubled = pointers.toDF("key", "time", "via").join(
            pointers.toDF("key", "via", "jump"), ["key", "via"]
        )
        pointers = checkpoint(doubled.drop("via"))
    return selected
