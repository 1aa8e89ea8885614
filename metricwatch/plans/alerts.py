"""DataFrame transforms that apply the alert rule, shared by batch jobs and streaming micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.clock import agent_time, is_within_hours
from metricwatch.functions.formats import alert_json
from metricwatch.operators.blocks import BLOCK_COL, Blocks
from metricwatch.operators.columns import sort_prefix
from metricwatch.operators.frames import count_window, frame_lag
from metricwatch.plans.samples import normalize_readings
from metricwatch.plans.thresholds import attach_thresholds, attach_thresholds_as_of
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import SERIES_KEY


def is_night(rule: AlertRule = DEFAULT_RULE, clock: str = "proc_ts") -> Column:
    """Return whether the ``clock`` timestamp falls within the rule's night hours."""
    return is_within_hours(F.col(clock), rule.night_from, rule.night_until)


def night_addition(rule: AlertRule = DEFAULT_RULE, clock: str = "proc_ts") -> Column:
    """Return the offset added to the threshold at night (0 otherwise), as a long to avoid integer overflow."""
    return F.when(is_night(rule, clock), rule.night_addition).otherwise(0).cast("long")


def with_alert_limit(
    samples: DataFrame, rule: AlertRule = DEFAULT_RULE, clock: str = "proc_ts"
) -> DataFrame:
    """Add ``alert_limit``: the ``threshold`` plus the night offset."""
    return samples.withColumn(
        "alert_limit", F.col("threshold") + night_addition(rule, clock)
    )


def highest_alerting_threshold(
    rule: AlertRule = DEFAULT_RULE, clock: str = "proc_ts"
) -> Column:
    """Return the highest threshold at which a ``frame`` triggers an alert, or null if the frame is incomplete.

    Every reading is compared with the latest sample's limit, so only the minimum reading matters. A single
    pass over the frames can therefore evaluate any number of thresholds.
    """
    readings = F.slice(F.col("frame.reading"), -rule.window_size, rule.window_size)
    return F.when(
        F.size("frame") >= rule.window_size,
        F.array_min(readings) - night_addition(rule, clock),
    )


def with_alert_status(
    framed: DataFrame, rule: AlertRule = DEFAULT_RULE, clock: str = "proc_ts"
) -> DataFrame:
    """Add ``alert_limit`` and ``alerting`` to samples that have a ``frame`` and a ``threshold``."""
    is_alerting = F.coalesce(
        highest_alerting_threshold(rule, clock) >= F.col("threshold"), F.lit(False)
    )
    return with_alert_limit(framed, rule, clock).withColumn("alerting", is_alerting)


def host_blocks(samples: DataFrame, order: Sequence[str] = ("seq",)) -> Blocks:
    """Plan blocks by hostname, for use by both the per-series window frames and the threshold lookup."""
    return Blocks.plan(samples, ["hostname"], order)


def evaluate_samples(
    samples: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    *,
    clock: str = "proc_ts",
    order: Sequence[str] = ("seq",),
    series: Sequence[str] = SERIES_KEY,
    members: Sequence[str] = (),
    blocks: Blocks | None = None,
) -> DataFrame:
    """Apply the alert rule: add ``reading``, ``frame``, ``threshold``, ``alert_limit`` and ``alerting``.

    The samples are shuffled once, even when the threshold table is too large to broadcast.

    Args:
        samples: rows with the ``series``, ``order`` and ``clock`` columns and ``metric_value``.
        thresholds: ``hostname``, ``threshold`` and optionally ``version``; may contain duplicate hostnames.
        rule: the alert rule settings to apply.
        clock: the timestamp column used to check for night hours.
        order: the columns to sort each series by.
        series: the series key columns, which must include ``hostname``.
        members: columns to include in the frame in addition to ``reading``.
        blocks: a precomputed ``host_blocks`` plan that the caller wants to reuse downstream.
    """
    plan = blocks or host_blocks(samples, order)
    readings = normalize_readings(samples, rule)
    framed = count_window(
        readings, series, order, ["reading", *members], rule.window_size, plan
    )
    evaluated = with_alert_status(
        attach_thresholds(framed, thresholds, rule, blocks=plan), rule, clock
    )
    return evaluated if blocks else evaluated.drop(BLOCK_COL)


def evaluate_samples_with_edits(
    samples: DataFrame,
    thresholds: DataFrame,
    edits: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    *,
    clock: str = "proc_ts",
    order: Sequence[str] = ("seq",),
    members: Sequence[str] = (),
    framed: bool = False,
) -> DataFrame:
    """Like ``evaluate_samples``, but use the ``edits`` changelog to look up thresholds as of each sample's ``clock``.

    If ``framed`` is true, the existing ``frame`` column is reused, so any subset of the samples can be evaluated.
    """
    enriched = normalize_readings(
        attach_thresholds_as_of(samples, thresholds, edits, rule, clock, order), rule
    )
    if not framed:
        blocks = host_blocks(samples, order)
        enriched = count_window(
            enriched, SERIES_KEY, order, ["reading", *members], rule.window_size, blocks
        )
    return with_alert_status(enriched, rule, clock).drop(BLOCK_COL)


def breach_count(evaluated: DataFrame) -> DataFrame:
    """Add ``frame_size`` and ``breaches``, the number of frame readings at or above the latest sample's limit."""
    breaching = F.filter(
        "frame.reading", lambda reading: reading >= F.col("alert_limit")
    )
    return evaluated.withColumns(
        {"frame_size": F.size("frame"), "breaches": F.size(breaching)}
    )


def breach_alerts(evaluated: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Keep the alerting samples and add ``sample_value``, ``sample_tm``, ``last_reading`` and ``level``."""
    return evaluated.filter("alerting").withColumns(
        {
            "sample_value": F.col("reading").cast("string"),
            "sample_tm": F.col("metric_tm"),
            "last_reading": F.col("reading"),
            "level": F.lit(rule.level),
        }
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Add ``alert_json``, the JSON payload sent to downstream consumers."""
    return alerts.withColumn("alert_json", alert_json())


def frame_values(framed: DataFrame, size: int) -> DataFrame:
    """Flatten frames of ``seq`` and ``metric_value`` into columns: ``own_value``, ``back1_value`` and so on."""
    return framed.select(
        "seq",
        F.size("frame").alias("frame_size"),
        F.col("frame")[0]["seq"].alias("oldest_seq"),
        F.col("metric_value").alias("own_value"),
        *[
            frame_lag(offset)["metric_value"].alias(f"back{offset}_value")
            for offset in range(1, size)
        ],
    )


def high_members(
    key: Column, frame: Column, high: int = 85, at_least: int = 2
) -> Column:
    """Return the frame elements with a reading of ``high`` or more, or null if fewer than ``at_least`` match.

    Intended as a callback for ``window_apply``.
    """

    def to_indexed_struct(element: Column, index: Column) -> Column:
        position = (index + 1).alias("frame_slot")
        return F.struct(
            position,
            element["seq"].alias("member_seq"),
            element["reading"].alias("reading"),
        )

    matches = F.filter(
        F.transform(frame, to_indexed_struct),
        lambda element: element["reading"] >= high,
    )
    return F.when(F.size(matches) >= at_least, matches)


def per_metric_alerts(
    samples: DataFrame, thresholds: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compute alerts with separate frames per metric type, excluding unparseable values.

    Under the standard rule, a memory sample or a probe error can either trigger or suppress a CPU alert.
    """
    parsed = normalize_readings(samples, rule).filter("parsed")
    evaluated = evaluate_samples(
        parsed,
        thresholds,
        rule,
        series=(*SERIES_KEY, "metric_type"),
        blocks=host_blocks(samples),
    )
    return evaluated.filter("alerting").select(
        "seq", *SERIES_KEY, "metric_type", "reading"
    )


def event_time_alerts(
    samples: DataFrame, thresholds: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compute alerts in event-time order, after deduplicating to the latest version of each sample.

    ``missed_live`` marks the alerts that the rule did not raise in arrival order.
    """
    dedup_keys = (*SERIES_KEY, "metric_type", "sample_ts")
    order = ("sample_ts", "seq")
    timestamped = samples.withColumn("sample_ts", agent_time(F.col("metric_tm")))
    latest_versions = (
        timestamped.filter(F.col("sample_ts").isNotNull())
        .groupBy(sort_prefix(dedup_keys), *dedup_keys)
        .agg(
            F.max("seq").alias("seq"),
            F.max_by("metric_value", "seq").alias("metric_value"),
        )
    )
    blocks = host_blocks(timestamped, order)
    evaluated = evaluate_samples(
        latest_versions, thresholds, rule, clock="sample_ts", order=order, blocks=blocks
    )
    live = (
        evaluate_samples(samples, thresholds, rule)
        .filter("alerting")
        .select("seq", F.lit(True).alias("raised_live"))
    )
    return (
        evaluated.filter("alerting")
        .join(live, "seq", "left")
        .select(
            "seq",
            *SERIES_KEY,
            "sample_ts",
            "reading",
            F.col("raised_live").isNull().alias("missed_live"),
        )
    )
