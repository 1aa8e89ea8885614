"""Backtests for tuning alert thresholds on historical samples. Each builds the window frames only once."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators.blocks import Blocks
from metricwatch.operators.frames import count_window
from metricwatch.operators.lookup import lookup_join
from metricwatch.plans.alerts import highest_alerting_threshold, host_blocks
from metricwatch.plans.samples import normalize_readings
from metricwatch.plans.thresholds import apply_edits, resolve_thresholds
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import SERIES_KEY


def threshold_what_if(
    samples: DataFrame,
    thresholds: Sequence[int] = (70, 75, 80, 85, 90, 95),
    window_sizes: Sequence[int] = (2, 3, 5),
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Count alerts and alerting series for each combination of fleet-wide threshold and window size."""
    param_grid = {
        f"setting_{index}": params
        for index, params in enumerate(product(thresholds, window_sizes))
    }
    max_threshold_cols = {
        f"highest_{size}": highest_alerting_threshold(replace(rule, window_size=size))
        for size in window_sizes
    }
    alert_counts = [
        F.count_if(F.col(f"highest_{size}") >= threshold).alias(name)
        for name, (threshold, size) in param_grid.items()
    ]
    series_counts = (
        _build_frames(
            samples, replace(rule, window_size=max(window_sizes)), host_blocks(samples)
        )
        .withColumns(max_threshold_cols)
        .groupBy(*SERIES_KEY)
        .agg(*alert_counts)
    )
    result_structs = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.lit(size).alias("window_size"),
            F.coalesce(F.sum(name), F.lit(0)).alias("alerts"),
            F.count_if(F.col(name) > 0).alias("alerting_series"),
        )
        for name, (threshold, size) in param_grid.items()
    ]
    return series_counts.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def threshold_edit_impact(
    samples: DataFrame,
    thresholds: DataFrame,
    edits: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Count alerts before and after the edits for each reporting host whose threshold changes."""
    old_thresholds = resolve_thresholds(thresholds, rule).select(
        "hostname", F.col("threshold").alias("old_threshold")
    )
    new_thresholds = apply_edits(thresholds, edits, rule).select(
        "hostname", F.col("threshold").alias("new_threshold")
    )
    threshold_pairs = old_thresholds.join(new_thresholds, "hostname", "full").fillna(
        rule.default_threshold
    )
    blocks = host_blocks(samples)
    max_alerting_threshold = highest_alerting_threshold(rule)
    return (
        lookup_join(
            _build_frames(samples, rule, blocks),
            threshold_pairs,
            ["hostname"],
            ["seq"],
            blocks,
        )
        .filter(F.col("old_threshold") != F.col("new_threshold"))
        .groupBy("hostname", "old_threshold", "new_threshold")
        .agg(
            F.count_if(max_alerting_threshold >= F.col("old_threshold")).alias(
                "old_alerts"
            ),
            F.count_if(max_alerting_threshold >= F.col("new_threshold")).alias(
                "new_alerts"
            ),
        )
    )


def threshold_for_alert_budget(
    samples: DataFrame,
    budget_percent: float = 1,
    min_threshold: int = 50,
    max_threshold: int = 121,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Find each host's lowest threshold from ``min_threshold`` to ``max_threshold`` that meets the alert budget.

    The budget is a percentage of the host's sample count. ``suggested_threshold`` and ``alerts`` are null if
    the budget is exceeded even at ``max_threshold``.
    """
    # A sample alerts at every threshold up to its level, so a level below ``min_threshold`` never alerts.
    level = F.least(
        F.greatest(highest_alerting_threshold(rule), F.lit(min_threshold - 1)),
        F.lit(max_threshold),
    ).cast("int")
    frames = _build_frames(samples, rule, host_blocks(samples)).filter(
        F.col("hostname").isNotNull()
    )
    # Window partitions stay small: each host has one row per level, regardless of its sample count.
    host_window = Window.partitionBy("hostname")
    level_counts = (
        frames.groupBy("hostname", level.alias("level"))
        .count()
        .withColumns(
            {
                "samples": F.sum("count").over(host_window),
                "alerts": F.sum("count").over(host_window.orderBy(F.desc("level"))),
            }
        )
    )
    within_budget = F.col("alerts") * 100 <= F.col("samples") * budget_percent
    suggested_threshold = F.coalesce(
        F.max(F.when(~within_budget, F.col("level"))) + 1, F.lit(min_threshold)
    )
    alert_count = F.coalesce(
        F.max(
            F.when(within_budget & (F.col("level") >= min_threshold), F.col("alerts"))
        ),
        F.lit(0),
    )
    return level_counts.groupBy("hostname", "samples").agg(
        F.when(suggested_threshold <= max_threshold, suggested_threshold).alias(
            "suggested_threshold"
        ),
        F.when(suggested_threshold <= max_threshold, alert_count).alias("alerts"),
    )


def _build_frames(samples: DataFrame, rule: AlertRule, blocks: Blocks) -> DataFrame:
    return count_window(
        normalize_readings(samples, rule),
        SERIES_KEY,
        ["seq"],
        ["reading"],
        rule.window_size,
        blocks,
    )
