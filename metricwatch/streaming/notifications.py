"""Streaming jobs that reduce alert noise from decoded samples: state transitions, cooldowns and status summaries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricwatch.operators.frames import count_window, get_last_rows, frame_lag
from metricwatch.operators.running import running_aggregate
from metricwatch.operators.throttle import throttle
from metricwatch.plans.alerts import host_blocks, evaluate_samples
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import SERIES_KEY, SERIES_SCHEMA
from metricwatch.sources.scratch import cached, temporary_tables
from metricwatch.sources.tables import batch_path, write_table
from metricwatch.streaming.batches import (
    BATCH_ORDER,
    BatchStep,
    Stream,
    TableLoader,
    union_with_history,
    foreach_batch_with_history,
    is_current_batch,
    snapshot,
)
from metricwatch.streaming.state import KeyedState

_ALERT_STATE_SCHEMA = f"{SERIES_SCHEMA}, seq BIGINT, alerting BOOLEAN"

# Per series: the last sent alert, its row number among the series' alerts, and the total alert count.
_COOLDOWN_SCHEMA = f"{SERIES_SCHEMA}, seq BIGINT, proc_ts TIMESTAMP_NTZ, sent_no BIGINT, alert_no BIGINT"

_STATUS_SCHEMA = (
    f"{SERIES_SCHEMA}, last_seq BIGINT, last_seen TIMESTAMP_NTZ, last_reading INT, alerting BOOLEAN, "
    "samples BIGINT, alerts BIGINT"
)

_ORDER = (BATCH_ORDER, "seq")


def transition_stream(
    samples: Stream,
    thresholds: TableLoader,
    output: str,
    state_dir: str,
    rule: AlertRule = DEFAULT_RULE,
) -> DataStreamWriter:
    """Append a row whenever a series starts (``raised``) or stops (``cleared``) alerting.

    Alert state is persisted per series, so the two transitions alternate even when thresholds change.
    """
    step = transition_step(samples.sparkSession, output, state_dir)
    return _foreach_evaluated_batch(
        samples, thresholds, output, state_dir, step, rule, _may_change_state
    )


def _may_change_state(series: WindowSpec) -> Column:
    """Return a predicate that is false when ``alerting`` matches the previous sample in the same batch and block."""
    is_alerting = F.when(is_current_batch(), F.col("alerting"))
    return ~F.lag(is_alerting).over(series).eqNullSafe(is_alerting)


def transition_step(spark: SparkSession, output: str, state_dir: str) -> BatchStep:
    """Build the step that ``transition_stream`` runs on each batch of evaluated samples."""
    alert_state = KeyedState(
        spark, f"{state_dir}/raised", _ALERT_STATE_SCHEMA, SERIES_KEY
    )

    def write_transitions(evaluated: DataFrame, batch_id: int) -> None:
        with alert_state.recall(evaluated, batch_id) as (history, save_state):
            rows = union_with_history(history, evaluated)
            was_alerting = F.coalesce(frame_lag(1)["alerting"], F.lit(False))
            transition = F.when(F.col("alerting"), "raised").otherwise("cleared")
            changes = (
                count_window(rows, SERIES_KEY, _ORDER, ["alerting"], 2)
                .filter(is_current_batch() & (F.col("alerting") != was_alerting))
                .select("seq", *SERIES_KEY, "reading", transition.alias("transition"))
            )
            write_table(changes, batch_path(output, batch_id))
            save_state(get_last_rows(rows, SERIES_KEY, _ORDER, 1))

    return write_transitions


def cooldown_stream(
    samples: Stream,
    thresholds: TableLoader,
    output: str,
    state_dir: str,
    rule: AlertRule = DEFAULT_RULE,
    wait: timedelta = timedelta(hours=2),
) -> DataStreamWriter:
    """Append an alert only if ``wait`` has elapsed since the last alert sent for its series.

    ``suppressed_before`` counts the alerts suppressed in between. They do not extend the cooldown.
    """
    step = cooldown_step(samples.sparkSession, output, state_dir, wait)
    return _foreach_evaluated_batch(
        samples, thresholds, output, state_dir, step, rule, lambda _: F.col("alerting")
    )


def cooldown_step(
    spark: SparkSession, output: str, state_dir: str, wait: timedelta
) -> BatchStep:
    """Build the step that ``cooldown_stream`` runs on each batch of evaluated samples."""
    cooldown_state = KeyedState(
        spark, f"{state_dir}/waits", _COOLDOWN_SCHEMA, SERIES_KEY
    )

    def write_notifications(evaluated: DataFrame, batch_id: int) -> None:
        alerts = (
            evaluated.filter("alerting")
            .drop("alerting")
            .withColumn("alert_no", F.lit(1).cast("long"))
        )
        with cooldown_state.recall(alerts, batch_id) as (
            history,
            save_state,
        ), temporary_tables(evaluated.sparkSession) as materialize:
            rows = union_with_history(history, alerts)
            numbered = running_aggregate(rows, SERIES_KEY, _ORDER, "alert_no")
            candidates = materialize(
                numbered.withColumn("sent_no", F.coalesce("sent_no", "alert_no")).drop(
                    "alert_no"
                )
            )
            sent_alerts = materialize(
                throttle(candidates, SERIES_KEY, _ORDER, "proc_ts", wait, materialize)
            )

            # A series sends at most one alert per cooldown period, so there are few enough rows for a plain window.
            previous_sent_no = F.lag("sent_no", default=0).over(
                Window.partitionBy(*SERIES_KEY).orderBy(*_ORDER)
            )
            notifications = (
                sent_alerts.withColumn(
                    "suppressed_before", F.col("sent_no") - previous_sent_no - 1
                )
                .filter(is_current_batch())
                .select("seq", *SERIES_KEY, "reading", "suppressed_before")
            )
            write_table(notifications, batch_path(output, batch_id))

            last_sent_exprs = [
                F.max_by(name, "sent_no").alias(name)
                for name in ("seq", "proc_ts", "sent_no")
            ]
            state_rows = sent_alerts.unionByName(
                rows.select(*SERIES_KEY, "alert_no"), allowMissingColumns=True
            )
            save_state(
                state_rows.groupBy(*SERIES_KEY).agg(
                    *last_sent_exprs, F.sum("alert_no").alias("alert_no")
                )
            )

    return write_notifications


def status_stream(
    samples: Stream,
    thresholds: TableLoader,
    output: str,
    state_dir: str,
    rule: AlertRule = DEFAULT_RULE,
) -> DataStreamWriter:
    """Upsert each series' latest sample and running totals into the ``status_table`` at ``output``."""
    status = status_table(samples.sparkSession, output)

    def upsert_status(evaluated: DataFrame, batch_id: int) -> None:
        renamed = evaluated.withColumnsRenamed(
            {"seq": "last_seq", "proc_ts": "last_seen", "reading": "last_reading"}
        )
        sample_statuses = renamed.withColumns(
            {"samples": F.lit(1), "alerts": F.col("alerting").cast("int")}
        )
        updates = _merge_statuses(sample_statuses, "last_seq")
        with status.recall(updates, batch_id) as (history, save_state):
            save_state(
                _merge_statuses(union_with_history(history, updates), BATCH_ORDER)
            )

    return _foreach_evaluated_batch(
        samples, thresholds, output, state_dir, upsert_status, rule
    )


def status_table(spark: SparkSession, path: str) -> KeyedState:
    """Return the ``status_stream`` output table, with one row per series. See ``KeyedState`` for the storage layout."""
    return KeyedState(spark, path, _STATUS_SCHEMA, SERIES_KEY)


def _merge_statuses(statuses: DataFrame, order: str) -> DataFrame:
    """Aggregate to one row per series, summing the counts and taking the other columns from the latest row."""
    latest_exprs = [
        F.max_by(name, order).alias(name)
        for name in ("last_seq", "last_seen", "last_reading", "alerting")
    ]
    return statuses.groupBy(*SERIES_KEY).agg(
        *latest_exprs,
        F.sum("samples").alias("samples"),
        F.sum("alerts").alias("alerts"),
    )


def _foreach_evaluated_batch(
    samples: Stream,
    thresholds: TableLoader,
    output: str,
    state_dir: str,
    step: BatchStep,
    rule: AlertRule,
    prefilter: Callable[[WindowSpec], Column] | None = None,
) -> DataStreamWriter:
    """Call ``step`` with each micro-batch of samples, adding the ``reading`` and ``alerting`` columns.

    ``prefilter`` takes a window partitioned by series and block, and returns a predicate matching the samples
    that ``step`` requires. Most other samples are dropped in the same pass that evaluates them.
    """
    history_size = rule.window_size - 1

    @contextmanager
    def evaluate_and_filter(rows: DataFrame) -> Iterator[DataFrame]:
        blocks = host_blocks(rows, _ORDER)
        columns = [*rows.columns, "reading", "alerting"]
        with snapshot(thresholds) as current_thresholds:
            evaluated = evaluate_samples(
                rows, current_thresholds, rule, order=_ORDER, blocks=blocks
            )
            is_required = prefilter(blocks.window(SERIES_KEY)) | blocks.is_among_last(
                SERIES_KEY, history_size
            )
            with cached(
                evaluated.withColumn("_kept", is_required)
                .filter("_kept")
                .select(*columns)
            ) as filtered:
                yield filtered

    def run_step(evaluated: DataFrame, batch_id: int) -> None:
        step(
            evaluated.filter(is_current_batch()).select(
                "seq", "proc_ts", *SERIES_KEY, "reading", "alerting"
            ),
            batch_id,
        )

    def evaluate_and_run_step(rows: DataFrame, batch_id: int) -> None:
        with snapshot(thresholds) as current_thresholds:
            run_step(
                evaluate_samples(rows, current_thresholds, rule, order=_ORDER), batch_id
            )

    projected = samples.select("seq", "proc_ts", *SERIES_KEY, "metric_value")
    history_options = {"keys": SERIES_KEY, "order": ["seq"], "remembered": history_size}
    if prefilter is None:
        return foreach_batch_with_history(
            projected, [output], state_dir, evaluate_and_run_step, **history_options
        )
    return foreach_batch_with_history(
        projected,
        [output],
        state_dir,
        run_step,
        condense=evaluate_and_filter,
        **history_options,
    )
