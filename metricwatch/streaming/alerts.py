"""Streaming alert job and the sliding window frames it is built on."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricwatch.operators.frames import count_window, get_last_rows, window_apply
from metricwatch.plans.alerts import (
    breach_alerts,
    encode_alerts,
    frame_values,
    host_blocks,
    evaluate_samples,
    evaluate_samples_with_edits,
)
from metricwatch.plans.decode import replace_malformed
from metricwatch.plans.thresholds import lowest_thresholds
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import SENTINEL, SERIES_KEY, Sample
from metricwatch.sources.scratch import cached
from metricwatch.sources.tables import batch_path, write_table
from metricwatch.streaming.batches import (
    BATCH_ORDER,
    Stream,
    TableLoader,
    foreach_batch_with_history,
    is_current_batch,
    write_text_batch,
    snapshot,
)


def alert_stream(
    messages: Stream,
    thresholds: TableLoader,
    output: str,
    state_dir: str,
    *,
    records: str | None = None,
    clock: str | None = None,
    order: Sequence[str] = ("seq",),
    edits: TableLoader | None = None,
    archive: DataFrame | None = None,
    rule: AlertRule = DEFAULT_RULE,
    sentinel: Sample = SENTINEL,
) -> DataStreamWriter:
    """Append a JSON line to ``output`` for every message that completes a run of consecutive breaches.

    Args:
        messages: a stream with a JSON ``payload`` and the ``order`` columns.
        thresholds: loads the threshold table from files or a database.
        output: the output directory for the alert lines.
        state_dir: the directory for the checkpoint and window state, used to resume the job.
        records: an optional table path for also writing the alerts as typed rows.
        clock: the arrival timestamp column. Defaults to the processing time at the start of the
            micro-batch, in the session time zone.
        order: the columns that define the arrival order.
        edits: loads a log of threshold edits. Each message is then evaluated against the threshold in
            effect at its arrival time, so a replay matches the live run.
        archive: historical samples that seed the window state on the first run, so that an overload
            spanning the cutover is not missed. ``from_history`` in the records counts them.
        rule: the alert rule configuration.
        sentinel: the placeholder sample that replaces a malformed message.
    """
    arrival_ts = F.col(clock).cast("timestamp_ntz") if clock else F.localtimestamp()
    samples = messages.transform(lambda rows: replace_malformed(rows, sentinel)).select(
        *order,
        *SERIES_KEY,
        "metric_value",
        "metric_tm",
        arrival_ts.alias("arrived_at"),
        F.lit(False).alias("archived"),
    )
    history_size, seed = rule.window_size - 1, None
    if archive is not None:
        archived = archive.select(
            "seq", *SERIES_KEY, "metric_value", F.lit(True).alias("archived")
        )
        seed = get_last_rows(
            archived, SERIES_KEY, ["seq"], history_size, index=BATCH_ORDER
        )
    window_options = {
        "clock": "arrived_at",
        "order": (BATCH_ORDER, *order),
        "members": ["archived"],
    }

    @contextmanager
    def evaluate_and_filter(rows: DataFrame) -> Iterator[DataFrame]:
        """Evaluate the rule and yield the alerts and each series' latest samples, dropping most other rows.

        A frame that does not alert at its host's lowest-ever threshold cannot alert at the effective one,
        so only the remaining frames are merged with the edit log.
        """
        blocks = host_blocks(rows, window_options["order"])
        columns = [*rows.columns, "reading", "frame"]
        result_columns = [*columns, "threshold", "alerting"]
        with ExitStack() as stack:
            current_thresholds = stack.enter_context(snapshot(thresholds))
            edit_log = None if edits is None else stack.enter_context(snapshot(edits))
            min_thresholds = (
                current_thresholds
                if edit_log is None
                else lowest_thresholds(current_thresholds, edit_log, rule)
            )
            evaluated = evaluate_samples(
                rows, min_thresholds, rule, blocks=blocks, **window_options
            )
            evaluated = evaluated.withColumn(
                "_kept",
                F.col("alerting") | blocks.is_among_last(SERIES_KEY, history_size),
            )
            evaluated = stack.enter_context(
                cached(evaluated.filter("_kept").select(*result_columns))
            )
            if edit_log is not None:
                candidates = evaluated.filter("alerting").select(*columns)
                hosts = stack.enter_context(
                    snapshot(candidates.select("hostname").distinct)
                )
                host_lookups = [
                    table.join(hosts, "hostname", "left_semi")
                    for table in (current_thresholds, edit_log)
                ]
                reevaluated = evaluate_samples_with_edits(
                    candidates, *host_lookups, rule, framed=True, **window_options
                )
                evaluated = evaluated.filter("NOT alerting").unionByName(
                    stack.enter_context(cached(reevaluated.select(*result_columns)))
                )
            yield evaluated

    def write_alerts(evaluated: DataFrame, batch_id: int) -> None:
        from_history = F.size(F.array_remove("frame.archived", False)).alias(
            "from_history"
        )
        alerts = encode_alerts(
            breach_alerts(evaluated.filter(is_current_batch()), rule)
        )
        alerts = alerts.select(
            *order, *SERIES_KEY, "reading", "threshold", from_history, "alert_json"
        )
        write_text_batch(alerts, "alert_json", batch_id, output, records)

    history_options = {
        "keys": SERIES_KEY,
        "order": order,
        "remembered": history_size,
        "seed": seed,
    }
    return foreach_batch_with_history(
        samples,
        [output, records],
        state_dir,
        write_alerts,
        condense=evaluate_and_filter,
        **history_options,
    )


def frame_stream(
    samples: Stream, output: str, state_dir: str, size: int = 3
) -> DataStreamWriter:
    """Append each sample's sliding window of values to a table, in the format of ``frame_values``."""
    format_frames = partial(frame_values, size=size)
    return _foreach_frame(
        samples,
        output,
        state_dir,
        SERIES_KEY,
        ["seq"],
        ["seq", "metric_value"],
        size,
        format_frames,
    )


def window_apply_stream(
    rows: Stream,
    rule: Callable[[Column, Column], Column],
    output: str,
    state_dir: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    members: Sequence[str],
    size: int,
    columns: Sequence[str],
) -> DataStreamWriter:
    """Apply ``rule`` to each sliding window frame and append ``columns`` of the emitted rows to a table.

    See ``count_window`` and ``window_apply`` for the arguments. Frames span micro-batch boundaries.
    """

    def apply_rule(windowed: DataFrame) -> DataFrame:
        return window_apply(windowed, keys, rule).select(*columns)

    return _foreach_frame(
        rows, output, state_dir, keys, order, members, size, apply_rule
    )


def _foreach_frame(
    stream: Stream,
    output: str,
    state_dir: str,
    keys: Sequence[str],
    order: Sequence[str],
    members: Sequence[str],
    size: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    def write_batch(rows: DataFrame, batch_id: int) -> None:
        windowed = count_window(
            rows, keys, [BATCH_ORDER, *order], members, size
        ).filter(is_current_batch())
        write_table(transform(windowed), batch_path(output, batch_id))

    projected = stream.select(*dict.fromkeys([*order, *keys, *members]))
    return foreach_batch_with_history(
        projected,
        [output],
        state_dir,
        write_batch,
        keys=keys,
        order=order,
        remembered=size - 1,
    )
