"""Streaming jobs that enrich each record from a lookup table or an external service and write the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricwatch.functions.formats import RESPONSE_PREFIX, format_sample_line
from metricwatch.operators.service_calls import (
    ORDERED_POLICY,
    UNORDERED_POLICY,
    CallPolicy,
    Service,
    call_in_key_order,
    call_service,
    repartition_for_calls,
)
from metricwatch.plans.decode import replace_malformed
from metricwatch.plans.thresholds import attach_thresholds
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import SENTINEL, Sample
from metricwatch.sources.database import where_exactly
from metricwatch.sources.tables import batch_path, write_table
from metricwatch.streaming.batches import (
    TableLoader,
    foreach_batch,
    foreach_batch_with_positions,
    write_text_batch,
    snapshot,
)


def enriched_sample_stream(
    messages: DataFrame,
    thresholds: TableLoader,
    output: str,
    state_dir: str,
    *,
    records: str | None = None,
    order: Sequence[str] = ("seq",),
    rule: AlertRule = DEFAULT_RULE,
    sentinel: Sample = SENTINEL,
) -> DataStreamWriter:
    """Write each message to ``output`` as a formatted sample line with its host's current threshold."""

    def write_samples(batch: DataFrame, batch_id: int) -> None:
        samples = replace_malformed(batch, sentinel)
        with snapshot(thresholds) as current_thresholds:
            enriched = attach_thresholds(
                samples, current_thresholds, rule, spread_by=order, count=batch.count
            )
            formatted = enriched.select(
                *order, "threshold", format_sample_line().alias("printed")
            )
            write_text_batch(formatted, "printed", batch_id, output, records)

    return foreach_batch(
        messages.select(*order, "payload"), [output, records], state_dir, write_samples
    )


def threshold_stream(
    samples: DataFrame,
    thresholds: TableLoader,
    output: str,
    state_dir: str,
    rule: AlertRule = DEFAULT_RULE,
) -> DataStreamWriter:
    """Append decoded samples to a table, each enriched with its host's threshold at processing time."""

    def write_samples(batch: DataFrame, batch_id: int) -> None:
        with snapshot(thresholds) as current_thresholds:
            write_table(
                attach_thresholds(batch, current_thresholds, rule),
                batch_path(output, batch_id),
            )

    return foreach_batch(samples, [output], state_dir, write_samples)


def directory_lookup_stream(
    messages: DataFrame,
    persons: TableLoader,
    name: str,
    output: str,
    state_dir: str,
    *,
    records: str | None = None,
    default: str = "default",
) -> DataStreamWriter:
    """Write one lookup result per topic message: ``name`` if it exists in ``persons``, otherwise ``default``.

    The result does not depend on the message, so the lookup runs once per micro-batch.
    """

    def write_results(batch: DataFrame, batch_id: int) -> None:
        result = default if where_exactly(persons(), "name", name).isEmpty() else name
        write_text_batch(
            batch.withColumn("answer", F.lit(result)),
            "answer",
            batch_id,
            output,
            records,
        )

    return foreach_batch(
        messages.select("partition_no", "log_offset"),
        [output, records],
        state_dir,
        write_results,
    )


def line_answer_stream(
    lines: DataFrame,
    service: Service,
    output: str,
    state_dir: str,
    *,
    records: str | None = None,
    order: Sequence[str] = ("line_id",),
    prefix: str = RESPONSE_PREFIX,
    policy: CallPolicy = UNORDERED_POLICY,
) -> DataStreamWriter:
    """Call a service with each ``line_text`` and its row number within its ``feed``, and write the responses as text."""

    def write_responses(numbered: DataFrame, batch_id: int) -> None:
        responses = call_service(
            repartition_for_calls(numbered, "feed", "position"),
            service,
            ["line_text", "position"],
            policy,
        )
        response_line = F.concat(F.lit(prefix), F.coalesce("answer", F.lit("null")))
        write_text_batch(
            responses.select(*order, "feed", response_line.alias("printed")),
            "printed",
            batch_id,
            output,
            records,
        )

    return foreach_batch_with_positions(
        lines, [output, records], state_dir, write_responses, keys=["feed"], order=order
    )


def ordered_answer_stream(
    rows: DataFrame,
    service: Service,
    output: str,
    state_dir: str,
    *,
    arguments: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    policy: CallPolicy = ORDERED_POLICY,
) -> DataStreamWriter:
    """Append rows with their ``call_in_key_order`` responses to a table. ``emit_no`` continues across batches."""

    def write_responses(numbered: DataFrame, batch_id: int) -> None:
        write_table(
            call_in_key_order(numbered, service, arguments, keys, policy),
            batch_path(output, batch_id),
        )

    return foreach_batch_with_positions(
        rows, [output], state_dir, write_responses, keys=keys, order=order
    )
