"""Helpers for running batch plans on a stream's micro-batches, with state persisted in tables.

Spark does not support row-based windows on streams, and its keyed state functions send all of a key's
rows to one Python task. These jobs instead run batch operators, which stay in the JVM and split hot keys,
on each micro-batch and store their state in a ``KeyedState``. Each batch overwrites its own state and
output, so retrying it after an interruption neither loses nor duplicates data.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricwatch.operators.frames import get_last_rows
from metricwatch.operators.running import running_aggregate
from metricwatch.operators.sizes import can_broadcast
from metricwatch.sources.files import exists, require_empty_directory
from metricwatch.sources.lines import READ_NO, finalize_line_batch, write_lines
from metricwatch.sources.scratch import cached
from metricwatch.sources.tables import batch_path, write_table
from metricwatch.streaming.state import KeyedState
from metricwatch.streaming.topics import TopicFeed

# A job's input. Jobs use only the interface shared by both types.
Stream = DataFrame | TopicFeed

# Called for every micro-batch, so that a running job picks up changes to the table.
TableLoader = Callable[[], DataFrame]

BatchStep = Callable[[DataFrame, int], None]

# A job's output directories. None marks a disabled optional output.
Outputs = Sequence[str | None]

# 0 for rows in the current batch, and -1, -2 and so on for history rows. Sorting by this column
# first treats a late-arriving row as the newest.
BATCH_ORDER = "turn"


def is_current_batch() -> Column:
    """Return a predicate that matches rows in the current batch."""
    return F.col(BATCH_ORDER) == 0


def union_with_history(remembered: DataFrame, batch: DataFrame) -> DataFrame:
    """Union a batch with history rows, whose ``BATCH_ORDER`` defaults to -1 if the column is missing."""
    history = (
        remembered
        if BATCH_ORDER in remembered.columns
        else remembered.withColumn(BATCH_ORDER, F.lit(-1))
    )
    return batch.withColumn(BATCH_ORDER, F.lit(0)).unionByName(
        history, allowMissingColumns=True
    )


@contextmanager
def snapshot(load: TableLoader) -> Iterator[DataFrame]:
    """Load a lookup table for one batch. If it is large or of unknown size, cache it to get size statistics."""
    table = load()
    if can_broadcast(table):
        yield table
    else:
        # Spark shares caches between identical plans. A unique tag prevents other streams from reusing this one.
        with cached(table.withColumn("_snapshot", F.lit(uuid.uuid4().hex))) as tagged:
            tagged.count()
            yield tagged.drop("_snapshot")


def foreach_batch(
    stream: Stream, outputs: Outputs, state_dir: str, step: BatchStep
) -> DataStreamWriter:
    """Call ``step`` with each micro-batch and its ID, checkpointing the stream in ``state_dir``.

    Without a checkpoint, batch IDs start at 0, so ``state_dir`` and ``outputs`` must be empty.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{state_dir}/position"
    if not exists(spark, checkpoint_dir):
        for directory in filter(None, (state_dir, *outputs)):
            require_empty_directory(spark, directory)

    if isinstance(stream, TopicFeed):
        stream, step = stream.records, stream.feeding(step, f"{state_dir}/topic")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        step(
            finalize_line_batch(batch) if READ_NO in batch.columns else batch, batch_id
        )

    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        process_batch
    )


def append_batches(stream: Stream, output: str, state_dir: str) -> DataStreamWriter:
    """Append a stream to a table with exactly-once semantics; see ``read_batches``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, batch_path(output, batch_id))

    return foreach_batch(stream, [output], state_dir, write_batch)


def foreach_batch_with_history(
    stream: Stream,
    outputs: Outputs,
    state_dir: str,
    step: BatchStep,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    remembered: int,
    seed: DataFrame | None = None,
    condense: Callable[[DataFrame], AbstractContextManager[DataFrame]] = nullcontext,
) -> DataStreamWriter:
    """Like ``foreach_batch``, but also pass ``step`` each key's last ``remembered`` rows from earlier batches.

    The first batch takes its history from ``seed``, a table with a ``BATCH_ORDER`` column. Once saved,
    the seed is never read again.

    ``condense`` can pre-filter the rows to those that ``step`` needs and add columns. It must retain the last
    ``remembered`` rows per key, which are then selected from its result to avoid sorting the whole batch again.
    """
    schema = stream.select("*", F.lit(0).alias(BATCH_ORDER)).schema
    history_state = KeyedState(
        stream.sparkSession, f"{state_dir}/history", schema, keys
    )

    def step_with_history(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and seed is not None:
            history_state.seed(union_with_history(seed, batch.limit(0)))
        with history_state.recall(batch, batch_id) as (history, save_state), condense(
            union_with_history(history, batch)
        ) as rows:
            step(rows, batch_id)
            save_state(
                get_last_rows(
                    rows, keys, [BATCH_ORDER, *order], remembered, index=BATCH_ORDER
                )
            )

    return foreach_batch(stream, outputs, state_dir, step_with_history)


def foreach_batch_with_positions(
    stream: DataFrame,
    outputs: Outputs,
    state_dir: str,
    step: BatchStep,
    *,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataStreamWriter:
    """Like ``foreach_batch``, but add ``position``, a per-key row number that continues across batches."""
    increments = stream.withColumn("position", F.lit(1).cast("long"))
    count_state = KeyedState(
        stream.sparkSession,
        f"{state_dir}/counts",
        increments.select(*keys, "position").schema,
        keys,
    )

    def step_with_positions(batch: DataFrame, batch_id: int) -> None:
        with count_state.recall(batch, batch_id) as (history, save_state):
            rows = union_with_history(history, batch)
            step(
                running_aggregate(rows, keys, [BATCH_ORDER, *order], "position")
                .filter(is_current_batch())
                .drop(BATCH_ORDER),
                batch_id,
            )
            save_state(rows.groupBy(*keys).agg(F.sum("position").alias("position")))

    return foreach_batch(increments, outputs, state_dir, step_with_positions)


def write_text_batch(
    rows: DataFrame, column: str, batch_id: int, output: str, records: str | None
) -> None:
    """Write one column of a batch as text lines, and the full rows to the ``records`` table if given."""
    output_rows = write_table(rows, batch_path(records, batch_id)) if records else rows
    write_lines(output_rows, column, batch_path(output, batch_id))
