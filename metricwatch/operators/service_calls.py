"""Enrich rows with concurrent calls to an external service, one call per row.

Use this when the service only supports single-record requests. If the data is in a table, prefer a join.
"""

import sys
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass
from itertools import chain, islice, takewhile
from queue import Empty, SimpleQueue

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from metricwatch.operators.sizes import estimate_size_bytes
from metricwatch.session import shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A service returns a context manager that opens and closes a client. The client is a thread-safe function that
# takes a row's arguments and returns the response. Spark retries failed tasks, so calls must be idempotent.
# Closing a client must abort any hung calls, for example by closing their connections.
Service = Callable[[], AbstractContextManager[Callable[..., object]]]

TIMEOUT_RESPONSE = "timeout"

_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, ordering and timeout settings for a task's client.

    Attributes:
        capacity: the maximum number of in-flight calls.
        ordered: whether responses are emitted in input order rather than as they complete.
        timeout: the per-call timeout in seconds, excluding time spent waiting for a free slot.
        fallback: the response to use for a call that times out. If unset, a timeout fails the job.
    """

    capacity: int
    ordered: bool
    timeout: float = 100.0
    fallback: object = None

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.timeout <= 0:
            raise ValueError("capacity and timeout must be positive")


ORDERED_POLICY = CallPolicy(capacity=20, ordered=True)
UNORDERED_POLICY = CallPolicy(capacity=100, ordered=False)


def call_service(
    rows: DataFrame,
    service: Service,
    arguments: Sequence[str],
    policy: CallPolicy = UNORDERED_POLICY,
    answer_type: DataType = StringType(),
) -> DataFrame:
    """Call the service for each row of a batch or streaming DataFrame, adding ``answer`` and ``timed_out`` columns.

    Each task opens one client and always closes it. It opens a new one only when hung calls occupy
    half the capacity. A call that raises an exception fails the job. An ordered policy preserves row
    order within each partition. For a service that returns lists of records, see ``record_array_type``.
    """
    schema = StructType(
        [
            *rows.schema,
            StructField("answer", answer_type),
            StructField("timed_out", BooleanType()),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def enrich_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for first_row in input_rows:
            remaining_rows = chain([first_row], input_rows)
            with service() as client, closing(
                _InFlightCalls(client, arguments, policy)
            ) as calls:
                while calls.refill(remaining_rows):
                    yield pa.RecordBatch.from_pylist(
                        calls.take_answered(), arrow_schema
                    )

    return rows.mapInArrow(enrich_partition, schema)


def record_array_type(schema_ddl: str) -> DataType:
    """Build the response type for a service that returns a list of records, as tuples or dictionaries."""
    return ArrayType(StructType.fromDDL(schema_ddl))


def explode_responses(responses_df: DataFrame) -> DataFrame:
    """Explode each response into one row per record, with its fields as columns and a 1-based ``answer_no``."""
    passthrough_cols = responses_df.drop("answer").columns
    records_df = responses_df.select(
        *passthrough_cols, F.posexplode("answer").alias("answer_no", "_record")
    )
    return records_df.select(
        *passthrough_cols, (F.col("answer_no") + 1).alias("answer_no"), "_record.*"
    )


def repartition_for_calls(rows: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition to at least one task per core. Calls are slow enough to justify shuffling even a small table.

    A larger table gets up to the session's shuffle partition count, so that a task retry repeats few calls.
    """
    spark = rows.sparkSession
    partitions_for_size = min(
        estimate_size_bytes(rows) // _BYTES_PER_TASK, shuffle_partitions(spark)
    )
    return rows.repartition(
        max(partitions_for_size, spark.sparkContext.defaultParallelism), *partition_cols
    )


def call_in_key_order(
    numbered_df: DataFrame,
    service: Service,
    arguments: Sequence[str],
    keys: Sequence[str],
    policy: CallPolicy = ORDERED_POLICY,
    answer_type: DataType = StringType(),
    stretch_rows: int | None = None,
) -> DataFrame:
    """Call a service for each key's rows in ``position`` order, and add ``emit_no``.

    ``emit_no`` is the response's output position within its key. Ordering makes a key sequential: its rows
    stream through one client and are never all buffered at once. If only local order matters, ``stretch_rows``
    splits a key into chunks of that size for several clients to process. Rows then get a 0-based chunk index,
    ``stretch``, and ``emit_no`` restarts in each chunk, because chunks run in parallel.
    """
    position = F.col("position")
    partition_cols = list(keys)
    if stretch_rows:
        numbered_df = numbered_df.withColumn(
            "stretch", F.floor((position - 1) / stretch_rows)
        )
        position = position - F.col("stretch") * stretch_rows
        partition_cols = [*keys, "stretch"]
    sorted_df = repartition_for_calls(
        numbered_df, *partition_cols
    ).sortWithinPartitions(*keys, "position")
    requests_df = sorted_df.withColumn("_sent_no", F.monotonically_increasing_id())
    reorder_offset = F.monotonically_increasing_id() - F.col("_sent_no")
    responses_df = call_service(requests_df, service, arguments, policy, answer_type)
    return responses_df.withColumn("emit_no", position + reorder_offset).drop(
        "_sent_no"
    )


@dataclass(eq=False)
class _Call:
    row: dict
    deadline: float | None = None
    answer: object = None
    error: BaseException | None = None
    in_time: bool = False


class _InFlightCalls:
    """Manages the in-flight calls of one client.

    Threads cannot be interrupted, so a call that times out is abandoned: its row is released, but the call
    counts against the capacity until it returns. The threads are daemons, unlike a ``ThreadPoolExecutor``'s,
    so that a hung call cannot block worker shutdown.
    """

    def __init__(
        self,
        client: Callable[..., object],
        arguments: Sequence[str],
        policy: CallPolicy,
    ):
        self._client = client
        self._arguments = arguments
        self._policy = policy
        self._to_make: SimpleQueue[_Call | None] = SimpleQueue()
        self._returned: SimpleQueue[_Call] = SimpleQueue()
        self._threads = 0
        self._busy_threads = 0
        # Dictionaries used as ordered sets: all calls that hold a slot, and those still awaiting a response.
        self._slots: dict[_Call, None] = {}
        self._open: dict[_Call, None] = {}

    def refill(self, rows: Iterator[dict]) -> bool:
        """Submit a call per free slot unless hung calls occupy half the capacity. Return whether any row is pending."""
        capacity = self._policy.capacity
        num_hung = self._busy_threads - len(self._open)
        free_slots = (
            capacity - num_hung - len(self._slots) if num_hung * 2 < capacity else 0
        )
        for row in islice(rows, max(free_slots, 0)):
            call = _Call(row)
            self._slots[call] = self._open[call] = None
            self._busy_threads += 1
            if self._threads < self._busy_threads:
                threading.Thread(target=self._make_calls, daemon=True).start()
                self._threads += 1
            self._to_make.put(call)
        return bool(self._slots)

    def take_answered(self) -> list[dict]:
        """Block until at least one row is ready to emit, then return all ready rows and free their slots."""
        select_ready = takewhile if self._policy.ordered else filter
        while not (
            ready_calls := list(
                select_ready(lambda call: call not in self._open, self._slots)
            )
        ):
            self._receive()
            self._give_up_overruns()
        for call in ready_calls:
            del self._slots[call]
        return [call.row for call in ready_calls]

    def close(self) -> None:
        """Signal the threads to exit once their calls have returned."""
        for _ in range(self._threads):
            self._to_make.put(None)

    def _make_calls(self) -> None:
        while (call := self._to_make.get()) is not None:
            call.deadline = time.monotonic() + self._policy.timeout
            try:
                call.answer = self._client(
                    *[call.row[name] for name in self._arguments]
                )
            except BaseException as error:
                call.error = error
            call.in_time = time.monotonic() <= call.deadline
            self._returned.put(call)

    def _receive(self) -> None:
        """Process completed calls, blocking until one completes or the oldest pending call times out."""
        deadline = next(iter(self._open)).deadline
        wait_seconds = (
            self._policy.timeout
            if deadline is None
            else max(deadline - time.monotonic(), 0)
        )
        try:
            completed_calls = [self._returned.get(timeout=wait_seconds)]
        except Empty:
            return
        completed_calls += [self._returned.get() for _ in range(self._returned.qsize())]
        self._busy_threads -= len(completed_calls)
        for call in completed_calls:
            if call in self._open:
                self._settle(call)

    def _give_up_overruns(self) -> None:
        now = time.monotonic()
        for call in list(
            takewhile(
                lambda call: call.deadline is not None and call.deadline < now,
                self._open,
            )
        ):
            self._settle(call)

    def _settle(self, call: _Call) -> None:
        del self._open[call]
        if call.in_time:
            if call.error is not None:
                raise call.error
            call.row.update(answer=call.answer, timed_out=False)
        elif self._policy.fallback is None:
            raise TimeoutError(
                f"a service call took more than {self._policy.timeout} seconds"
            )
        else:
            call.row.update(answer=self._policy.fallback, timed_out=True)
