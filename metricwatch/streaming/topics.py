"""A broker topic as the input of any streaming job, in one order of arrival across its partitions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricwatch.operators.lookup import lookup_join
from metricwatch.operators.running import with_row_number, running_aggregate
from metricwatch.sources.scratch import temporary_tables
from metricwatch.sources.tables import empty_table
from metricwatch.sources.versioned import VersionedTable
from metricwatch.streaming.state import require_state

_OFFSET_SCHEMA = "partition_no INT, log_offset BIGINT, proc_ts TIMESTAMP_NTZ"
_MESSAGE_SCHEMA = f"{_OFFSET_SCHEMA}, payload STRING"


@dataclass(frozen=True)
class TopicFeed:
    """The records of a topic as messages with a ``payload``, an arrival time ``proc_ts`` and a number ``seq``.

    A record's arrival time is the greatest ``record_ts`` in its partition so far, so each partition keeps its
    own order. Records arrive by that time, then partition, then offset, and redelivered ones count once. This
    takes memory of earlier batches, so ``select`` and ``transform`` are put off until a job has a micro-batch.

    Attributes:
        records: a stream of ``topic_messages``.
        wait_for: the partitions that must have caught up before a record is passed on, each with the offset at
            which it ends, or None if it never does. With all partitions listed, batch boundaries change nothing,
            but a silent partition holds up the job. With none, a record that comes late is simply the newest.
    """

    records: DataFrame
    wait_for: Mapping[int, int | None] = field(default_factory=dict)
    _steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @property
    def sparkSession(self) -> SparkSession:
        """The session, under the name that it has on a DataFrame."""
        return self.records.sparkSession

    @property
    def schema(self) -> StructType:
        """The layout of the rows that a job gets."""
        return self._shaped(
            empty_table(self.sparkSession, f"{_MESSAGE_SCHEMA}, seq BIGINT")
        ).schema

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "TopicFeed":
        """The feed with a further step applied to every batch."""
        return replace(self, _steps=(*self._steps, step))

    def select(self, *columns: str | Column) -> "TopicFeed":
        """The feed with these columns."""
        return self.transform(lambda rows: rows.select(*columns))

    def feeding(
        self, step: Callable[[DataFrame, int], None], state_dir: str
    ) -> Callable[[DataFrame, int], None]:
        """A function that takes each numbered micro-batch of records and hands ``step`` the rows that are due."""
        progress = VersionedTable(
            self.sparkSession,
            f"{state_dir}/progress",
            f"{_OFFSET_SCHEMA}, records BIGINT",
        )
        held = VersionedTable(self.sparkSession, f"{state_dir}/held", _MESSAGE_SCHEMA)

        def feed(batch: DataFrame, number: int) -> None:
            for table in (progress, held):
                require_state(number, table)
            before = progress.read(before=number)
            waiting = held.read(before=number)
            passed_on = (before.agg(F.sum("records")).first()[0] or 0) - waiting.count()
            with temporary_tables(batch.sparkSession) as store:
                stamped = store(_timestamp_new_records(batch, before))
                ends = [F.max(name).alias(name) for name in ("log_offset", "proc_ts")]
                progress.write(
                    stamped.groupBy("partition_no").agg(
                        *ends, F.sum("records").alias("records")
                    ),
                    number,
                )
                pending = waiting.unionByName(
                    stamped.filter("is_new").select(*waiting.columns)
                )
                is_due = self._is_due(progress.read(before=number + 1))
                held.write(pending.filter(~is_due), number)
                due = with_row_number(
                    pending.filter(is_due),
                    [],
                    ["proc_ts", "partition_no", "log_offset"],
                    "seq",
                )
                step(
                    self._shaped(due.withColumn("seq", F.col("seq") + passed_on)),
                    number,
                )

        return feed

    def _shaped(self, messages: DataFrame) -> DataFrame:
        return reduce(lambda rows, step: step(rows), self._steps, messages)

    def _is_due(self, progress: DataFrame) -> Column:
        """Whether no awaited partition can still bring an earlier record. ``progress`` has a row per partition."""
        places = progress.select(
            "partition_no", "log_offset", F.col("proc_ts").cast("string")
        ).collect()
        reached = {partition: (offset, time) for partition, offset, time in places}
        fronts = []
        for partition, last_offset in self.wait_for.items():
            if partition not in reached:
                return F.lit(False)
            offset, time = reached[partition]
            if last_offset is None or offset < last_offset:
                fronts.append((time, partition))
        if not fronts:
            return F.lit(True)
        time, partition = min(fronts)
        return F.struct("proc_ts", "partition_no") <= F.struct(
            F.lit(time).cast("timestamp_ntz"), F.lit(partition)
        )


def _timestamp_new_records(batch: DataFrame, before: DataFrame) -> DataFrame:
    """The records not seen before, with their arrival time, behind one row per partition for all earlier ones."""
    place = ["partition_no", "log_offset"]
    fresh = (
        lookup_join(
            batch,
            before.select("partition_no", F.col("log_offset").alias("seen")),
            place[:1],
            place[1:],
        )
        .filter(F.col("seen").isNull() | (F.col("log_offset") > F.col("seen")))
        .select(
            *place,
            F.col("record_ts").alias("proc_ts"),
            F.col("message").alias("payload"),
        )
        .distinct()
        .withColumns({"records": F.lit(1), "is_new": F.lit(True)})
    )
    return running_aggregate(
        fresh.unionByName(before, allowMissingColumns=True),
        place[:1],
        place[1:],
        "proc_ts",
        F.max,
    )
