"""Streaming jobs that monitor the sample feed: gap detection, deduplication and hourly rollups."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricwatch.functions.clock import agent_time, hour_start
from metricwatch.operators.frames import count_window, get_last_rows, frame_lag
from metricwatch.plans.decode import well_formed_samples
from metricwatch.plans.samples import cpu_samples
from metricwatch.schemas import SAMPLE_FIELDS, SERIES_KEY, SERIES_SCHEMA
from metricwatch.session import configure_rocksdb_state_store
from metricwatch.sources.scratch import cached
from metricwatch.sources.tables import (
    batch_path,
    distinct_partition_values,
    next_batch_id,
    read_batches,
    write_table,
)
from metricwatch.sources.versioned import VersionedTable
from metricwatch.streaming.batches import (
    BATCH_ORDER,
    Stream,
    union_with_history,
    append_batches,
    foreach_batch,
)
from metricwatch.streaming.state import KeyedState, require_state

_LAST_SEEN_SCHEMA = f"{SERIES_SCHEMA}, seq BIGINT, proc_ts TIMESTAMP_NTZ, batch BIGINT"
_HOURLY_SCHEMA = (
    "hostname STRING, hour_start TIMESTAMP_NTZ, samples BIGINT, reading_sum BIGINT, "
    "max_reading INT, high_samples BIGINT, sample_hour STRING"
)


def silence_stream(
    samples: Stream,
    output: str,
    state_dir: str,
    longer_than: timedelta = timedelta(hours=3),
) -> DataStreamWriter:
    """Write silences (gaps in a series that exceed ``longer_than``) to ``output``; see ``read_silences``.

    A silence is appended to ``begun`` once, on detection, and to ``ended`` when samples resume. It is marked
    ``withdrawn`` there if the next sample was only delayed. The current time is the maximum ``proc_ts`` seen,
    not wall-clock time, so a replay detects the same silences.
    """
    last_seen_state = KeyedState(
        samples.sparkSession, f"{state_dir}/last_seen", _LAST_SEEN_SCHEMA, SERIES_KEY
    )
    clock_table = VersionedTable(
        samples.sparkSession, f"{state_dir}/clock", "now TIMESTAMP_NTZ"
    )

    def write_silences(batch: DataFrame, batch_id: int) -> None:
        require_state(batch_id, clock_table)
        previous_max_ts = clock_table.read(before=batch_id)
        with last_seen_state.recall(batch, batch_id) as (history, save_state):
            rows = union_with_history(
                history, batch.withColumn("batch", F.lit(batch_id).cast("long"))
            )
            deadline = frame_lag(1)["proc_ts"] + F.lit(longer_than)
            is_late = F.col("proc_ts") > deadline
            was_reported = (frame_lag(1)[BATCH_ORDER] < 0) & (
                deadline < previous_max_ts.scalar()
            )
            windowed = count_window(
                rows,
                SERIES_KEY,
                [BATCH_ORDER, "seq"],
                [BATCH_ORDER, "seq", "proc_ts"],
                2,
            )
            ended = windowed.filter(is_late | was_reported).select(
                frame_lag(1)["seq"].alias("last_seq"),
                *SERIES_KEY,
                frame_lag(1)["proc_ts"].alias("silent_from"),
                F.col("proc_ts").alias("resumed_at"),
                (~is_late).alias("withdrawn"),
            )
            write_table(ended, batch_path(f"{output}/ended", batch_id))
            save_state(get_last_rows(rows, SERIES_KEY, [BATCH_ORDER, "seq"], 1))

            current_max_ts = previous_max_ts.union(batch.select("proc_ts")).agg(
                F.max("now").alias("now")
            )
            next_deadline = F.col("proc_ts") + F.lit(longer_than)
            was_active = (F.col("batch") == batch_id) | (
                next_deadline >= previous_max_ts.scalar()
            )
            begun = last_seen_state.read(before=batch_id + 1).filter(
                (next_deadline < current_max_ts.scalar()) & was_active
            )
            begun = begun.select(
                F.col("seq").alias("last_seq"),
                *SERIES_KEY,
                F.col("proc_ts").alias("silent_from"),
            )
            write_table(begun, batch_path(f"{output}/begun", batch_id))
            clock_table.write(current_max_ts, batch_id)

    return foreach_batch(
        samples.select("seq", "proc_ts", *SERIES_KEY),
        [output],
        state_dir,
        write_silences,
    )


def read_silences(spark: SparkSession, output: str) -> DataFrame:
    """Read all silences as of the last committed batch. Ongoing silences have a null ``resumed_at``."""
    next_batch = next_batch_id(spark, f"{output}/begun")
    begun, ended = (
        read_batches(spark, f"{output}/{name}", before=next_batch)
        for name in ("begun", "ended")
    )
    events = ended.unionByName(begun, allowMissingColumns=True)
    merged = events.groupBy(*begun.columns).agg(
        *[F.max(name).alias(name) for name in ("resumed_at", "withdrawn")]
    )
    return merged.filter("withdrawn IS NOT TRUE").drop("withdrawn")


def dedup_stream(
    messages: DataFrame,
    output: str,
    state_dir: str,
    order: Sequence[str] = ("seq",),
    clock: str = "proc_ts",
) -> DataStreamWriter:
    """Deduplicate well-formed samples within each day of ``clock`` and append the first arrivals to a table.

    Seen samples are kept in Spark's state store, where each batch looks up only its own keys. There is no
    watermark, so no data is lost when timestamps go backwards, but the state grows with the table.
    """
    configure_rocksdb_state_store(messages.sparkSession)
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
    samples = well_formed_samples(messages).withColumn(
        "batch_time", F.current_timestamp()
    )
    in_single_batch = F.min("batch_time") == F.max("batch_time")
    deduplicated = (
        samples.groupBy(F.to_date(clock).alias("proc_date"), *SAMPLE_FIELDS)
        .agg(F.min(F.struct(*order)).alias("first"), in_single_batch.alias("is_new"))
        .filter("is_new")
        .select("first.*", *SAMPLE_FIELDS, "proc_date")
    )
    return append_batches(deduplicated, output, state_dir).outputMode("update")


def cpu_rollup_stream(
    samples: Stream,
    output: str,
    set_aside: str,
    state_dir: str,
    *,
    max_delay: timedelta = timedelta(minutes=120),
    max_lead: timedelta = timedelta(minutes=10),
    high_reading: int = 85,
) -> DataStreamWriter:
    """Maintain CPU statistics per host and event-time hour in ``output``; see ``read_cpu_rollup``.

    A CPU sample is included if its event time is between ``max_delay`` before and ``max_lead`` after its arrival.
    The others are appended to the quarantine table ``set_aside``. Each batch rewrites only the affected hourly
    partitions.
    """
    rollup_table = _hourly_table(samples.sparkSession, output)

    def update_rollup(batch: DataFrame, batch_id: int) -> None:
        require_state(batch_id, rollup_table)
        with cached(batch):
            write_table(
                batch.filter(~F.col("counts")).drop("counts"),
                batch_path(set_aside, batch_id),
            )
            increments = batch.filter("counts").select(
                F.left("metric_tm", F.lit(len("yyyyMMddHH"))).alias("sample_hour"),
                "hostname",
                hour_start(F.col("sample_ts")).alias("hour_start"),
                F.lit(1).alias("samples"),
                F.col("reading").alias("reading_sum"),
                F.col("reading").alias("max_reading"),
                (F.col("reading") >= high_reading).cast("int").alias("high_samples"),
            )
            existing = rollup_table.read(
                before=batch_id,
                partitions=distinct_partition_values(increments, "sample_hour"),
            )
            sum_exprs = [
                F.sum(name).alias(name)
                for name in ("samples", "reading_sum", "high_samples")
            ]
            merged = existing.unionByName(increments).groupBy(
                "sample_hour", "hostname", "hour_start"
            )
            merged = merged.agg(*sum_exprs, F.max("max_reading").alias("max_reading"))
            rollup_table.write(merged.hint("rebalance", "sample_hour"), batch_id)

    def flag_on_time_samples(rows: DataFrame) -> DataFrame:
        timestamped = cpu_samples(rows).withColumn(
            "sample_ts", agent_time(F.col("metric_tm"))
        )
        is_on_time = (F.col("proc_ts") - F.col("sample_ts")).between(
            F.lit(-max_lead), F.lit(max_delay)
        )
        return timestamped.withColumn("counts", F.coalesce(is_on_time, F.lit(False)))

    return foreach_batch(
        samples.transform(flag_on_time_samples),
        [output, set_aside],
        state_dir,
        update_rollup,
    )


def read_cpu_rollup(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly statistics as of the last committed batch, including the current hour."""
    avg_reading = F.col("reading_sum") / F.col("samples")
    rollup = _hourly_table(spark, output).read()
    return rollup.select(
        "hostname",
        "hour_start",
        "samples",
        avg_reading.alias("avg_reading"),
        "max_reading",
        "high_samples",
    )


def _hourly_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _HOURLY_SCHEMA, partition_by="sample_hour")
