"""Replay a stored table through a streaming job, for backfills or testing before deployment."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricwatch.sources.files import OwnedDirectory, move, partition_values
from metricwatch.sources.scratch import create_scratch_directory
from metricwatch.sources.tables import stream_table

_MIN_FILE_ROWS = 10_000


def delivery_ranges(df: DataFrame, order_by: str, deliveries: int) -> list[Column]:
    """Return predicates that split ``df`` into contiguous, similarly sized ranges of numeric column ``order_by``."""
    quantiles = [index / deliveries for index in range(1, deliveries)]
    boundaries = (
        df.agg(F.percentile_approx(order_by, quantiles, 100)).first()[0]
        if quantiles
        else None
    ) or []
    lower_bounds = [
        F.lit(True),
        *(F.col(order_by) > boundary for boundary in boundaries),
    ]
    upper_bounds = [
        *(F.col(order_by) <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def replay(
    df: DataFrame,
    order_by: str,
    job: Callable[[DataFrame], DataStreamWriter],
    deliveries: int = 3,
) -> None:
    """Run a streaming job over an entire table, processing its ``delivery_ranges`` in ascending order.

    Each delivery is one multi-file micro-batch. The job stops after each one and resumes from its
    checkpoint for the next, as a scheduled job would. An empty table produces one empty batch.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_directory(spark)
    staging_dir = f"{scratch_dir.path}/waiting"
    input_dir = OwnedDirectory(spark, f"{scratch_dir.path}/arrived").path
    _write_deliveries(df, delivery_ranges(df, order_by, deliveries), staging_dir)
    writer = job(stream_table(spark, input_dir, df.schema)).trigger(availableNow=True)
    for delivery_id in sorted(
        partition_values(spark, staging_dir, "delivery"), key=int
    ):
        move(
            spark, f"{staging_dir}/delivery={delivery_id}", f"{input_dir}/{delivery_id}"
        )
        writer.start().awaitTermination()
    scratch_dir.remove()


def _write_deliveries(df: DataFrame, predicates: list[Column], path: str) -> None:
    row_count = df.count()
    if row_count == 0:
        df.write.parquet(f"{path}/delivery=0")
        return
    delivery_id = F.coalesce(
        *[F.when(predicate, index) for index, predicate in enumerate(predicates)]
    )
    # Cap the rows per file; a sorted table would otherwise yield too few files per delivery to use all cores.
    max_rows = max(
        row_count
        // (len(predicates) * df.sparkSession.sparkContext.defaultParallelism),
        _MIN_FILE_ROWS,
    )
    writer = df.withColumn("delivery", delivery_id).write.option(
        "maxRecordsPerFile", max_rows
    )
    writer.parquet(path, partitionBy="delivery")
