"""Broadcast and repartitioning decisions based on Spark's size estimates."""

import sys

from pyspark.sql import DataFrame

# Spark's minimum file split is 4 MiB. For expensive operations, an eighth of that justifies a task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = _MIN_SPLIT_BYTES // 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, or a very large value if unknown, as for a stream or a database table."""
    if df.isStreaming:
        return sys.maxsize
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark will broadcast it."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table too small to use all cores, ahead of expensive work. Other tables are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, num_cores)
    return (
        rows.repartition(num_partitions)
        if num_partitions > size_bytes // _MIN_SPLIT_BYTES + 1
        else rows
    )
