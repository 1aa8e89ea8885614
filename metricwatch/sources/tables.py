"""Parquet tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from metricwatch.schemas import TABLE_SCHEMAS
from metricwatch.sources.files import (
    list_committed_partitions,
    folder_stream,
    overwrite_writer,
)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the declared schema of table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [load_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a directory and its subdirectories as a stream."""
    return folder_stream(spark, max_files_per_batch).schema(schema).parquet(folder)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame over the written files."""
    overwrite_writer(rows, path, partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def append_rows(stream: DataFrame, path: str, state_dir: str) -> DataStreamWriter:
    """Append a stream to a table with exactly-once semantics."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=state_dir
    )


def batch_path(folder: str, batch_id: int) -> str:
    """Return the output path for a batch. A retried batch overwrites only its own partition."""
    return f"{folder}/batch={batch_id}"


def next_batch_id(spark: SparkSession, folder: str) -> int:
    """Return the ID following the last committed batch, or 0 if there is none."""
    return max(list_committed_partitions(spark, folder, "batch"), default=-1) + 1


def read_batches(
    spark: SparkSession, folder: str, before: int | None = None
) -> DataFrame:
    """Read a table's committed batches, optionally only those with an ID less than ``before``."""
    batch_ids = [
        batch_id
        for batch_id in list_committed_partitions(spark, folder, "batch")
        if before is None or batch_id < before
    ]
    if not batch_ids:
        raise FileNotFoundError(f"no complete batch in {folder}")
    return spark.read.parquet(*[batch_path(folder, batch_id) for batch_id in batch_ids])


def distinct_partition_values(rows: DataFrame, column: str) -> set[str]:
    """Return a column's distinct values, such as days or hours, formatted as in partition directory names."""
    return {
        value
        for (value,) in rows.select(F.col(column).cast("string")).distinct().collect()
    }


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune it from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)
