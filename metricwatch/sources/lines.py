"""Read and write directories of line-delimited UTF-8 text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricwatch.sources.files import (
    depth,
    folder_stream,
    overwrite_writer,
    file_starts_with,
)

# Lines are ordered by file split, then by read order within the split. A streaming DataFrame cannot
# assign row IDs, so ``read_no`` stays null until ``foreach_batch`` populates it.
READ_NO = "read_no"
FEED_ORDER = ("origin", READ_NO)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def stream_lines(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream files arriving in a directory as ``line_text``. Each file is read once, even across restarts.

    Files must appear atomically, for example by being moved into the directory. Spark strips a file's
    leading U+FEFF as a byte order mark (BOM). It is restored for jobs that read ``stream_feeds``.
    """
    return (
        folder_stream(spark, max_files_per_batch)
        .text(path)
        .withColumnRenamed("value", "line_text")
    )


def stream_feeds(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines like ``stream_lines``, adding ``feed`` (one per subdirectory) and the ``FEED_ORDER`` columns.

    A feed may contain nested directories. Files directly under ``path`` get an empty feed name.
    """
    file_split = F.struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    segments = F.split(F.parse_url("_metadata.file_path", F.lit("PATH")), "/")
    feed_index = depth(spark, path) + 1
    feed = F.when(
        F.size(segments) > feed_index + 1, F.get(segments, feed_index)
    ).otherwise("")
    lines = stream_lines(spark, path, max_files_per_batch)
    return lines.select(
        file_split.alias("origin"),
        F.lit(None).cast("long").alias(READ_NO),
        feed.alias("feed"),
        "line_text",
    )


def finalize_line_batch(df: DataFrame) -> DataFrame:
    """Assign row IDs to a ``stream_feeds`` micro-batch and restore any stripped BOM to ``line_text``.

    Collects one row per file in the batch to the driver, as Spark's own file listing does.
    """
    indexed = df.withColumn(READ_NO, F.monotonically_increasing_id())
    if "line_text" not in df.columns:
        return indexed
    first_ids = (
        indexed.filter("origin.file_block_start = 0")
        .groupBy("origin.file_path")
        .agg(F.min(READ_NO))
        .collect()
    )
    bom_ids = [
        row_id
        for uri, row_id in first_ids
        if file_starts_with(df.sparkSession, uri, _BYTE_ORDER_MARK.encode())
    ]
    bom_prefix = F.when(F.col(READ_NO).isin(bom_ids), _BYTE_ORDER_MARK).otherwise("")
    return indexed.withColumn("line_text", F.concat(bom_prefix, "line_text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all lines in a directory as ``line_text``."""
    return spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line_text"
    )


def write_lines(rows: DataFrame, column: str, path: str, prefix: str = "") -> None:
    """Overwrite a directory with one line per row: ``prefix`` followed by the column value."""
    overwrite_writer(_format_lines(rows, column, prefix), path).text(path)


def append_lines(
    stream: DataFrame, column: str, path: str, checkpoint_dir: str, prefix: str = ""
) -> DataStreamWriter:
    """Return an exactly-once stream writer that appends one line per row: ``prefix`` followed by the column value."""
    writer = _format_lines(stream, column, prefix).writeStream
    return writer.format("text").options(path=path, checkpointLocation=checkpoint_dir)


def _format_lines(rows: DataFrame, column: str, prefix: str) -> DataFrame:
    return rows.select(
        F.concat(F.lit(prefix), F.coalesce(F.col(column).cast("string"), F.lit("null")))
    )
