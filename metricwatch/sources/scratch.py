"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from metricwatch.sources.files import OwnedDirectory
from metricwatch.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_directory(spark: SparkSession) -> OwnedDirectory:
    """Create an empty directory under the cluster's checkpoint directory. It is deleted on application exit."""
    scratch_dir = OwnedDirectory(
        spark, f"{_shared_folder(spark).rstrip('/')}/metricwatch-{uuid.uuid4().hex}"
    )
    scratch_dir.remove_at_exit()
    return scratch_dir


def scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    """Return an unused path for each name, all under one new directory from ``create_scratch_directory``."""
    scratch_dir = create_scratch_directory(spark)
    return [f"{scratch_dir.path}/{name}" for name in names]


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage."""
    return write_table(rows, f"{create_scratch_directory(rows.sparkSession).path}/rows")


def materialize_in_buckets(
    parts: Sequence[DataFrame], key: str, num_buckets: int
) -> DataFrame:
    """Materialize ``parts`` sequentially into one bucketed table that can be grouped by ``key`` without a shuffle."""
    spark = parts[0].sparkSession
    table_name = f"metricwatch_{uuid.uuid4().hex}"
    path = f"{create_scratch_directory(spark).path}/rows"
    try:
        for df in parts:
            df.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, "parquet", "append", path=path
            )
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it removes only the catalog entry and keeps the data.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant for long-running jobs. Its tables are deleted when the context exits."""
    scratch_dir = create_scratch_directory(spark)
    try:
        yield lambda rows: write_table(rows, f"{scratch_dir.path}/{uuid.uuid4().hex}")
    finally:
        scratch_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context for reuse across actions. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
