"""File utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Name prefixes of data files, commit markers, staging directories and their checksums.
_OUTPUT_FILE_PREFIXES = ("part-", ".part-", "_", "._", ".spark-staging")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def file_starts_with(spark: SparkSession, uri: str, prefix: bytes) -> bool:
    """Return whether the contents of the file at the URL-encoded ``uri`` start with ``prefix``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    with closing(file_system.open(hadoop_path)) as input_stream:
        return input_stream.readNBytes(len(prefix)) == prefix


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` partition directories directly under ``path``."""
    return [
        name.removeprefix(f"{column}=")
        for name in list_directory(spark, path)
        if name.startswith(f"{column}=")
    ]


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``, including the last one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory from ``source`` to ``target``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def folder_stream(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    """Return a recursive file stream reader. With ``max_files_per_batch``, the oldest files are read first."""
    # With the default maxFileAge, Spark would silently skip a file moved in with a timestamp over a week old.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    return (
        reader
        if max_files_per_batch is None
        else reader.option("maxFilesPerTrigger", max_files_per_batch)
    )


def overwrite_writer(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites the output in ``path`` and writes a ``_SUCCESS`` marker.

    To guard against mistyped paths, raise ``FileExistsError`` if the directory directly contains anything
    this write would not produce, such as unrelated files, numbered batches or table versions.
    """
    partition_columns = [partition_by] if partition_by else []
    allowed_prefixes = (
        *_OUTPUT_FILE_PREFIXES,
        *(f"{column}=" for column in partition_columns),
    )
    unexpected = [
        name
        for name in list_directory(rows.sparkSession, path)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise FileExistsError(f"will not replace {path}, which holds {unexpected[0]}")
    return (
        rows.write.mode("overwrite")
        .partitionBy(*partition_columns)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def require_empty_directory(spark: SparkSession, path: str) -> None:
    """Raise if the directory is not empty, since a job starting at batch 0 would overwrite existing batches."""
    if list_directory(spark, path):
        raise FileExistsError(
            f"{path} is not empty, but the job has no saved position to resume from"
        )


def list_committed_partitions(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the IDs of the ``column=id`` partitions committed by ``overwrite_writer``, in ascending order."""
    partition_ids = sorted(map(int, partition_values(spark, path, column)))
    return [
        part_id
        for part_id in partition_ids
        if exists(spark, f"{path}/{column}={part_id}/_SUCCESS")
    ]


class OwnedDirectory:
    """A directory created by this run, which only this run may delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
