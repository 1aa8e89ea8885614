"""Versioned Parquet tables with copy-on-write updates."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricwatch.sources.files import (
    OwnedDirectory,
    list_committed_partitions,
    exists,
    partition_values,
    overwrite_writer,
)
from metricwatch.sources.tables import empty_table


class VersionedTable:
    """A table stored in ``<path>/version=<n>`` directories. Readers see only committed versions.

    An update never modifies the files it reads, so an interrupted update leaves the table unchanged
    and can be retried. With ``partition_by``, a version contains only the changed partitions, and each
    partition is read from the latest version that contains it. Concurrent writers are not supported.

    A long-running writer deletes its own versions once two newer ones have superseded them. Versions
    from earlier runs are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._own_versions: dict[int, OwnedDirectory] = {}
        self._listings: dict[int, list[str]] = {}

    def versions(self, before: int | None = None) -> list[int]:
        """List the committed versions in ascending order, optionally only those less than ``before``."""
        committed_versions = list_committed_partitions(
            self._spark, self.path, "version"
        )
        return [
            version
            for version in committed_versions
            if before is None or version < before
        ]

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest version in ``versions(before)``, or None if there is none."""
        return max(self.versions(before), default=None)

    def next_version(self) -> int:
        """Return the version number for the next write."""
        return max(self.versions(), default=-1) + 1

    def read(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``, optionally pruned to ``partitions``."""
        paths = [
            self._folder(version, value)
            for value, version in self._newest_holders(self.versions(before)).items()
            if partitions is None or value in partitions
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self._schema.names)

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write the full table, or complete partitions of it, as ``version`` (by default the next version)."""
        version = self.next_version() if version is None else version
        version_dir = self._folder(version)
        if not exists(self._spark, version_dir):
            self._own_versions[version] = OwnedDirectory(self._spark, version_dir)
        overwrite_writer(
            rows.select(*self._schema.names), version_dir, self._partition_by
        ).parquet(version_dir)
        self._remove_replaced_versions()

    def _folder(self, version: int, partition: str | None = None) -> str:
        version_dir = f"{self.path}/version={version}"
        return (
            version_dir
            if partition is None
            else f"{version_dir}/{self._partition_by}={partition}"
        )

    def _newest_holders(self, versions: list[int]) -> dict[str | None, int]:
        """Map each partition to the latest of ``versions`` containing it. An unpartitioned table uses the key None."""
        if self._partition_by is None:
            return {None: versions[-1]} if versions else {}
        # Only the latest version can still be overwritten, so cache the partition listings of the others.
        listings = {
            version: self._listings.get(version)
            or partition_values(self._spark, self._folder(version), self._partition_by)
            for version in versions
        }
        self._listings = {version: listings[version] for version in versions[:-1]}
        return {
            value: version for version, values in listings.items() for value in values
        }

    def _remove_replaced_versions(self) -> None:
        versions = self.versions()
        retained_versions = {
            *versions[-2:],
            *self._newest_holders(versions[:-1]).values(),
        }
        for version in set(self._own_versions) - retained_versions:
            self._own_versions.pop(version).remove()
