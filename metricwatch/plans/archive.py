"""Archive table that stores the latest version of each sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.clock import agent_time
from metricwatch.operators.columns import sort_prefix
from metricwatch.plans.decode import well_formed_samples
from metricwatch.schemas import SAMPLE_SCHEMA, SERIES_KEY
from metricwatch.sources.scratch import cached
from metricwatch.sources.tables import distinct_partition_values
from metricwatch.sources.versioned import VersionedTable

# Deduplication key: samples that match on these columns are versions of the same measurement.
SAMPLE_KEY = (*SERIES_KEY, "metric_type", "metric_tm")


class SampleArchive:
    """A table with one row per measurement, partitioned by event date.

    The date is derived from the sample key, so a merge reads and rewrites only the partitions affected by
    the incoming messages. Merges are atomic: an interrupted merge leaves the table unchanged.
    """

    _SCHEMA = f"{SAMPLE_SCHEMA}, proc_ts TIMESTAMP_NTZ, first_merge INT, last_merge INT, sample_day STRING"

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, self._SCHEMA, partition_by="sample_day"
        )

    def create(self, samples: DataFrame) -> None:
        """Initialize the archive from stored samples. This is a no-op if the archive already exists."""
        if not self._table.versions():
            self._table.write(
                _get_latest_versions(_prepare_upsert_rows(samples, merge=0))
            )

    def merge(self, messages: DataFrame) -> None:
        """Upsert the samples from well-formed messages, keeping the latest message for each sample key."""
        version = self._table.next_version()
        with cached(
            _prepare_upsert_rows(well_formed_samples(messages), version)
        ) as updates:
            existing = self._table.read(
                partitions=distinct_partition_values(updates, "sample_day")
            )
            self._table.write(
                _get_latest_versions(
                    existing.unionByName(updates, allowMissingColumns=True)
                ),
                version,
            )

    def read(self) -> DataFrame:
        """Return the samples, each with its ``outcome`` in the latest merge: kept, inserted or updated."""
        latest_version = self._table.next_version() - 1
        outcome = (
            F.when(F.col("last_merge") < latest_version, "kept")
            .when(F.col("first_merge") == latest_version, "inserted")
            .otherwise("updated")
        )
        return self._table.read().select(
            *SAMPLE_KEY, "metric_value", "proc_ts", outcome.alias("outcome")
        )


def _prepare_upsert_rows(samples: DataFrame, merge: int) -> DataFrame:
    sample_day = F.coalesce(
        agent_time(F.col("metric_tm")).cast("date").cast("string"), F.lit("unknown")
    )
    return samples.select(*SAMPLE_KEY, "metric_value", "proc_ts", "seq").withColumns(
        {
            "first_merge": F.lit(merge),
            "last_merge": F.lit(merge),
            "sample_day": sample_day,
        }
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct("last_merge", "seq", "metric_value", "proc_ts"))
    return (
        versions.groupBy(sort_prefix(SAMPLE_KEY), "sample_day", *SAMPLE_KEY)
        .agg(F.min("first_merge").alias("first_merge"), latest_record.alias("last"))
        .select("sample_day", *SAMPLE_KEY, "first_merge", "last.*")
    )
