"""Sample retention: an archive that rolls up old samples into daily summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.readings import parse_integer
from metricwatch.operators.frames import get_last_rows
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import SAMPLE_FIELDS, SERIES_KEY, TABLE_SCHEMAS
from metricwatch.sources.scratch import temporary_tables
from metricwatch.sources.tables import distinct_partition_values
from metricwatch.sources.versioned import VersionedTable

RAW, DAILY = "raw", "daily"

_SUMMARY_KEY = (*SERIES_KEY, "metric_type", "proc_date")
_SUMMARY_AGGREGATES = {
    "samples": F.sum,
    "parsed_samples": F.sum,
    "min_reading": F.min,
    "max_reading": F.max,
    "sum_reading": F.sum,
}


class SampleHistory:
    """A table of raw samples and daily summaries, partitioned by arrival date.

    Raw samples carry the same aggregate columns as summaries, so initial and repeated rollups use the same merge.
    Expiration is atomic and rewrites only the partitions that contain expired samples.
    """

    _SCHEMA = (
        f"{TABLE_SCHEMAS['metric_samples']}, tier STRING, samples BIGINT, parsed_samples BIGINT, "
        "min_reading INT, max_reading INT, sum_reading BIGINT, proc_date DATE"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, self._SCHEMA, partition_by="proc_date"
        )

    def create(self, samples: DataFrame) -> None:
        """Initialize the archive from stored samples. Do nothing if it already exists."""
        reading = parse_integer(F.col("metric_value"))
        initial_aggregates = {
            "samples": F.lit(1).cast("long"),
            "parsed_samples": reading.isNotNull().cast("long"),
            "min_reading": reading,
            "max_reading": reading,
            "sum_reading": reading.cast("long"),
        }
        if not self._table.versions():
            self._table.write(
                samples.withColumns(
                    {
                        "tier": F.lit(RAW),
                        "proc_date": F.to_date("proc_ts"),
                        **initial_aggregates,
                    }
                )
            )

    def expire(self, cutoff: datetime, rule: AlertRule = DEFAULT_RULE) -> None:
        """Roll up samples that arrived before ``cutoff``, except those needed for a series' next window frames."""
        archive = self._table.read()
        is_raw = F.col("tier") == RAW
        is_old = is_raw & (
            F.col("proc_ts") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        )
        with temporary_tables(archive.sparkSession) as write_temp_table:
            latest_samples = get_last_rows(
                archive.filter(is_raw), SERIES_KEY, ["seq"], rule.window_size - 1
            )
            retained_keys = write_temp_table(
                latest_samples.select("seq", F.lit(True).alias("needed"))
            )
            is_expired = is_old & F.col("needed").isNull()
            affected_dates = distinct_partition_values(
                archive.join(retained_keys, "seq", "left").filter(is_expired),
                "proc_date",
            )
            if affected_dates:
                rows = self._table.read(partitions=affected_dates).join(
                    retained_keys, "seq", "left"
                )
                aggregates = [
                    agg_func(name).alias(name)
                    for name, agg_func in {"seq": F.max, **_SUMMARY_AGGREGATES}.items()
                ]
                summaries = (
                    rows.filter(is_expired | ~is_raw)
                    .groupBy(*_SUMMARY_KEY)
                    .agg(*aggregates)
                )
                summaries = summaries.withColumn("tier", F.lit(DAILY))
                self._table.write(
                    rows.filter(is_raw & ~is_expired).unionByName(
                        summaries, allowMissingColumns=True
                    )
                )

    def samples(self) -> DataFrame:
        """Return the retained raw samples in their original schema."""
        return (
            self._table.read()
            .filter(F.col("tier") == RAW)
            .select("seq", "proc_ts", *SAMPLE_FIELDS)
        )

    def totals(self) -> DataFrame:
        """Return one row of aggregates for each daily summary and each retained raw sample."""
        return self._table.read().select(
            F.col("seq").alias("last_seq"), "tier", *_SUMMARY_KEY, *_SUMMARY_AGGREGATES
        )
