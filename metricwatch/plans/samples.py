"""Parse, filter, sort and resample the readings of decoded samples."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.clock import (
    agent_time,
    epoch_micros,
    to_micros,
    start_of_day,
)
from metricwatch.functions.readings import parse_decimal, parse_integer
from metricwatch.operators.running import with_row_number
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import CPU_METRIC


def normalize_readings(samples: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Parse ``metric_value`` into an integer ``reading`` and add a ``parsed`` success flag.

    Unparseable values default to ``rule.unreadable_reading``.
    """
    parsed = samples.withColumn("reading", parse_integer(F.col("metric_value")))
    return parsed.withColumns(
        {
            "parsed": F.col("reading").isNotNull(),
            "reading": F.coalesce("reading", F.lit(rule.unreadable_reading)),
        }
    )


def cpu_samples(samples: DataFrame) -> DataFrame:
    """Return valid CPU samples: those with a non-null hostname and a ``reading`` from 0 to 100."""
    cpu_rows = samples.filter(
        F.col("hostname").isNotNull() & (F.col("metric_type") == CPU_METRIC)
    )
    return cpu_rows.withColumn("reading", parse_integer(F.col("metric_value"))).filter(
        F.col("reading").between(0, 100)
    )


def sort_values(samples: DataFrame) -> DataFrame:
    """Assign each numeric sample value a ``sort_position`` in ascending order, breaking ties by ``seq``."""
    values = samples.select(
        "seq", parse_decimal(F.col("metric_value")).alias("sort_value")
    )
    numeric = values.filter(F.col("sort_value").isNotNull())
    return with_row_number(
        numeric, [], ["sort_value", "seq"], "sort_position", total=samples.count()
    )


def resample_cpu(
    samples: DataFrame, step_minutes: int = 15, max_gap_minutes: int = 180
) -> DataFrame:
    """Resample CPU usage onto a regular event-time grid so that hosts with different sampling rates are comparable.

    Samples are deduplicated by host and minute, keeping the last to arrive. Grid values between two points
    are linearly interpolated, unless the points are more than ``max_gap_minutes`` apart.
    """
    if step_minutes < 1:
        raise ValueError(f"the step must be at least a minute, not {step_minutes}")
    event_minute = (
        epoch_micros(agent_time(F.col("metric_tm"))) / to_micros(timedelta(minutes=1))
    ).cast("long")
    timestamped = (
        cpu_samples(samples).withColumn("minute", event_minute).dropna(subset="minute")
    )
    points = timestamped.groupBy("hostname", "minute").agg(
        F.max_by("reading", "seq").alias("reading")
    )

    # Window partitions stay small: at most one point per host and minute, regardless of sample volume.
    host_window = Window.partitionBy("hostname").orderBy("minute")
    minute = F.col("minute")
    reading = F.col("reading")
    gap, reading_delta = (
        value - F.lag(value).over(host_window) for value in (minute, reading)
    )
    segments = points.withColumns(
        {
            "gap": F.when(gap <= max_gap_minutes, gap).otherwise(1),
            "rise": F.zeroifnull(reading_delta),
        }
    )
    first_offset = F.pmod(minute, F.lit(step_minutes))
    offset = F.col("back")
    return (
        segments.filter(first_offset < F.col("gap"))
        .withColumn(
            "back",
            F.explode(F.sequence(first_offset, F.col("gap") - 1, F.lit(step_minutes))),
        )
        .select(
            "hostname",
            (
                start_of_day(date(1970, 1, 1))
                + F.lit(timedelta(minutes=1)) * (minute - offset)
            ).alias("grid_ts"),
            (reading - F.col("rise") * offset / F.col("gap")).alias("cpu"),
            F.when(offset > 0, F.col("gap"))
            .otherwise(0)
            .cast("int")
            .alias("gap_minutes"),
        )
    )
