"""Per-host CPU usage forecasts: long-term trend and hour-of-day seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.clock import (
    epoch_micros,
    hour_start,
    to_micros,
    start_of_day,
)
from metricwatch.functions.histograms import min_where, reaches_percentile
from metricwatch.plans.samples import cpu_samples
from metricwatch.plans.thresholds import resolve_thresholds
from metricwatch.rule import DEFAULT_RULE, AlertRule

_DAY = to_micros(timedelta(days=1))
_HOURS = range(24)


def cpu_trend_forecast(
    samples: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    days_ahead: int = 30,
    min_samples: int = 20,
) -> DataFrame:
    """Extrapolate each host's least-squares CPU trend ``days_ahead`` past its last sample and compare to its threshold.

    Only hosts with at least ``min_samples`` samples spanning a day or more are included.
    """
    # Measure days relative to the latest sample to keep values small and the fit numerically stable.
    origin = samples.agg(epoch_micros(F.max("proc_ts"))).scalar()
    with_day_offset = cpu_samples(samples).withColumn(
        "day", (epoch_micros(F.col("proc_ts")) - origin) / _DAY
    )
    # Force a zero slope for constant readings so that floating-point error cannot push a host below its threshold.
    slope = F.when(F.min("reading") == F.max("reading"), 0.0).otherwise(
        F.regr_slope("reading", "day")
    )
    trends = with_day_offset.groupBy("hostname").agg(
        F.count("*").alias("samples"),
        slope.alias("slope_per_day"),
        (F.avg("reading") + slope * (F.max("day") + days_ahead - F.avg("day"))).alias(
            "forecast"
        ),
        (F.max("proc_ts") - F.min("proc_ts")).alias("span"),
    )
    valid_trends = trends.filter(
        (F.col("samples") >= min_samples) & (F.col("span") >= F.lit(timedelta(days=1)))
    )
    return (
        valid_trends.join(resolve_thresholds(thresholds, rule), "hostname", "left")
        .fillna({"threshold": rule.default_threshold})
        .select("hostname", "samples", "slope_per_day", "forecast", "threshold")
        .withColumn("at_risk", F.col("forecast") >= F.col("threshold"))
    )


def hourly_cpu_model(samples: DataFrame, min_samples: int = 24) -> DataFrame:
    """Build ``forecasts`` and ``baselines`` arrays for hours 0 to 23 for each host with enough samples.

    The baseline is the host's mean for that hour. The forecast is a weighted median of all its readings,
    with weights halving for each hour of circular distance from the target hour. Adjacent hours therefore
    smooth out sparse ones, and a past overload does not inflate the forecast.
    """
    counts = (
        cpu_samples(samples)
        .groupBy("hostname", F.hour("proc_ts").alias("hour"), "reading")
        .count()
    )
    # Each host has at most 24 * 101 bins, and partitioning by host avoids any further shuffle.
    histogram = counts.repartition("hostname")
    return _hourly_means(histogram, min_samples).join(
        _weighted_medians(histogram), "hostname"
    )


def cpu_hourly_forecast(
    samples: DataFrame, test_from: date, min_samples: int = 24
) -> DataFrame:
    """Return each host's ``actual`` hourly CPU usage from ``test_from`` on, with predictions from earlier samples."""
    is_training = F.col("proc_ts") < start_of_day(test_from)
    actuals = (
        cpu_samples(samples.filter(~is_training))
        .groupBy("hostname", hour_start(F.col("proc_ts")).alias("hour_start"))
        .agg(F.avg("reading").alias("actual"))
    )
    hour = F.hour("hour_start")
    return (
        actuals.join(
            hourly_cpu_model(samples.filter(is_training), min_samples), "hostname"
        )
        .withColumns(
            {"baseline": F.col("baselines")[hour], "forecast": F.col("forecasts")[hour]}
        )
        .select("hostname", "hour_start", "actual", "baseline", "forecast")
    )


def _hourly_means(histogram: DataFrame, min_samples: int) -> DataFrame:
    baselines = F.array(
        *[F.coalesce(F.col("hourly")[hour], "overall") for hour in _HOURS]
    )
    return (
        histogram.groupBy("hostname", "hour")
        .agg(
            F.sum("count").alias("samples"),
            F.sum(F.col("count") * F.col("reading")).alias("total"),
        )
        .groupBy("hostname")
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("total") / F.sum("samples")).alias("overall"),
            F.map_from_entries(
                F.collect_list(F.struct("hour", F.col("total") / F.col("samples")))
            ).alias("hourly"),
        )
        .filter(F.col("samples") >= min_samples)
        .select("hostname", baselines.alias("baselines"))
    )


def _weighted_medians(histogram: DataFrame) -> DataFrame:
    """Compute weighted medians from one histogram per host, with a weight column for each forecast hour."""
    weight_by_offset = F.lit([2 ** abs(12 - offset) for offset in _HOURS])
    weights = {
        f"weight_{hour}": weight_by_offset[(F.col("hour") + (24 - hour)) % 24]
        for hour in _HOURS
    }
    median_flags = {
        f"reached_{hour}": reaches_percentile(
            ["hostname"], "reading", 50, f"weight_{hour}"
        )
        for hour in _HOURS
    }
    return (
        histogram.groupBy("hostname", "reading")
        .agg(
            *[
                F.sum(F.col("count") * weight).alias(name)
                for name, weight in weights.items()
            ]
        )
        .withColumns(median_flags)
        .groupBy("hostname")
        .agg(
            F.array(*[min_where("reading", name) for name in median_flags])
            .cast("array<double>")
            .alias("forecasts")
        )
    )
