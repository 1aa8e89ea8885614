"""Reports that aggregate raw alerts into actionable summaries."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.clock import epoch_micros, hour_start, to_micros
from metricwatch.operators.frames import count_window, frame_lag
from metricwatch.operators.lookup import lookup_join
from metricwatch.operators.running import running_aggregate
from metricwatch.plans.alerts import host_blocks, evaluate_samples
from metricwatch.plans.samples import cpu_samples
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import CPU_METRIC, SERIES_KEY
from metricwatch.sources.scratch import materialize


def alert_episodes(
    samples: DataFrame, thresholds: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per run of consecutive alerts in a series, marked ``still_open`` if no sample follows it."""
    blocks = host_blocks(samples)
    evaluated = evaluate_samples(samples, thresholds, rule, blocks=blocks)
    # Gaps and islands: alerts in the same episode have the same running count of non-alerting samples.
    flagged = evaluated.withColumn("quiet", (~F.col("alerting")).cast("long"))
    episodes = (
        running_aggregate(flagged, SERIES_KEY, ["seq"], "quiet", blocks=blocks)
        .filter("alerting")
        .groupBy(*SERIES_KEY, "quiet")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by("proc_ts", "seq").alias("started_at"),
            F.max_by("proc_ts", "seq").alias("ended_at"),
            F.count("*").alias("alerts"),
            F.max("reading").alias("peak_reading"),
        )
    )
    series_ends = samples.groupBy(*SERIES_KEY).agg(F.max("seq").alias("last_seq"))
    return (
        episodes.join(
            series_ends.select("last_seq", F.lit(True).alias("still_open")),
            "last_seq",
            "left",
        )
        .fillna({"still_open": False})
        .select(
            "first_seq",
            "last_seq",
            *SERIES_KEY,
            "started_at",
            "ended_at",
            "alerts",
            "peak_reading",
            "still_open",
        )
    )


def hysteresis_transitions(
    samples: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    margin: int = 10,
) -> DataFrame:
    """Return the ``raised`` and ``cleared`` state transitions of each series.

    An alert clears only on a reading at least ``margin`` below the limit, which prevents flapping when a host
    fluctuates around its limit.
    """
    if margin < 1:
        raise ValueError(f"the margin must be at least 1, not {margin}")
    blocks = host_blocks(samples)
    evaluated = evaluate_samples(samples, thresholds, rule, blocks=blocks)
    # Samples that neither raise nor clear an alert cannot change the state, so filter them out before comparing.
    candidates = evaluated.filter(
        F.col("alerting") | (F.col("reading") <= F.col("alert_limit") - margin)
    )
    transition = F.when(F.col("alerting"), "raised").otherwise("cleared")
    return (
        count_window(candidates, SERIES_KEY, ["seq"], ["alerting"], 2, blocks)
        .filter(F.col("alerting") != F.coalesce(frame_lag(1)["alerting"], F.lit(False)))
        .select("seq", *SERIES_KEY, "reading", transition.alias("transition"))
    )


def time_over_limit(
    samples: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    max_gap: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the minutes CPU usage was observed and the minutes it was at or above the limit, per day and series.

    Agents report at different rates, so sample counts are not comparable across hosts. Each CPU sample is
    instead weighted by the time since the previous one, capped at ``max_gap``. Intervals that cross midnight
    are split between the days.
    """
    lag_rule = replace(rule, window_size=2)
    evaluated = evaluate_samples(
        cpu_samples(samples),
        thresholds,
        lag_rule,
        members=["proc_ts"],
        blocks=host_blocks(samples),
    )
    intervals = evaluated.filter(frame_lag(1)["proc_ts"] < F.col("proc_ts")).withColumn(
        "since", F.greatest(frame_lag(1)["proc_ts"], F.col("proc_ts") - F.lit(max_gap))
    )
    day_start, day_end = (
        F.date_add("proc_date", days).cast("timestamp_ntz") for days in (0, 1)
    )
    overlap_us = epoch_micros(F.least("proc_ts", day_end)) - epoch_micros(
        F.greatest("since", day_start)
    )
    breach_us = F.when(
        F.col("reading") >= F.col("alert_limit"), F.col("in_day")
    ).otherwise(0)
    minute = to_micros(timedelta(minutes=1))
    return (
        intervals.withColumn(
            "proc_date", F.explode(F.sequence(F.to_date("since"), F.to_date("proc_ts")))
        )
        .withColumn("in_day", overlap_us)
        .groupBy("proc_date", *SERIES_KEY)
        .agg(
            (F.sum("in_day") / minute).alias("observed_minutes"),
            (F.sum(breach_us) / minute).alias("minutes_over"),
        )
        .filter(F.col("observed_minutes") > 0)
    )


def host_incidents(
    samples: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    gap: timedelta = timedelta(minutes=90),
) -> DataFrame:
    """Sessionize the alerts from all instances on a host into incidents separated by more than ``gap``.

    Alerts are pre-aggregated into time buckets of length ``gap``. A bucket cannot span two incidents, so only
    the buckets need sorting, and their number is bounded by the time range regardless of a host's alert volume.
    """
    alerts = _evaluate_named_hosts(samples, thresholds, rule).filter("alerting")
    proc_time_us = epoch_micros(F.col("proc_ts"))
    bucket_start = proc_time_us - F.pmod(proc_time_us, F.lit(max(to_micros(gap), 1)))
    partial_aggs = materialize(
        alerts.groupBy("hostname", bucket_start.alias("slot"), "oracle_sid").agg(
            F.min("proc_ts").alias("started_at"),
            F.max("proc_ts").alias("ended_at"),
            F.count("*").alias("alerts"),
            F.max("reading").alias("peak_reading"),
        )
    )
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    host_window = Window.partitionBy("hostname").orderBy("slot")
    incident_by_bucket = (
        partial_aggs.groupBy("hostname", "slot")
        .agg(*time_bounds)
        .withColumn(
            "after_gap",
            F.col("started_at") - F.lag("ended_at").over(host_window) > F.lit(gap),
        )
        .select(
            "hostname",
            "slot",
            F.count_if("after_gap").over(host_window).alias("incident"),
        )
    )
    return (
        lookup_join(
            partial_aggs,
            incident_by_bucket,
            ["hostname", "slot"],
            spread_by=["oracle_sid"],
        )
        .groupBy("hostname", "incident")
        .agg(
            *time_bounds,
            F.sum("alerts").alias("alerts"),
            F.count_distinct(F.struct("oracle_sid")).alias("instances"),
            F.max("peak_reading").alias("peak_reading"),
        )
        .drop("incident")
    )


def classify_alert_causes(
    samples: DataFrame, thresholds: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return data quality indicators for each alert.

    An alert is ``sound`` if its frame contains only distinct, parseable CPU samples and its threshold is positive.
    """
    evaluated = evaluate_samples(
        samples,
        thresholds,
        rule,
        members=["parsed", "metric_type", "metric_value", "metric_tm"],
    )
    causes = evaluated.filter("alerting").select(
        "seq",
        "hostname",
        "threshold",
        F.size(F.array_remove("frame.parsed", True)).alias("unparsed"),
        F.size(F.array_remove("frame.metric_type", CPU_METRIC)).alias("other_metrics"),
        (F.size(F.array_distinct("frame")) < F.size("frame")).alias("has_resend"),
    )
    is_valid_frame = (
        (F.col("unparsed") == 0) & (F.col("other_metrics") == 0) & ~F.col("has_resend")
    )
    return causes.withColumn("sound", is_valid_frame & (F.col("threshold") > 0))


def daily_alert_report(
    samples: DataFrame, thresholds: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return sample, breach and alert counts per day and host, with the time of the first alert."""
    return (
        evaluate_samples(samples, thresholds, rule)
        .groupBy(F.to_date("proc_ts").alias("proc_date"), "hostname")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("reading") >= F.col("alert_limit")).alias("breaches"),
            F.count_if("alerting").alias("alerts"),
            (F.count_if("alerting") / F.count("*")).alias("alert_share"),
            F.min(F.when(F.col("alerting"), F.col("proc_ts"))).alias("first_alert_at"),
        )
    )


def noisiest_hosts(
    samples: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    top_n: int = 10,
) -> DataFrame:
    """Return each day's ``top_n`` hosts by alert count (ties broken by name) and their share of the day's alerts."""
    counts = (
        _evaluate_named_hosts(samples, thresholds, rule)
        .filter("alerting")
        .withColumn("proc_date", F.to_date("proc_ts"))
        .groupingSets(
            [["proc_date", "hostname"], ["proc_date"]], "proc_date", "hostname"
        )
        .agg(F.count("*").alias("alerts"))
    )
    # The daily total has a null hostname and ranks first, so the per-task top-N limit never drops it.
    rank_window = Window.partitionBy("proc_date").orderBy(
        F.desc("alerts"), F.asc_nulls_first("hostname")
    )
    top_ranked = counts.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n + 1
    )
    return top_ranked.select(
        "proc_date",
        (F.col("rank") - 1).alias("place"),
        "hostname",
        "alerts",
        (F.col("alerts") / F.first("alerts").over(rank_window)).alias("day_share"),
    ).filter(F.col("hostname").isNotNull())


def hourly_host_status(
    samples: DataFrame, thresholds: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ``alerting`` status of each non-null hostname for every clock hour in which it reported."""
    return (
        _evaluate_named_hosts(samples, thresholds, rule)
        .groupBy("hostname", hour_start(F.col("proc_ts")).alias("hour_start"))
        .agg(F.max("alerting").alias("alerting"))
    )


def alert_storms(
    samples: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    min_hosts: int = 2,
    min_percent: int = 20,
) -> DataFrame:
    """Count reporting, alerting and newly alerting hosts per hour, and flag the hours that qualify as alert storms."""
    # The window sees one row per host and hour, regardless of how many samples the host sent.
    host_window = Window.partitionBy("hostname").orderBy("hour_start")
    previous_alert_hour = F.lag(F.when(F.col("alerting"), F.col("hour_start"))).over(
        host_window
    )
    was_alerting = previous_alert_hour.eqNullSafe(
        F.col("hour_start") - F.lit(timedelta(hours=1))
    )
    hourly_counts = (
        hourly_host_status(samples, thresholds, rule)
        .withColumn("is_new", F.col("alerting") & ~was_alerting)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("reporting_hosts"),
            F.count_if("alerting").alias("alerting_hosts"),
            F.count_if("is_new").alias("new_hosts"),
        )
    )
    alerting_hosts = F.col("alerting_hosts")
    meets_min_percent = alerting_hosts * 100 >= F.col("reporting_hosts") * min_percent
    return hourly_counts.withColumn(
        "is_storm", (alerting_hosts >= min_hosts) & meets_min_percent
    )


def _evaluate_named_hosts(
    samples: DataFrame, thresholds: DataFrame, rule: AlertRule
) -> DataFrame:
    return evaluate_samples(samples, thresholds, rule).filter(
        F.col("hostname").isNotNull()
    )
