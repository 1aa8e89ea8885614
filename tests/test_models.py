"""Tests for model accuracy on held-out days and for the absence of temporal data leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricwatch.plans.cpu_profiles import PROFILE, host_load_clusters
from metricwatch.plans.early_warning import (
    alert_early_warning,
    score_early_warning,
    warning_candidates,
)
from metricwatch.plans.forecasts import cpu_hourly_forecast, cpu_trend_forecast
from metricwatch.queries import fleet, sql_parts
from metricwatch.queries.fleet import TEST_FROM
from metricwatch.sources.tables import load_table, load_tables
from tests.support import (
    NOON,
    minutes,
    collect_rows,
    run_sql,
    sample,
    table,
    collect_sorted_values,
)

SPLIT_TIMESTAMP = datetime(TEST_FROM.year, TEST_FROM.month, TEST_FROM.day)


def area_under_curve(scores, labels):
    differences = np.subtract.outer(scores[labels], scores[~labels])
    return (np.sign(differences).mean() + 1) / 2


def make_daily_profile_samples(spark, profiles):
    rows = [
        sample(0, value, host, NOON.replace(hour=6 * quarter))
        for host in profiles
        for quarter, value in enumerate(profiles[host])
    ]
    return table(spark, "metric_samples", rows)


def test_assigns_each_host_to_nearest_centroid(spark, data_root):
    clustered = fleet.host_load_clusters(spark, f"{data_root}/sf0.01")
    hosts = clustered.toPandas().sort_values("hostname")
    centroids = hosts.groupby("cluster_no")[list(PROFILE)].mean().to_numpy()
    distances = np.linalg.norm(
        hosts[list(PROFILE)].to_numpy()[:, None] - centroids, axis=2
    )
    assert list(hosts.cluster_no.unique()) == [1, 2, 3, 4]
    assert list(distances.argmin(axis=1) + 1) == list(hosts.cluster_no)
    assert list(hosts.distance) == pytest.approx(distances.min(axis=1))
    repartitioned = host_load_clusters(
        load_table(spark, f"{data_root}/sf0.01", "metric_samples").repartition(7)
    )
    assert collect_rows(repartitioned, "hostname", "cluster_no") == collect_rows(
        clustered, "hostname", "cluster_no"
    )


@pytest.mark.parametrize(
    "levels",
    [[], [5, 5], [5, 90, 5], [0] * 1000 + [1, 20, 100], [0] * 50 + [1, 2, 100]],
)
def test_cluster_count_matches_distinct_profiles_up_to_k(spark, levels):
    profiles = {f"h{host:04}": [level] * 4 for host, level in enumerate(levels)} | {
        "three quarters": [1, 1, 1],
        None: [7] * 4,
    }
    cluster_by_level = {
        level: cluster_no
        for cluster_no, level in enumerate(dict.fromkeys(levels), start=1)
    }
    result = collect_rows(
        host_load_clusters(make_daily_profile_samples(spark, profiles)),
        "mean_00",
        "cluster_no",
        "distance",
    )
    assert result == Counter((level, cluster_by_level[level], 0) for level in levels)


def test_hourly_forecasts_match_reference_computed_from_training_data(spark, odd_dir):
    training = defaultdict(list)
    actuals = defaultdict(list)
    for row in run_sql(
        odd_dir, f"WITH {sql_parts.CPU} SELECT * FROM cpu ORDER BY reading"
    ):
        if row["proc_ts"] < SPLIT_TIMESTAMP:
            training[row["hostname"]].append((row["proc_ts"].hour, row["reading"]))
        else:
            actuals[
                row["hostname"], row["proc_ts"].replace(minute=0, microsecond=0)
            ].append(row["reading"])

    forecasts = {
        row[:2]: row[2:]
        for row in collect_rows(fleet.cpu_hourly_forecast(spark, odd_dir))
    }
    assert forecasts and set(forecasts) == {
        key for key in actuals if len(training[key[0]]) >= 24
    }
    for (host, hour_start), values in forecasts.items():
        hours, readings = np.array(training[host]).T
        hour_distances = np.minimum(
            (hours - hour_start.hour) % 24, (hour_start.hour - hours) % 24
        )
        cumulative_weights = np.cumsum(0.5**hour_distances)
        weighted_median = readings[
            np.argmax(cumulative_weights >= cumulative_weights[-1] / 2)
        ]
        baseline = (
            readings[hour_distances == 0].mean()
            if 0 in hour_distances
            else readings.mean()
        )
        assert values == pytest.approx(
            (np.mean(actuals[host, hour_start]), baseline, weighted_median)
        )


def test_hourly_forecasts_outperform_hourly_mean_on_held_out_days(spark, data_root):
    hourly = cpu_hourly_forecast(
        load_table(spark, f"{data_root}/sf0.01", "metric_samples"), TEST_FROM
    ).toPandas()
    assert len(hourly) >= 1000
    assert (hourly.forecast - hourly.actual).abs().mean() < 0.9 * (
        hourly.baseline - hourly.actual
    ).abs().mean()


def test_host_with_flat_trend_at_threshold_is_at_risk(spark):
    samples = table(
        spark,
        "metric_samples",
        [sample(seq, 100, at=minutes(77 * seq)) for seq in range(22)],
    )
    trends = cpu_trend_forecast(
        samples.repartition(2), table(spark, "host_threshold", [("h1", 100, 1)])
    )
    assert set(collect_rows(trends, "slope_per_day", "forecast", "at_risk")) == {
        (0, 100, True)
    }


def reference_warning_candidates(data_dir):
    series = defaultdict(list)
    for row in run_sql(
        data_dir, f"WITH {sql_parts.EVALUATED} SELECT * FROM judged ORDER BY seq"
    ):
        series[row["oracle_sid"], row["hostname"]].append(row)
    return [
        row
        | {
            "will_alert": any(
                future_row["alerting"] for future_row in rows[i + 1 : i + 4]
            )
        }
        for rows in series.values()
        for i, row in enumerate(rows[:-3])
        if not row["alerting"]
    ]


def test_early_warning_beats_base_rate_and_has_at_least_margin_auc(spark, data_root):
    candidates = reference_warning_candidates(f"{data_root}/sf0.01")
    holdout = [row for row in candidates if row["proc_ts"] >= SPLIT_TIMESTAMP]
    risk_by_seq = dict(
        collect_rows(
            fleet.alert_early_warning(spark, f"{data_root}/sf0.01"), "seq", "risk"
        ).keys()
    )
    risks = np.array([risk_by_seq[row["seq"]] for row in holdout])
    labels = np.array([row["will_alert"] for row in holdout])
    margins = np.array([row["reading"] - row["alert_limit"] for row in holdout])
    base_rate = np.mean(
        [row["will_alert"] for row in candidates if row["proc_ts"] < SPLIT_TIMESTAMP]
    )
    assert len(risk_by_seq) == len(holdout)
    assert np.mean((risks - labels) ** 2) < 0.9 * np.mean((base_rate - labels) ** 2)
    assert area_under_curve(risks, labels) >= area_under_curve(margins, labels)


@pytest.mark.usefixtures("as_if_huge")
def test_risk_depends_only_on_saved_model_and_past_samples(spark, odd_dir, tmp_path):
    samples, thresholds = load_tables(
        spark, odd_dir, "metric_samples", "host_threshold"
    )
    scored = alert_early_warning(samples, thresholds, TEST_FROM, f"{tmp_path}/model")
    holdout = [
        row
        for row in reference_warning_candidates(odd_dir)
        if row["proc_ts"] >= SPLIT_TIMESTAMP
    ]
    assert collect_rows(scored, "seq", "will_alert") == Counter(
        (row["seq"], row["will_alert"]) for row in holdout
    )

    up_to_cutoff = (
        F.col("seq") <= sorted(row["seq"] for row in holdout)[len(holdout) // 2]
    )
    rescored = score_early_warning(
        warning_candidates(samples.where(up_to_cutoff), thresholds), f"{tmp_path}/model"
    )
    assert collect_rows(scored.where(up_to_cutoff), "seq", "risk") < collect_rows(
        rescored, "seq", "risk"
    )


@pytest.mark.parametrize(("training_samples", "risk"), [(0, 0.5), (5, 0.0)])
def test_early_warning_handles_training_data_without_alerts(
    spark, tmp_path, training_samples, risk
):
    rows = [
        sample(seq, 1, at=NOON if seq < training_samples else SPLIT_TIMESTAMP)
        for seq in range(training_samples + 4)
    ]
    scored = alert_early_warning(
        table(spark, "metric_samples", rows),
        table(spark, "host_threshold"),
        TEST_FROM,
        f"{tmp_path}/model",
    )
    assert collect_sorted_values(scored, "risk") == [risk]
