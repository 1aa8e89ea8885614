"""Test reports and threshold tuning against hand-computed results for one afternoon of a host's samples."""

from collections import Counter

import pytest

from metricwatch.plans import alert_reports, tuning
from metricwatch.plans.feed_quality import stuck_readings
from metricwatch.plans.samples import resample_cpu
from tests.support import NOON, minutes, collect_rows, sample, table

# One reading every ten minutes, with seq starting at 0. At a threshold of 85, samples 2, 3, 7 and 11 trigger alerts.
READINGS = [90, 90, 90, 90, 80, 86, 95, 95, 75, 99, 98, 97]
DAY = NOON.date()


@pytest.fixture
def samples(spark):
    rows = [
        sample(seq, value, at=minutes(10 * seq), measured=str(max(seq, 1)))
        for seq, value in enumerate(READINGS)
    ]
    return table(
        spark,
        "metric_samples",
        [*rows, sample(20, 5, "calm"), sample(21, 5, "calm", minutes(300))],
    )


@pytest.fixture
def inputs(spark, samples):
    return samples, table(spark, "host_threshold")


def test_episodes_group_consecutive_alerts(inputs):
    actual = collect_rows(
        alert_reports.alert_episodes(*inputs),
        "first_seq",
        "alerts",
        "peak_reading",
        "still_open",
    )
    assert actual == Counter([(2, 2, 90, False), (7, 1, 95, False), (11, 1, 97, True)])


def test_hysteresis_clears_alert_only_at_ten_below_threshold(inputs):
    actual = collect_rows(
        alert_reports.hysteresis_transitions(*inputs), "seq", "transition"
    )
    assert actual == Counter([(2, "raised"), (8, "cleared"), (11, "raised")])


def test_time_over_limit_uses_preceding_interval_capped_at_one_hour(inputs):
    actual = collect_rows(
        alert_reports.time_over_limit(*inputs),
        "hostname",
        "observed_minutes",
        "minutes_over",
    )
    assert actual == Counter([("h1", 110, 90), ("calm", 60, 0)])


def test_stuck_readings_flags_four_equal_values_but_not_two(samples):
    assert collect_rows(stuck_readings(samples)) == Counter(
        [(0, "db1", "h1", 90, 4, NOON, minutes(30))]
    )


def test_flags_alert_caused_by_duplicate_sample(inputs):
    actual = collect_rows(alert_reports.classify_alert_causes(*inputs), "seq", "sound")
    assert actual == Counter([(2, False), (3, True), (7, True), (11, True)])


def test_daily_totals_host_rankings_and_alert_storms(inputs):
    expected_daily = [
        (DAY, "h1", 12, 10, 4, 4 / 12, minutes(20)),
        (DAY, "calm", 2, 0, 0, 0, None),
    ]
    assert collect_rows(alert_reports.daily_alert_report(*inputs)) == Counter(
        expected_daily
    )
    assert collect_rows(alert_reports.noisiest_hosts(*inputs)) == Counter(
        [(DAY, 1, "h1", 4, 1)]
    )
    expected_hourly = [
        (NOON, 2, 1, 1, True),
        (minutes(60), 1, 1, 0, True),
        (minutes(300), 1, 0, 0, False),
    ]
    assert collect_rows(alert_reports.alert_storms(*inputs, min_hosts=1)) == Counter(
        expected_hourly
    )


def test_what_if_counts_alerts_per_threshold_and_window_size(samples):
    actual = collect_rows(tuning.threshold_what_if(samples, [80, 95], [2, 5]))
    assert actual == Counter(
        [(80, 2, 9, 1), (80, 5, 4, 1), (95, 2, 3, 1), (95, 5, 0, 0)]
    )


def test_threshold_edit_affects_only_edited_host(spark, inputs):
    edits_df = table(
        spark,
        "threshold_edits",
        [(1, NOON, "h1", 90, False), (2, NOON, "calm", 85, False)],
    )
    assert collect_rows(tuning.threshold_edit_impact(*inputs, edits_df)) == Counter(
        [("h1", 85, 90, 4, 3)]
    )


def test_finds_lowest_threshold_within_alert_budget(samples):
    actual = collect_rows(tuning.threshold_for_alert_budget(samples, budget_percent=25))
    assert actual == Counter([("h1", 12, 87, 3), ("calm", 2, 50, 0)])


def test_resampling_interpolates_short_gaps_across_midnight_but_not_outages(spark):
    points = [("052350", 99), ("052350", 10), ("060020", 40), ("060330", 70)]
    rows = [
        sample(seq, value, measured=f"202505{time}")
        for seq, (time, value) in enumerate(points)
    ]
    actual = collect_rows(
        resample_cpu(table(spark, "metric_samples", rows)),
        "grid_ts",
        "cpu",
        "gap_minutes",
    )
    assert actual == Counter(
        [(minutes(720), 20, 30), (minutes(735), 35, 30), (minutes(930), 70, 0)]
    )
