"""Boundary tests for the alert rule and the threshold lookup."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from metricwatch import AlertRule
from metricwatch.plans.alerts import (
    breach_alerts,
    evaluate_samples,
    evaluate_samples_with_edits,
)
from metricwatch.plans.thresholds import attach_thresholds
from metricwatch.sources.tables import load_tables
from tests.support import (
    NOON,
    minutes,
    get_physical_plan,
    collect_rows,
    sample,
    table,
    collect_sorted_values,
)

# One host per case: (values, threshold, hour of day, expected alerts as (seq, value) pairs).
CASES = {
    "three in a row": ([90, 91, 92], 85, 12, [(3, "92")]),
    "short frame": ([90, 91], 85, 12, []),
    "nothing is suppressed": ([90, 91, 92, 93], 85, 12, [(3, "92"), (4, "93")]),
    "a dip ends the run": ([90, 90, 10, 90, 90, 91], 85, 12, [(6, "91")]),
    "last hour of the day": ([85, 85, 85], 85, 19, [(3, "85")]),
    "first hour of the night": ([85, 85, 85], 85, 20, []),
    "last hour of the night": ([85, 85, 85], 85, 6, []),
    "first hour of the day": ([85, 85, 85], 85, 7, [(3, "85")]),
    "night adds exactly one": ([86, 86, 86], 85, 23, [(3, "86")]),
    "unreadable values breach": (["N/A", None, "3.2"], 85, 12, [(3, "120")]),
    "unreadable is no more than 120": (["x", "x", "x"], 120, 23, []),
    "the value is the parsed one": ([" 90 ", "+91", "092"], 85, 12, [(3, "92")]),
    "a stored null is zero": ([0, 0, 0], None, 12, [(3, "0")]),
    "the limit does not overflow": ([2**31 - 1] * 3, 2**31 - 1, 23, []),
}


def test_alert_rule_boundary_cases(spark):
    samples = [
        sample(seq, value, host, NOON.replace(hour=hour))
        for host, (values, _, hour, _) in CASES.items()
        for seq, value in enumerate(values, start=1)
    ]
    thresholds = [(host, threshold, 1) for host, (_, threshold, _, _) in CASES.items()]
    alerts = breach_alerts(
        evaluate_samples(
            table(spark, "metric_samples", samples),
            table(spark, "host_threshold", thresholds),
        )
    )
    expected = Counter(
        (host, *alert, 3)
        for host, (*_, expected_alerts) in CASES.items()
        for alert in expected_alerts
    )
    assert collect_rows(alerts, "hostname", "seq", "sample_value", "level") == expected


def test_window_uses_limit_of_latest_sample(spark):
    samples = [
        sample(seq, 60, host, minutes(seq))
        for host in ("lowered", "raised")
        for seq in (1, 2, 3)
    ]
    evaluated = evaluate_samples_with_edits(
        table(spark, "metric_samples", samples),
        table(spark, "host_threshold", [("raised", 50, 1)]),
        table(
            spark,
            "threshold_edits",
            [
                (1, minutes(3), "lowered", 50, False),
                (2, minutes(3), "raised", 50, True),
            ],
        ),
    )
    assert set(
        collect_rows(evaluated.filter("alerting"), "hostname", "seq", "threshold")
    ) == {("lowered", 3, 50)}


def test_applies_all_custom_rule_settings(spark):
    rule = AlertRule(
        2,
        50,
        70,
        unreadable_reading=0,
        night_from=13,
        night_until=14,
        night_addition=10,
        level=1,
    )
    values = {"unlisted": [50, 50, "x", 50], "null": [69, 70, 70]}
    samples = [
        sample(seq, value, host)
        for host in values
        for seq, value in enumerate(values[host])
    ]
    samples += [
        sample(seq, value, "night", minutes(60))
        for seq, value in enumerate([59, 60, 60])
    ]
    evaluated = evaluate_samples(
        table(spark, "metric_samples", samples),
        table(spark, "host_threshold", [("null", None, 1)]),
        rule,
    )
    expected = {("unlisted", 1, 1), ("null", 2, 1), ("night", 2, 1)}
    assert (
        set(collect_rows(breach_alerts(evaluated, rule), "hostname", "seq", "level"))
        == expected
    )


@pytest.mark.parametrize(
    "setting", [{"window_size": 0}, {"night_from": 25}, {"night_until": -1}]
)
def test_rejects_invalid_rule_settings(setting):
    with pytest.raises(ValueError):
        AlertRule(**setting)


def test_threshold_join_deduplicates_thresholds_and_preserves_samples(spark):
    threshold_rows = [
        ("h1", 70, 1),
        ("h1", 60, 2),
        ("tie", None, 1),
        ("tie", -1, 1),
        ("tie", -1, 1),
        (None, 5, 1),
    ]
    thresholds = table(spark, "host_threshold", threshold_rows)
    hosts = ["h1", "tie", "H1", "h1 ", None]
    samples = table(
        spark,
        "metric_samples",
        [sample(seq, 1, host) for seq, host in enumerate(hosts)],
    )
    assert collect_rows(
        attach_thresholds(samples, thresholds), "hostname", "threshold"
    ) == Counter(zip(hosts, [60, 0, 85, 85, 85]))
    unversioned = attach_thresholds(samples, thresholds.drop("version"))
    assert collect_rows(unversioned, "hostname", "threshold") == Counter(
        zip(hosts, [70, 0, 85, 85, 85])
    )


def test_raising_thresholds_adds_no_alert(spark, odd_dir):
    samples, thresholds = load_tables(
        spark, odd_dir, "metric_samples", "host_threshold"
    )
    raised = thresholds.withColumn("threshold", F.greatest("threshold", F.lit(88)))
    before, after = (
        set(
            collect_sorted_values(
                evaluate_samples(samples, lookup).filter("alerting"), "seq"
            )
        )
        for lookup in (thresholds, raised)
    )
    assert after < before


@pytest.mark.usefixtures("as_if_huge")
def test_window_and_join_share_one_shuffle_without_python_udfs(spark, odd_dir):
    plan = get_physical_plan(
        evaluate_samples(
            *load_tables(spark, odd_dir, "metric_samples", "host_threshold")
        ).select("seq", "alerting")
    )
    between_join_and_window = plan[plan.index("SortMergeJoin") : plan.index("Window")]
    assert "Exchange" not in between_join_and_window
    assert not any(
        token in plan
        for token in ("Python", "Arrow", "SinglePartition", "Broadcast", "metric_tm")
    )
