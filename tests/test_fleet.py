"""Tests comparing approximate counts with exact counts, and detected host groups with synthetic ground truth."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from metricwatch.plans.feed_quality import chatty_senders
from metricwatch.plans.fleet import active_series, co_alerting_host_groups
from metricwatch.rule import AlertRule
from tests.support import NOON, minutes, collect_rows, sample, table

SINGLE_SAMPLE_RULE = AlertRule(window_size=1)


def test_active_series_are_estimated_within_five_percent(spark):
    edge_case_series = [
        (None, None),
        ("a", None),
        (None, "a"),
        ("", ""),
        ("a", "A"),
        ("a", "a "),
    ]
    series_by_day = {
        1: edge_case_series,
        2: [("db", None)],
        4: [(f"db{n % 3}", f"h{n // 2}") for n in range(30_000)],
        5: edge_case_series * 2,
    }
    rows = [
        sample(0, 1, host, NOON.replace(day=day), sid)
        for day, series in series_by_day.items()
        for sid, host in series
    ]
    seen = set()
    for row in (
        active_series(table(spark, "metric_samples", rows))
        .orderBy("proc_date")
        .collect()
    ):
        series = series_by_day.pop(row.proc_date.day)
        seen |= set(series)
        exact_counts = [
            len({host for _, host in series} - {None}),
            len(set(series)),
            len(seen),
        ]
        assert row.samples == len(series)
        assert [
            row.active_hosts,
            row.active_series,
            row.series_so_far,
        ] == pytest.approx(exact_counts, rel=0.05)
    assert not series_by_day


def test_finds_high_volume_senders_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"flood": 60_000, "": 900, "on the line": 200, "under half": 99}
    counts_df = table(
        spark, "sender STRING, copies INT", [*counts.items(), (None, 50_000)]
    )
    singletons = spark.range(200_000 - sum(counts.values())).select(
        F.col("id").cast("string").alias("sender")
    )
    senders = counts_df.select(
        F.explode(F.array_repeat("sender", "copies")).alias("sender")
    ).unionByName(singletons)
    messages = senders.repartition(3).withColumn(
        "proc_ts", F.lit("2025-05-05").cast("timestamp_ntz")
    )
    result = chatty_senders(messages).collect()
    assert {row.sender for row in result} == {"flood", "", "on the line"}
    assert all(
        row.day_messages == 200_000 and abs(row.messages - counts[row.sender]) <= 100
        for row in result
    )


def make_hourly_tables(spark, alert_hours, all_hours=range(60)):
    rows = [
        sample(hour, 99 if hour in hours else 1, host, minutes(60 * hour))
        for host, hours in alert_hours.items()
        for hour in all_hours
    ]
    return table(spark, "metric_samples", rows), table(spark, "host_threshold")


def test_groups_correlated_hosts_despite_lag_noise_and_alert_storm(spark):
    storm_hours = {55}
    alert_hours = {
        "rack-a": {2, 3, 20, 21, 40, 41} | storm_hours,
        "rack-lags": {3, 4, 21, 22, 41, 42} | storm_hours,
        "rack-strays": {3, 10, 21, 30, 41} | storm_hours,
        "disk-a": {6, 14, 26} | storm_hours,
        "disk-b": {6, 14, 26},
        "storm-only": storm_hours,
        "twice": {6, 14},
        "always": set(range(60)),
        "never": set(),
        None: {6, 14, 26},
    }
    groups = co_alerting_host_groups(
        *make_hourly_tables(spark, alert_hours), SINGLE_SAMPLE_RULE
    )
    expected = [(host, "rack-a", 3) for host in ("rack-a", "rack-lags", "rack-strays")]
    expected += [(host, "disk-a", 2) for host in ("disk-a", "disk-b")]
    expected += [(host, host, 1) for host in ("storm-only", "twice", "always")]
    assert collect_rows(groups) == Counter(expected)


def brute_force_groups(alert_hours, all_hours):
    """Compute reference host groups in pure Python, assuming each alert episode lasts one hour."""
    host_counts = Counter(hour for hours in alert_hours.values() for hour in hours)
    shares = {
        hour: (count + 20) / (host_counts.total() + 20 * len(all_hours))
        for hour, count in host_counts.items()
    }
    non_storm_hours = {
        host: {hour for hour in hours if shares[hour] * len(all_hours) < 4}
        for host, hours in alert_hours.items()
    }
    groups = {host: {host} for host in non_storm_hours}
    for host_a, host_b in combinations(non_storm_hours, 2):
        factors = [
            (len(non_storm_hours[host_a]) - n)
            * (len(non_storm_hours[host_b]) - n)
            / (n + 1)
            / max(1 / shares[hour] - n, 1)
            for n, hour in enumerate(
                sorted(non_storm_hours[host_a] & non_storm_hours[host_b])
            )
        ]
        if math.prod(factors) * len(non_storm_hours) < 0.01:
            merged = groups[host_a] | groups[host_b]
            groups.update(dict.fromkeys(merged, merged))
    return Counter((host, min(group), len(group)) for host, group in groups.items())


@pytest.mark.usefixtures("as_if_huge")
def test_groups_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr("metricwatch.plans.fleet._TILE_HOSTS", 3, raising=False)
    rng = random.Random(7)
    all_hours = range(400)
    alert_hours = {}
    for group in range(40):
        incident_hours = rng.sample(all_hours[::2], rng.randint(2, 12))
        for member in range(rng.randint(1, 4)):
            alert_hours[f"{group}-{member}"] = {
                *incident_hours,
                *rng.sample(all_hours[::2], rng.randrange(10)),
            }
    # The "restless" host has two unrelated alerts between consecutive alerts shared with "steady".
    shared_hours = range(0, 400, 40)
    alert_hours["steady"] = set(shared_hours)
    alert_hours["restless"] = {
        hour + offset for hour in shared_hours for offset in (0, 2, 4)
    }
    expected = brute_force_groups(alert_hours, all_hours)
    assert expected["steady", "restless", 2] == 1
    assert (
        collect_rows(
            co_alerting_host_groups(
                *make_hourly_tables(spark, alert_hours, all_hours), SINGLE_SAMPLE_RULE
            )
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_recovers_true_groups_in_large_fleet_without_large_spurious_groups(spark):
    rng = random.Random(5)
    week_hours = range(168)
    storm_hours = (30, 77, 78, 140)
    true_groups = [
        range(100 * group, 100 * group + size)
        for group, size in enumerate([5, 8, 12, 16, 20] * 2)
    ]
    incident_hours = {
        host: hours
        for hosts in true_groups
        for hours in [rng.sample(week_hours, 14)]
        for host in hosts
    }

    def get_alert_probability(host, hour):
        return (
            0.9
            if hour in incident_hours.get(host, ())
            else 0.6 if hour in storm_hours else 0.04
        )

    fleet = [
        (
            str(host),
            [
                hour
                for hour in week_hours
                if rng.random() < get_alert_probability(host, hour)
            ],
        )
        for host in range(10_000)
    ]
    hourly = table(spark, "hostname STRING, hours ARRAY<INT>", fleet).withColumn(
        "seq", F.explode(F.lit(list(week_hours)))
    )
    samples = hourly.selectExpr(
        "seq",
        "TIMESTAMP_NTZ '2025-05-05' + make_dt_interval(0, seq) AS proc_ts",
        "'db1' AS oracle_sid",
        "hostname",
        "if(array_contains(hours, seq), '99', '1') AS metric_value",
    )
    groups = defaultdict(set)
    for host, group_host, _ in collect_rows(
        co_alerting_host_groups(
            samples, table(spark, "host_threshold"), SINGLE_SAMPLE_RULE
        )
    ):
        groups[group_host].add(int(host))

    for hosts in map(set, true_groups):
        best_match = max(groups.values(), key=lambda group: len(group & hosts))
        assert (
            len(best_match & hosts) >= 0.8 * len(hosts) and len(best_match - hosts) <= 1
        )
    assert max(len(group - incident_hours.keys()) for group in groups.values()) <= 3
