"""Tests for batch job output, failure recovery and idempotency."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from metricwatch import AlertRule
from metricwatch.plans.alert_jobs import (
    alert_on_new_samples,
    backfill_alerts,
    read_alert_table,
    replay_alerts,
    write_alert_table,
)
from metricwatch.plans.alert_reports import host_incidents
from metricwatch.plans.archive import SampleArchive
from metricwatch.plans.retention import SampleHistory
from metricwatch.plans.thresholds import ThresholdTable, apply_edits
from metricwatch.sources.tables import load_tables, read_batches
from tests.support import (
    NOON,
    read_sorted_lines,
    message,
    minutes,
    collect_rows,
    sample,
    table,
    collect_sorted_values,
)


@pytest.fixture
def no_thresholds(spark):
    return table(spark, "host_threshold")


def test_replay_writes_json_lines_and_overwrites_on_rerun(
    spark, tmp_path, no_thresholds
):
    # The truncated payload is synthetic test data.
    messages = table(
        spark,
        "os_messages",
        [message(1, 90), (2, NOON, "h1", '{"ora'), message(3, 91), message(4, 92)],
    )
    for rule, expected in [
        (AlertRule(window_size=2), ["91", "92"]),
        (AlertRule(), ["92"]),
    ]:
        replay_alerts(messages, no_thresholds, str(tmp_path), rule=rule)
        assert [
            json.loads(line)["SAMPLE_VALUE"] for line in read_sorted_lines(tmp_path)
        ] == expected


def test_incremental_runs_keep_window_state_across_failures_and_reruns(
    spark, tmp_path, no_thresholds, state_writes_fail
):
    def run(*samples):
        alert_on_new_samples(
            table(spark, "metric_samples", samples),
            no_thresholds,
            f"{tmp_path}/out",
            f"{tmp_path}/state",
        )
        return collect_sorted_values(read_batches(spark, f"{tmp_path}/out"), "seq")

    first_batch = [sample(1, 90, "skips"), sample(2, 90, "skips"), sample(3, 90, None)]
    second_batch = [sample(4, 90, None), sample(5, 90, None)]
    with state_writes_fail():
        run(*first_batch)
    assert run(*first_batch) == []
    with state_writes_fail():
        run(*second_batch)
    assert run(*second_batch) == [5]
    assert run(*first_batch) == run(*second_batch) == run() == [5]
    assert run(*first_batch, *second_batch, sample(6, 90, "skips")) == [5, 6]
    with pytest.raises(FileExistsError):
        alert_on_new_samples(
            table(spark, "metric_samples"),
            no_thresholds,
            f"{tmp_path}/out",
            f"{tmp_path}/other",
        )


def test_rejects_out_of_order_batch(spark, tmp_path, no_thresholds):
    def run(*seqs):
        batch = table(spark, "metric_samples", [sample(seq, 99) for seq in seqs])
        alert_on_new_samples(
            batch, no_thresholds, f"{tmp_path}/out", f"{tmp_path}/state"
        )

    run(1, 2, 3)
    run(7, 8, 9)
    with pytest.raises(ValueError, match="from seq 4 to 6"):
        run(3, 4, 5, 6, 10)
    assert collect_sorted_values(read_batches(spark, f"{tmp_path}/out"), "seq") == [
        3,
        7,
        8,
        9,
    ]


def test_expiry_keeps_window_samples_and_is_retryable_and_incremental(
    spark, tmp_path, state_writes_fail
):
    rows = [
        sample(seq, value, at=minutes(seq))
        for seq, value in enumerate([10, "N/A", 30, 40, 50])
    ]
    archive = SampleHistory(spark, str(tmp_path))
    archive.create(
        table(spark, "metric_samples", [*rows, sample(9, 1, "later", minutes(2000))])
    )
    with state_writes_fail():
        archive.expire(minutes(2))
    assert archive.samples().count() == 6
    for cutoff in (2, 9, 9):
        archive.expire(minutes(cutoff))
    assert collect_rows(archive.samples().filter("hostname = 'h1'")) == Counter(
        rows[3:]
    )
    summary = (2, "daily", "db1", "h1", "cpu_usage", NOON.date(), 3, 2, 10, 30, 40)
    assert collect_rows(archive.totals().filter("tier = 'daily'")) == Counter([summary])
    assert [
        partition.parent.name for partition in tmp_path.glob("*/proc_date=2025-05-06")
    ] == ["version=0"]


def test_backfill_overwrites_or_clears_only_partitions_in_range(
    spark, tmp_path, no_thresholds
):
    # Sample 5 arrives between samples in the backfill range, but its timestamp falls on a later day.
    days_and_values = [
        (1, 99),
        (2, 99),
        (3, 99),
        (10, 99),
        (20, 99),
        (10, 99),
        (11, 90),
        (20, 90),
    ]
    rows = [
        sample(seq, value, at=NOON.replace(day=day))
        for seq, (day, value) in enumerate(days_and_values, start=1)
    ]
    samples = table(spark, "metric_samples", rows)
    corrected = table(spark, "host_threshold", [("h1", 95, 1)])

    def list_files_outside_range():
        return sorted(
            file
            for day in ("03", "20")
            for file in (tmp_path / f"proc_date=2025-05-{day}").iterdir()
        )

    write_alert_table(samples, no_thresholds, str(tmp_path))
    files_before = list_files_outside_range()
    for _ in range(2):
        backfill_alerts(
            samples, corrected, str(tmp_path), date(2025, 5, 10), date(2025, 5, 12)
        )
        stored = collect_rows(
            read_alert_table(spark, str(tmp_path)), "seq", "threshold"
        )
        assert stored == Counter([(3, 85), (4, 95), (5, 85), (6, 95), (8, 85)])
    assert list_files_outside_range() == files_before


def test_archive_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, state_writes_fail
):
    old_tm = "202505011200"
    updated_tm = "202505021200"
    new_tm = "202505031200"
    archive = SampleArchive(spark, str(tmp_path))
    archive.create(
        table(
            spark,
            "metric_samples",
            [sample(8, 1, measured=old_tm), sample(9, 2, measured=updated_tm)],
        )
    )
    upserts = [
        message(1, 3, measured=updated_tm),
        message(2, 4, measured=updated_tm),
        message(3, 5, measured=new_tm),
    ]
    messages = table(spark, "os_messages", upserts)
    with state_writes_fail():
        archive.merge(messages)
    assert collect_sorted_values(archive.read(), "metric_value") == ["1", "2"]

    archive.merge(messages)
    assert set(collect_rows(archive.read(), "metric_value", "outcome")) == {
        ("1", "kept"),
        ("4", "updated"),
        ("5", "inserted"),
    }
    assert sorted(
        partition.name[-2:]
        for partition in (tmp_path / "version=1").glob("sample_day=*")
    ) == ["02", "03"]
    merged = collect_rows(archive.read().drop("outcome"))
    archive.merge(messages)
    assert collect_rows(archive.read().drop("outcome")) == merged


def test_threshold_merge_handles_out_of_order_and_duplicate_batches(
    spark, tmp_path, odd_dir
):
    thresholds, edits = load_tables(spark, odd_dir, "host_threshold", "threshold_edits")
    threshold_table = ThresholdTable(spark, str(tmp_path))
    is_late = F.col("edited_at") < "2025-05-15"
    for batch in (edits.filter(~is_late), edits.filter(is_late), edits.filter(is_late)):
        threshold_table.create(thresholds)
        threshold_table.merge(batch)
    assert collect_rows(threshold_table.read()) == collect_rows(
        apply_edits(thresholds, edits)
    )


def test_late_edit_does_not_restore_deleted_host(spark, tmp_path):
    threshold_table = ThresholdTable(spark, str(tmp_path))
    threshold_table.merge(
        table(spark, "threshold_edits", [(1, minutes(5), "h1", None, True)])
    )
    threshold_table.merge(
        table(spark, "threshold_edits", [(2, minutes(4), "h1", 70, False)])
    )
    assert threshold_table.read().count() == 0


def test_gap_of_exactly_ninety_minutes_does_not_start_new_incident(
    spark, no_thresholds
):
    times = [NOON, NOON, NOON, minutes(90), minutes(180) + timedelta(microseconds=1)]
    samples = table(
        spark,
        "metric_samples",
        [sample(seq, 99, at=ts) for seq, ts in enumerate(times)],
    )
    assert set(
        collect_rows(host_incidents(samples, no_thresholds), "started_at", "alerts")
    ) == {(NOON, 2), (times[-1], 1)}
