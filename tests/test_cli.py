"""Tests that each CLI command runs its job using only command-line arguments."""

import os
import shlex
import time

import pytest

from metricwatch.cli import main
from tests.support import (
    NOON,
    StreamInputDirectory,
    read_sorted_lines,
    message,
    minutes,
    payload,
    sample,
    collect_sorted_values,
)

TABLES = {
    "os_messages": [message(seq, 70 + seq) for seq in (1, 2, 3)],
    "metric_samples": [sample(seq, 70 + seq, at=minutes(seq)) for seq in (1, 2, 3)],
    "host_threshold": [("h1", 70, 1)],
    "threshold_edits": [(1, NOON, "h1", 72, False)],
    "broker_records": [("dbmetric", 0, 1, NOON, None, b"x")],
    "text_lines": [(1, "f", "x")],
    "person": [("ada", "7")],
}
STREAM_ARGS = "--output {out} --state {state} --once"
ALERT_STREAM_ARGS = (
    "--source {metric_samples} --thresholds {host_threshold} " + STREAM_ARGS
)


@pytest.fixture
def run(spark, tmp_path):
    paths = {name: tmp_path / name for name in [*TABLES, "out", "state", "other"]}
    for name, rows in TABLES.items():
        StreamInputDirectory(spark, paths[name], name).deliver(*rows)
    return lambda command: main(shlex.split(command.format(**paths)))


@pytest.mark.parametrize(
    ("command", "lines", "text"),
    [
        (
            "alert-stream --source {os_messages} --thresholds {host_threshold} --clock proc_ts "
            + STREAM_ARGS,
            1,
            '"73"',
        ),
        (
            "alert-stream --source {os_messages} --thresholds {host_threshold} --warm-start {metric_samples} "
            + STREAM_ARGS,
            3,
            "Os_Cpu",
        ),
        (
            "alert-replay --messages {os_messages} --thresholds {host_threshold} --window-size 2 --output {out}",
            2,
            "Os_Cpu",
        ),
        (
            "enrich-stream --source {os_messages} --thresholds {host_threshold} "
            + STREAM_ARGS,
            3,
            ",70)",
        ),
        (
            "directory-stream --source {broker_records} --persons {person} --name ada "
            + STREAM_ARGS,
            1,
            "ada",
        ),
        (
            "line-stream --source {text_lines} --service metricwatch.example_services:label_service "
            + STREAM_ARGS,
            1,
            "result_1",
        ),
    ],
)
def test_commands_write_expected_lines(run, tmp_path, command, lines, text):
    run(command)
    assert [text in line for line in read_sorted_lines(tmp_path / "out")] == [
        True
    ] * lines


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("transition-stream " + ALERT_STREAM_ARGS, 1),
        ("status-stream " + ALERT_STREAM_ARGS, 1),
        ("cooldown-stream --minutes 2 --window-size 1 " + ALERT_STREAM_ARGS, 2),
        ("silence-stream --source {metric_samples} --minutes 0.5 " + STREAM_ARGS, 2),
        ("dedup-stream --source {os_messages} " + STREAM_ARGS, 3),
        (
            "rollup-stream --source {metric_samples} --set-aside {other} "
            + STREAM_ARGS,
            1,
        ),
        (
            "alert-increment --samples {metric_samples} --thresholds {host_threshold} --output {out} --state {state}",
            1,
        ),
        (
            "alert-backfill --samples {metric_samples} --thresholds {host_threshold} "
            "--first 2025-05-05 --last 2025-05-05 --output {out}",
            1,
        ),
        (
            "daily-report --samples {metric_samples} --thresholds {host_threshold} --output {out}",
            1,
        ),
        (
            "enrich --messages {os_messages} --thresholds {host_threshold} --output {out}",
            3,
        ),
        ("quarantine --messages {os_messages} --accepted {out} --rejected {other}", 3),
        (
            "archive-merge --messages {os_messages} --create-from {metric_samples} --archive {out}",
            2,
        ),
        (
            "archive-expire --create-from {metric_samples} --before 2025-05-05T12:02 --archive {out}",
            6,
        ),
        ("find-person --persons {person} --name ada --output {out}", 1),
    ],
)
def test_commands_write_expected_row_counts(run, spark, tmp_path, command, rows):
    run(command)
    assert (
        spark.read.parquet(f"{tmp_path}/out", recursiveFileLookup=True).count() == rows
    )


def test_processes_text_file_backlog_oldest_first_in_bounded_batches(run, tmp_path):
    (tmp_path / "other").mkdir()
    for age_minutes, value in enumerate([93, 92, 91]):
        file = tmp_path / "other" / str(age_minutes)
        file.write_text(payload(value))
        os.utime(file, (time.time() - 60 * age_minutes,) * 2)
    run(
        "alert-stream --source {other} --text --max-files 1 --thresholds {host_threshold} "
        + STREAM_ARGS
    )
    assert ['"93"' in line for line in read_sorted_lines(tmp_path / "out/batch=2")] == [
        True
    ]


def test_warm_start_rejects_samples_without_arrival_order(run):
    run("archive-merge --messages {os_messages} --archive {other}")
    with pytest.raises(ValueError, match="arrival order"):
        run(
            "alert-stream --source {os_messages} --thresholds {host_threshold} --warm-start {other} "
            + STREAM_ARGS
        )


def test_saved_model_scores_new_samples_in_separate_run(run, spark, odd_dir, tmp_path):
    run(
        "warning-train --thresholds {host_threshold} --model {other} "
        + f"--samples {odd_dir}/metric_samples.parquet"
    )
    run(
        "warning-score --thresholds {host_threshold} --model {other} --samples {metric_samples} --output {out}"
    )
    scored = spark.read.parquet(f"{tmp_path}/out").filter(
        "hostname = 'h1' AND risk > 0 AND risk < 1"
    )
    assert collect_sorted_values(scored, "seq") == [1, 2]


def test_named_query_accepts_parameters_and_prints_or_writes_results(
    run, spark, odd_dir, tmp_path, capsys
):
    run(f"query count_matching --data {odd_dir} --set suffix=")
    assert "|200 " in capsys.readouterr().out
    run(
        f"query learned_thresholds --data {odd_dir} --set test_from=2030-01-01 --output {tmp_path}/out"
    )
    assert set(
        collect_sorted_values(spark.read.parquet(f"{tmp_path}/out"), "test_samples")
    ) == {0}
    with pytest.raises(ValueError, match="suffix"):
        run(f"query count_matching --data {odd_dir} --set prefix=a")
