"""Test jobs that consume a Kafka topic, using a file stream in place of Spark's Kafka source."""

import json
import random
import shlex
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamReader

from metricwatch import SENTINEL
from metricwatch.cli import main
from metricwatch.queries.topics import alert_db_context, topic_monitor_stream
from metricwatch.sources.tables import read_batches
from metricwatch.streaming import monitoring, notifications
from tests.support import (
    StreamInputDirectory,
    arrow_table,
    read_sorted_lines,
    message,
    minutes,
    payload,
    collect_rows,
)

KAFKA_SOURCE_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, key BINARY, value BINARY"


def record(partition, offset, minute, value, topic="dbmetric", **fields):
    return (
        topic,
        partition,
        offset,
        minutes(minute),
        None,
        payload(value, **fields).encode(),
    )


def write_tables(data_dir, **tables):
    for name, rows in {"host_threshold": [], **tables}.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    """Stub all Kafka readers with a file source that records reader options and provides a CLI ``run`` helper."""
    source = StreamInputDirectory(spark, tmp_path / "topic", KAFKA_SOURCE_SCHEMA)
    source.options = {}
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda _, **options: source.options.update(options) or source.stream,
    )
    thresholds_arg = f"--thresholds {write_tables(tmp_path)}/host_threshold.parquet"
    common_args = f"--brokers broker:9092 --topic dbmetric --output {tmp_path}/out --state {tmp_path}/state --once"
    source.run = lambda command: main(
        shlex.split(f"{command.format(thresholds=thresholds_arg)} {common_args}")
    )
    return source


@pytest.mark.parametrize("cut", [2, 3, 6])
def test_series_spanning_partitions_is_evaluated_in_arrival_order(
    broker, tmp_path, cut
):
    records = [
        record(int(value == 10), index, index, value)
        for index, value in enumerate([99, 99, 10, 99, 98, 97])
    ]
    for batch in filter(None, (records[:cut], records[cut:])):
        broker.deliver(*batch)
        broker.run("alert-stream {thresholds}")
    assert [
        json.loads(line)["SAMPLE_VALUE"] for line in read_sorted_lines(tmp_path / "out")
    ] == ["97"]


@pytest.mark.parametrize(
    ("command", "read", "column", "values"),
    [
        ("transition-stream {thresholds}", read_batches, "reading", [92, 10]),
        ("cooldown-stream {thresholds}", read_batches, "reading", [92]),
        (
            "status-stream {thresholds}",
            lambda *args: notifications.status_table(*args).read(),
            "last_reading",
            [10],
        ),
        ("silence-stream", monitoring.read_silences, "resumed_at", [minutes(200)]),
        ("dedup-stream", read_batches, "metric_value", ["90", "92", "10"]),
        ("rollup-stream --set-aside ASIDE", monitoring.read_cpu_rollup, "samples", [4]),
    ],
)
def test_every_monitor_can_read_a_topic(
    spark, broker, tmp_path, command, read, column, values
):
    broker.deliver(
        *[
            record(i % 2, i, i, value)
            for i, value in [(0, 90), (1, 90), (2, 92), (3, 92), (200, 10)]
        ]
    )
    broker.run(command.replace("ASIDE", f"{tmp_path}/aside"))
    assert collect_rows(read(spark, f"{tmp_path}/out"), column) == Counter(
        (value,) for value in values
    )


@pytest.mark.usefixtures("as_if_huge")
def test_monitors_match_sequential_reference_despite_partition_lag(spark, tmp_path):
    rng, arrivals, records = random.Random(1), [], []
    for partition, first_offset in enumerate([0, 40, 500]):
        max_minute = 0
        for step in range(80):
            minute = max(10 * (4 * step - rng.choice([0, 0, 1, 9])), 0)
            host = rng.choice(["h1", "h1", "h2", None])
            offset = first_offset + step
            value = rng.choice([10, 99, 99, 99])
            max_minute = max(max_minute, minute)
            records.append(record(partition, offset, minute, value, host=host))
            if step % 20 == 7:
                # Inject a synthetic payload that cannot be decoded.
                records[-1], host, value = (
                    (*records[-1][:-1], b"\xff"),
                    SENTINEL.hostname,
                    10,
                )
            arrivals.append((minutes(max_minute), partition, offset, host, value))

    expected = Counter()
    history_by_host = defaultdict(list)
    last_notified = {}
    for arrival_ts, partition, offset, host, value in sorted(arrivals):
        history = history_by_host[host]
        alerting = [prev_value for _, prev_value, _ in history[-2:]] + [value] == [
            99
        ] * 3
        status_changed = alerting != (bool(history) and history[-1][2])
        notified = alerting and (
            host not in last_notified
            or arrival_ts >= last_notified[host] + timedelta(hours=2)
        )
        ends_silence = bool(history) and arrival_ts - history[-1][0] > timedelta(
            hours=3
        )
        transition = ("raised" if alerting else "cleared") if status_changed else None
        expected[
            partition,
            offset,
            arrival_ts,
            host,
            alerting,
            transition,
            notified,
            ends_silence,
        ] += 1
        history.append((arrival_ts, value, alerting))
        last_notified |= {host: arrival_ts} if notified else {}

    data_dir = write_tables(
        tmp_path,
        broker_records=[*records, *records[::7], record(0, 1, 0, 99, topic="other")],
    )
    result_df = topic_monitor_stream(spark, data_dir)
    assert (
        collect_rows(
            result_df.withColumn(
                "alert_json", result_df["alert_json"].isNotNull()
            ).drop("oracle_sid")
        )
        == expected
    )


def test_alert_is_enriched_with_host_db_metrics_from_preceding_hour(spark, tmp_path):
    messages = [
        message(seq, 99, ["h1", None][seq // 3], minutes(70)) for seq in range(6)
    ]
    wait_samples = [
        (9, 999),
        (10, 50),
        (40, "N/A"),
        (60, 7),
        (70, 3),
        (70, 4),
        (71, 999),
    ]
    records = [
        record(0, offset, *wait, metric="waits", sid="db2")
        for offset, wait in enumerate(wait_samples)
    ]
    records += [
        records[1],
        record(1, 0, 30, 5, metric="locks"),
        record(1, 1, 5, 5, metric="old"),
    ]
    records += [
        record(1, 2, 30, 1, host=None),
        record(1, 3, 30, 1, metric=None),
        record(0, 0, 30, 1, topic="other"),
    ]
    result_df = alert_db_context(
        spark, write_tables(tmp_path, os_messages=messages, broker_records=records)
    )
    expected = [
        (2, "h1", "waits", 4, 50, 4),
        (2, "h1", "locks", 1, 5, 5),
        (5, None, None, 0, None, None),
    ]
    assert collect_rows(result_df) == Counter(expected)
