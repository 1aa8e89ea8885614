"""Test streaming jobs across batches, failures, restarts and threshold edits. Each ``run_once`` starts a new query."""

import json
from collections import Counter
from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from metricwatch import AlertRule
from metricwatch.example_services import label_service, reverse_service
from metricwatch.operators.running import as_of_lookup
from metricwatch.sources.lines import FEED_ORDER, stream_feeds
from metricwatch.sources.tables import read_batches
from metricwatch.streaming import enrichment, monitoring, notifications
from metricwatch.streaming.alerts import alert_stream, frame_stream, window_apply_stream
from tests.support import (
    NOON,
    StreamInputDirectory,
    wait_until_processed,
    read_sorted_lines,
    message,
    minutes,
    payload,
    collect_rows,
    run_once,
    sample,
    settings,
    table,
    collect_sorted_values,
)


@pytest.fixture
def job(spark, tmp_path):
    """Provide a streaming job's paths, an input directory factory and a batch replay helper."""

    def process_and_replay(source, make_writer, *rows):
        """Write and process rows, then replay the batch as if the job had stopped just before the checkpoint commit."""
        source.deliver(*rows)
        run_once(make_writer())
        for commit_file in (tmp_path / "state/position/commits").glob(
            f"*{source.deliveries - 1}*"
        ):
            commit_file.unlink()
        run_once(make_writer())

    return SimpleNamespace(
        output=f"{tmp_path}/output",
        state=f"{tmp_path}/state",
        records=f"{tmp_path}/records",
        inbox=partial(StreamInputDirectory, spark, tmp_path / "inbox"),
        no_thresholds=partial(table, spark, "host_threshold"),
        feed_twice=process_and_replay,
    )


def alert_values(output_dir):
    return [json.loads(line)["SAMPLE_VALUE"] for line in read_sorted_lines(output_dir)]


def deliver_while_running(query, source, *rows):
    source.deliver(*rows)
    wait_until_processed(query)


def test_alerts_are_emitted_exactly_once_across_failures(job, state_writes_fail):
    source = job.inbox("os_messages")
    make_writer = partial(
        alert_stream,
        source.stream,
        job.no_thresholds,
        job.output,
        job.state,
        clock="proc_ts",
    )
    job.feed_twice(source, make_writer, message(1, 90))
    source.deliver(message(2, 91), message(3, 10, sid="other"), message(4, 92))
    with state_writes_fail():
        run_once(make_writer())
    run_once(make_writer())
    job.feed_twice(source, make_writer, message(5, 93))
    assert alert_values(job.output) == ["92", "93"]


@pytest.mark.parametrize(("hours_until_night", "values"), [(0, []), (2, ["85"])])
def test_night_window_uses_wall_clock_by_default(spark, job, hours_until_night, values):
    night_from = (
        datetime.now(ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))).hour
        + hours_until_night
    ) % 24
    rule = AlertRule(
        window_size=1, night_from=night_from, night_until=(night_from + 2) % 24
    )
    source = job.inbox("seq BIGINT, payload STRING")
    source.deliver((1, payload(85)))
    run_once(
        alert_stream(source.stream, job.no_thresholds, job.output, job.state, rule=rule)
    )
    assert alert_values(job.output) == values


@pytest.mark.usefixtures("as_if_huge")
def test_message_order_is_preserved_across_file_splits(spark, job, tmp_path):
    values = [100 + index if index % 4 else 0 for index in range(200)]
    (tmp_path / "feeds/agent").mkdir(parents=True)
    (tmp_path / "feeds/agent/messages").write_text("\n".join(map(payload, values)))
    messages_df = stream_feeds(spark, f"{tmp_path}/feeds").withColumnRenamed(
        "line_text", "payload"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        run_once(
            alert_stream(
                messages_df, job.no_thresholds, job.output, job.state, order=FEED_ORDER
            )
        )
    assert alert_values(job.output) == [str(value) for value in values[3::4]]


def test_running_query_applies_new_threshold_edits(spark, job):
    source, edit_log = job.inbox("os_messages"), []
    edits = partial(table, spark, "threshold_edits", edit_log)
    query = alert_stream(
        source.stream,
        job.no_thresholds,
        job.output,
        job.state,
        clock="proc_ts",
        edits=edits,
    ).start()
    deliver_while_running(
        query, source, *[message(seq, 60 + seq, at=minutes(seq)) for seq in (1, 2, 3)]
    )
    edit_log.append((1, minutes(5), "h1", 50, False))
    deliver_while_running(
        query, source, *[message(seq, 60 + seq, at=minutes(seq)) for seq in (4, 5)]
    )
    query.stop()
    assert alert_values(job.output) == ["65"]


def test_only_candidate_alert_frames_are_joined_to_edit_log(spark, job, monkeypatch):
    row_counts = []

    def as_of_lookup_spy(rows, *args):
        row_counts.append(rows.count())
        return as_of_lookup(rows, *args)

    monkeypatch.setattr("metricwatch.plans.thresholds.as_of_lookup", as_of_lookup_spy)
    log = [
        (1, minutes(100), "h1", 50, False),
        (2, minutes(200), "h1", 99, False),
        (3, minutes(300), "h1", 1, True),
    ]
    source = job.inbox("os_messages")
    edits = partial(table, spark, "threshold_edits", log)
    bursts = {10: 60, 20: 86, 50: 61, 80: 90, 110: 62, 120: 87}
    source.deliver(
        *[message(seq, bursts.get(seq // 3, 10), at=minutes(seq)) for seq in range(400)]
    )
    run_once(
        alert_stream(
            source.stream,
            job.no_thresholds,
            job.output,
            job.state,
            clock="proc_ts",
            edits=edits,
        )
    )
    assert sorted(alert_values(job.output)) == ["61", "86", "87"]
    assert row_counts == [len(bursts)]


def test_warm_start_seeds_frames_only_once(spark, job):
    source = job.inbox("os_messages")
    for seq, archived_value in [(1, 99), (2, 0), (3, 0)]:
        archive = table(
            spark,
            "metric_samples",
            [sample(700, 0), sample(800, archived_value), sample(900, archived_value)],
        )
        source.deliver(message(seq, 99))
        run_once(
            alert_stream(
                source.stream,
                job.no_thresholds,
                job.output,
                job.state,
                records=job.records,
                archive=archive,
            )
        )
    assert set(
        collect_rows(read_batches(spark, job.records), "seq", "from_history")
    ) == {(1, 2), (2, 1), (3, 0)}


def test_late_sample_is_treated_as_latest_and_state_stays_below_frame_size(spark, job):
    source = job.inbox("metric_samples")
    for seqs in ([5, 6, 7], [1], [8]):
        source.deliver(*[sample(seq, seq) for seq in seqs])
        run_once(frame_stream(source.stream, job.output, job.state))
    frames = collect_rows(
        read_batches(spark, job.output), "back2_value", "back1_value", "own_value"
    )
    assert {("6", "7", "1"), ("7", "1", "8")} < set(frames)
    assert collect_sorted_values(
        spark.read.parquet(f"{job.state}/history/recent/version=2"), "seq"
    ) == [1, 8]


def test_job_fails_on_another_jobs_output_or_missing_state(job, tmp_path):
    source = job.inbox("metric_samples")
    source.deliver(sample(1, 1))
    run_once(frame_stream(source.stream, job.output, job.state))
    with pytest.raises(FileExistsError):
        frame_stream(source.stream, job.output, f"{tmp_path}/fresh_state")
    with pytest.raises(FileExistsError):
        monitoring.cpu_rollup_stream(
            source.stream,
            f"{tmp_path}/fresh_output",
            job.output,
            f"{tmp_path}/fresh_state",
        )
    with pytest.raises(FileExistsError):
        frame_stream(source.stream, f"{tmp_path}/fresh_output", f"{job.state}/history")
    (tmp_path / "state/history/recent/version=0/_SUCCESS").unlink()
    source.deliver(sample(2, 1))
    with pytest.raises(Exception, match="lacks the state of batch 0"):
        run_once(frame_stream(source.stream, job.output, job.state))


def test_enrichment_uses_current_thresholds_and_writes_exactly_once(spark, job):
    source = job.inbox("os_messages")
    threshold_rows = []
    load_thresholds = partial(table, spark, "host_threshold", threshold_rows)
    make_writer = partial(
        enrichment.enriched_sample_stream,
        source.stream,
        load_thresholds,
        job.output,
        job.state,
    )
    job.feed_twice(source, make_writer, message(1, 1))
    threshold_rows.append(("h1", 70, 1))
    job.feed_twice(source, make_writer, message(2, 2))
    assert read_sorted_lines(job.output) == [
        f"CpuStatExt(db1,h1,cpu_usage,{value},202505051200,{threshold})"
        for value, threshold in [(1, 85), (2, 70)]
    ]


def test_text_lines_are_numbered_per_feed_across_restarts(spark, job, tmp_path):
    for file_index, (feed, text) in enumerate(
        [("a", "x\n\n"), ("b/monday", "y\n"), ("a/monday", "z\n")]
    ):
        (tmp_path / "feeds" / feed).mkdir(parents=True, exist_ok=True)
        (tmp_path / "feeds" / feed / str(file_index)).write_text(text)
        lines_df = stream_feeds(spark, f"{tmp_path}/feeds")
        run_once(
            enrichment.line_answer_stream(
                lines_df,
                label_service,
                job.output,
                job.state,
                order=FEED_ORDER,
                prefix="> ",
            )
        )
    assert read_sorted_lines(job.output) == [
        "> result_1",
        "> result_1",
        "> result_2",
        "> result_3",
    ]


def test_ordered_response_numbering_continues_across_batches(spark, job):
    source = job.inbox("text_lines")
    column_options = {
        "arguments": ["line_text"],
        "keys": ["feed"],
        "order": ["line_id"],
    }
    make_writer = partial(
        enrichment.ordered_answer_stream,
        source.stream,
        reverse_service,
        job.output,
        job.state,
        **column_options,
    )
    job.feed_twice(source, make_writer, (2, "f", "cd"), (1, "f", "ab"))
    job.feed_twice(source, make_writer, (3, "g", "ef"), (4, "f", "gh"))
    assert collect_rows(
        read_batches(spark, job.output), "answer", "emit_no"
    ) == Counter([("ba", 1), ("dc", 2), ("fe", 1), ("hg", 3)])


def test_transitions_alternate_when_threshold_increases_between_batches(spark, job):
    source = job.inbox("metric_samples")
    threshold_rows = []
    load_thresholds = partial(table, spark, "host_threshold", threshold_rows)
    make_writer = partial(
        notifications.transition_stream,
        source.stream,
        load_thresholds,
        job.output,
        job.state,
    )
    job.feed_twice(source, make_writer, *[sample(seq, 90) for seq in (1, 2, 3, 4)])
    threshold_rows.append(("h1", 95, 1))
    job.feed_twice(source, make_writer, sample(5, 90), sample(6, 90))
    assert collect_rows(
        read_batches(spark, job.output), "seq", "transition"
    ) == Counter([(3, "raised"), (5, "cleared")])


def test_samples_with_unchanged_alert_status_skip_second_sort(spark, job, monkeypatch):
    row_counts = []
    original_count_window = notifications.count_window

    def count_window_spy(rows, *args):
        row_counts.append(rows.count())
        return original_count_window(rows, *args)

    monkeypatch.setattr(notifications, "count_window", count_window_spy)
    source = job.inbox("metric_samples")
    for seqs in (range(300), range(300, 600)):
        source.deliver(
            *[
                sample(seq, 90 if 100 <= seq < 200 or 298 <= seq < 400 else 10)
                for seq in seqs
            ]
        )
        run_once(
            notifications.transition_stream(
                source.stream, job.no_thresholds, job.output, job.state
            )
        )
    expected = Counter(
        [(102, "raised"), (200, "cleared"), (300, "raised"), (400, "cleared")]
    )
    assert (
        collect_rows(read_batches(spark, job.output), "seq", "transition") == expected
    )
    assert max(row_counts) < 10


def test_cooldown_and_suppressed_count_persist_across_batches(spark, job):
    source = job.inbox("metric_samples")
    rule = AlertRule(window_size=1)
    make_writer = partial(
        notifications.cooldown_stream,
        source.stream,
        job.no_thresholds,
        job.output,
        job.state,
        rule,
    )
    for batch in ([0, 60], [119], [120, 121]):
        job.feed_twice(
            source,
            make_writer,
            *[sample(minute, 99, at=minutes(minute)) for minute in batch],
        )
    assert collect_rows(
        read_batches(spark, job.output), "seq", "suppressed_before"
    ) == Counter([(0, 0), (120, 2)])


def test_status_table_updates_are_idempotent_on_batch_replay(spark, job):
    source = job.inbox("metric_samples")
    make_writer = partial(
        notifications.status_stream,
        source.stream,
        job.no_thresholds,
        job.output,
        job.state,
    )
    job.feed_twice(
        source, make_writer, sample(1, 90), sample(2, 90), sample(3, 5, None)
    )
    job.feed_twice(source, make_writer, sample(4, 91))
    status_df = notifications.status_table(spark, job.output).read()
    assert collect_rows(status_df) == Counter(
        [("db1", "h1", 4, NOON, 91, True, 3, 1), ("db1", None, 3, NOON, 5, False, 1, 0)]
    )


def test_ongoing_silence_is_reported_and_closed_when_samples_resume(spark, job):
    source = job.inbox("metric_samples")
    make_writer = partial(
        monitoring.silence_stream, source.stream, job.output, job.state
    )
    steps = [
        ([sample(1, 1, "quiet"), sample(2, 1, at=minutes(180))], []),
        ([sample(3, 1, at=minutes(181)), sample(4, 1, at=minutes(179))], [(1, None)]),
        ([sample(5, 1, "quiet", minutes(200))], [(1, minutes(200))]),
    ]
    for samples, expected in steps:
        job.feed_twice(source, make_writer, *samples)
        assert collect_rows(
            monitoring.read_silences(spark, job.output), "last_seq", "resumed_at"
        ) == Counter(expected)


def test_deduplicates_per_day_even_when_clock_moves_backward(spark, job):
    source = job.inbox("os_messages")
    make_writer = partial(monitoring.dedup_stream, source.stream, job.output, job.state)
    job.feed_twice(
        source,
        make_writer,
        message(2, 90),
        message(1, 90),
        message(3, 90, at=NOON.replace(day=25)),
    )
    job.feed_twice(source, make_writer, message(4, 90), message(5, 91))
    assert collect_sorted_values(read_batches(spark, job.output), "seq") == [1, 3, 5]


def test_rollup_merges_late_samples_by_event_hour_and_quarantines_rejects(spark, job):
    source = job.inbox("metric_samples")
    make_writer = partial(
        monitoring.cpu_rollup_stream, source.stream, job.output, job.records, job.state
    )
    job.feed_twice(
        source,
        make_writer,
        sample(1, 10, at=minutes(-10)),
        sample(2, 10, at=minutes(-11)),
    )
    assert set(collect_rows(monitoring.read_cpu_rollup(spark, job.output))) == {
        ("h1", NOON, 1, 10.0, 10, 0)
    }
    job.feed_twice(
        source,
        make_writer,
        sample(3, 85, at=minutes(120)),
        sample(4, 1, at=minutes(121)),
        sample(5, 1, measured="x"),
    )
    assert set(collect_rows(monitoring.read_cpu_rollup(spark, job.output))) == {
        ("h1", NOON, 2, 47.5, 85, 1)
    }
    assert collect_sorted_values(read_batches(spark, job.records), "seq") == [2, 4, 5]


def test_dedup_state_access_scales_with_batch_size_not_state_size(spark, job):
    source = job.inbox("os_messages")
    state_access = []
    for seqs in (range(500), range(500, 1000), [1000, 1001]):
        source.deliver(*[message(seq, seq % 1001) for seq in seqs])
        query = (
            monitoring.dedup_stream(source.stream, job.output, job.state)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        (state_op,) = query.lastProgress.stateOperators
        state_access.append(
            (
                state_op.customMetrics["rocksdbGetCount"] <= 2 * len(seqs),
                state_op.numRowsUpdated,
            )
        )
    assert state_access == [(True, 500), (True, 500), (True, 2)]
    assert collect_sorted_values(read_batches(spark, job.output), "seq") == list(
        range(1001)
    )


def test_rollup_rewrites_only_affected_hour_partitions(spark, job):
    source = job.inbox("metric_samples")
    for hours in ([0, 1, 2], [2, 3]):
        source.deliver(
            *[
                sample(1, 10, at=minutes(60 * hour), measured=f"20250505{12 + hour}00")
                for hour in hours
            ]
        )
        run_once(
            monitoring.cpu_rollup_stream(
                source.stream, job.output, job.records, job.state
            )
        )
    rewritten_partitions = sorted(
        path.name for path in Path(job.output).glob("version=1/sample_hour=*")
    )
    assert rewritten_partitions == ["sample_hour=2025050514", "sample_hour=2025050515"]
    assert collect_sorted_values(
        monitoring.read_cpu_rollup(spark, job.output), "samples"
    ) == [1, 1, 1, 2]


def test_window_function_with_custom_keys_and_columns_keeps_state_across_restarts(
    spark, job
):
    def detect_increase(key, frame):
        first = F.element_at(frame, 1)
        last = F.element_at(frame, -1)
        increase = F.struct(
            F.upper(key["disk"]).alias("name"),
            (last["used"] - first["used"]).alias("rise"),
        )
        return F.when(last["used"] > first["used"], F.array(increase))

    source = job.inbox("tick INT, disk STRING, used DOUBLE")
    options = {
        "keys": ["disk"],
        "order": ["tick"],
        "members": ["used"],
        "size": 2,
        "columns": ["tick", "name", "rise"],
    }
    make_writer = partial(
        window_apply_stream,
        source.stream,
        detect_increase,
        job.output,
        job.state,
        **options,
    )
    job.feed_twice(source, make_writer, (1, "a", 1.0), (2, "b", 5.0), (3, "a", 1.5))
    job.feed_twice(source, make_writer, (4, "a", 1.0), (5, "b", 7.0))
    assert collect_rows(read_batches(spark, job.output)) == Counter(
        [(3, "A", 0.5), (5, "B", 2.0)]
    )
