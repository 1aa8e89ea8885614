"""Test concurrency, ordering, timeouts and error handling of external service calls."""

import itertools
import threading
import time
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from metricwatch.example_services import length_service, reverse_service
from metricwatch.operators.running import with_row_number
from metricwatch.operators.service_calls import (
    ORDERED_POLICY,
    UNORDERED_POLICY,
    CallPolicy,
    explode_responses,
    call_in_key_order,
    call_service,
    repartition_for_calls,
    record_array_type,
)
from metricwatch.sources.tables import append_rows, read_batches
from metricwatch.streaming.enrichment import ordered_answer_stream
from tests.support import (
    StreamInputDirectory,
    collect_rows,
    run_once,
    table,
    collect_sorted_values,
)


def numbers(spark, count):
    return spark.range(count, numPartitions=1)


def logged_service(log_path, handler):
    """Return a service that logs to a file when it is opened and closed."""

    @contextmanager
    def service():
        with log_path.open("a") as file:
            file.write("open ")
            try:
                yield handler
            finally:
                file.write("close")

    return service


@pytest.mark.parametrize("policy", [ORDERED_POLICY, UNORDERED_POLICY])
def test_peak_concurrency_per_client_equals_capacity(spark, policy):
    @contextmanager
    def service():
        barrier = threading.Barrier(policy.capacity)
        in_flight = []

        def handle_request(row_id):
            in_flight.append(row_id)
            concurrency = len(in_flight)
            barrier.wait(timeout=30)
            in_flight.pop()
            return str(concurrency)

        yield handle_request

    responses_df = call_service(
        numbers(spark, 3 * policy.capacity), service, ["id"], policy
    )
    assert (
        max(map(int, collect_sorted_values(responses_df, "answer"))) == policy.capacity
    )


@pytest.mark.parametrize(
    ("policy", "place_of_slow_call"), [(ORDERED_POLICY, 0), (UNORDERED_POLICY, 299)]
)
def test_slow_call_blocks_other_responses_only_when_ordered(
    spark, tmp_path, policy, place_of_slow_call
):
    service = logged_service(
        tmp_path / "log",
        lambda row_id: time.sleep(1.5 if row_id == 0 else 0) or f"<{row_id}>",
    )
    responses = call_service(numbers(spark, 300), service, ["id"], policy).collect()
    assert sorted((row.id, row.answer) for row in responses) == [
        (row_id, f"<{row_id}>") for row_id in range(300)
    ]
    assert responses[place_of_slow_call].id == 0
    assert (tmp_path / "log").read_text() == "open close"


def test_preserves_per_key_order_when_calls_complete_in_reverse(spark, tmp_path):
    service = logged_service(
        tmp_path / "log", lambda row_id: time.sleep(0.02 * (30 - row_id))
    )
    numbered_df = with_row_number(
        numbers(spark, 30).selectExpr("id", "id % 3 = 0 AS key"), ["key"], ["id"]
    )
    ordered_df = call_in_key_order(numbered_df, service, ["id"], ["key"])
    assert collect_rows(ordered_df, "id", "emit_no") == collect_rows(
        numbered_df, "id", "position"
    )
    unordered_df = call_in_key_order(
        numbered_df, service, ["id"], ["key"], UNORDERED_POLICY
    )
    assert collect_rows(unordered_df, "id", "emit_no") != collect_rows(
        numbered_df, "id", "position"
    )


def test_service_receives_large_feed_in_order_in_batch_and_streaming(spark, tmp_path):
    @contextmanager
    def service():
        call_counter = itertools.count(1)
        yield lambda _: str(next(call_counter))

    source = StreamInputDirectory(spark, tmp_path / "inbox", "id BIGINT, feed STRING")
    output_path = f"{tmp_path}/out"
    source.deliver(*[(row_id, "one feed") for row_id in range(40_000, 0, -1)])
    column_kwargs = {"arguments": ["id"], "keys": ["feed"]}
    run_once(
        ordered_answer_stream(
            source.stream,
            service,
            output_path,
            f"{tmp_path}/state",
            order=["id"],
            **column_kwargs,
        )
    )
    numbered_df = with_row_number(
        spark.read.parquet(str(source.folder)), ["feed"], ["id"]
    )
    for responses_df in (
        call_in_key_order(numbered_df, service, **column_kwargs),
        read_batches(spark, output_path),
    ):
        assert (
            responses_df.filter(
                f"emit_no = id AND abs(answer - id) < {ORDERED_POLICY.capacity}"
            ).count()
            == 40_000
        )


def test_opt_in_key_splitting_numbers_responses_per_chunk(spark, tmp_path):
    numbered_df = with_row_number(
        numbers(spark, 30).selectExpr("id", "0 AS key"), ["key"], ["id"]
    )
    responses_df = call_in_key_order(
        numbered_df,
        logged_service(tmp_path / "log", str),
        ["id"],
        ["key"],
        stretch_rows=8,
    )
    assert collect_rows(responses_df, "id", "stretch", "emit_no") == Counter(
        (n, n // 8, n % 8 + 1) for n in range(30)
    )


@pytest.mark.parametrize("policy", [ORDERED_POLICY, UNORDERED_POLICY])
def test_streaming_call_returns_zero_or_more_typed_records(spark, tmp_path, policy):
    service = logged_service(
        tmp_path / "log",
        lambda count: [{"half": n / 2, "tags": ["x"] * n} for n in range(count)],
    )
    source = StreamInputDirectory(spark, tmp_path / "inbox", "count INT")
    source.deliver((0,), (1,), (2,))
    responses_df = call_service(
        source.stream,
        service,
        ["count"],
        policy,
        record_array_type("half DOUBLE, tags ARRAY<STRING>"),
    )
    run_once(
        append_rows(
            explode_responses(responses_df.drop("timed_out")),
            f"{tmp_path}/out",
            f"{tmp_path}/state",
        )
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/out").collect()) == [
        (1, 1, 0, []),
        (2, 1, 0, []),
        (2, 2, 0.5, ["x"]),
    ]


def test_hung_calls_return_fallback_without_starving_other_calls(spark):
    texts = ["x" * 1001] * 5 + ["ab"] * 20
    lines_df = table(spark, "text STRING", [(text,) for text in texts]).coalesce(1)
    policy = CallPolicy(capacity=2, ordered=True, timeout=0.5, fallback="timeout")
    responses = call_service(lines_df, length_service, ["text"], policy).collect()
    assert [(row.answer, row.timed_out) for row in responses] == [
        ("timeout", True)
    ] * 5 + [("2", False)] * 20


def test_client_saturated_by_hung_calls_is_replaced_to_avoid_thread_leak(spark):
    @contextmanager
    def service():
        closed, in_flight = threading.Event(), []

        def handle_request(row_id):
            in_flight.append(row_id)
            concurrency = len(in_flight)
            closed.wait(None if row_id % 3 == 0 else 0)
            in_flight.pop()
            return str(concurrency)

        yield handle_request
        closed.set()

    policy = CallPolicy(capacity=10, ordered=False, timeout=0.5, fallback="timeout")
    responses = call_service(numbers(spark, 120), service, ["id"], policy).collect()
    assert sorted((row.id, row.timed_out) for row in responses) == [
        (row_id, row_id % 3 == 0) for row_id in range(120)
    ]
    assert (
        max(int(row.answer) for row in responses if not row.timed_out)
        <= policy.capacity
    )


def test_timeout_discards_late_response_and_excludes_queue_time(spark, tmp_path):
    service = logged_service(
        tmp_path / "log",
        lambda row_id: time.sleep(1.3 if row_id == 0 else 0.15) or "answer",
    )
    policy = CallPolicy(capacity=1, ordered=False, timeout=1, fallback="timeout")
    responses = call_service(numbers(spark, 9), service, ["id"], policy).collect()
    assert [row.answer for row in responses] == ["timeout"] + ["answer"] * 8


@pytest.mark.parametrize(
    ("behaviour", "fallback", "error"),
    [
        ("hangs", None, "TimeoutError"),
        ("fails", None, "ZeroDivisionError"),
        ("fails", "timeout", "ZeroDivisionError"),
    ],
)
def test_timeouts_and_errors_fail_job_and_close_client(
    spark, tmp_path, behaviour, fallback, error
):
    service = logged_service(
        tmp_path / "log",
        lambda row_id: time.sleep(30) if behaviour == "hangs" else 1 / 0,
    )
    with pytest.raises(PySparkException, match=error):
        call_service(
            numbers(spark, 3),
            service,
            ["id"],
            replace(ORDERED_POLICY, timeout=1, fallback=fallback),
        ).collect()
    assert (tmp_path / "log").read_text() == "open close"


def test_call_service_enriches_stream(spark, tmp_path):
    source = StreamInputDirectory(spark, tmp_path / "inbox", "text STRING")
    source.deliver(("abc",), ("",))
    responses_df = call_service(
        repartition_for_calls(source.stream, "text"),
        reverse_service,
        ["text"],
        ORDERED_POLICY,
    )
    run_once(append_rows(responses_df, f"{tmp_path}/out", f"{tmp_path}/state"))
    assert collect_sorted_values(spark.read.parquet(f"{tmp_path}/out"), "answer") == [
        "",
        "cba",
    ]


def test_policy_requires_positive_capacity_and_timeout():
    for invalid_kwargs in ({"capacity": 0}, {"timeout": 0}):
        with pytest.raises(ValueError):
            replace(ORDERED_POLICY, **invalid_kwargs)
