"""Test how micro-batches read large keyed state and lookup table snapshots."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F
from metricwatch.sources.tables import read_batches, read_table
from metricwatch.streaming import monitoring, notifications
from metricwatch.streaming.batches import snapshot
from metricwatch.streaming.state import KeyedState
from tests.support import (
    StreamInputDirectory,
    minutes,
    collect_rows,
    run_once,
    sample,
    settings,
    table,
)

# At this threshold, state with a few thousand keys is too large to broadcast, but a batch with a few keys fits.
LOW_BROADCAST_THRESHOLD_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "6k"}


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_idle_keys_are_not_loaded_or_rewritten_until_compaction(
    spark, tmp_path, broadcast_limit
):
    all_keys = [None, *range(20_000)]
    expected_totals = Counter()
    loaded_counts = []
    written_counts = []
    state = KeyedState(spark, str(tmp_path), "key INT, total BIGINT", ["key"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for batch_id, keys in enumerate(
            [all_keys, [None, 1, -1], [1, 2] * 20_000, all_keys, [2]]
        ):
            batch_df = table(spark, "key INT, total BIGINT", [(key, 1) for key in keys])
            for _attempt in range(2):
                with state.recall(batch_df, batch_id) as (previous_df, save_state):
                    save_state(
                        previous_df.unionByName(batch_df)
                        .groupBy("key")
                        .agg(F.sum("total").alias("total"))
                    )
            expected_totals.update(keys)
            loaded_counts.append(previous_df.count())
            written_counts.append(
                spark.read.parquet(f"{tmp_path}/recent/version={batch_id}").count()
            )
            assert collect_rows(state.read()) == Counter(expected_totals.items())
    assert (loaded_counts, written_counts) == (
        [0, 2, 2, 20_001, 1],
        [20_001, 3, 4, 20_002, 1],
    )
    assert sorted(
        version_dir.name for version_dir in (tmp_path / "base").iterdir()
    ) == ["version=0", "version=3"]


@pytest.mark.parametrize("attempts", [(5000, 1), (1, 5000)])
def test_batch_retry_overwrites_previous_attempt_of_different_size(
    spark, tmp_path, attempts
):
    state = KeyedState(spark, str(tmp_path), "key INT, total BIGINT", ["key"])
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONFIG):
        for batch_id, num_keys in zip([0, 1, 1], [5000, *attempts]):
            batch_df = table(
                spark, "key INT, total BIGINT", [(key, 1) for key in range(num_keys)]
            )
            with state.recall(batch_df, batch_id) as (previous_df, save_state):
                save_state(
                    previous_df.unionByName(batch_df)
                    .groupBy("key")
                    .agg(F.sum("total").alias("total"))
                )
    assert state.read().filter("total = 2").count() == attempts[-1]


@pytest.mark.usefixtures("as_if_huge")
def test_concurrent_snapshots_are_isolated(spark, tmp_path):
    source = StreamInputDirectory(spark, tmp_path / "thresholds", "host_threshold")
    load_thresholds = partial(read_table, spark, str(source.folder), "host_threshold")
    source.deliver(("h1", 70, 1))
    with snapshot(load_thresholds) as first_df:
        source.deliver(("h1", 60, 2))
        with snapshot(load_thresholds) as second_df:
            assert (first_df.count(), second_df.count()) == (1, 2)


JOBS = {
    "transitions": (notifications.transition_stream, read_batches),
    "cooldown": (notifications.cooldown_stream, read_batches),
    "status": (
        notifications.status_stream,
        lambda spark, output: notifications.status_table(spark, output).read(),
    ),
    "silences": (
        lambda samples_df, _, *paths: monitoring.silence_stream(samples_df, *paths),
        monitoring.read_silences,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_small_batches_after_large_batch_match_single_batch_result(
    spark, tmp_path, name
):
    build_writer, read_output = JOBS[name]
    rng = random.Random(1)
    source = StreamInputDirectory(spark, tmp_path / "inbox", "metric_samples")
    initial_hosts = [f"h{i}" for i in range(1500)] * 3
    active_hosts = [rng.choice(["h1", "h2", None]) for _ in range(45)]
    samples = [sample(seq, 99, host) for seq, host in enumerate(initial_hosts)]
    samples += [
        sample(5000 + n, rng.choice([1, 99, 99, 99]), host, minutes(30 * n))
        for n, host in enumerate(active_hosts)
    ]

    def run_job(job_dir):
        run_once(
            build_writer(
                source.stream,
                partial(table, spark, "host_threshold"),
                f"{job_dir}/output",
                f"{job_dir}/state",
            )
        )
        return collect_rows(read_output(spark, f"{job_dir}/output"))

    with settings(spark, LOW_BROADCAST_THRESHOLD_CONFIG):
        for batch_rows in (
            samples[:-45],
            samples[-45:-20],
            samples[-20:-19],
            samples[-19:],
        ):
            source.deliver(*batch_rows)
            incremental_result = run_job(tmp_path / "pieces")
    assert list((tmp_path / "pieces").rglob("recent/version=3"))
    assert incremental_result == run_job(tmp_path / "at_once")
