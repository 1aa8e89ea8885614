"""Test the skew-safe operators against plain Python, on data where one key has about half the rows."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from metricwatch.operators.blocks import BLOCK_COL, HOT_KEY_ROWS_SETTING, Blocks
from metricwatch.operators.components import connected_components
from metricwatch.operators.frames import count_window, get_last_rows, window_apply
from metricwatch.operators.lookup import lookup_join
from metricwatch.operators.running import (
    as_of_lookup,
    with_row_number,
    running_aggregate,
)
from metricwatch.operators.sizes import repartition_if_small
from metricwatch.operators.throttle import throttle
from metricwatch.operators.trailing import aggregate_trailing_window
from tests.support import (
    minutes,
    get_physical_plan,
    collect_rows,
    settings,
    table,
    collect_sorted_values,
)

SCHEMA = "host STRING, sid STRING, seq BIGINT, at TIMESTAMP_NTZ, value INT"
KEYS = ["host", "sid"]


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    keys = (
        [(None, "a")] * 10
        + [(None, "rare"), ("a", None), (None, None)]
        + [(f"h{i}", "a") for i in range(7)]
    )
    seqs = [-(2**63), *range(1, 599), 2**63 - 1]
    timestamps = [minutes(i - rng.choice([0, 0, 0, 1, 90])) for i in range(len(seqs))]
    return [
        (*rng.choice(keys), seq, ts, rng.choice([None, 1, 2, 50]))
        for seq, ts in zip(seqs, timestamps)
    ]


@pytest.fixture(params=["whole keys", "blocks", "blocks shorter than a frame"])
def rows(request, spark, events):
    min_rows, partitions = {"whole keys": (10**6, 4), "blocks": (1, 4)}.get(
        request.param, (1, 100)
    )
    with settings(
        spark,
        {
            HOT_KEY_ROWS_SETTING: str(min_rows),
            "spark.sql.shuffle.partitions": str(partitions),
        },
    ):
        yield table(spark, SCHEMA, random.Random(2).sample(events, len(events)))


def group_by_key(events):
    groups = defaultdict(list)
    for event in events:
        groups[event[:2]].append(event)
    return groups.values()


@pytest.mark.parametrize("size", [1, 4])
def test_count_window_spans_block_boundaries(rows, events, size):
    expected = Counter(
        (event[2], tuple((row[2], row[4]) for row in group[: i + 1][-size:]))
        for group in group_by_key(events)
        for i, event in enumerate(group)
    )
    windowed_df = count_window(
        rows,
        KEYS,
        ["seq"],
        ["seq", "value"],
        size,
        Blocks.plan(rows, ["host"], ["seq"]),
    )
    assert (
        Counter(
            (row.seq, tuple(map(tuple, row.frame))) for row in windowed_df.collect()
        )
        == expected
    )


def test_running_totals_span_block_boundaries(rows, events):
    expected = Counter(
        (event[2], total)
        for group in group_by_key(events)
        for event, total in zip(group, accumulate(row[4] or 0 for row in group))
    )
    totals_df = running_aggregate(rows.fillna(0), KEYS, ["seq"], "value")
    assert totals_df.columns == rows.columns
    assert collect_rows(totals_df, "seq", "value") == expected


def test_row_number_without_keys_sorts_globally(rows, events):
    sorted_events = sorted(events, key=lambda event: (event[4] or 0, event[2]))
    numbered_df = with_row_number(rows, [], ["value", "seq"]).select("position", "seq")
    assert [tuple(row) for row in numbered_df.collect()] == [
        (i, event[2]) for i, event in enumerate(sorted_events, 1)
    ]


def test_as_of_lookup_returns_latest_change_at_or_before_each_row(spark, rows, events):
    rng = random.Random(3)
    changes = [
        (rng.choice([None, None, "h1"]), minutes(20 * rng.randrange(1, 30)), i, i)
        for i in range(60)
    ]

    def get_setting_as_of(host, ts):
        prior_changes = [
            change for change in changes if change[0] == host and change[1] <= ts
        ]
        return (
            max(prior_changes, key=lambda change: change[1:3])[3]
            if prior_changes
            else None
        )

    changelog_df = table(
        spark, "host STRING, since TIMESTAMP_NTZ, change_no INT, setting INT", changes
    )
    result_df = as_of_lookup(
        rows, changelog_df, ["host"], ["at", "seq"], ["since", "change_no"], "setting"
    )
    assert collect_rows(result_df, "seq", "setting") == Counter(
        (event[2], get_setting_as_of(event[0], event[3])) for event in events
    )


def test_throttle_matches_sequential_scan_per_key(rows, events):
    cooldown, expected = timedelta(minutes=130), []
    for group in group_by_key(events):
        last_emitted_ts = None
        for event in group:
            if last_emitted_ts is None or event[3] >= last_emitted_ts + cooldown:
                expected.append(event)
                last_emitted_ts = event[3]
    assert collect_rows(throttle(rows, KEYS, ["seq"], "at", cooldown)) == Counter(
        expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_trailing_window_aggregates_match_naive_range_join(spark, events):
    duration = timedelta(minutes=30)
    expected = Counter()
    for _, sid, seq, ts, _ in events[::5]:
        in_window = [
            event
            for event in events
            if sid is not None and event[1] == sid and ts - duration <= event[3] <= ts
        ]
        for group in group_by_key(in_window):
            expected[
                seq, group[0][0], len(group), max(event[2] for event in group)
            ] += 1
    events_df = table(spark, SCHEMA, events).withColumns(
        {"events": F.lit(1), "last": F.col("seq")}
    )
    probe_df = table(spark, SCHEMA, events[::5]).drop("host")
    result_df = aggregate_trailing_window(
        probe_df,
        events_df,
        ["sid"],
        ["host"],
        "at",
        duration,
        {"events": F.sum, "last": F.max},
    )
    assert collect_rows(result_df, "seq", "host", "events", "last") == expected


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_is_split_into_balanced_blocks(spark):
    skewed_df = spark.range(48_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 500).alias("key"),
        (F.col("id") ** 3).alias("seq"),
    )
    blocks = Blocks.plan(skewed_df, ["key"], ["seq"])
    block_sizes_df = blocks.assign(skewed_df).groupBy("key", BLOCK_COL).count()
    assert len({boundary.key_hash for boundary in blocks.cuts}) == 1
    assert max(collect_sorted_values(block_sizes_df, "count")) < 2 * 48_000 / 16
    assert block_sizes_df.filter("key IS NOT NULL").count() == 500


def test_blocks_reject_incompatible_partition_keys(spark, events):
    df = table(spark, SCHEMA, events)
    with pytest.raises(ValueError, match="cannot serve"):
        count_window(
            df, ["sid"], ["seq"], ["value"], 2, Blocks.plan(df, ["host"], ["seq"])
        )


def test_get_last_rows_applies_limit_before_shuffle(spark, events):
    last_rows_df = get_last_rows(
        table(spark, SCHEMA, events), KEYS, ["seq"], 2, index="index"
    )
    assert collect_rows(last_rows_df, "seq", "index") == Counter(
        (group[index][2], index) for group in group_by_key(events) for index in (-1, -2)
    )
    assert "Partial" in get_physical_plan(last_rows_df).split("Exchange")[1]


@pytest.mark.parametrize(
    ("limit", "join"),
    [("10m", "BroadcastHashJoin"), ("-1", f"SortMergeJoin [{BLOCK_COL}")],
)
def test_lookup_join_broadcasts_within_threshold_and_splits_hot_keys_otherwise(
    spark, events, limit, join
):
    names = {"a": "first", "unused": "second", None: "never"}
    with settings(
        spark,
        {HOT_KEY_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": limit},
    ):
        joined_df = lookup_join(
            table(spark, SCHEMA, events),
            table(spark, "sid STRING, name STRING", names.items()),
            ["sid"],
            ["seq"],
        )
        assert join in get_physical_plan(joined_df)
        assert collect_rows(joined_df, "seq", "name") == Counter(
            (event[2], "first" if event[1] == "a" else None) for event in events
        )


@pytest.mark.parametrize(
    ("megabytes", "shuffled"), [(0.1, False), (3, True), (10**6, False)]
)
def test_repartitions_only_tables_that_underutilize_cores(spark, megabytes, shuffled):
    df = spark.range(int(megabytes * 2**20 / 8), numPartitions=1)
    assert ("Exchange" in get_physical_plan(repartition_if_small(df))) == shuffled


def test_window_apply_passes_key_and_ordered_frame(spark):
    def emit_values_after_first(key, frame):
        return F.transform(
            F.slice(frame, 2, 9),
            lambda element: F.struct(
                key["host"].alias("of"), element["value"].alias("value")
            ),
        )

    df = table(spark, SCHEMA, [("h", "a", seq, None, 10 * seq) for seq in (3, 1, 2)])
    result_df = window_apply(
        count_window(df, KEYS, ["seq"], ["value"], 3), KEYS, emit_values_after_first
    )
    assert collect_rows(result_df, "seq", "of", "value") == Counter(
        [(2, "h", 20), (3, "h", 20), (3, "h", 30)]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_on_chain_star_and_cycle(spark):
    nodes = random.Random(4).sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (5000, 5000),
        (6000, None),
    ]
    expected = Counter(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )
    assert (
        collect_rows(
            connected_components(table(spark, "one INT, other INT", edges * 2))
        )
        == expected
    )
