"""Test bucket-based similarity grouping against brute-force comparison of all pairs in each bucket."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from metricwatch.llm.buckets import find_similar_groups
from metricwatch.llm.rows import stored_steps
from metricwatch.sources import scratch
from tests.llm.corpus import reference_components
from tests.support import table


def compute_group_roots(spark, items, is_similar):
    items_df = table(spark, "node BIGINT, sketch INT, buckets ARRAY<BIGINT>", items)
    with stored_steps(spark) as materialize:
        roots_df = find_similar_groups(
            items_df,
            F.col("buckets"),
            lambda left, right: F.abs(left - right) <= 50,
            lambda candidates_df: candidates_df.select("node", "sketch"),
            is_similar,
            materialize,
        )
        return dict(roots_df.collect())


@pytest.mark.usefixtures("as_if_huge")
def test_finds_all_edges_in_large_buckets_of_mostly_dissimilar_items(spark):
    rng = random.Random(3)
    items = [
        (node, rng.randrange(2500), [rng.randrange(2), 2 + rng.randrange(40)])
        for node in range(500)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(items, 2)
        if set(a[2]) & set(b[2]) and abs(a[1] - b[1]) <= 3
    ]
    expected = {
        node: root
        for node, root in reference_components(range(500), edges).items()
        if node != root
    }
    assert len(expected) > 100
    assert (
        compute_group_roots(spark, items, lambda left, right: F.abs(left - right) <= 3)
        == expected
    )


def test_large_duplicate_group_needs_one_exact_comparison_per_duplicate(spark):
    comparisons = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda left, right: comparisons.add(1) or True, "boolean")
    assert set(
        compute_group_roots(
            spark, [(node, 0, [1, 2, 3]) for node in range(2000)], counting_udf
        ).values()
    ) == {0}
    assert comparisons.value == 1999


def test_rejected_pairs_are_not_compared_again(spark):
    comparisons = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda left, right: comparisons.add(1) or False, "boolean")
    assert (
        compute_group_roots(
            spark, [(node, 0, [node // 2]) for node in range(40)], counting_udf
        )
        == {}
    )
    assert comparisons.value == 20


def test_finds_all_edges_among_false_positives_without_materializing_all_pairs(
    spark, monkeypatch
):
    row_counts, write_table = [], scratch.write_table

    def write_and_count(df, path):
        written_df = write_table(df, path)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "write_table", write_and_count)
    rng = random.Random(5)
    items = [
        (node, rng.randrange(3000), rng.sample(range(4), rng.choice([1, 3, 3])))
        for node in range(400)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(items, 2)
        if set(a[2]) & set(b[2]) and abs(a[1] - b[1]) <= 3
    ]
    items_df = table(spark, "node BIGINT, sketch INT, buckets ARRAY<BIGINT>", items)
    with stored_steps(spark) as materialize:
        roots_df = find_similar_groups(
            items_df,
            F.col("buckets"),
            lambda left, right: F.lit(True),
            lambda candidates_df: candidates_df.select("node", "sketch"),
            lambda left, right: F.abs(left - right) <= 3,
            materialize,
        )
        actual = dict(roots_df.collect())
    assert actual == {
        node: root
        for node, root in reference_components(range(400), edges).items()
        if node != root
    }
    assert len(actual) > 100 and max(row_counts) <= 3 * len(items)


def test_false_positives_sharing_many_buckets_are_compared_once_except_for_pivots(
    spark,
):
    comparisons = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda left, right: comparisons.add(1) or False, "boolean")
    items = [
        (node, 0, [bucket for bucket in range(4) if 0 <= node - 30 * bucket < 90])
        for node in range(180)
    ]
    pair_count = sum(bool(set(a[2]) & set(b[2])) for a, b in combinations(items, 2))
    assert compute_group_roots(spark, items, counting_udf) == {}
    assert pair_count <= comparisons.value <= pair_count + 4 * 89


def test_ignores_null_buckets(spark):
    items = [(1, 0, [None, 7]), (2, 0, [None, 8]), (3, 0, [8, None])]
    assert compute_group_roots(spark, items, lambda left, right: left == right) == {
        3: 2
    }
