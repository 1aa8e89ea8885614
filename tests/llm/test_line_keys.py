"""Tests for the blocking keys used to match lines with multiple edits."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from metricwatch.llm.line_keys import build_blocking_keys, deletion_variant_hashes
from metricwatch.llm.rows import stored_steps
from tests.llm.corpus import random_text
from tests.support import table


def test_keys_are_partitioned_by_bucket_and_bounded_per_line_in_large_clusters(spark):
    similar_lines = [
        f"{random_text(0, 40)} {random_text(seed, 3)}" for seed in range(1, 200)
    ]
    texts = [*similar_lines, *[random_text(200, 20)] * 2, "a short line"]
    rows = [(node, text, [node % 2, *range(2, 17)]) for node, text in enumerate(texts)]
    lines = table(spark, "node BIGINT, content STRING, least_hashes ARRAY<INT>", rows)
    with stored_steps(spark) as store:
        (all_keys,), (first_part, second_part) = (
            [
                set(part.collect())
                for part in build_blocking_keys(lines, lines, 0.8, num_parts, store)
            ]
            for num_parts in (1, 2)
        )
    assert first_part and second_part and first_part | second_part == all_keys
    assert not {row.bucket for row in first_part} & {row.bucket for row in second_part}
    keys_by_node = defaultdict(set)
    for node, bucket in all_keys:
        keys_by_node[node].add(bucket)
    assert (
        len(keys_by_node) == len(texts)
        and max(len(keys_by_node[node]) for node in range(len(similar_lines))) <= 3 * 23
    )


@pytest.mark.parametrize("tenths", [5, 8, 10])
def test_emits_one_hash_per_deletion_variant_meeting_min_length(spark, tenths):
    rng, rows = random.Random(1), []
    for _ in range(300):
        tokens = rng.choices(
            ["", "a", "a ", "été ", "漢字 ", "\U0001f600", "longer "],
            k=rng.randrange(9),
        )
        deletions = [
            indices
            for size in range(3)
            for indices in combinations(range(len(tokens)), size)
        ]
        variants = [
            "".join(token for index, token in enumerate(tokens) if index not in indices)
            for indices in deletions
        ]
        rows.append(
            (
                tokens,
                list(
                    {
                        text.rstrip()
                        for text in variants
                        if 10 * len(text) >= tenths * len(variants[0])
                    }
                ),
            )
        )
    keys = [
        deletion_variant_hashes(F.col("pieces"), tenths / 10),
        F.transform("texts", lambda text: F.xxhash64(text)),
    ]
    result_df = table(spark, "pieces ARRAY<STRING>, texts ARRAY<STRING>", rows).select(
        *map(F.sort_array, keys)
    )
    assert all(actual == expected for actual, expected in result_df.collect())
