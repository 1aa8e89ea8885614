"""Tests for per-source targets, exponentially tilted sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from metricwatch.llm.mixing import (
    assign_copies,
    assign_cyclic_weights,
    mix_documents,
    word_count,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows, table

DOC_SIZES_SCHEMA = "doc_id BIGINT, source STRING, tokens BIGINT"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def reference_allocation(sizes, weights, total, max_copies):
    """Allocate targets by weight, recursively redistributing the excess from sources that exceed their cap."""
    targets = {
        source: total * weights[source] / sum(weights[other] for other in sizes)
        for source in sizes
    }
    capped = {
        source: max_copies * size
        for source, size in sizes.items()
        if targets[source] > max_copies * size
    }
    uncapped = {source: size for source, size in sizes.items() if source not in capped}
    return (
        capped
        | reference_allocation(
            uncapped, weights, total - sum(capped.values()), max_copies
        )
        if capped
        else targets
    )


@pytest.mark.usefixtures("as_if_huge")
def test_tilted_rates_meet_targets_with_accurate_deterministic_rounding(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + [
        "",
        "B",
        "a",
        "\N{HALFWIDTH WHITE CIRCLE}",
        "\U0001f600",
        None,
    ]
    docs = table(
        spark,
        DOC_SIZES_SCHEMA,
        [
            (doc_id, rng.choice(sources), int(rng.lognormvariate(4, 1.3)))
            for doc_id in range(900)
        ],
    )
    weights = assign_cyclic_weights(docs, [5, 2, 1])
    expected_weights = dict(zip([*sorted(set(sources) - {None}), None], [5, 2, 1] * 3))
    assert dict(weights.collect()) == expected_weights

    mixed_df = assign_copies(docs, weights, F.col("tokens"), scale=1.5)
    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.tokens for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = reference_allocation(
        sizes, expected_weights, 1.5 * sum(sizes.values()), 2
    )
    assert {targets[source] == 2 * size for source, size in sizes.items()} == {
        True,
        False,
    }
    for source, rows in rows_by_source.items():
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            targets[source], abs=0.25
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
    repartitioned_df = assign_copies(
        docs.repartition(3), weights, F.col("tokens"), scale=1.5
    )
    assert collect_rows(repartitioned_df, "doc_id", "copies") == collect_rows(
        mixed_df, "doc_id", "copies"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " "),
        (None, "a", "x y"),
        (3, None, "x"),
        (3, None, "x"),
        (4, "unweighted", "x"),
    ]
    rows += [(5, "a", "word " * 200_000), (6, "empty", "")]
    docs = with_conflicting_columns(
        table(spark, "doc_id BIGINT, source STRING, text STRING", rows),
        "size",
        "copy_no",
        "_lot",
    )
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("a", None), (None, 1.0), ("empty", 9.0), ("absent", 9.0)],
    )
    mixed_df = mix_documents(docs, weights, word_count("text"), scale=10, max_copies=3)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (doc_id, copy_no, "mine") for doc_id in (None, 3, 3, 5) for copy_no in (1, 2, 3)
    )
    assert collect_rows(mixed_df, "doc_id", "copy_no", "size") == expected


def test_handles_empty_input(spark):
    docs = table(spark, DOC_SIZES_SCHEMA)
    assert (
        assign_copies(docs, assign_cyclic_weights(docs, [1]), F.col("tokens")).collect()
        == []
    )
