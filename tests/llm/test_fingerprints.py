"""Test prefix-hash queries against direct string comparison."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from metricwatch.llm.fingerprints import (
    common_prefix_lengths,
    compare_texts,
    fingerprint,
    spans_equal,
)
from tests.llm.corpus import make_documents, random_text, with_conflicting_columns
from tests.support import table

PAIRS_SCHEMA = "one STRING, other STRING"


def test_span_equality_and_common_prefix_lengths_match_string_comparison(spark):
    rng = random.Random(1)
    left, right = (
        "".join(rng.choices("a\0\U0010ffff", [8, 1, 1], k=size)) for size in (300, 200)
    )
    spans = [
        (rng.randrange(290), rng.randrange(190), rng.randrange(10)) for _ in range(500)
    ]
    queries_df = table(
        spark,
        f"{PAIRS_SCHEMA}, spans ARRAY<STRUCT<a: INT, b: INT, n: INT>>",
        [(left, right, spans)],
    )
    starts = F.transform("spans", lambda span: span.dropFields("n"))
    result = queries_df.select(
        spans_equal("one", "other", F.col("spans")),
        common_prefix_lengths("one", "other", starts),
    ).first()
    assert result[0] == [
        left[a : a + size] == right[b : b + size] for a, b, size in spans
    ]
    assert result[1] == [len(commonprefix([left[a:], right[b:]])) for a, b, _ in spans]


def test_spans_equal_handles_null_empty_and_out_of_bounds_inputs(spark):
    spans = [(0, 0, 3), (-1, 0, 1), (None, 0, 1), None, (2, 2, 0)]
    rows = [
        ("ab", "ab", spans),
        (None, "", [(0, 0, 0)]),
        ("a", "a", None),
        ("a", "a", []),
    ]
    queries_df = table(
        spark, f"{PAIRS_SCHEMA}, spans ARRAY<STRUCT<a: INT, b: INT, n: INT>>", rows
    )
    results = [
        row[0]
        for row in queries_df.select(
            spans_equal("one", "other", F.col("spans"))
        ).collect()
    ]
    assert results == [[False, False, None, None, True], [True], None, []]


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    long_text = random_text(1, 200_000)
    expected = {
        ("abcd", "abxd"): 0.75,
        ("aaaa", "aa"): 0.5,
        (None, ""): 1.0,
        ("", "a"): 0.0,
        ("ab", "ba"): 0.0,
    }
    expected |= {
        (long_text, f"{long_text[:-1]}!"): (len(long_text) - 1) / len(long_text),
        ("é", "é"): 1.0,
    }
    pairs_df = with_conflicting_columns(
        table(spark, PAIRS_SCHEMA, list(expected) * 2), "fingerprint", "others"
    )
    for left, right, result in pairs_df.select(
        "one", "other", compare_texts("one", "other")
    ).collect():
        assert result.others[0].likeness == expected[left, right]
        assert (result.fingerprint == result.others[0].fingerprint) == (
            expected[left, right] == 1
        )


def test_fingerprints_distinguish_texts_that_collide_modulo_a_power_of_two(spark):
    thue_morse = [
        "".join(letters[index.bit_count() % 2] for index in range(4096))
        for letters in ("ab", "ba")
    ]
    texts = [*thue_morse, "", "\0", "\0\0"]
    assert len(
        set(make_documents(spark, texts).select(fingerprint("text")).collect())
    ) == len(texts)
    assert make_documents(spark, []).select(fingerprint("text")).collect() == []
