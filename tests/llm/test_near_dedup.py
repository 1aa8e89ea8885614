"""Tests for ProbMinHash against exact probability Jaccard similarity and brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricwatch.llm.near_dedup import (
    ProbMinHash,
    drop_near_duplicates,
    find_near_duplicate_clusters,
    probability_jaccard,
    similarity_upper_bound,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_documents,
    replace_words,
    reference_components,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, table


def shingle_weights(text):
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def similarity(x, y):
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x.keys() | y.keys())
        for i in x.keys() & y.keys()
    )


REPEATED_PHRASE = f" {random_text(9, 6)}"
PAIRS = [
    (random_text(1, 80), replace_words(random_text(1, 80), 40)),
    (
        random_text(1, 30) + REPEATED_PHRASE * 12,
        random_text(2, 30) + REPEATED_PHRASE * 3,
    ),
    (REPEATED_PHRASE * 5, REPEATED_PHRASE * 50),
    ("two words", "Two\nWORDS"),
    (random_text(1, 20), random_text(2, 20)),
]


@pytest.mark.parametrize("pair", PAIRS)
def test_signature_collision_rate_approximates_exact_similarity(pair):
    hasher = ProbMinHash(bands=1000, band_rows=4)
    expected = similarity(*map(shingle_weights, pair))
    shingles = hasher.shingles(pa.array(pair))
    assert probability_jaccard(*shingles.of(0), *shingles.of(1)) == pytest.approx(
        expected
    )
    left, right = hasher.signatures(shingles)
    assert (left == right).mean() == pytest.approx(expected, abs=0.025)


def test_signature_is_independent_of_other_texts_in_batch():
    hasher = ProbMinHash()
    texts = ["one", "", random_text(1, 3000), "a b c d", random_text(2, 9)]
    batch_signatures = hasher.signatures(hasher.shingles(pa.array(texts)))
    for text, signature in zip(texts, batch_signatures):
        assert (
            hasher.signatures(hasher.shingles(pa.array([text])))[0] == signature
        ).all()


def test_similarity_upper_bound_holds_and_is_tight_for_near_duplicates(spark):
    edited_pairs = [
        (random_text(1, 150), replace_words(random_text(1, 150), *range(10, end, 10)))
        for end in (20, 40, 60)
    ]
    pairs = [
        *edited_pairs,
        *PAIRS,
        *[(random_text(3, 85), random_text(3, size)) for size in (10, 80, 95, 400)],
    ]
    sketches = [
        pa.record_batch(ProbMinHash().summarise(pa.array(texts))).to_struct_array()
        for texts in zip(*pairs)
    ]
    sketches_df = spark.createDataFrame(pa.table(sketches, ["one", "other"]))
    bounds = sketches_df.select(
        similarity_upper_bound(F.col("one"), F.col("other"))
    ).collect()
    slack = [
        bound - similarity(*map(shingle_weights, pair))
        for (bound,), pair in zip(bounds, pairs)
    ]
    assert min(slack) > -1e-9 and max(slack[: len(edited_pairs)]) < 0.06


@pytest.mark.usefixtures("as_if_huge")
def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    passage = random_text("shared", 70)
    texts = [
        replace_words(
            random_text(rng.randrange(25), 70), *rng.sample(range(70), rng.randrange(3))
        )
        for _ in range(120)
    ]
    texts += [f"{passage} {random_text(size + 99, size)}" for size in range(1, 25, 2)]
    weights = [shingle_weights(text) for text in texts]
    links = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if similarity(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    roots = reference_components(range(len(texts)), links)
    cluster_sizes = Counter(roots.values())
    assert 25 < len(cluster_sizes) < len(set(texts))
    expected = Counter(
        (doc_id, root, cluster_sizes[root], doc_id == root)
        for doc_id, root in roots.items()
    )
    assert (
        collect_rows(find_near_duplicate_clusters(make_documents(spark, texts)))
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(5, 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "a b"),
        (None, "A  b"),
        (6, "twice"),
        (6, "twice"),
    ]
    rows += [
        (7, long_text),
        (8, replace_words(long_text, 149_000)),
        (9, random_text(5, 40)),
        (10, random_text(5, 49)),
        (11, random_text(6, 40)),
    ]
    rows += [(12, random_text(6, 50)), (13, long_text[: len(long_text) // 2])]
    rows += [
        (doc_id, random_text(doc_id, 50) + REPEATED_PHRASE * 300) for doc_id in (14, 15)
    ]
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows), "keep", "class_id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_by_id(deduped_df)) == {
        1,
        2,
        3,
        4,
        None,
        6,
        7,
        9,
        11,
        12,
        13,
        14,
        15,
    }


def test_empty_input_has_no_clusters(spark):
    assert find_near_duplicate_clusters(make_documents(spark, [])).collect() == []
