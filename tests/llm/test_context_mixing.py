"""Test the context-mixing model's probability normalization and its scoring of unseen texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from metricwatch.llm import context_counts
from metricwatch.llm.bit_predictors import (
    ContextEncoder,
    NibbleEvents,
    PredictionTable,
    get_cell_predictions,
    build_prediction_rows,
    find_key_indices,
)
from metricwatch.llm.context_counts import Shard, ShardLookup, read_chunks
from metricwatch.llm.context_mixing import Mixer, score_texts, train_context_mixing
from metricwatch.llm.rows import stored_steps
from metricwatch.llm.unigrams import compute_unigram_scores
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import get_physical_plan, table

VOCABULARY = random_words("vocabulary", 200)


def random_sentence(seed, num_pairs=50):
    """Generate a list of words by sampling from a fixed set of bigrams."""
    starts = random.Random(seed).choices(range(0, 200, 2), k=num_pairs)
    return [word for start in starts for word in VOCABULARY[start : start + 2]]


@pytest.fixture(scope="module")
def model(spark):
    texts = [None, "", *(" ".join(random_sentence(seed)) for seed in range(400))]
    return train_context_mixing(make_documents(spark, texts), max_table_bits=14)


def test_nibble_probabilities_sum_to_one(model):
    events = model.contexts.events(
        pa.array([" ".join(random_sentence(1000, 3)), "Ünseen \U0001f600"])
    )
    total, predictors = 0, PredictionTable(model.rows)
    for nibble in range(16):
        nibble_events = NibbleEvents(events.cells & ~15 | nibble, *events[1:])
        (cells,) = Mixer(model.weights).read(nibble_events, predictors, learn=False)
        total += 2 ** -model.costs[cells].sum(axis=0)
    assert total == pytest.approx(np.ones(len(events.places)))


def test_online_learning_reduces_code_length(model):
    events = model.contexts.events(pa.array([" ".join(random_sentence(1000, 10_000))]))
    untrained_mixer = Mixer(np.zeros_like(model.weights))
    costs = [
        model.costs[cells].mean()
        for cells in untrained_mixer.read(
            events, PredictionTable(model.rows), learn=True
        )
    ]
    assert costs[0] == pytest.approx(1) and costs[-1] < 0.15


def test_unseen_text_scores_near_its_entropy_and_better_than_shuffled_or_random_text(
    spark, model
):
    unseen_words = random_sentence(1000, 500)
    texts = [
        " ".join(unseen_words),
        " ".join(random.Random(1).sample(unseen_words, len(unseen_words))),
        random_text(1, 1000),
    ]
    fluent, shuffled, noise = (
        score_texts(make_documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert 500 * math.log10(100) < -fluent.score < 1.3 * 500 * math.log10(100)
    assert 1.5 * fluent.bits_per_byte < shuffled.bits_per_byte < noise.bits_per_byte
    assert fluent.bits_per_byte == pytest.approx(
        -fluent.score / math.log10(2) / (len(texts[0]) + 1)
    )


def test_scores_are_independent_of_broadcast_context_count(spark):
    seen_text = random_text(1, 5000)
    train_df = make_documents(spark, [f"{seen_text} {seen_text}"])
    docs_df = make_documents(spark, [seen_text, random_text(2, 100)])
    partial_broadcast_scores, full_broadcast_scores = (
        [
            row.bits_per_byte
            for row in score_texts(docs_df, trained_model).orderBy("doc_id").collect()
        ]
        for trained_model in (
            train_context_mixing(train_df, max_table_bits=bits) for bits in (10, 18)
        )
    )
    assert partial_broadcast_scores == pytest.approx(full_broadcast_scores, rel=1e-6)
    assert partial_broadcast_scores[0] < 1 < partial_broadcast_scores[1]


def test_stores_exact_counts_per_context(model):
    texts = pa.array(
        ["", "", *(" ".join(random_sentence(seed)) for seed in range(400))]
    )
    shard = Shard.summed(model.counts.table.select("cells", "counts").collect())
    expected = Counter(model.contexts.keyed_events(texts).cells.ravel().tolist())
    assert dict(zip(shard.cells.tolist(), shard.counts.tolist())) == expected
    counts = np.array(
        [
            [expected[16 * key + nibble] for nibble in range(16)]
            for key in shard.keys.tolist()
        ]
    )
    assert all(
        (shard.rows(left_out)[:-1] == build_prediction_rows(counts, left_out)).all()
        for left_out in (0, 1)
    )


def test_chunk_receives_predictions_only_for_observed_nibbles(spark):
    text = random_text(1, 300)
    docs_df = make_documents(spark, [text])
    trained_model = train_context_mixing(docs_df, max_table_bits=4)
    with stored_steps(spark) as materialize:
        chunks_df = trained_model.counts.with_opinions(
            docs_df.withColumnRenamed("doc_id", "id"),
            trained_model.contexts,
            0,
            materialize,
        )
        ((_, predictions),) = read_chunks(chunks_df.toArrow().to_batches())
    shard = Shard.summed(trained_model.counts.table.select("cells", "counts").collect())
    rare_cells = shard.cells[
        ~np.isin(shard.cells >> 4, trained_model.contexts.frequent)
    ]
    cells = (
        np.searchsorted(shard.keys, rare_cells >> 4) << 4
        | rare_cells.view(np.int64) & 15
    )
    full_table = PredictionTable(shard.rows(0))
    expected = np.column_stack(
        [full_table.opinions(cells[None])[0].T, full_table.confidence(cells)]
    )
    assert len(rare_cells) > 1000 and sorted(predictions.tolist()) == sorted(
        expected.tolist()
    )


@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_frequent_context_lookup_handles_keys_with_same_leading_bits(size):
    rng = random.Random(size)
    keys = list(
        {
            0,
            2**60 - 1,
            *range(2**40, 2**40 + 50),
            *(rng.getrandbits(60) for _ in range(30_000)),
        }
    )
    slot_by_key = {key: slot for slot, key in enumerate(sorted(rng.sample(keys, size)))}
    encoder = ContextEncoder(tuple(range(256)), np.array(list(slot_by_key), np.uint64))
    slots, rare_indices = encoder.slots(
        np.array([16 * key + rng.randrange(16) for key in keys], np.uint64)
    )
    assert slots.tolist() == [slot_by_key.get(key, size) for key in keys]
    assert rare_indices.tolist() == [
        index for index, key in enumerate(keys) if key not in slot_by_key
    ]


def test_sorts_only_rare_context_cells(spark, model, monkeypatch):
    sorted_cells = []
    listed_cells = context_counts.listed_cells
    monkeypatch.setattr(
        context_counts,
        "listed_cells",
        lambda cells: sorted_cells.extend(cells) or listed_cells(cells),
    )
    texts = pa.array([" ".join(random_sentence(1)), random_text(1, 5)])
    (chunk,) = context_counts._serialize_chunks(
        [pa.record_batch({"text": texts, "id": [0, 1]})]
    )
    chunks = [pa.record_batch({"chunk": [0], "data": chunk["data"]})]
    list(
        context_counts._build_lookup_requests(
            chunks, spark.sparkContext.broadcast(model.contexts), model.counts.shards
        )
    )
    cells = model.contexts.keyed_events(texts).cells.ravel()
    rare_cells = cells[~np.isin(cells >> 4, model.contexts.frequent)]
    assert 0 < len(rare_cells) < len(cells) / 2 and sorted(sorted_cells) == sorted(
        rare_cells
    )


def test_multi_pass_counts_and_scores_match_single_pass(spark, model):
    texts = [None, "", *(" ".join(random_sentence(seed)) for seed in range(400))]
    multi_pass_model = train_context_mixing(
        make_documents(spark, texts), max_table_bits=8, passes=3
    )
    expected, actual = (
        Shard.summed(trained_model.counts.table.select("cells", "counts").collect())
        for trained_model in (model, multi_pass_model)
    )
    assert np.array_equal(expected.cells, actual.cells) and np.array_equal(
        expected.counts, actual.counts
    )
    docs_df = make_documents(spark, [*texts[:9], texts[8], random_text(1, 50)])
    single_pass_rows, multi_pass_rows = (
        score_texts(docs_df, multi_pass_model, passes=passes)
        .orderBy("doc_id")
        .collect()
        for passes in (1, 2)
    )
    assert (
        single_pass_rows == multi_pass_rows
        and single_pass_rows[8].bits_per_byte < 1 < single_pass_rows[-1].bits_per_byte
    )
    with pytest.raises(ValueError):
        score_texts(docs_df, multi_pass_model, passes=0)


def test_stored_counts_are_smaller_than_raw_keys_and_not_reshuffled(spark, model):
    count_rows = model.counts.table.select("cells", "counts").collect()
    assert sum(len(cells) + len(counts) for cells, counts in count_rows) < 7 * len(
        Shard.summed(count_rows).cells
    )
    docs_df = make_documents(spark, [random_text(1, 50)]).withColumnRenamed(
        "doc_id", "id"
    )
    with stored_steps(spark) as materialize:
        plan = get_physical_plan(
            model.counts.with_opinions(docs_df, model.contexts, 0, materialize)
        )
    assert (
        "Bucketed: true" in plan and plan.count("Exchange hashpartitioning(shard") == 1
    )
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if catalog_table.name.startswith("metricwatch_")
    ]


@pytest.mark.parametrize("left_out", [0, 1])
def test_shard_lookup_matches_prediction_rows_for_seen_and_unseen_nibbles_and_keys(
    model, left_out
):
    count_rows = model.counts.table.select("cells", "counts").collect()
    shard = Shard.summed(count_rows)
    cells = (
        np.append(shard.keys, shard.keys[:9] + 1)[:, None] << 4
        | np.arange(16, dtype=np.uint64)
    ).ravel()
    expected = get_cell_predictions(
        shard.rows(left_out), find_key_indices(shard.keys, cells >> 4), cells
    )
    assert np.array_equal(ShardLookup(count_rows, left_out).opinions(cells), expected)
    assert not ShardLookup([], left_out).opinions(cells).any()


def test_handles_edge_case_rows(spark, model):
    short_text = " ".join(random_sentence(1, 2))
    long_text = " ".join(random_sentence(2, 40_000))
    texts = [
        None,
        "",
        " \t\n",
        short_text,
        short_text,
        f" {short_text.upper().replace(' ', chr(9) * 2)}\r",
        long_text,
        long_text * 2,
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, list(enumerate(texts))), "score"
    ).coalesce(1)
    scores = [
        row.score for row in score_texts(docs_df, model).orderBy("doc_id").collect()
    ]
    assert (
        0 > scores[0] == scores[1] == scores[2] and scores[3] == scores[4] == scores[5]
    )
    assert scores[7] == pytest.approx(2 * scores[6], rel=0.01)


def test_handles_empty_tables(spark, model):
    empty_df = make_documents(spark, [])
    assert (
        score_texts(empty_df, model).collect()
        == compute_unigram_scores(empty_df, empty_df).collect()
        == []
    )
    untrained_scores_df = score_texts(
        make_documents(spark, [""]), train_context_mixing(empty_df)
    )
    assert untrained_scores_df.first().bits_per_byte == pytest.approx(4)
    assert compute_unigram_scores(make_documents(spark, ["a b"]), empty_df).first()[
        1:
    ] == (3, 0, 0, pytest.approx(0))


@pytest.mark.parametrize("broadcast_tokens", [0, 2, 100])
def test_unigram_scores_are_independent_of_broadcast_token_count(
    spark, broadcast_tokens
):
    train_df = make_documents(spark, ["a A\ta b", None, "É b a"])
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [(None, "A é É b")] * 2 + [(1, None)]),
        "n_known",
        "rare",
    )
    result_df = compute_unigram_scores(
        docs_df, train_df, broadcast_tokens=broadcast_tokens
    ).orderBy("doc_id")

    def expected_score(*counts):
        return pytest.approx(
            sum(math.log10((count + 0.1) / (10 + 0.1 * 5)) for count in counts)
        )

    expected = [(5, 4, 10, expected_score(4, 0, 1, 2, 3), "mine")] * 2 + [
        (1, 1, 10, expected_score(3), "mine")
    ]
    assert (
        result_df.select(
            "n_tokens", "n_known", "train_tokens", "base_score", "rare"
        ).collect()
        == expected
    )
