"""Tests for the subword toxicity classifier on held-out texts. The insults are made-up words."""

import pyarrow as pa
import pytest

from metricwatch.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from metricwatch.llm.words import NON_SPACE_MASK, Words, code_points
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_values

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["grobnitz", "snarflewit", "blörgmunch"]


def make_text_with_insults(seed, *insults):
    return " ".join(
        [random_text(seed, 10 + seed % 50), *insults, random_text(seed + 5000, 10)]
    )


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        make_text_with_insults(doc_id, *[INSULTS[doc_id % 3]] * 2 * (doc_id % 4 == 0))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    return make_documents(spark, [*texts, None]), table(
        spark, LABELS_SCHEMA, [*labels, *labels, (400, 0), (None, 1), (1, None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_hashed_subword_overlap_matches_character_ngram_overlap():
    def extract_subwords(word):
        return {word} | {
            (f"<{word}>"[start : start + n],)
            for n in (3, 4)
            for start in range(len(word) + 3 - n)
        }

    texts = ["idiom", "idióm", "a", "midiom", "i" * 40, "i" * 41]
    word_indices, buckets = Words.split(*code_points(pa.array(texts)), NON_SPACE_MASK)[
        0
    ].subwords(range(3, 5), 40)
    bucket_sets = [set(buckets[word_indices == index]) for index in range(len(texts))]
    assert [len(a & b) for a in bucket_sets for b in bucket_sets] == [
        len(extract_subwords(a) & extract_subwords(b)) for a in texts for b in texts
    ]


def test_classifies_held_out_texts_and_unseen_misspellings(spark, model):
    insults = [*INSULTS, "GROBNITZES!", "snarfflewit", "blörgmunsh", "xgrobnitz"]
    toxic_texts = [
        make_text_with_insults(seed, insult, insult)
        for seed, insult in enumerate(insults * 5, start=1000)
    ]
    scored_df = score_toxicity(
        make_documents(
            spark,
            toxic_texts + [make_text_with_insults(seed) for seed in range(2000, 2200)],
        ),
        model,
    )
    assert collect_sorted_values(scored_df.filter("predicted = 1"), "doc_id") == list(
        range(len(toxic_texts))
    )


def test_training_is_independent_of_partitioning_and_respects_limits(examples, model):
    docs, labels = examples
    assert (
        train_toxicity(docs.repartition(3), labels).embeddings == model.embeddings
    ).all()
    assert (
        len(
            train_toxicity(
                docs, labels, TrainingConfig(max_subwords=7, steps=1)
            ).subwords
        )
        == 7
    )
    assert (
        len(train_toxicity(docs, labels, TrainingConfig(max_examples=3)).subwords) == 0
    )


def test_handles_edge_case_rows(spark, model):
    text_with_toxic_suffix = random_text(1, 100_000) + " grobnitz" * 10_000
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(1, 100_000)),
        (4, text_with_toxic_suffix),
        *[(None, "grobnitz snarflewit")] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "score", "predicted"
    )
    actual = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in actual] == [1, 1, 0, 0, 0, 1]
    assert 0 < actual[2].score == actual[3].score
    filtered_df = drop_toxic(docs, model)
    assert (filtered_df.columns, collect_sorted_values(filtered_df, "doc_id")) == (
        docs.columns,
        [1, 2, 3],
    )


def test_handles_empty_input(spark, model):
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    untrained_model = train_toxicity(
        make_documents(spark, []), table(spark, LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_documents(spark, ["grobnitz"]), untrained_model)
        .first()
        .predicted
        == 0
    )
