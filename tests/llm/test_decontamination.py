"""Test benchmark contamination detection against a brute-force n-gram search."""

import random

import pytest

from metricwatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, table, collect_sorted_values

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize("automaton_bytes", [10_000, 100])
def test_hits_match_brute_force_ngram_search(spark, automaton_bytes):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.choice([0, 3, 4, 5, 9])) for _ in range(15)]
    texts = [rng.choices("abcde", k=rng.randrange(90)) for _ in range(60)]
    benchmark_df = table(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    result_df = find_contamination(
        make_documents(spark, map(" ".join, texts)),
        benchmark_df,
        4,
        automaton_bytes=automaton_bytes,
    )
    ngrams = [
        (item_id, tokens[start : start + 4])
        for item_id, tokens in enumerate(items)
        for start in range(max(len(tokens) - 3, 1))
        if tokens
    ]
    for row in result_df.collect():
        words = texts[row.doc_id]
        hits = [
            (item_id, start, ngram)
            for item_id, ngram in ngrams
            for start in range(len(words))
            if words[start:][: len(ngram)] == ngram
        ]
        assert row.n_words == len(words)
        assert row.n_hit == len(
            {start + offset for _, start, ngram in hits for offset in range(len(ngram))}
        )
        assert row.item_ids == sorted({str(item_id) for item_id, *_ in hits})


def test_question_and_answer_match_offsets_refer_to_original_text(spark):
    # The benchmark item is synthetic.
    benchmark_df = table(
        spark,
        "item_id STRING, question STRING, answer STRING",
        [("q1", "Who ate the crème?", "The cat")],
    )
    text = "\U0001f600 Quiz:  WHO ate -- the\ncrème? Not the cats, but the_cat."
    result_df = find_contamination(
        make_documents(spark, [text]),
        benchmark_df,
        item_text_cols=["question", "answer"],
    )
    assert [text[match.start : match.end] for match in result_df.first().matches] == [
        "WHO ate -- the\ncrème",
        "the_cat",
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_rows(spark):
    item_text = random_text(1, 12)
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(1, item_text), (1, item_text), (2, None), (3, "?!"), (None, "no id")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "No ID"),
        (4, f"{random_text(2, 200_000)} {item_text}"),
        (None, item_text),
        (None, item_text),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "matches", "_matches", "n_hit"
    )
    result_df = (
        find_contamination(docs_df, benchmark_df)
        .orderBy("doc_id")
        .select("n_words", "n_hit", "item_ids", "_matches")
    )
    expected = (
        [(12, 12, ["1"])] * 2 + [(0, 0, [])] * 2 + [(2, 2, []), (200_012, 12, ["1"])]
    )
    assert result_df.collect() == [(*row, "mine") for row in expected]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        clean_df.columns,
        collect_sorted_values(clean_df, "doc_id"),
        clean_df.first().n_hit,
    ) == (docs_df.columns, [1, 2], "mine")


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert find_contamination(
        make_documents(spark, ["a b"]), table(spark, ITEMS_SCHEMA)
    ).first()[2:] == (2, [], 0, [])
