"""Test Viterbi decoding against brute-force search, and language identification on synthetic languages."""

from itertools import pairwise, product

import numpy as np
import pytest

from metricwatch.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_profiles,
)
from metricwatch.llm.words import lengths_to_offsets
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import table

LABELLED_SCHEMA = "text STRING, lang STRING"
ALPHABETS = {"soft": "aeioulmnrs", "hard": "aeiokptxzs", "cyrillic": "абвгдеклмо"}


def random_language_text(lang, seed, num_words):
    return random_text(seed, num_words, letters=ALPHABETS[lang])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (random_language_text(lang, seed, 100), lang)
        for lang in ALPHABETS
        for seed in range(10)
    ]
    return train_language_profiles(
        table(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "soft"), ("123", "wordless"), ("abc", None)],
        )
    )


def test_viterbi_path_matches_brute_force_search():
    offsets = lengths_to_offsets([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(1).normal(size=(3, offsets[-1]))
    states = viterbi_decode(scores, offsets, 0.7)
    for start, end in pairwise(offsets):

        def score_path(path):
            return scores[list(path), range(start, end)].sum() - 0.7 * sum(
                a != b for a, b in pairwise(path)
            )

        assert tuple(states[start:end]) == max(
            product(range(3), repeat=end - start), key=score_path
        )


def test_identifies_language_of_unseen_texts(spark, profiles):
    assert profiles.languages == ("cyrillic", "hard", "soft")
    rows = [
        (random_language_text(lang, seed, 6).upper(), lang)
        for lang in ALPHABETS
        for seed in range(100, 140)
    ]
    predictions = identify_languages(
        table(spark, LABELLED_SCHEMA, rows), profiles
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_starts_new_span_for_foreign_passage_or_script_change_but_not_isolated_word(
    spark, profiles
):
    parts = [
        f"{random_language_text('soft', 50, 20)} kpxtz {random_language_text('soft', 51, 20)}",
        f"kzx {random_language_text('hard', 52, 9)} kzx",
        "ЯЩ",
    ]
    text = "\U0001f600 " + ". ".join(parts)
    prediction = identify_languages(
        make_documents(spark, ["lemon", text]).coalesce(1), profiles
    ).collect()[1]
    assert [
        (text[span.start : span.end], span.lang) for span in prediction.spans
    ] == list(zip(parts, ALPHABETS))
    assert prediction.lang_pred == "soft" and 0.6 < prediction.score < 0.9


def test_handles_edge_case_rows(spark, profiles):
    non_alphabetic_texts = [
        None,
        "",
        "12 ?!",
        "\N{HEAVY BLACK HEART}\N{VARIATION SELECTOR-16}",
    ]
    texts = [
        *non_alphabetic_texts,
        "漢字",
        "漢字",
        f"{random_language_text('soft', 1, 20_000)} {random_language_text('hard', 2, 30_000)}",
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [(None, text) for text in texts]), "score", "spans"
    )
    *predictions, long_text_prediction = (
        identify_languages(docs_df, profiles)
        .select("lang_pred", "score", "spans")
        .collect()
    )
    assert (
        predictions
        == [("und", 0, [])] * 4
        + [("cyrillic", predictions[-1].score, [(0, 2, "cyrillic")])] * 2
    )
    assert (long_text_prediction.lang_pred, len(long_text_prediction.spans)) == (
        "hard",
        2,
    )


def test_handles_empty_tables(spark, profiles):
    assert identify_languages(make_documents(spark, []), profiles).collect() == []
    assert (
        identify_languages(
            make_documents(spark, ["abc"]),
            train_language_profiles(table(spark, LABELLED_SCHEMA)),
        ).first()[2]
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1"):
        train_language_profiles(
            table(spark, LABELLED_SCHEMA, [("a", "a"), ("b", "b")]), max_languages=1
        )
