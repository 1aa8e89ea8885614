"""Tests for content-defined chunking, and for substring deduplication against a sequential reference."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest

from metricwatch.llm.substring_dedup import (
    GEAR_TABLE,
    find_chunk_boundaries,
    dedup_substrings,
    compute_gear_hashes,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import table


def split_into_chunks(text):
    data = text.encode()
    return [data[start:end] for start, end in pairwise(find_chunk_boundaries(data))]


def test_gear_hash_matches_recurrence():
    data, rolling_hash = random_text(1, 50).encode(), 0
    expected = [
        rolling_hash := (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        for byte in data
    ]
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize(
    "text",
    [
        random_text(1, 2000),
        random_text(2, 900, letters="漢字語文書読み\U0001f600").replace(" ", ""),
    ],
)
def test_chunks_respect_character_boundaries_and_insertions_have_local_effect(text):
    chunks = split_into_chunks(text)
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert min(map(len, chunks)) > 16 and 25 < len(text.encode()) / len(chunks) < 45
    for offset in (0, 777, 2000):
        assert (
            len(
                set(chunks)
                - set(split_into_chunks(f"{text[:offset]}inserted{text[offset:]}"))
            )
            <= 3
        )


@pytest.mark.usefixtures("as_if_huge")
def test_dedup_matches_sequential_reference(spark):
    rng = random.Random(4)
    boilerplate = random_text("stock", 12)
    passages = [
        random_text(f"passage {doc_id % 30}", 51) if doc_id < 90 else boilerplate
        for doc_id in range(120)
    ]
    texts = [
        f"{random_text(doc_id, rng.randrange(40))} {passage} {random_text(doc_id + 999, 30)}"
        for doc_id, passage in enumerate(passages)
    ]
    texts = [
        text + f" {random_text('own', 60)}" * 2 * (doc_id == 0)
        for doc_id, text in enumerate(texts)
    ]
    seen, expected = set(), []
    for text in texts:
        flagged_chunks = [
            (chunk in seen or bool(seen.add(chunk)), chunk)
            for chunk in split_into_chunks(text)
        ]
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        expected.append(
            b"".join(
                run for is_duplicate, run in runs if not is_duplicate or len(run) < 150
            ).decode()
        )

    actual = dedup_substrings(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == expected
    assert [row.doc_id for row in actual if row.removed_bytes] == [0, *range(30, 90)]
    assert all(
        len(text) - len(row.text) == row.removed_bytes
        for text, row in zip(texts, actual)
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(5, 200_000)
    accented_text = random_text(6, 80, letters="éàüñßabc")
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, accented_text),
        (None, accented_text),
        (6, random_text(7, 99)),
    ]
    rows += [rows[-1], (7, long_text), (8, long_text[-2000:]), (9, "a" * 100_000)]
    actual = collect_by_id(
        dedup_substrings(
            with_conflicting_columns(
                table(spark, DOCS_SCHEMA, rows), "removed_bytes", "digest"
            )
        )
    )
    assert len(actual.pop(8).text) < 100
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        doc_id: text for doc_id, text in rows if doc_id != 8
    } | {5: ""}
    assert actual[5].removed_spans == [(0, len(accented_text.encode()))]
    assert (actual[1].removed_bytes, actual[1].removed_spans, actual[1].digest) == (
        0,
        [],
        "mine",
    )


def test_handles_empty_input(spark):
    assert dedup_substrings(make_documents(spark, [])).collect() == []
