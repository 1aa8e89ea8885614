"""Tests for fuzzy line deduplication, covering reference implementations and edge cases."""

import random
from itertools import combinations
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from metricwatch.llm.line_dedup import (
    alignment_edit_bound,
    word_block_mask,
    reverse_if_changes_late,
    dedup_lines,
    strip_common_affixes,
    fingerprint_lines,
    has_edit_similarity,
    normalise_line,
    substitution_edit_bound,
)
from metricwatch.sources import scratch
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_documents,
    replace_words,
    reference_components,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, table


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def are_similar(left, right):
    return edit_distance(left, right) * 5 <= max(len(left), len(right))


def brute_force_links(docs):
    pairs = docs.crossJoin(docs.toDF("other_id", "other")).filter("doc_id < other_id")
    links = pairs.filter(
        "5 * levenshtein(text, other) <= greatest(length(text), length(other))"
    )
    return set(map(tuple, links.select("doc_id", "other_id").collect()))


def compute_sketches(spark, lines):
    keyed_df = make_documents(spark, lines).select(
        F.struct("doc_id").alias("doc"), "text"
    )
    return [
        row.sketch[1:]
        for row in fingerprint_lines(keyed_df, 4, 12).orderBy("doc").collect()
    ]


def test_normalises_case_punctuation_and_whitespace(spark):
    expected = {
        "  Hello,   (World)!\r": "hello world",
        "ÉTÉ\t42": "été 42",
        " --- ": "---",
        " \t": "",
        "漢字。": "漢字",
    }
    assert (
        dict(
            make_documents(spark, expected)
            .select("text", normalise_line(F.col("text")))
            .collect()
        )
        == expected
    )


def test_fingerprint_bits_are_majority_vote_of_block_word_hashes(spark):
    lines = ["a an the", *(random_text(size, size) for size in (1, 2, 7, 40, 1500))]
    columns = [
        "text",
        word_block_mask(F.col("text")),
        *[F.xxhash64(F.lit(part), "text") for part in range(4)],
    ]
    for line, (usable_mask, *parts) in zip(lines, compute_sketches(spark, lines)):
        words = (
            make_documents(spark, {word for word in line.split() if len(word) > 3})
            .select(*columns)
            .collect()
        )
        for bit in range(48):
            block_words = [
                (word, hashes)
                for word, block_mask, *hashes in words
                if block_mask >> bit // 8 * 8 & 1
            ]
            assert usable_mask >> bit // 8 & 1 == (
                sum(len(word) for word, _ in block_words) >= 12
            )
            for index, part in enumerate(parts):
                assert part >> bit & 1 == (
                    2 * sum(hashes[index] >> bit & 1 for _, hashes in block_words)
                    > len(block_words)
                )


def test_single_word_edits_have_high_recall_and_no_false_positives(spark):
    originals = [random_text(seed, 12 + seed % 30) for seed in range(300)]
    actual = dedup_lines(
        make_documents(
            spark, [f"{line}\n{replace_words(line, 5)}" for line in originals]
        )
    ).collect()
    assert {tuple(row.removed_lines) for row in actual} <= {(), (1,)}
    assert sum(len(row.removed_lines) for row in actual) >= 0.97 * len(originals)


def test_edit_similarity_is_exact_for_shifted_text(spark):
    base = random_text(1, 60)
    pairs = [
        ("abcde", "abcdx"),
        ("abcd", "abcx"),
        ("", ""),
        ("ééééé", "éééé"),
        (base, random_text(2, 60)),
    ]
    pairs += [
        (base, "x" * prefix_length + base)
        for prefix_length in (1, len(base) // 4, len(base) // 4 + 1)
    ]
    pairs_df = table(spark, "one STRING, other STRING", pairs)
    actual = pairs_df.select(
        "*", has_edit_similarity(F.col("one"), F.col("other"), 0.8)
    ).collect()
    assert [is_similar for *_, is_similar in actual] == [
        are_similar(left, right) for left, right, _ in actual
    ]


def test_strips_common_prefix_and_suffix(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("aé漢", k=rng.randrange(6))) for _ in range(600)]
    pairs = [
        *zip(texts[::2], texts[1::2]),
        ("a" * 16_384, "a" * 16_383),
        ("b" + "a" * 16_383, "a" * 16_384),
    ]
    pairs_df = table(spark, "one STRING, other STRING", pairs)
    for *pair, stripped in pairs_df.select(
        "*", strip_common_affixes(F.col("one"), F.col("other"))
    ).collect():
        reversed_tails = [text[len(commonprefix(pair)) :][::-1] for text in pair]
        assert stripped == [
            text[len(commonprefix(reversed_tails)) :][::-1] for text in reversed_tails
        ]


def test_edit_similarity_is_exact_for_lines_with_shared_passage(spark):
    rng = random.Random(7)
    passage = random_text(1, 50)

    def make_line():
        return f"{random_text(rng.random(), rng.choice([0, 4, 9]))} {passage} {random_text(rng.random(), rng.choice([0, 9, 14]))}"

    pairs_df = table(
        spark,
        "one STRING, other STRING",
        [(make_line().strip(), make_line().strip()) for _ in range(300)],
    )
    expected = F.expr(
        "5 * levenshtein(one, other) <= greatest(length(one), length(other))"
    )
    results = pairs_df.select(
        expected, has_edit_similarity(F.col("one"), F.col("other"), 0.8)
    ).collect()
    assert set(map(tuple, results)) == {(True, True), (False, False)}


def test_substitution_bound_never_underestimates_edit_distance(spark):
    rng = random.Random(8)
    texts = [
        " ".join(rng.choices(["", "a", "bb", "été", "漢字"], k=rng.randrange(4)))
        for _ in range(1000)
    ]
    pairs_df = table(
        spark,
        "one STRING, other STRING",
        [("the cat sat", "the horse sat"), *zip(texts[::2], texts[1::2])],
    )
    actual = pairs_df.select(
        "*", substitution_edit_bound(F.col("one"), F.col("other"))
    ).collect()
    assert ("the cat sat", "the horse sat", 5) in actual
    for left, right, edits in actual:
        assert (
            edits >= edit_distance(left, right)
            if left.count(" ") == right.count(" ")
            else edits is None
        )


def test_reverses_texts_that_differ_near_the_end(spark):
    expected = {
        "x b c d é": ["x b c d é", "a b c d é"],
        "a b c ü y": ["y ü c b a", "é d c b a"],
    }
    expected |= {"a b c d é": ["a b c d é"] * 2}
    left, right = F.col("text"), F.lit("a b c d é")
    words = F.split(left, " ")
    oriented_pair = reverse_if_changes_late(
        left, right, words, F.array_except(words, F.split(right, " "))
    )
    assert (
        dict(make_documents(spark, expected).select("text", oriented_pair).collect())
        == expected
    )


def compute_aligned_edits(spark, pairs):
    pairs_df = table(spark, "one STRING, other STRING", pairs)
    return pairs_df.select(
        "*", alignment_edit_bound(F.col("one"), F.col("other"))
    ).collect()


def test_alignment_bound_never_underestimates_edit_distance(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(["", "a", "bb", "été", "漢字"], k=rng.randrange(12)))
        for _ in range(1000)
    ]
    actual = compute_aligned_edits(spark, list(zip(texts[::2], texts[1::2])))
    assert all(edits >= edit_distance(left, right) for left, right, edits in actual)


def test_alignment_bound_is_exact_for_insertions_and_deletions(spark):
    head = random_text(1, 5000)
    extra = random_text(2, 10)
    tail = random_text(3, 5000)
    short = f"{head} {tail}"
    long = f"{head} {extra} {tail}"
    pairs = [
        (short, long),
        (long, short),
        (short, f"{short} {extra}"),
        (f"{extra} {short}", short),
        (long, long),
    ]
    assert all(
        edits == abs(len(left) - len(right))
        for left, right, edits in compute_aligned_edits(spark, pairs)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    lines = [
        replace_words(
            random_text(rng.randrange(12), 25), *rng.sample(range(25), rng.randrange(3))
        )
        for _ in range(120)
    ]
    lines += [" ".join(reversed(line.split())) for line in lines[:6]]
    sketches = compute_sketches(spark, lines)

    def has_matching_block(left, right):
        blocks = [block for block in range(6) if (left[0] & right[0]) >> block & 1]
        return any(
            all((a ^ b) >> 8 * block & 255 == 0 for a, b in zip(left[1:], right[1:]))
            for block in blocks
        )

    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if has_matching_block(sketches[a], sketches[b])
    ]
    links = brute_force_links(make_documents(spark, lines))
    retained_ids = set(reference_components(range(len(lines)), links).values())
    assert len(retained_ids) < len(set(lines)) and set(candidate_pairs) - links

    starts = range(0, len(lines), 3)
    result_df = dedup_lines(
        make_documents(spark, ["\n".join(lines[start : start + 3]) for start in starts])
    )
    expected = [
        "\n".join(
            lines[line_id]
            for line_id in range(start, start + 3)
            if line_id in retained_ids
        )
        for start in starts
    ]
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == expected
    assert "Python" not in get_physical_plan(result_df)


def test_dedup_matches_brute_force_for_lines_with_multiple_edits(spark):
    rng, lines = random.Random(3), []
    for seed, size in enumerate([5, 8, 12, 18, 30, 60] * 15 + [200] * 3):
        words = random_text(seed, size).split()
        for index in rng.sample(range(size), round(size * rng.uniform(0.12, 0.24))):
            words[index] = rng.choice(
                [
                    "",
                    random_text(rng.random(), 1),
                    f"{words[index]} {random_text(rng.random(), 1)}",
                ]
            )
        lines += [random_text(seed, size), " ".join(filter(None, words))]
    lines += ["maintenance", "maintainance", "page 1 of 23", "page 7 of 25"]
    docs = make_documents(spark, lines)
    components = reference_components(range(len(lines)), brute_force_links(docs))
    expected = {line_id for line_id, root in components.items() if line_id != root}
    assert len(expected) > 60
    assert {
        row.doc_id for row in dedup_lines(docs).collect() if row.removed_lines
    } == expected


def test_deduplicates_large_cluster_and_keeps_lines_sharing_only_boilerplate(spark):
    rng = random.Random(4)
    original = random_text(1, 60)
    near_duplicates = [
        replace_words(original, *rng.sample(range(60), 8)) for _ in range(100)
    ]
    distinct_lines = [
        f"{random_text(seed, 30)} {random_text(2, 10)}" for seed in range(10, 110)
    ]
    actual = dedup_lines(
        make_documents(spark, [original, *near_duplicates, *distinct_lines])
    ).collect()
    assert {row.doc_id for row in actual if row.removed_lines} == set(range(1, 101))


def test_multi_pass_dedup_finds_all_duplicates_and_frees_scratch_space(
    spark, tmp_path, monkeypatch
):
    disk_usage, write_table = [], scratch.write_table

    def write_and_record_usage(df, path):
        stored = write_table(df, path)
        disk_usage.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )
        return stored

    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(scratch, "write_table", write_and_record_usage)
    originals = [random_text(seed, 30) for seed in range(2000)]
    result_df = dedup_lines(
        make_documents(
            spark,
            [*originals, *(replace_words(line, 3, 14, 25) for line in originals[:50])],
        ),
        passes=2,
    )
    assert {row.doc_id for row in result_df.collect() if row.removed_lines} == set(
        range(2000, 2050)
    )
    assert disk_usage[-1] < 0.6 * max(disk_usage)


def test_finds_duplicates_with_more_passes_than_blocks(spark):
    docs = make_documents(
        spark,
        [random_text(1, 30), random_text(2, 30), replace_words(random_text(1, 30), 5)],
    )
    assert [
        row.doc_id for row in dedup_lines(docs, passes=7).collect() if row.removed_lines
    ] == [2]


def test_handles_edge_case_rows(spark):
    long_line = random_text(5, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "Top line\n\nown\nTOP  line!"),
        (None, "own"),
        (5, "top line"),
    ]
    rows += [(6, "twice"), (6, "twice"), (7, long_line), (8, f"{long_line}x\nend")]
    actual = collect_by_id(
        dedup_lines(
            with_conflicting_columns(
                table(spark, DOCS_SCHEMA, rows), "n_lines", "line_no"
            )
        )
    )
    expected = {
        1: None,
        2: "",
        3: "\n \n",
        4: "Top line\n",
        None: "own",
        5: "",
        6: "twice",
        7: long_line,
        8: "end",
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert (
        actual[4].n_lines,
        actual[4].removed_lines,
        actual[1].n_lines,
        actual[1].removed_lines,
    ) == (4, [2, 3], 0, [])
    assert {actual[4].line_no, actual[4].doc, actual[4]._key} == {"mine"}


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        dedup_lines(make_documents(spark, []), block_bytes=0)
