"""Exact and near-duplicate line removal using only built-in Spark functions.

Lines are fingerprinted with SimHash (Charikar, 2002) and bucketed by fingerprint block, as in Manku et al.,
"Detecting Near-Duplicates for Web Crawling" (2007). The projection is sparse: in each of two rounds, a word is
hashed to one of three blocks and votes only on that block's bits. A word substitution therefore changes at most
four of the six blocks, so by the pigeonhole principle the two lines still share a bucket. Lines with more edits
are matched on the keys from ``build_blocking_keys``, which generates more keys for longer lines.
"""

import string
from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.buckets import (
    find_groups_in_buckets,
    filter_shared_buckets,
    with_roots,
)
from metricwatch.llm.line_keys import build_blocking_keys
from metricwatch.llm.rows import (
    join_to_documents,
    bitwise_or,
    deduplicate_documents,
    document_key,
    find_duplicates_after_first,
    let,
    stacked,
    stored_steps,
)
from metricwatch.operators.sizes import estimate_size_bytes
from metricwatch.sources.scratch import materialize

_DEALS, _BLOCKS_PER_DEAL = 2, 3
_NUM_BLOCKS = _DEALS * _BLOCKS_PER_DEAL

# A fingerprint is stored in parts, each of which holds one byte of every block.
_LOW_BIT_OF_EACH_BYTE = sum(1 << 8 * block for block in range(_NUM_BLOCKS))

# Shorter words are excluded from the SimHash: they are mostly stop words, which make unrelated lines look similar.
_MIN_WORD_BYTES = 4

# Skip pairs whose normalised Hamming distance exceeds this threshold. The distance is about 0.5 for
# unrelated lines and about 0.25 for lines with a quarter of their words replaced.
_MAX_DIFFERING_SHARE = 0.36

# The search takes one more pass each time the stored fingerprints double beyond this size.
_SINGLE_PASS_BYTES = 8 << 20

# Edit distance takes quadratic time, so lines are first compared in short chunks.
_PIECE_CHARS = (128, 2048, 16_384)

# Initial and maximum number of words an alignment looks ahead for the end of an edit. The window grows with the edit.
_FIRST_LOOKAHEAD, _MAX_LOOKAHEAD = 16, 256

# Matches a character other than a space, letter or digit, and everything up to the next word. The leading
# ASCII class lets most characters skip the much slower Unicode class check.
_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
_PUNCTUATION_PATTERN = (
    f"[^ {string.ascii_lowercase}](?<![{_WORD_CHARACTERS}])[^{_WORD_CHARACTERS}]*"
)


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    block_bytes: int = 4,
    min_block_text: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
    passes: int | None = None,
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence in each group by document id and line number.

    Texts are split on line feeds and lines are compared after ``normalise_line``. Two lines match if they share a
    fingerprint block or a key from ``build_blocking_keys``, and their edit similarity (1 - edit distance / longer
    length) is at least ``min_similarity``. Matches are transitive, and identical lines always match. The search is
    designed for whole-word edits down to a similarity of 0.8, and can miss lines with a typo in most words. Each
    block has ``block_bytes`` bytes. A block whose words total fewer than ``min_block_text`` bytes carries too
    little information and is ignored.

    The keys are partitioned across ``passes`` search passes. More passes reduce peak disk usage without changing
    the result. By default the number of passes grows with the corpus.

    Returns the documents with their remaining text, ``n_lines`` and the zero-based ``removed_lines``, replacing
    input columns of the same name. Blank lines are kept, null and empty texts are unchanged and have zero lines,
    and a text with all its lines removed becomes empty. Null ids sort first. Rows with the same id and text are
    treated as one document and returned once.
    """
    if not 0 < min_similarity <= 1 or min(block_bytes, min_block_text) < 1:
        raise ValueError(
            "min_similarity must lie in (0, 1], and the sizes of blocks must be positive"
        )
    if passes is not None and passes < 1:
        raise ValueError("the search takes at least one pass")
    docs = deduplicate_documents(docs, id_col, text_col)
    doc_key = document_key(id_col, text_col)
    texts = docs.select(doc_key.alias("doc"), F.col(text_col).alias("text"))
    with stored_steps(docs.sparkSession) as store:
        with stored_steps(docs.sparkSession) as temp_store:
            lines = temp_store(fingerprint_lines(texts, block_bytes, min_block_text))
            first_occurrence = F.min(
                F.struct("doc", "line_no", "sketch", "least_hashes")
            )
            unique_lines = store(
                lines.groupBy("node")
                .agg(first_occurrence.alias("first"))
                .select("node", "first.*")
            )
            lines = store(lines.select("node", "doc", "line_no"))
        passes = passes or max(
            (estimate_size_bytes(unique_lines) // _SINGLE_PASS_BYTES).bit_length(), 1
        )
        with stored_steps(docs.sparkSession) as temp_store:
            blocking_keys = build_blocking_keys(
                unique_lines,
                _reload_normalised_lines(texts, unique_lines),
                min_similarity,
                passes,
                temp_store,
            )
            simhash_keys = [
                _build_block_keys(
                    unique_lines, block_bytes, range(part, _NUM_BLOCKS, passes)
                )
                for part in range(passes)
            ]
            shared_buckets = filter_shared_buckets(
                map(stacked, zip(simhash_keys, blocking_keys)), store
            )
        roots = find_groups_in_buckets(
            unique_lines,
            shared_buckets,
            partial(_may_be_similar, parts=block_bytes, min_similarity=min_similarity),
            partial(_reload_normalised_lines, texts),
            partial(has_edit_similarity, min_similarity=min_similarity),
            store,
        )
        duplicates = find_duplicates_after_first(
            with_roots(lines, roots).select("root", "doc", "line_no"), "root", store
        )
        removals = materialize(
            duplicates.groupBy("doc").agg(
                F.sort_array(F.collect_list("line_no")).alias("lines")
            )
        )

    docs, removals_col = join_to_documents(docs, doc_key, removals)
    text = F.col(text_col)
    removed_lines = F.coalesce(removals_col, F.array())
    n_lines = F.when(text != "", F.size(F.split(text, "\n"))).otherwise(0)
    deduped_text = F.when(
        F.size(removed_lines) > 0, _remove_lines(text, removed_lines)
    ).otherwise(text)
    return docs.withColumns(
        {text_col: deduped_text, "n_lines": n_lines, "removed_lines": removed_lines}
    ).drop(removals_col)


def normalise_line(line: Column) -> Column:
    """Return a line's lowercased words joined by single spaces. A line without letters or digits is only trimmed."""

    def normalise_whitespace(cleaned: Column) -> Column:
        return (
            F.when(cleaned == "", F.btrim(line, F.lit(" \t\v\f\r")))
            .when(cleaned.contains("  "), F.regexp_replace(cleaned, " +", " "))
            .otherwise(cleaned)
        )

    return let(
        F.trim(F.regexp_replace(F.lower(line), _PUNCTUATION_PATTERN, " ")),
        normalise_whitespace,
    )


def fingerprint_lines(texts: DataFrame, parts: int, min_block_text: int) -> DataFrame:
    """Compute ``line_no``, a ``node`` hash and a ``sketch`` for each non-blank line in the ``text`` of a ``doc``.

    The sketch holds the line's ``length``, a bitmask of ``usable`` blocks, and the parts of the SimHash of its
    distinct words. Each sum packs the vote counts for six bits, one byte each. In a line with thousands of words a
    count may overflow into the next byte, which distorts the fingerprint slightly but consistently for similar
    lines. A separate ``least_hashes`` column holds the words' MinHash values, one per 16 bits of their hashes.
    """

    def build_line_struct(line: Column) -> Column:
        """Add the hash and length. Used in a generator, as Spark would recompute a plain projection for every word."""
        return F.struct(
            line.alias("line"),
            F.xxhash64(line).alias("node"),
            F.length(line).alias("length"),
        )

    # Spark groups faster by flat columns than by a struct. Repartitioning by them avoids shuffling the words.
    doc_cols = texts.schema["doc"].dataType.names
    lines = (
        texts.select("doc.*", "text")
        .repartition(*doc_cols)
        .select(*doc_cols, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(
            *doc_cols,
            "line_no",
            F.inline(
                F.transform(F.array(normalise_line(F.col("line"))), build_line_struct)
            ),
        )
        .filter(F.col("line") != "")
    )
    group_cols = [*doc_cols, "line_no", "node", "length"]
    # Keep the first word even if it is too short to vote, so that every line gets a row.
    word_bytes = F.octet_length("word")
    may_vote = word_bytes >= _MIN_WORD_BYTES
    hashes = {f"hash{part}": F.xxhash64(F.lit(part), "word") for part in range(parts)}
    words = (
        lines.select(
            *group_cols,
            F.posexplode(F.array_distinct(F.split("line", " "))).alias(
                "word_no", "word"
            ),
        )
        .filter(may_vote | (F.col("word_no") == 0))
        .withColumns(
            {
                "blocks": F.when(may_vote, word_block_mask(F.col("word"))).otherwise(0),
                **hashes,
            }
        )
    )
    votes = [
        F.sum(F.shiftright(name, bit).bitwiseAND(F.col("blocks"))).alias(
            f"{name}_{bit}"
        )
        for name in hashes
        for bit in range(8)
    ]
    block_sizes = [
        F.sum(F.shiftright("blocks", 8 * block).bitwiseAND(1) * word_bytes)
        for block in range(_NUM_BLOCKS)
    ]
    usable_mask = bitwise_or(
        F.when(size >= min_block_text, 1 << block).otherwise(0)
        for block, size in enumerate(block_sizes)
    )
    bias = 127 * _LOW_BIT_OF_EACH_BYTE - F.sum("blocks")
    minima = [
        F.min(F.shiftright(name, bit).bitwiseAND(0xFFFF))
        for name in hashes
        for bit in range(0, 64, 16)
    ]
    minhashes = F.array(*minima).cast("array<int>").alias("least_hashes")
    vote_counts = words.groupBy(*group_cols).agg(
        usable_mask.alias("usable"), bias.alias("lift"), minhashes, *votes
    )

    def majority_vote(name: str, bit: int) -> Column:
        """Compute each block's majority bit. A byte reaches 128 exactly when over half the block's words set it."""
        biased_votes = F.shiftleft(f"{name}_{bit}", 1) + F.col("lift")
        return F.shiftright(biased_votes, 7 - bit).bitwiseAND(
            _LOW_BIT_OF_EACH_BYTE << bit
        )

    simhash_parts = [
        bitwise_or(majority_vote(name, bit) for bit in range(8)).alias(f"part{n}")
        for n, name in enumerate(hashes)
    ]
    sketch = F.struct("length", "usable", *simhash_parts)
    return vote_counts.select(
        F.struct(*doc_cols).alias("doc"),
        "line_no",
        "node",
        sketch.alias("sketch"),
        "least_hashes",
    )


def word_block_mask(word: Column) -> Column:
    """Return a bitmask with a 1 in the byte of each block that the word hashes to."""
    blocks = [
        F.pmod(F.hash(F.lit(round_no), word), _BLOCKS_PER_DEAL)
        + round_no * _BLOCKS_PER_DEAL
        for round_no in range(_DEALS)
    ]
    return reduce(
        add,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), 8 * block)
            for block in blocks
        ],
    )


def has_edit_similarity(one: Column, other: Column, min_similarity: float) -> Column:
    """Check whether the edit similarity (1 - edit distance / longer length) is at least ``min_similarity``.

    The result is exact for texts of up to 16,384 characters. ``substitution_edit_bound`` is a fast path for pairs
    that differ only by word substitutions. Other pairs have their common prefix and suffix stripped, which preserves
    the distance, and ``alignment_edit_bound`` confirms most of their matches in linear time. Remaining pairs are
    split into the same number of chunks, whose summed distances are an upper bound on the distance. The chunk size
    grows until the texts are compared in full. Texts that fit in one short chunk, or share too few words for an
    alignment to help, go straight to the full comparison. Texts over the length limit are aligned in both
    directions, so the result is symmetric.
    """

    def check_similarity(max_length: Column) -> Column:
        def is_within(max_edits: Column) -> Column:
            can_compare_exactly = max_length <= _PIECE_CHARS[-1]
            texts = F.when(
                can_compare_exactly, strip_common_affixes(one, other)
            ).otherwise(F.array(one, other))
            is_fast_match = can_compare_exactly & (
                substitution_edit_bound(one, other) <= max_edits
            )
            return F.when(is_fast_match, True).otherwise(
                let(
                    texts,
                    lambda pair: _is_within_edit_distance(pair[0], pair[1], max_edits),
                )
            )

        return let(_max_edit_distance(max_length, min_similarity), is_within)

    return let(F.greatest(F.length(one), F.length(other)), check_similarity)


def substitution_edit_bound(one: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance from word substitutions, or null if the word counts differ."""

    def count_spaces(text: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def substitution_cost(word: Column, replacement: Column) -> Column:
        return F.when(word == replacement, 0).otherwise(
            F.greatest(F.length(word), F.length(replacement))
        )

    costs = F.array_remove(
        F.zip_with(F.split(one, " "), F.split(other, " "), substitution_cost), 0
    )
    return F.when(
        (count_spaces(one) == count_spaces(other)) & _are_valid_utf8(one, other),
        F.aggregate(costs, F.lit(0), add),
    )


def reverse_if_changes_late(
    one: Column, other: Column, words: Column, missing_words: Column
) -> Column:
    """Return both texts, reversed if most ``words`` of ``one`` that are missing from ``other`` are in its second half.

    Reversing preserves the edit distance and lets a comparison with an edit threshold exit early.
    """
    median_pos = F.array_position(
        words, F.get(missing_words, F.shiftright(F.size(missing_words), 1))
    )
    should_reverse = (2 * median_pos > F.size(words)) & _are_valid_utf8(one, other)
    return F.when(should_reverse, F.array(F.reverse(one), F.reverse(other))).otherwise(
        F.array(one, other)
    )


def strip_common_affixes(one: Column, other: Column) -> Column:
    """Strip the common prefix and suffix from two texts of up to 16,384 characters."""

    def common_affix_length(
        has_affix: Callable[..., Column],
        take_affix: Callable[..., Column],
        limit: Column,
    ) -> Column:
        """Find the length of the common prefix or suffix by binary search."""

        def binary_search(max_length: Column) -> Column:
            def try_extend(length: Column, step: Column) -> Column:
                candidate = length + step
                return F.when(
                    (candidate <= max_length)
                    & has_affix(other, take_affix(one, candidate)),
                    candidate,
                ).otherwise(length)

            steps = [1 << bit for bit in reversed(range(_PIECE_CHARS[-1].bit_length()))]
            return F.aggregate(F.lit(steps), F.lit(0), try_extend)

        return F.when(
            has_affix(other, take_affix(one, F.lit(1))), let(limit, binary_search)
        ).otherwise(0)

    def strip_affixes(prefix_length: Column) -> Column:
        def slice_texts(suffix_length: Column) -> Column:
            return F.array(
                *[
                    text.substr(
                        prefix_length + 1,
                        F.length(text) - prefix_length - suffix_length,
                    )
                    for text in (one, other)
                ]
            )

        return let(
            common_affix_length(F.endswith, F.right, min_length - prefix_length),
            slice_texts,
        )

    min_length = F.least(F.length(one), F.length(other))
    return let(common_affix_length(F.startswith, F.left, min_length), strip_affixes)


def alignment_edit_bound(one: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance from a single-pass greedy word alignment.

    Equal words are matched. After a mismatch, the texts are realigned at the next word bigram they share,
    and the gap costs the character length of its longer side.
    """

    def make_state(cursor: Column, gap: Column, edits: Column) -> Column:
        """Pack the words consumed in ``other``, the characters of ``one`` since the last match, and the prior cost."""
        return F.struct(cursor.alias("passed"), gap.alias("gap"), edits.alias("edits"))

    # Access words by index, since a slice inside a lambda function copies the whole array.
    def align(words: Column, other_words: Column) -> Column:
        def edits_up_to(state: Column, end: Column) -> Column:
            skipped = F.sequence(state["passed"], end - 1)
            skipped_chars = F.aggregate(
                skipped,
                F.lit(0),
                lambda acc, pos: acc + F.length(F.get(other_words, pos)) + 1,
            )
            return state["edits"] + F.greatest(
                state["gap"], F.when(end > state["passed"], skipped_chars)
            )

        def step(state: Column, index: Column) -> Column:
            word = F.get(words, index)
            next_word = F.get(words, index + 1)

            def is_anchor(pos: Column) -> Column:
                return (F.get(other_words, pos) == word) & F.get(
                    other_words, pos + 1
                ).eqNullSafe(next_word)

            def advance_to(pos: Column) -> Column:
                unmatched_state = make_state(
                    state["passed"], state["gap"] + F.length(word) + 1, state["edits"]
                )
                return F.when(pos.isNull(), unmatched_state).otherwise(
                    make_state(pos + 1, F.lit(0), edits_up_to(state, pos))
                )

            lookahead = F.least(
                state["gap"] + _FIRST_LOOKAHEAD,
                F.lit(_MAX_LOOKAHEAD),
                F.size(other_words) - state["passed"],
            )
            anchor = F.get(
                F.filter(
                    F.sequence(state["passed"], state["passed"] + lookahead), is_anchor
                ),
                0,
            )
            return let(
                F.when(
                    word == F.get(other_words, state["passed"]), state["passed"]
                ).otherwise(anchor),
                advance_to,
            )

        indices = F.sequence(F.lit(0), F.size(words) - 1)
        initial_state = make_state(F.lit(0), F.lit(0), F.lit(0))
        return F.aggregate(
            indices,
            initial_state,
            step,
            lambda state: edits_up_to(state, F.size(other_words)),
        )

    return let(
        F.split(one, " "),
        lambda words: let(
            F.split(other, " "), lambda other_words: align(words, other_words)
        ),
    )


def _is_within_edit_distance(one: Column, other: Column, max_edits: Column) -> Column:
    max_length = F.greatest(F.length(one), F.length(other))

    def subtract_edits(budget: Column, pair: Column) -> Column:
        edits = F.call_function(
            "levenshtein",
            *[F.coalesce(pair[side], F.lit("")) for side in (0, 1)],
            budget,
        )
        return F.when(
            budget.isNotNull(),
            let(edits, lambda distance: F.when(distance >= 0, budget - distance)),
        )

    def matches_in_chunks(chunk_chars: int) -> Column:
        def split_chunks(text: Column) -> Column:
            size = F.greatest(
                F.ceil(F.try_divide(F.length(text), F.ceil(max_length / chunk_chars))),
                F.lit(1),
            )
            return F.regexp_extract_all(
                text, F.concat(F.lit("(?s).{1,"), size.cast("string"), F.lit("}")), 0
            )

        pairs = F.zip_with(
            split_chunks(one),
            split_chunks(other),
            lambda left, right: F.array(left, right),
        )
        return F.aggregate(pairs, max_edits, subtract_edits).isNotNull()

    def compare_by_overlap(words: Column, missing_words: Column) -> Column:
        """Choose a strategy by word overlap: missing words add alignment cost, but long texts may match in chunks."""
        exceeds_budget = (max_length <= _PIECE_CHARS[1]) & (
            F.length(F.array_join(missing_words, " ")) > max_edits
        )
        has_low_overlap = exceeds_budget | (
            2 * F.size(missing_words) > F.size(F.array_distinct(words))
        )
        exact_check = let(
            reverse_if_changes_late(one, other, words, missing_words),
            lambda pair: subtract_edits(max_edits, pair),
        ).isNotNull()
        chunk_checks = [
            (max_length > prev_size)
            & F.when(max_length <= size, exact_check).otherwise(matches_in_chunks(size))
            for prev_size, size in pairwise(_PIECE_CHARS)
        ]
        staged_check = reduce(
            or_,
            chunk_checks,
            (alignment_edit_bound(one, other) <= max_edits)
            | matches_in_chunks(_PIECE_CHARS[0]),
        )
        can_compare_exactly = max_length <= _PIECE_CHARS[-1]
        symmetric_check = staged_check | (
            ~can_compare_exactly & (alignment_edit_bound(other, one) <= max_edits)
        )
        return F.when(can_compare_exactly & has_low_overlap, exact_check).otherwise(
            symmetric_check
        )

    def compare_words(words: Column) -> Column:
        return let(
            F.array_except(words, F.split(other, " ")),
            lambda missing_words: compare_by_overlap(words, missing_words),
        )

    return (
        F.when(max_length <= max_edits, one.isNotNull() & other.isNotNull())
        .when(max_length <= _PIECE_CHARS[0], F.levenshtein(one, other) <= max_edits)
        .otherwise(let(F.split(one, " "), compare_words))
    )


def _are_valid_utf8(one: Column, other: Column) -> Column:
    """Check that both texts are valid UTF-8, since splitting or reversing invalid text may change its characters."""
    return F.is_valid_utf8(one) & F.is_valid_utf8(other)


def _build_block_keys(lines: DataFrame, parts: int, blocks: range) -> DataFrame:
    """Return a ``bucket`` key for each ``node`` and each of the given blocks, or null if the block is not usable."""
    sketch = F.col("sketch")

    def hash_block(block: int) -> Column:
        masked_parts = [
            sketch[f"part{part}"].bitwiseAND(255 << 8 * block) for part in range(parts)
        ]
        return F.when(
            F.getbit(sketch["usable"], F.lit(block)) == 1,
            F.xxhash64(F.lit(block), *masked_parts),
        )

    return lines.select(
        "node",
        F.explode(F.array(*map(hash_block, blocks)).cast("array<long>")).alias(
            "bucket"
        ),
    )


def _may_be_similar(
    one: Column, other: Column, parts: int, min_similarity: float
) -> Column:
    hamming_distance = reduce(
        add,
        [
            F.bit_count(one[f"part{n}"].bitwiseXOR(other[f"part{n}"]))
            for n in range(parts)
        ],
    )
    max_edits = _max_edit_distance(
        F.greatest(one["length"], other["length"]), min_similarity
    )
    is_near = hamming_distance <= int(_MAX_DIFFERING_SHARE * 8 * parts * _NUM_BLOCKS)
    return is_near & (F.abs(one["length"] - other["length"]) <= max_edits)


def _max_edit_distance(length: Column, min_similarity: float) -> Column:
    return F.floor(length * (1 - min_similarity) + 1e-9).cast("int")


def _reload_normalised_lines(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Reload and normalise the ``wanted`` lines. This is cheaper than shuffling the text of every line."""
    lines_by_doc = wanted.groupBy("doc").agg(
        F.collect_list(F.struct("line_no", "node")).alias("wanted")
    )

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField(
                "content", normalise_line(F.get(lines, line["line_no"]))
            ),
        )

    joined = texts.join(lines_by_doc.hint("shuffle_hash"), "doc")
    return joined.select(F.inline(let(F.split("text", "\n"), extract_lines))).select(
        "node", "content"
    )


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_lines)
        return F.transform(indices, lambda index: F.get(lines, index))

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
