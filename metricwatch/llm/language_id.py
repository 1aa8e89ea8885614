"""Language identification that labels the spans of mixed-language text.

A word's script determines its candidate languages. Each candidate scores the word by its character
n-grams, and the Viterbi algorithm finds the best label sequence with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.rows import with_struct_fields
from metricwatch.llm.scripts import SCRIPT_COUNT, build_script_tables
from metricwatch.llm.tasks import (
    aggregate_partitions,
    map_text_batches,
    readable,
    iter_slices,
)
from metricwatch.llm.words import (
    Words,
    lengths_to_offsets,
    code_points,
    offsets_to_segment_ids,
)
from metricwatch.operators.sizes import repartition_if_small

UNDETERMINED = "und"

_NGRAM_SIZES = range(1, 5)
_SMOOTHING = 0.05

# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02

# Maximum penalty, in nats, that one word can give a language, unless its script excludes the language.
_MAX_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4

_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: INT, end: INT, lang: STRING>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram and script profiles produced by ``train_language_profiles``.

    Attributes:
        languages: the sorted language labels.
        log_shares: for each language and hash bucket, the log probability of the bucket's n-grams.
        candidates: for each script and language, whether a word in that script can belong to that language.
    """

    languages: tuple[str, ...]
    log_shares: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: Words, scripts: np.ndarray) -> np.ndarray:
        """Return the log likelihood for each language and word, relative to the word's best language."""
        unique_words, inverse = words.distinct()
        word_ids, buckets = unique_words.subwords(
            _NGRAM_SIZES, self.log_shares.shape[1].bit_length() - 1
        )
        # Average over the n-gram sizes, since each character is counted once per size.
        scores = np.stack(
            [np.bincount(word_ids, log_probs[buckets]) for log_probs in self.log_shares]
        ) / len(_NGRAM_SIZES)
        is_candidate = self.candidates[
            scripts[unique_words.units[unique_words.starts]]
        ].T
        scores -= np.where(is_candidate, scores, -np.inf).max(axis=0)
        scores = np.where(
            is_candidate, np.maximum(scores, -_MAX_WORD_EVIDENCE), _EXCLUDED_SCORE
        )
        return scores.astype(np.float32).take(inverse, axis=1)


def train_language_profiles(
    examples: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    bucket_bits: int = 16,
    max_languages: int = 256,
) -> LanguageProfiles:
    """Train language profiles by counting the scripts and hashed n-grams of labelled texts.

    Rows with a null label or no words are ignored, and duplicate rows are counted each time. The result uses
    ``4 * 2 ** bucket_bits`` bytes per language. Raises ``ValueError`` for more than ``max_languages`` labels.
    """
    examples = examples.select(
        readable(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).dropna()
    labels = sorted(
        row.lang
        for row in examples.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(labels) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values")

    count_fn = partial(
        _count_features,
        labels=labels,
        scripts=build_script_tables()[0],
        bucket_bits=bucket_bits,
    )
    cell_counts = (
        aggregate_partitions(
            repartition_if_small(examples), count_fn, "cell BIGINT, n BIGINT"
        )
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(labels), SCRIPT_COUNT + 2**bucket_bits))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()

    trained_rows = np.flatnonzero(counts.any(axis=1))
    script_counts, bucket_counts = np.hsplit(counts[trained_rows], [SCRIPT_COUNT])
    candidates = (
        script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True)
    ).T
    candidates[~candidates.any(axis=1)] = True
    probs = (1 - _SMOOTHING) * bucket_counts / bucket_counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / 2**bucket_bits
    return LanguageProfiles(
        tuple(labels[row] for row in trained_rows),
        np.log(probs).astype(np.float32),
        candidates,
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    switch_penalty: float = 10.0,
    text_col: str = "text",
) -> DataFrame:
    """Label each word with a language, applying a penalty of ``switch_penalty`` nats per language switch.

    Adds these columns, replacing any of the same name:

    - ``spans``: the single-language spans, with offsets in code points;
    - ``lang_pred``: the language with the most letters, with ties broken by name;
    - ``score``: that language's fraction of the letters times its probability on its own words, from 0 to 1.

    A text that is null or has no letters gets ``und``, 0 and no spans, as do all texts if ``profiles`` has no
    languages. Rows are classified independently, so duplicate rows get the same result.
    """
    label_fn = partial(
        _label_texts,
        profiles=profiles,
        switch_penalty=switch_penalty,
        tables=build_script_tables(),
    )
    # Use smaller slices for more languages, since a slice holds a score for every word and language.
    slice_bytes = (16 << 20) // max(len(profiles.languages), 4)
    return with_struct_fields(
        repartition_if_small(docs),
        map_text_batches(label_fn, _RESULT_SCHEMA, text_col, slice_bytes=slice_bytes),
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's state on the best path through its text. ``scores`` has shape (states, words).

    Each time step is vectorised across all texts. Texts are sorted by descending length, so those still
    active at any step always form a prefix.
    """
    lengths = np.diff(offsets)
    rank = np.empty_like(lengths)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    text_ids = offsets_to_segment_ids(offsets)
    step_ids = np.arange(len(text_ids)) - offsets[text_ids]
    step_offsets = lengths_to_offsets(np.bincount(step_ids))
    step_ranges = list(pairwise(step_offsets.tolist()))
    slots = step_offsets[step_ids] + rank[text_ids]

    # Score of the best path ending in each state, relative to the best path overall.
    path_scores = np.empty_like(scores)
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    path_scores[:, slots] = scores
    for start, end in step_ranges:
        current = path_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -switch_penalty)
        current -= current.max(axis=0)
        previous = current

    states = path_scores.argmax(axis=0)
    keeps_state = path_scores >= -switch_penalty
    columns = np.arange(len(text_ids))
    for (start, _), (next_start, next_end) in reversed(list(pairwise(step_ranges))):
        next_states = states[next_start:next_end]
        active = slice(start, start + next_end - next_start)
        np.copyto(
            states[active], next_states, where=keeps_state[next_states, columns[active]]
        )
    return states[slots]


def _count_features(
    batches: Iterator[pa.RecordBatch],
    labels: list[str],
    scripts: np.ndarray,
    bucket_bits: int,
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(labels), SCRIPT_COUNT + 2**bucket_bits), np.int64)
    for batch in batches:
        for label in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], label))
            label_counts = counts[labels.index(label.as_py())]
            for rows in iter_slices(texts):
                words, _ = Words.split(
                    *code_points(pc.utf8_lower(texts[rows])), scripts
                )
                unique_words, inverse = words.distinct()
                word_counts, (word_ids, buckets) = np.bincount(
                    inverse
                ), unique_words.subwords(_NGRAM_SIZES, bucket_bits)
                np.add.at(
                    label_counts,
                    scripts[unique_words.units[unique_words.starts]],
                    word_counts,
                )
                np.add.at(label_counts, SCRIPT_COUNT + buckets, word_counts[word_ids])
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})


def _label_texts(
    texts: pa.Array,
    profiles: LanguageProfiles,
    switch_penalty: float,
    tables: tuple[np.ndarray, np.ndarray],
) -> dict[str, list]:
    scripts, is_letter = tables
    words, offsets = _extract_words_with_letters(texts, scripts, is_letter)
    results = {
        "lang_pred": [UNDETERMINED] * len(texts),
        "score": [0.0] * len(texts),
        "spans": [[] for _ in texts],
    }
    if not len(words) or not profiles.languages:
        return results

    scores = profiles.word_scores(words, scripts)
    text_ids = offsets_to_segment_ids(offsets)
    states = viterbi_decode(scores, offsets, switch_penalty)
    num_langs = len(profiles.languages)
    letter_counts = np.bincount(
        text_ids * num_langs + states, words.ends - words.starts, len(texts) * num_langs
    ).reshape(-1, num_langs)
    dominant = letter_counts.argmax(axis=1)
    span_starts = np.flatnonzero(np.diff(text_ids * num_langs + states, prepend=-1))
    is_dominant = states[span_starts] == dominant[text_ids[span_starts]]
    log_likelihoods = np.zeros(letter_counts.shape)
    np.add.at(
        log_likelihoods,
        text_ids[span_starts[is_dominant]],
        np.add.reduceat(scores, span_starts, axis=1, dtype=float).T[is_dominant],
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))

    for row in np.flatnonzero(np.diff(offsets)):
        fraction = letter_counts[row, dominant[row]] / letter_counts[row].sum()
        prob = odds[row, dominant[row]] / odds[row].sum()
        results["lang_pred"][row], results["score"][row] = (
            profiles.languages[dominant[row]],
            fraction * prob,
        )
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    for start, end in pairwise([*span_starts, len(words)]):
        text_start = text_starts[text_ids[start]]
        span = (
            words.starts[start] - text_start,
            words.ends[end - 1] - text_start,
            profiles.languages[states[start]],
        )
        results["spans"][text_ids[start]].append(span)
    return results


def _extract_words_with_letters(
    texts: pa.Array, scripts: np.ndarray, is_letter: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Split texts into words, dropping tokens that contain only marks, such as an emoji variation selector."""
    words, offsets = Words.split(*code_points(pc.utf8_lower(texts)), scripts)
    has_letter = is_letter[words.units[words.starts]]
    for word_id in np.flatnonzero(~has_letter):
        has_letter[word_id] = is_letter[
            words.units[words.starts[word_id] : words.ends[word_id]]
        ].any()
    return (
        Words(words.units, words.starts[has_letter], words.ends[has_letter]),
        lengths_to_offsets(has_letter)[offsets],
    )
