"""Unigram model with additive smoothing, used as a baseline for evaluating language models."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.rows import stored_steps
from metricwatch.llm.tasks import (
    aggregate_partitions,
    map_text_batches,
    readable,
    iter_slices,
)
from metricwatch.llm.words import NON_SPACE_MASK, Words, lengths_to_offsets, utf8_bytes
from metricwatch.operators.sizes import repartition_if_small
from metricwatch.sources.scratch import materialize

_END_TOKEN = 0
_COUNTING_SLICE_BYTES = 5 << 20


def compute_unigram_scores(
    docs_df: DataFrame,
    train_df: DataFrame,
    smoothing: float = 0.1,
    text_col: str = "text",
    broadcast_tokens: int = 250_000,
) -> DataFrame:
    """Score each document with a unigram model fitted on ``train_df``.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Tokens are identified
    by 64-bit hashes. Up to ``broadcast_tokens`` of the most frequent tokens, which include all hot keys, are
    looked up map-side. The remaining tokens are joined to the counts, so the result is exact.

    Returns the columns of ``docs_df`` except the text, plus the following, which overwrite any of the same name:

    - ``n_tokens`` and ``n_known``: the number of tokens, and the number of those seen in training;
    - ``train_tokens``: the total number of training tokens, N;
    - ``base_score``: the sum of ``log10((count + smoothing) / (N + smoothing * (V + 1)))``, for vocabulary size V.

    A null text is treated as empty and has one token. Duplicate rows are each counted in training and each
    scored. If the training set is empty, every score is 0.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    with stored_steps(docs_df.sparkSession) as store:
        partial_counts_df = aggregate_partitions(
            repartition_if_small(train_df.select(readable(text_col))),
            _count_tokens,
            "token BIGINT, n BIGINT",
        )
        counts_df = store(partial_counts_df.groupBy("token").agg(F.sum("n").alias("n")))
        total_tokens, vocab_size = counts_df.agg(
            F.nvl(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        scorer = _FrequentTokenScorer(
            _collect_frequent_tokens(counts_df, broadcast_tokens), smoothing
        )

        partial_scores = map_text_batches(
            scorer.score,
            "n_tokens BIGINT, known BIGINT, logs DOUBLE, rare ARRAY<BIGINT>",
            text_col,
        )
        # A struct cannot be empty, so add one of the output fields before dropping the text.
        passthrough = (
            F.struct("*").withField("n_tokens", F.lit(0)).dropFields(f"`{text_col}`")
        )
        indexed_df = repartition_if_small(docs_df).select(
            F.monotonically_increasing_id(), passthrough, partial_scores
        )
        scored_df = store(
            indexed_df.toDF("row_no", "row", "partly").select(
                "row_no", "row", "partly.*"
            )
        )
        rare_scores_df = (
            scored_df.select("row_no", F.explode("rare").alias("token"))
            .join(counts_df, "token")
            .groupBy("row_no")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("n") / smoothing + 1)).alias("rare_logs"),
            )
        )
        log_denominator = F.log10(F.lit(total_tokens + smoothing * (vocab_size + 1)))
        output_row = (
            F.col("row")
            .withField("n_tokens", F.col("n_tokens"))
            .withField("n_known", F.col("known") + F.zeroifnull("rare_known"))
            .withField("train_tokens", F.lit(total_tokens).cast("long"))
            .withField(
                "base_score",
                F.col("logs")
                + F.zeroifnull("rare_logs")
                - F.col("n_tokens") * log_denominator,
            )
        )
        return materialize(
            scored_df.join(rare_scores_df, "row_no", "left").select(
                output_row.alias("row")
            )
        ).select("row.*")


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts as a flat array, and each text's offsets into it."""
    words, offsets = Words.split(*utf8_bytes(pc.ascii_lower(texts)), NON_SPACE_MASK)
    return np.insert(
        words.hashes().view(np.int64), offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))


class _FrequentTokenScorer:
    """Scores texts using only the frequent tokens. Other tokens are scored as unseen and returned in ``rare``."""

    def __init__(self, counts: pa.Table, smoothing: float):
        self._tokens = counts["token"].to_numpy()
        self._logs = np.log10(np.append(counts["n"].to_numpy(), 0) + smoothing)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._tokens)

    def score(self, texts: pa.Array) -> dict[str, object]:
        tokens, offsets = hash_tokens(texts)
        vocab_indices = self._index.get_indexer(tokens)
        rare_offsets = lengths_to_offsets(vocab_indices < 0)[offsets]
        return {
            "n_tokens": np.diff(offsets),
            "known": np.diff(offsets - rare_offsets),
            "logs": np.add.reduceat(self._logs[vocab_indices], offsets[:-1]),
            "rare": np.split(tokens[vocab_indices < 0], rare_offsets[1:-1]),
        }


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch[0], _COUNTING_SLICE_BYTES):
            yield pa.record_batch(
                list(
                    np.unique(hash_tokens(batch[0][row_slice])[0], return_counts=True)
                ),
                ["token", "n"],
            )


def _collect_frequent_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent tokens, using a histogram cutoff to avoid sorting them."""
    count_bucket = F.floor(F.log2("n") * 4)
    histogram, running_total = (
        sorted(counts_df.groupBy(count_bucket).count().collect(), reverse=True),
        0,
    )
    cutoff_bucket = next(
        (
            bucket
            for bucket, num_tokens in histogram
            if (running_total := running_total + num_tokens) > limit
        ),
        -1,
    )
    return counts_df.where(count_bucket > cutoff_bucket).toArrow()
