"""Text scoring with a logistic context-mixing model.

See Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005) and "Data Compression
Explained" (2010). For every bit, several predictors output log odds. A mixer computes their weighted sum, using
weights selected by a gate and learned by online gradient descent. An adaptive probability map (APM) then
calibrates the result.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.bit_predictors import (
    CONFIDENCE_LEVELS,
    LOGIT_STEP,
    NUM_PREDICTORS,
    ROW_BYTES,
    WORD_PREDICTOR_INDEX,
    ContextEncoder,
    NibbleEvents,
    PredictionTable,
    encode_normalised_texts,
    get_inverse_indices,
    listed_cells,
    take_unchecked,
)
from metricwatch.llm.context_counts import (
    ContextCounts,
    count_contexts,
    read_chunks,
    split_into_passes,
    iter_text_slices,
)
from metricwatch.llm.rows import (
    Store,
    join_to_documents,
    stacked,
    stored_steps,
    with_struct_fields,
)
from metricwatch.llm.tasks import aggregate_partitions, readable, iter_slices
from metricwatch.operators.sizes import repartition_if_small
from metricwatch.sources.scratch import materialize

# A gate combines the position within the word with the confidence level of the current word prefix.
_NUM_WORD_POSITIONS = 8
_NUM_GATES = _NUM_WORD_POSITIONS * CONFIDENCE_LEVELS

_LEARNING_RATE = 0.1

# The mixer uses small mini-batches during warm-up, then switches to larger ones, which are cheaper.
_SHORT_STEP_NIBBLES = 4096
_LONG_STEP_NIBBLES = 16_384
_SETTLED_NIBBLES = 2**20

# The APM has one bin per word position and quantized log-odds value from -12 to 12.
_APM_RADIUS = 120
_APM_BINS = 2 * _APM_RADIUS + 1
_APM_PRIOR_BITS = 200.0

_SLICE_BYTES = 64 << 10


@dataclass(frozen=True)
class ContextMixingModel:
    """A model fitted by ``train_context_mixing``.

    Attributes:
        contexts: the encoder used to encode texts and hash their contexts.
        counts: the counts of all contexts.
        rows: one prediction row per frequent context, followed by an empty row.
        weights: the mixer weight for each predictor and gate.
        costs: the cost in bits of encoding the observed bit, for each APM bin.
    """

    contexts: ContextEncoder
    counts: ContextCounts
    rows: np.ndarray
    weights: np.ndarray
    costs: np.ndarray


class Mixer:
    """A gated mixer whose weights and adaptive probability map counts are learned online."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = (
            np.full((NUM_PREDICTORS, _NUM_GATES), 1.2 / NUM_PREDICTORS, np.float32)
            if weights is None
            else weights
        )
        self.uses = np.zeros(_NUM_GATES)
        self.map_counts = np.zeros(_NUM_WORD_POSITIONS * _APM_BINS)
        self._squared_gradients = np.ones(self.weights.shape)

    def read(
        self, events: NibbleEvents, predictors: PredictionTable, learn: bool
    ) -> Iterator[np.ndarray]:
        """Yield each bit's APM bin in mini-batches. If ``learn`` is set, update after predicting each batch."""
        word_positions = np.minimum(events.places, _NUM_WORD_POSITIONS - 1)
        gates = (
            word_positions * CONFIDENCE_LEVELS
            + predictors.confidence(events.cells[WORD_PREDICTOR_INDEX])
        ).astype(np.int64)
        apm_centres = word_positions * np.float32(_APM_BINS) + _APM_RADIUS
        batch_size = (
            _SHORT_STEP_NIBBLES
            if learn and self.uses.sum() < _SETTLED_NIBBLES
            else _LONG_STEP_NIBBLES
        )
        for start in range(0, len(gates), batch_size):
            batch_slice = slice(start, start + batch_size)
            predictions = predictors.opinions(events.cells[:, batch_slice])
            logits = np.einsum(
                "pbn,pn->bn",
                predictions,
                take_unchecked(self.weights, gates[batch_slice], axis=1),
            )
            np.maximum(
                np.minimum(logits, _APM_RADIUS, out=logits), -_APM_RADIUS, out=logits
            )
            apm_bins = (np.rint(logits) + apm_centres[batch_slice]).astype(np.int64)
            if learn:
                self._learn(predictions, gates[batch_slice], logits, apm_bins)
            yield apm_bins

    def _learn(
        self,
        predictions: np.ndarray,
        gates: np.ndarray,
        logits: np.ndarray,
        apm_bins: np.ndarray,
    ) -> None:
        """Apply one AdaGrad update to reduce the log loss (code length)."""
        errors = LOGIT_STEP / (1 + np.exp(logits * LOGIT_STEP))
        gradients = np.stack(
            [
                np.bincount(gates, nibble_gradients, _NUM_GATES)
                for nibble_gradients in np.einsum("pbn,bn->pn", predictions, errors)
            ]
        )
        self._squared_gradients += gradients**2
        self.weights += _LEARNING_RATE * gradients / np.sqrt(self._squared_gradients)
        self.uses += np.bincount(gates, minlength=_NUM_GATES)
        self.map_counts += np.bincount(apm_bins.ravel(), minlength=len(self.map_counts))


def train_context_mixing(
    docs: DataFrame,
    text_col: str = "text",
    max_table_bits: int = 18,
    passes: int | None = None,
) -> ContextMixingModel:
    """Train a context-mixing model on the full text of every document, in three steps.

    The first counts bytes to choose the byte encoding and the number of shards. The second counts every context
    under its own key. In the third, each task trains a mixer online on its texts, and the results are averaged,
    weighted by gate usage. The weights therefore vary slightly with the partitioning.

    The most frequent contexts are broadcast, up to ``2 ** max_table_bits`` times the number of predictors. The
    rest are joined to the texts, so this setting affects performance but not the counts. Null texts are treated
    as empty, and duplicate rows are counted each time. A model trained on no texts gives every bit probability 0.5.

    The join runs in ``passes`` passes, and counting in half as many. More passes reduce peak disk usage without
    changing the counts. By default the number of passes scales with the corpus size.
    """
    texts = repartition_if_small(
        docs.select(readable(text_col).alias("text"), F.lit(0).alias("id"))
    )
    with stored_steps(docs.sparkSession) as store:
        byte_counts = _sum_partition_vectors(texts, _count_bytes, 256, store)
        bytes_by_frequency = tuple(np.argsort(-byte_counts, kind="stable").tolist())
        text_bytes = int(byte_counts.sum())
        parts = split_into_passes(texts, passes, text_bytes)
        counts = count_contexts(
            texts,
            ContextEncoder(bytes_by_frequency, np.empty(0, np.uint64)),
            text_bytes,
            (len(parts) + 1) // 2,
        )
        frequent = counts.most_frequent(NUM_PREDICTORS << max_table_bits)
        contexts = ContextEncoder(bytes_by_frequency, frequent.keys)
        weights, costs = _train_mixer(
            parts, counts, contexts, frequent.rows(left_out=1)
        )
        return ContextMixingModel(
            contexts, counts, frequent.rows(left_out=0), weights, costs
        )


def score_texts(
    docs: DataFrame,
    model: ContextMixingModel,
    text_col: str = "text",
    passes: int | None = None,
) -> DataFrame:
    """Add ``score``, the log10 probability of each full text, and ``bits_per_byte``.

    Existing columns with these names are replaced. Texts are normalised before scoring: A to Z are lowercased,
    words are joined by single spaces, and an end marker is appended, so a null or empty text has one byte. The
    model is not updated, so a score depends only on its text and duplicate rows get the same score. More ``passes``
    reduce peak disk usage without changing the scores. By default the number of passes scales with the corpus size.
    """
    text = readable(text_col)
    spark = docs.sparkSession
    texts = repartition_if_small(
        docs.select(text.alias("text"), F.xxhash64(text).alias("id"))
    )
    with _broadcast_contexts(spark, model.contexts, model.rows) as (
        contexts_bc,
        rows_bc,
    ), stored_steps(spark) as store:
        score_fn = partial(
            _score_batches,
            contexts=contexts_bc,
            rows=rows_bc,
            weights=model.weights,
            costs=model.costs,
        )
        scored_parts = []
        for part in split_into_passes(texts, passes):
            with stored_steps(spark) as pass_store:
                chunks = model.counts.with_opinions(
                    part, contexts_bc, left_out=0, store=pass_store
                )
                scored_parts.append(
                    store(
                        aggregate_partitions(
                            chunks,
                            score_fn,
                            "id BIGINT, score DOUBLE, bits_per_byte DOUBLE",
                        )
                    )
                )
        scores = stacked(scored_parts).dropDuplicates(["id"])
        scores = materialize(
            scores.select("id", F.struct("score", "bits_per_byte").alias("scores"))
        )
    docs, scores_col = join_to_documents(docs, F.xxhash64(text), scores)
    return with_struct_fields(docs, F.col(scores_col)).drop(scores_col)


def compute_apm_costs(map_counts: np.ndarray) -> np.ndarray:
    """Calibrate log odds against observed frequencies and return the cost in bits for each APM bin.

    A bit predicted with log odds ``x`` but not observed is counted at ``-x``. The two probabilities sum to 1.
    """
    observed = map_counts.reshape(-1, _APM_BINS)
    prior = 1 / (1 + np.exp(-LOGIT_STEP * np.arange(-_APM_RADIUS, _APM_RADIUS + 1)))
    return -np.log2(
        (observed + _APM_PRIOR_BITS * prior)
        / (observed + observed[:, ::-1] + _APM_PRIOR_BITS)
    ).ravel()


class _CompressedPredictions:
    """Prediction rows, compressed for storage on each executor. A worker's tasks share the decompressed table."""

    def __init__(self, rows: np.ndarray):
        self._packed = pa.compress(rows.tobytes(), "zstd", asbytes=True)
        self._size = rows.nbytes

    @cached_property
    def predictors(self) -> PredictionTable:
        rows = pa.decompress(self._packed, self._size, "zstd", asbytes=True)
        return PredictionTable(np.frombuffer(rows, np.int8).reshape(-1, ROW_BYTES))


@contextmanager
def _broadcast_contexts(
    spark: SparkSession, contexts: ContextEncoder, rows: np.ndarray
) -> Iterator[list[Broadcast]]:
    """Broadcast the context encoder and prediction rows once for reuse across all passes."""
    broadcasts = [
        spark.sparkContext.broadcast(value)
        for value in (contexts, _CompressedPredictions(rows))
    ]
    try:
        yield broadcasts
    finally:
        for broadcast in broadcasts:
            broadcast.destroy()


def _iter_chunk_events(
    batches: Iterator[pa.RecordBatch], contexts: Broadcast, rows: Broadcast
) -> Iterator[tuple[pa.Array, NibbleEvents, PredictionTable]]:
    """For each slice of joined texts, yield its ids, its events, and a prediction table covering all its contexts."""
    for chunk, predictions in read_chunks(batches):
        encoded_slices = [
            (row_slice, *contexts.value.events_and_rare(chunk["text"][row_slice]))
            for row_slice in iter_text_slices(chunk["text"])
        ]
        _, order, starts = listed_cells(
            np.concatenate([rare_cells for *_, rare_cells in encoded_slices])
        )
        predictions = take_unchecked(
            predictions, get_inverse_indices(order, starts), axis=0
        )
        for row_slice, events, rare_indices, _ in encoded_slices:
            slice_predictions, predictions = np.split(predictions, [len(rare_indices)])
            predictors = rows.value.predictors.listed(
                events.cells.ravel(), rare_indices, slice_predictions
            )
            cell_indices = np.arange(events.cells.size).reshape(events.cells.shape)
            yield chunk["id"][row_slice], events._replace(
                cells=cell_indices
            ), predictors


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    contexts: Broadcast,
    rows: Broadcast,
    weights: np.ndarray,
    costs: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for ids, events, predictors in _iter_chunk_events(batches, contexts, rows):
        bin_batches = Mixer(weights).read(events, predictors, learn=False)
        bits = np.add.reduceat(
            np.concatenate(
                [
                    take_unchecked(costs, apm_bins).sum(axis=0)
                    for apm_bins in bin_batches
                ]
            ),
            events.starts,
        )
        yield pa.record_batch(
            {
                "id": ids,
                "score": -bits * math.log10(2),
                "bits_per_byte": bits / events.lengths,
            }
        )


def _sum_partition_vectors(
    rows: DataFrame, partition_fn, size: int, store: Store
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``partition_fn`` computes from each partition's batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"cell": np.arange(size), "value": partition_fn(batches)})

    totals = (
        aggregate_partitions(rows, process_partition, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    sums = dict(store(totals).collect())
    return np.array([sums.get(index, 0.0) for index in range(size)])


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    text_slices = (
        batch[0][row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[0], _SLICE_BYTES)
    )
    return sum(
        (
            np.bincount(encode_normalised_texts(texts)[0], minlength=256)
            for texts in text_slices
        ),
        np.zeros(256),
    )


def _train_mixer(
    parts: list[DataFrame],
    counts: ContextCounts,
    contexts: ContextEncoder,
    rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Train one mixer per task and return the averaged weights and the costs from their combined APM counts."""
    spark = counts.table.sparkSession
    apm_offset = (NUM_PREDICTORS + 1) * _NUM_GATES
    totals = np.zeros(apm_offset + _NUM_WORD_POSITIONS * _APM_BINS)
    with _broadcast_contexts(spark, contexts, rows) as (contexts_bc, rows_bc):
        train_fn = partial(_train_partition_mixer, contexts=contexts_bc, rows=rows_bc)
        for part in parts:
            with stored_steps(spark) as store:
                chunks = counts.with_opinions(
                    part, contexts_bc, left_out=1, store=store
                )
                totals += _sum_partition_vectors(chunks, train_fn, len(totals), store)
    *weighted_sums, gate_counts = totals[:apm_offset].reshape(-1, _NUM_GATES)
    weights = (np.array(weighted_sums) + Mixer().weights) / (gate_counts + 1)
    return weights.astype(np.float32), compute_apm_costs(totals[apm_offset:])


def _train_partition_mixer(
    batches: Iterator[pa.RecordBatch], contexts: Broadcast, rows: Broadcast
) -> np.ndarray:
    mixer = Mixer()
    for _, events, predictors in _iter_chunk_events(batches, contexts, rows):
        for _ in mixer.read(events, predictors, learn=True):
            pass
    return np.concatenate(
        [(mixer.weights * mixer.uses).ravel(), mixer.uses, mixer.map_counts]
    )
