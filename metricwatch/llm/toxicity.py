"""A bag-of-subwords toxicity classifier.

As in Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), the embeddings of a text's words
and character n-grams are averaged and fed to a linear softmax, and both are trained jointly. An unseen misspelling
or inflection shares many n-grams, and therefore embeddings, with a word seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.rows import Store, stored_steps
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

_NGRAM_SIZES = range(3, 7)
_SUBWORD_BITS = 40
_SLICE_BYTES = 512 << 10
_PADDING_WORDS = 100

# Word characters are letters, digits, marks and all code points after the punctuation blocks.
_WORD_CHAR_MASK = np.array(
    [
        chr(code_point).isalnum() or 0x300 <= code_point < 0x2000
        for code_point in range(0x3006)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_examples: maximum number of labelled documents to train on, sampled by a hash of their id.
        max_subwords: maximum vocabulary size. The subwords most strongly associated with toxicity are selected.
        min_evidence: minimum likelihood-ratio statistic for a subword to enter the vocabulary.
        dimensions: embedding size.
        steps: number of gradient steps.
        batch_size: number of examples per step.
        learning_rate: initial Adam learning rate, which decays to zero.
        prior: L2 regularisation strength, measured in examples.
        seed: random seed for weight initialisation and batch sampling.
    """

    max_examples: int = 20_000
    max_subwords: int = 1024
    min_evidence: float = 10.8
    dimensions: int = 16
    steps: int = 1000
    batch_size: int = 256
    learning_rate: float = 0.05
    prior: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: hashed ``subwords``, their ``embeddings``, and the softmax ``weights`` and ``biases``."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, pooled_embeddings: np.ndarray) -> np.ndarray:
        """Return the probabilities of labels 0 and 1 for each pooled embedding."""
        logits = pooled_embeddings @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def score(self, text: str | Column) -> Column:
        """Return the probability that a text as a whole is toxic."""

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            return {
                "score": self.probabilities(
                    build_subword_bags(texts, self.subwords) @ self.embeddings
                )[:, 1]
            }

        return map_text_batches(
            score_batch, "score DOUBLE", text, slice_bytes=_SLICE_BYTES
        )["score"]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels``.

    Sampling, subword selection and feature extraction run in Spark. Only the feature vectors, at most
    ``max_examples`` times ``max_subwords`` values, are collected to the driver for optimisation. Null ids and
    labels are ignored, and null text is treated as empty. Duplicate texts count once, as toxic if any copy is.
    With no examples, the model predicts non-toxic for every text.
    """
    label = F.col(label_col).cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label).alias("label"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("id")).limit(config.max_examples)
    texts = docs.select(F.col(id_col).alias("id"), readable(text_col).alias("text"))
    with stored_steps(docs.sparkSession) as checkpoint:
        examples = checkpoint(
            texts.join(F.broadcast(sampled_labels), "id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
        )
        subwords = _select_subword_features(examples, config, checkpoint)
        sparse_bag = map_text_batches(
            partial(_build_sparse_bags, subwords=subwords),
            "known ARRAY<INT>, shares ARRAY<FLOAT>",
            "text",
        )
        encoded_examples = examples.select(
            F.xxhash64("text").alias("lot"), "label", sparse_bag.alias("bag")
        )
        train_table = (
            encoded_examples.select("lot", "label", "bag.*").toArrow().sort_by("lot")
        )

    features = np.zeros((len(train_table), len(subwords)), np.float32)
    indices = train_table["known"].combine_chunks()
    values = train_table["shares"].combine_chunks()
    features[
        indices.value_parent_indices().to_numpy(), indices.flatten().to_numpy()
    ] = values.flatten().to_numpy()
    return fit(subwords, features, train_table["label"].to_numpy(), config)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, and ``predicted``: 1 if ``score >= threshold``, otherwise 0.

    These replace columns of the same name. A text with no known subwords, such as a null or empty one, is scored
    from the biases alone. Rows are scored independently, so duplicate rows get the same result.
    """
    scored_docs = repartition_if_small(docs).withColumn("score", model.score(text_col))
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return repartition_if_small(docs).where(model.score(text_col) < threshold)


def build_subword_bags(texts: pa.Array, subwords: np.ndarray) -> np.ndarray:
    """Build a bag-of-subwords matrix with one row per text and one column per vocabulary subword.

    Counts are normalised by the text's word count. The word count is padded so that a single match in a very
    short text does not outweigh many matches in a long one.
    """
    text_ids, token_word_ids, subword_word_ids, hashes = _tokenise(texts)
    vocab_ids = pd.Index(subwords).get_indexer(hashes)
    row_indices, col_indices = _join_on_word(
        text_ids,
        token_word_ids,
        subword_word_ids[vocab_ids >= 0],
        vocab_ids[vocab_ids >= 0],
    )
    counts = np.bincount(
        row_indices * len(subwords) + col_indices, minlength=len(texts) * len(subwords)
    )
    word_counts = np.bincount(text_ids, minlength=len(texts))[:, None]
    return counts.reshape(len(texts), len(subwords)) * (
        _PADDING_WORDS / (word_counts + _PADDING_WORDS)
    )


def fit(
    subwords: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Jointly fit the embeddings, weights and biases by minimising cross-entropy with Adam."""
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (len(subwords), config.dimensions))
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    biases = np.log(np.bincount(labels, minlength=2) + [1, 0.1])
    model = ToxicityModel(subwords, embeddings, weights, biases)
    parameters = (embeddings, weights, biases)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )

    for step in range(1, config.steps + 1 if features.size else 0):
        batch_indices = rng.choice(
            len(labels), min(config.batch_size, len(labels)), replace=False
        )
        batch_features = features[batch_indices].astype(float)
        weight_decay = config.prior / len(labels)
        pooled_embeddings = batch_features @ embeddings
        errors = (
            model.probabilities(pooled_embeddings) - np.eye(2)[labels[batch_indices]]
        ) / len(batch_indices)
        gradients = (
            batch_features.T @ errors @ weights.T + weight_decay * embeddings,
            pooled_embeddings.T @ errors + weight_decay * weights,
            errors.sum(axis=0),
        )
        step_size = (
            config.learning_rate
            * (1 - step / config.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _select_subword_features(
    examples: DataFrame, config: TrainingConfig, checkpoint: Store
) -> np.ndarray:
    """Select the subwords most overrepresented in toxic examples, using a likelihood-ratio test (G-test)."""
    partial_counts = aggregate_partitions(
        examples,
        _count_document_frequencies,
        "subword BIGINT, holders BIGINT, toxic BIGINT",
    )
    counts = checkpoint(
        partial_counts.groupBy("subword").agg(
            F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
        )
    )
    toxic_freq = F.col("toxic")
    doc_freq = F.col("holders")
    # The baseline toxic rate depends on example length for rare subwords and on example count for common ones.
    length_weighted_rate = counts.agg(
        F.try_divide(F.sum(toxic_freq), F.sum(doc_freq))
    ).first()[0]
    expected_freq = doc_freq * max(
        length_weighted_rate or 0.0, examples.agg(F.avg("label")).first()[0] or 0.0
    )

    def compute_g_term(observed: Column, expected: Column) -> Column:
        return 2 * observed * F.zeroifnull(F.log(F.try_divide(observed, expected)))

    g_statistic = compute_g_term(toxic_freq, expected_freq) + compute_g_term(
        doc_freq - toxic_freq, doc_freq - expected_freq
    )
    candidates = counts.where(
        (toxic_freq > expected_freq) & (g_statistic >= config.min_evidence)
    )
    return (
        candidates.orderBy(g_statistic.desc(), "subword")
        .limit(config.max_subwords)
        .toArrow()["subword"]
        .to_numpy()
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of (text id, word id) per token and (word id, subword hash) for the distinct words."""
    words, offsets = Words.split(*code_points(pc.utf8_lower(texts)), _WORD_CHAR_MASK)
    distinct_words, token_word_ids = words.distinct()
    return (
        offsets_to_segment_ids(offsets),
        token_word_ids,
        *distinct_words.subwords(_NGRAM_SIZES, _SUBWORD_BITS),
    )


def _join_on_word(
    text_ids: np.ndarray,
    token_word_ids: np.ndarray,
    value_word_ids: np.ndarray,
    values: np.ndarray,
):
    """Inner join (text id, word id) pairs with (word id, value) pairs and return the text ids and values."""
    values_per_word = np.bincount(value_word_ids, minlength=len(token_word_ids))
    offsets = lengths_to_offsets(values_per_word[token_word_ids])
    token_indices = offsets_to_segment_ids(offsets)
    value_indices = (
        np.arange(len(token_indices))
        + (lengths_to_offsets(values_per_word)[token_word_ids] - offsets[:-1])[
            token_indices
        ]
    )
    return (
        text_ids[token_indices],
        values[np.argsort(value_word_ids, kind="stable")][value_indices],
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-slice document frequencies for each subword, over all examples and over toxic examples."""
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
    ):
        text_ids, subwords = _join_on_word(*_tokenise(examples["text"]))
        packed_pairs = pd.unique(text_ids << _SUBWORD_BITS | subwords)
        subword_ids, subwords = pd.factorize(packed_pairs & (2**_SUBWORD_BITS - 1))
        is_toxic = examples["label"].to_numpy()[packed_pairs >> _SUBWORD_BITS] == 1
        doc_freq, toxic_freq = (
            np.bincount(ids, minlength=len(subwords))
            for ids in (subword_ids, subword_ids[is_toxic])
        )
        yield pa.record_batch(
            {"subword": subwords, "holders": doc_freq, "toxic": toxic_freq}
        )


def _build_sparse_bags(texts: pa.Array, subwords: np.ndarray) -> dict[str, list]:
    bags = build_subword_bags(texts, subwords).astype(np.float32)
    return {
        "known": [np.flatnonzero(bag).astype(np.int32) for bag in bags],
        "shares": [bag[bag > 0] for bag in bags],
    }
