"""Near-duplicate document detection with ProbMinHash.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020). For the similarity measure, see Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018).
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.buckets import find_similar_groups, with_roots
from metricwatch.llm.rows import (
    join_to_documents,
    bitwise_or,
    deduplicate_documents,
    document_key,
    let,
    stored_steps,
)
from metricwatch.llm.tasks import map_text_batches, readable
from metricwatch.llm.words import (
    GOLDEN_GAMMA,
    NON_SPACE_MASK,
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
    utf8_bytes,
)
from metricwatch.operators.sizes import repartition_if_small
from metricwatch.sources.scratch import materialize

_SHINGLE_BITS = 48
_LONGEST_BURST = 32
_SLICE_BYTES = 256 << 10

# A sketch stores the low bits of each register and a bitmap in which each shingle sets one bit.
_REGISTER_BITS = 3
_SKETCH_SIGMAS = 4
_BITMAP_BITS_PER_SHINGLE = 6
_MAX_BITMAP_BITS = 2**16

_SUMMARY_SCHEMA = "bands ARRAY<BIGINT>, registers ARRAY<BIGINT>, bitmap ARRAY<BIGINT>, shingles BIGINT, weight DOUBLE"


class Shingles(NamedTuple):
    """Distinct shingle hashes and their weights for a batch of texts, sorted by hash within each text."""

    bounds: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        segment = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.hashes[segment], self.weights[segment]


@dataclass(frozen=True)
class ProbMinHash:
    """Similarity threshold and locality-sensitive hashing (LSH) scheme for near-duplicate detection.

    A pair with similarity ``s`` shares a band with probability ``1 - (1 - s ** band_rows) ** bands``. With the
    defaults, that is 0.99994 at the threshold.

    Attributes:
        threshold: minimum probability Jaccard similarity, which equals plain Jaccard if no shingle repeats.
        shingle_words: number of words per shingle. Text is lowercased and split on whitespace.
        bands: number of bands per signature.
        band_rows: number of registers per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )

    @property
    def registers(self) -> int:
        """The number of registers in a signature."""
        return self.bands * self.band_rows

    def shingles(self, texts: pa.Array) -> Shingles:
        """Extract weighted shingles from each text. A text shorter than the shingle size yields one shingle.

        A shingle that occurs ``n`` times has weight ``1 + ln(n)``. With raw counts, a frequently repeated phrase
        would make unrelated texts look similar.
        """
        words, offsets = Words.split(*utf8_bytes(pc.utf8_lower(texts)), NON_SPACE_MASK)
        text_ids = offsets_to_segment_ids(offsets)
        positions = np.arange(len(words))
        word_hashes = words.hashes()
        words_left = offsets[1:][text_ids] - positions
        hashes = word_hashes
        for shift in range(1, self.shingle_words):
            hashes = hashes * GOLDEN_GAMMA + np.roll(word_hashes, -shift) * (
                words_left > shift
            )
        keys = text_ids.astype(np.uint64) << _SHINGLE_BITS | mix64(hashes) >> (
            64 - _SHINGLE_BITS
        )
        keys, counts = np.unique(
            keys[(words_left >= self.shingle_words) | (positions == offsets[text_ids])],
            return_counts=True,
        )
        sizes = np.bincount(
            (keys >> _SHINGLE_BITS).astype(np.int64), minlength=len(texts)
        )
        return Shingles(
            lengths_to_offsets(sizes), keys & (2**_SHINGLE_BITS - 1), 1 + np.log(counts)
        )

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Compute one signature per text. Two texts match in a register with probability equal to their similarity.

        Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a random
        register, and each register keeps its earliest arrival. Sampling stops for a shingle once it can no longer
        update any register, so a long text costs about one draw per shingle.
        """
        text_ids = offsets_to_segment_ids(shingles.bounds)
        seeds = mix64(shingles.hashes)
        weights = shingles.weights
        min_times = np.full((len(shingles.bounds) - 1) * self.registers, np.inf)
        register_values = np.zeros(len(min_times), np.uint64)
        last_times = np.zeros(len(seeds))
        num_draws = 0
        while len(seeds):
            draw_indices = np.arange(
                num_draws,
                num_draws + min(num_draws // 2 + 1, _LONGEST_BURST),
                dtype=np.uint64,
            )
            draws = mix64(seeds + draw_indices[:, None] * GOLDEN_GAMMA)
            times = (
                last_times
                - np.cumsum(np.log(((draws >> 32) + 0.5) / 2**32), axis=0) / weights
            )
            slots = (
                text_ids * self.registers
                + ((draws & 0xFFFFFFFF) * self.registers >> 32).astype(np.int64)
            ).ravel()
            np.minimum.at(min_times, slots, times.ravel())
            updated = np.flatnonzero(min_times[slots] == times.ravel())
            register_values[slots[updated]] = draws.ravel()[updated]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, self.registers).max(axis=1)[text_ids]
            )
            text_ids = text_ids[active]
            seeds = seeds[active]
            weights = weights[active]
            last_times = times[-1][active]
            num_draws += len(draw_indices)
        return register_values.reshape(-1, self.registers)

    def summarise(self, texts: pa.Array) -> dict[str, object]:
        """Compute the LSH band keys and sketch fields of each text. ``bands`` is null for a text with no words."""
        shingles = self.shingles(texts)
        signatures = self.signatures(shingles)
        sizes = np.diff(shingles.bounds)
        band_keys = (
            mix64(signatures)
            .reshape(len(texts), self.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        low_bytes = np.pad(
            signatures.astype(np.uint8), [(0, 0), (0, -self.registers % 64)]
        )
        bit_planes = (
            low_bytes.reshape(len(texts), -1, 1, 64)
            >> np.arange(_REGISTER_BITS, dtype=np.uint8)[:, None]
            & 1
        )
        return {
            "bands": [keys if size else None for keys, size in zip(band_keys, sizes)],
            "registers": list(
                np.packbits(bit_planes.reshape(len(texts), -1), axis=1).view(np.int64)
            ),
            "bitmap": _build_bitmaps(shingles),
            "shingles": sizes,
            "weight": np.bincount(
                offsets_to_segment_ids(shingles.bounds), shingles.weights, len(texts)
            ),
        }

    def may_be_similar(self, left: Column, right: Column) -> Column:
        """Check whether two sketches could meet the threshold, as a prefilter for the exact comparison."""
        return self._registers_agree(left, right) & (
            similarity_upper_bound(left, right) >= self.threshold - 1e-9
        )

    def _registers_agree(self, left: Column, right: Column) -> Column:
        """Check that register mismatches are at most four standard deviations above the mean at the threshold."""
        p_mismatch = (1 - self.threshold) * (1 - 2**-_REGISTER_BITS)
        limit = self.registers * p_mismatch + _SKETCH_SIGMAS * math.sqrt(
            self.registers * p_mismatch * (1 - p_mismatch)
        )
        num_longs = math.ceil(self.registers / 64) * _REGISTER_BITS
        xor_planes = [
            F.get(left["registers"], i).bitwiseXOR(F.get(right["registers"], i))
            for i in range(num_longs)
        ]
        mismatch_counts = [
            F.bit_count(bitwise_or(planes))
            for planes in batched(xor_planes, _REGISTER_BITS)
        ]
        return reduce(add, mismatch_counts) <= math.ceil(limit)

    def similarity(self, left_text: Column, right_text: Column) -> Column:
        """Compute the exact probability Jaccard similarity of two texts, or 0 if either has no words."""

        def compare_batch(
            left_texts: pa.Array, right_texts: pa.Array
        ) -> dict[str, list[float]]:
            left = self.shingles(left_texts)
            right = self.shingles(right_texts)
            return {
                "value": [
                    probability_jaccard(*left.of(row), *right.of(row))
                    for row in range(len(left_texts))
                ]
            }

        return map_text_batches(
            compare_batch,
            "value DOUBLE",
            left_text,
            readable(right_text),
            slice_bytes=_SLICE_BYTES,
        )["value"]


def probability_jaccard(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
):
    """Compute the probability Jaccard similarity of two weighted sets with sorted keys.

    This is the sum over shared keys ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. After sorting by ``x / y``,
    the maximum is the ``y`` term for keys up to ``i`` and the ``x`` term for later keys.
    """
    _, indices, other_indices = np.intersect1d(
        keys, other_keys, assume_unique=True, return_indices=True
    )
    order = np.argsort(weights[indices] / other_weights[other_indices])
    x = weights[indices[order]]
    y = other_weights[other_indices[order]]
    x_suffix_sum = weights.sum() - np.cumsum(x)
    y_prefix_sum = other_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bound(left: Column, right: Column) -> Column:
    """Compute an upper bound on the similarity of two texts from their sketches.

    Each differing bitmap bit implies a shingle missing from one text, and every shingle has weight at least 1.
    If shared shingles make up fractions ``p`` and ``q`` of the two total weights, the similarity is at most
    ``1 / (1 / p + 1 / q - 1)``. This avoids comparing a text with every member of a large cluster when its
    similarity to them is just below the threshold.
    """
    bitmap_sizes = [F.size(sketch["bitmap"]) for sketch in (left, right)]
    num_longs = F.least(*bitmap_sizes)

    def add_differing_bits(acc: Column, index: Column) -> Column:
        left_bits, right_bits = (
            F.get(sketch["bitmap"], index).bitwiseOR(
                F.coalesce(F.get(sketch["bitmap"], index + num_longs), F.lit(0))
            )
            for sketch in (left, right)
        )
        return acc + F.bit_count(left_bits.bitwiseXOR(right_bits))

    hamming_distance = F.aggregate(
        F.sequence(F.lit(0), num_longs - 1), F.lit(0), add_differing_bits
    )
    min_unshared = F.when(
        F.greatest(*bitmap_sizes) <= 2 * num_longs, hamming_distance
    ).otherwise(0)

    def compute_bound(max_shared: Column) -> Column:
        p, q = (
            1 - (sketch["shingles"] - max_shared) / sketch["weight"]
            for sketch in (left, right)
        )
        return F.zeroifnull(F.try_divide(p * q, p + q - p * q))

    shingle_counts = left["shingles"], right["shingles"]
    return let(
        F.least(
            *shingle_counts, (shingle_counts[0] + shingle_counts[1] - min_unshared) / 2
        ),
        compute_bound,
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    method: ProbMinHash = ProbMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return each document's id, ``class_id``, ``class_size`` and ``keep`` flag.

    A cluster is a connected component of near duplicates. Its first document by id provides the ``class_id``
    and is the one to keep. Every edge is verified on the full texts. A null, empty or blank text forms a
    singleton cluster. Null ids sort first, and ties are broken by a hash of the text. Rows with the same id
    and text count as one document. Other columns are ignored.
    """
    clusters = _cluster_documents(
        deduplicate_documents(docs.select(id_col, text_col), id_col, text_col),
        method,
        id_col,
        text_col,
    )
    return clusters.select(
        F.col("doc.id").alias(id_col), "class_id", "class_size", "keep"
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: ProbMinHash = ProbMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_clusters`` marks as ``keep``, with all their columns."""
    docs = deduplicate_documents(docs, id_col, text_col)
    duplicates = (
        _cluster_documents(docs, method, id_col, text_col)
        .filter(~F.col("keep"))
        .select("doc", "keep")
    )
    docs, match_col = join_to_documents(
        docs, document_key(id_col, text_col), duplicates
    )
    return docs.filter(F.col(match_col).isNull()).drop(match_col)


def _cluster_documents(
    docs: DataFrame, method: ProbMinHash, id_col: str, text_col: str
) -> DataFrame:
    """Assign documents to clusters. Exact duplicates share one graph node, so they add no search cost."""
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
    )
    summary = map_text_batches(
        method.summarise, _SUMMARY_SCHEMA, "text", slice_bytes=_SLICE_BYTES
    )
    node_id = F.when(F.col("bands").isNull(), F.xxhash64("doc")).otherwise(
        F.col("doc.text_hash")
    )

    def fetch_texts(candidates: DataFrame) -> DataFrame:
        return texts.join(
            candidates.select("doc", "node").hint("shuffle_hash"), "doc"
        ).select("node", "text")

    def is_similar(left_text: Column, right_text: Column) -> Column:
        return method.similarity(left_text, right_text) >= method.threshold - 1e-9

    with stored_steps(docs.sparkSession) as checkpoint:
        summaries = repartition_if_small(texts).select("doc", summary.alias("summary"))
        sketch = F.col("summary").dropFields("bands").alias("sketch")
        doc_sketches = checkpoint(
            summaries.select("doc", "summary.bands", sketch).withColumn("node", node_id)
        )
        node_groups = doc_sketches.groupBy("node").agg(
            F.min(F.struct("doc", "bands", "sketch")).alias("first"), F.count("*")
        )
        nodes = checkpoint(
            node_groups.toDF("node", "first", "copies").select(
                "node", "copies", "first.*"
            )
        )
        roots = find_similar_groups(
            nodes,
            F.col("bands"),
            method.may_be_similar,
            fetch_texts,
            is_similar,
            checkpoint,
        )
        by_cluster = with_roots(nodes, roots).groupBy("root")
        clusters = checkpoint(
            by_cluster.agg(
                F.min("doc").alias("first"), F.sum("copies").alias("class_size")
            )
        )
        keep = F.col("doc") == F.col("first")
        members = with_roots(doc_sketches, roots).join(clusters, "root")
        return materialize(
            members.select(
                "doc",
                F.col("first.id").alias("class_id"),
                "class_size",
                keep.alias("keep"),
            )
        )


def _build_bitmaps(shingles: Shingles) -> list[np.ndarray]:
    """Build a shingle bitmap per text. Lengths are powers of two so a bitmap can be folded to half its size."""
    target_bits = np.clip(
        np.diff(shingles.bounds) * _BITMAP_BITS_PER_SHINGLE, 64, _MAX_BITMAP_BITS
    )
    lengths = 1 << np.ceil(np.log2(target_bits)).astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    text_ids = offsets_to_segment_ids(shingles.bounds)
    bits = np.zeros(offsets[-1], bool)
    bits[
        offsets[text_ids] + (shingles.hashes.view(np.int64) & (lengths - 1)[text_ids])
    ] = True
    return np.split(np.packbits(bits).view(np.int64), offsets[1:-1] // 64)
