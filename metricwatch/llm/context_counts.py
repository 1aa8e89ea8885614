"""Sharded counts of all contexts in a corpus, with the shard count scaled to the corpus size.

Texts are processed in chunks, and each shard holds a key range. A chunk's cells for a given shard are
deduplicated and shuffled as one row of packed arrays, so frequent contexts do not cause skew. A shard returns
predictions only for the observed nibbles rather than for all sixteen.

A text's cells are many times larger than the text, so a large corpus is shuffled in multiple passes: counting
processes a subset of shards per pass, and lookup a subset of texts. The stored counts are bucketed by shard and
are never shuffled again.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.llm.bit_predictors import (
    CELL_BYTES,
    ContextEncoder,
    compute_branch_predictions,
    get_cell_predictions,
    get_inverse_indices,
    listed_cells,
    build_prediction_rows,
    take_unchecked,
    find_key_indices,
    find_run_starts,
)
from metricwatch.llm.rows import Store, split_by_hash
from metricwatch.llm.tasks import aggregate_partitions, iter_slices
from metricwatch.llm.words import lengths_to_offsets
from metricwatch.session import shuffle_partitions
from metricwatch.sources.scratch import materialize_in_buckets

# Bytes of text per hashing slice, and per chunk joined to its predictions.
_SLICE_BYTES, _CHUNK_BYTES = 64 << 10, 512 << 10

# Number of cells buffered before they are counted.
_COUNT_BUFFER_CELLS = 8 << 20

# Bytes of text per pass, and the maximum pass count. At the maximum, each pass shuffles less than the corpus size.
_PASS_TEXT_BYTES, _MOST_PASSES = 24 << 20, 12

# Bytes of training text per shard, which bounds the number of distinct contexts in a shard.
_SHARD_TEXT_BYTES = 2 << 20
_MIN_SHARDS = 16

# Number of slots per stored row, and per batch when computing predictions.
_PIECE_SLOTS, _STEP_SLOTS = 16_384, 4096

# Number of cells per lookup batch.
_LOOKUP_BATCH_SIZE = 8192

# Most contexts have a single nibble with a low count. Their predictions are looked up by 16 * count + nibble.
_SINGLE_NIBBLE_COUNTS = np.vstack(
    [count * np.eye(16, dtype=np.int64) for count in range(64)]
)


@dataclass(frozen=True)
class ContextCounts:
    """A materialized table with one row per ``shard`` block: ``cells``, ``counts`` and a ``levels`` histogram."""

    table: DataFrame
    shards: int
    buckets: int

    def most_frequent(self, limit: int) -> "Shard":
        """Return up to ``limit`` of the most frequent contexts, using a count threshold from the histogram."""
        histogram, total_keys = (
            self.table.select(F.posexplode("levels"))
            .groupBy("pos")
            .sum("col")
            .collect(),
            0,
        )
        cutoff_level = next(
            (
                level
                for level, num_keys in sorted(histogram, reverse=True)
                if (total_keys := total_keys + num_keys) > limit
            ),
            -1,
        )
        blocks_df = self.table.select("cells", "counts")
        filter_fn = partial(_filter_above_level, level=cutoff_level)
        return Shard.summed(
            aggregate_partitions(
                blocks_df, filter_fn, "cells BINARY, counts BINARY"
            ).collect()
        )

    def with_opinions(
        self,
        texts: DataFrame,
        contexts: ContextEncoder | Broadcast,
        left_out: int,
        store: Store,
    ) -> DataFrame:
        """Join chunks of ``text`` and ``id`` rows to the predictions for their rare contexts, for ``read_chunks``."""
        chunks = aggregate_partitions(
            texts.select("text", "id"), _serialize_chunks, "data BINARY"
        )
        chunks = store(
            chunks.select(F.monotonically_increasing_id().alias("chunk"), "data")
        )
        contexts_bc = (
            contexts
            if isinstance(contexts, Broadcast)
            else texts.sparkSession.sparkContext.broadcast(contexts)
        )
        build_requests = partial(
            _build_lookup_requests, contexts=contexts_bc, shards=self.shards
        )
        requests = aggregate_partitions(
            chunks, build_requests, "shard BIGINT, chunk BIGINT, cells BINARY"
        ).repartition(self.buckets, "shard")
        stored_counts = self.table.select(
            "shard", F.lit(None).cast("long").alias("chunk"), "cells", "counts"
        )
        # Nulls sort first, so a shard's counts precede its lookup requests, and a chunk precedes its responses.
        # The window groups by shard like a repartition would, but lets Spark use the table's bucketing.
        row_number = F.row_number().over(Window.partitionBy("shard").orderBy("chunk"))
        by_shard = requests.unionByName(
            stored_counts, allowMissingColumns=True
        ).withColumn("place", row_number)
        by_shard = by_shard.sortWithinPartitions("shard", "chunk")
        responses = aggregate_partitions(
            by_shard,
            partial(_serve_lookup_requests, left_out=left_out),
            "chunk BIGINT, shard BIGINT, data BINARY",
        )
        return _repartition_and_sort(
            responses.unionByName(chunks, allowMissingColumns=True), "chunk", "shard"
        )


class Shard:
    """Sorted, distinct cells, each encoded as ``16 * key + nibble``, and their counts."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        self.cells, self.counts = cells, counts
        self._starts = find_run_starts(cells >> 4)
        self._widths = np.diff(self._starts, append=len(cells))
        self.keys = cells[self._starts] >> 4

    @classmethod
    def unpacked(cls, cells: bytes, counts: bytes) -> "Shard":
        """Deserialize a shard from its compressed cells and counts."""
        return cls(_decompress_cells(cells), _decompress_array(counts))

    @classmethod
    def summed(cls, parts: list[tuple[bytes, bytes]]) -> "Shard":
        """Merge compressed ``(cells, counts)`` pairs into one shard, summing the counts per cell."""
        cells = np.concatenate(
            [
                np.empty(0, np.uint64),
                *(_decompress_cells(compressed) for compressed, _ in parts),
            ]
        )
        counts = np.concatenate(
            [
                np.empty(0, np.int64),
                *(_decompress_array(compressed) for _, compressed in parts),
            ]
        )
        if (cells[1:] > cells[:-1]).all():
            return cls(cells, counts)
        order = np.argsort(cells, kind="stable")
        cells = take_unchecked(cells, order)
        counts = take_unchecked(counts, order)
        starts = find_run_starts(cells)
        return cls(cells[starts], np.add.reduceat(counts, starts))

    def pieces(self) -> Iterator["Shard"]:
        """Split the shard into small blocks at key boundaries."""
        bounds = pairwise([*self._starts[::_PIECE_SLOTS], len(self.cells)])
        return (
            Shard(self.cells[start:stop], self.counts[start:stop])
            for start, stop in bounds
        )

    def levels(self) -> np.ndarray:
        """Return each key's frequency level: its total count on a logarithmic scale."""
        return (4 * np.log2(np.add.reduceat(self.counts, self._starts))).astype(
            np.int64
        )

    def above(self, level: int) -> tuple[bytes, bytes]:
        """Return the compressed cells and counts of keys whose frequency level exceeds ``level``."""
        mask = np.repeat(self.levels() > level, self._widths)
        return _compress_cells(self.cells[mask]), _packed(self.counts[mask])

    def rows(self, left_out: int) -> np.ndarray:
        """Return the ``build_prediction_rows`` output for all keys, followed by an empty row."""
        nibbles = (self.cells & 15).astype(np.uint8)
        first_counts = self.counts[self._starts]
        is_precomputed = (self._widths == 1) & (
            first_counts < len(_SINGLE_NIBBLE_COUNTS) // 16
        )
        lookup_indices = np.append(
            np.where(is_precomputed, 16 * first_counts + nibbles[self._starts], 0), 0
        )
        rows = take_unchecked(
            build_prediction_rows(_SINGLE_NIBBLE_COUNTS, left_out),
            lookup_indices,
            axis=0,
        )
        remaining = np.flatnonzero(~is_precomputed)
        for start in range(0, len(remaining), _STEP_SLOTS):
            slots = remaining[start : start + _STEP_SLOTS]
            slot_indices, offsets = np.nonzero(
                np.arange(16) < self._widths[slots, None]
            )
            cell_indices = self._starts[slots][slot_indices] + offsets
            counts = np.zeros((len(slots), 16), np.int64)
            counts[slot_indices, nibbles[cell_indices]] = self.counts[cell_indices]
            rows[slots] = build_prediction_rows(counts, left_out)
        return rows


class ShardLookup:
    """A shard's stored blocks, decoded only as far as needed to look up predictions for individual cells."""

    def __init__(self, blocks: list[tuple[bytes, bytes]], left_out: int):
        # Compressed blocks sort by their first key.
        keys = [np.empty(0, np.uint64)]
        nibble_masks = [np.empty(0, np.uint16)]
        counts = [np.zeros(1, np.int64)]
        for cells, block_counts in sorted(blocks):
            for arrays, values in zip(
                (keys, nibble_masks, counts),
                (*_decompress_keys(cells), _decompress_array(block_counts)),
            ):
                arrays.append(values)
        self._keys, self._seen, counts = map(
            np.concatenate, (keys, nibble_masks, counts)
        )
        self._ends = np.cumsum(np.bitwise_count(self._seen), dtype=int)
        self._counted_before = counts.cumsum(out=counts)
        self._left_out = left_out

    def opinions(self, cells: np.ndarray) -> np.ndarray:
        """Return predictions for ``cells``, as in ``get_cell_predictions``. Unknown keys get an empty prediction."""
        lookup_cells, order, starts = listed_cells(cells)
        predictions = np.zeros((len(lookup_cells), CELL_BYTES), np.int8)
        for start in range(
            0, len(lookup_cells) if len(self._keys) else 0, _LOOKUP_BATCH_SIZE
        ):
            predictions[start : start + _LOOKUP_BATCH_SIZE] = self._judged(
                lookup_cells[start : start + _LOOKUP_BATCH_SIZE]
            )
        return take_unchecked(predictions, get_inverse_indices(order, starts), axis=0)

    def _judged(self, cells: np.ndarray) -> np.ndarray:
        slots = find_key_indices(self._keys, cells >> 4)
        nibbles = cells.astype(np.uint16) & 15
        ends = take_unchecked(self._ends, slots)
        nibble_masks = take_unchecked(self._seen, slots)
        is_known = slots >= 0
        last_count = take_unchecked(self._counted_before, ends) - take_unchecked(
            self._counted_before, ends - 1
        )
        is_precomputed = (
            is_known
            & (nibble_masks & nibble_masks - 1 == 0)
            & (last_count < len(_SINGLE_NIBBLE_COUNTS) // 16)
        )
        lookup_indices = (
            (16 * last_count + np.bitwise_count(nibble_masks - 1)) * 16 + nibbles
        ) * is_precomputed
        remaining = np.flatnonzero(is_known & ~is_precomputed)
        precomputed = _compute_single_nibble_predictions(self._left_out)
        lookup_indices[remaining] = len(precomputed) + np.arange(len(remaining))
        computed = compute_branch_predictions(
            *self._paths(
                take_unchecked(slots, remaining), take_unchecked(nibbles, remaining)
            ),
            self._left_out,
        )
        return take_unchecked(
            np.concatenate([precomputed, computed]), lookup_indices, axis=0
        )

    def _paths(
        self, slots: np.ndarray, nibbles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts of the four branches on the path to each slot's nibble, and of their siblings."""
        ends = take_unchecked(self._ends, slots)
        nibble_masks = take_unchecked(self._seen, slots)

        def get_prefix_sum(nibble: np.ndarray | int) -> np.ndarray:
            return take_unchecked(
                self._counted_before, ends - np.bitwise_count(nibble_masks >> nibble)
            )

        low = get_prefix_sum(0)
        high = take_unchecked(self._counted_before, ends)
        totals = [high - low]
        for bit in reversed(range(4)):
            middle = get_prefix_sum((nibbles >> bit | 1) << bit)
            is_upper = (nibbles >> bit & 1).astype(int)
            low = low + is_upper * (middle - low)
            high = middle + is_upper * (high - middle)
            totals.append(high - low)
        totals = np.array(totals)
        return totals[1:].T, (totals[:-1] - totals[1:]).T


def count_contexts(
    texts: DataFrame, contexts: ContextEncoder, text_bytes: int, passes: int
) -> ContextCounts:
    """Count nibbles per context for the texts in the first column, whose total size is ``text_bytes``."""
    shards = _MIN_SHARDS + text_bytes // _SHARD_TEXT_BYTES
    schema = "shard BIGINT, cells BINARY, counts BINARY"
    buckets = min(shards, shuffle_partitions(texts.sparkSession))

    def count_shard_range(own: range) -> DataFrame:
        partial_counts = aggregate_partitions(
            texts,
            partial(_count_cells, contexts=contexts, shards=shards, own=own),
            schema,
        )
        by_shard = partial_counts.repartition(buckets, "shard").sortWithinPartitions(
            "shard"
        )
        return aggregate_partitions(
            by_shard, _merge_shard_counts, f"{schema}, levels ARRAY<BIGINT>"
        )

    bounds = sorted({shards * pass_index // passes for pass_index in range(passes + 1)})
    table = materialize_in_buckets(
        [count_shard_range(range(*pass_bounds)) for pass_bounds in pairwise(bounds)],
        "shard",
        buckets,
    )
    return ContextCounts(table, shards, buckets)


def split_into_passes(
    texts: DataFrame, passes: int | None, text_bytes: int | None = None
) -> list[DataFrame]:
    """Split rows by ``text`` hash into one DataFrame per pass. If None, ``passes`` is derived from the corpus size."""
    if passes is None:
        if text_bytes is None:
            text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
        passes = min(math.ceil((text_bytes or 1) / _PASS_TEXT_BYTES), _MOST_PASSES)
    if passes < 1:
        raise ValueError("texts take at least one pass")
    return split_by_hash(texts, "text", passes) if passes > 1 else [texts]


def read_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each chunk from ``with_opinions`` with the predictions for the ``listed_cells`` of its rare contexts."""
    for _, parts in _group_batches_by_key(batches):
        first, *rest = (part["data"] for part in parts)
        predictions = np.concatenate(
            [_from_binary_column(column, np.int8)[0] for column in (first[1:], *rest)]
        )
        yield pa.ipc.open_stream(
            first[0].as_py()
        ).read_next_batch(), predictions.reshape(-1, CELL_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over row slices that are each hashed as one batch."""
    return iter_slices(texts, _SLICE_BYTES)


@cache
def _compute_single_nibble_predictions(left_out: int) -> np.ndarray:
    """Compute cell predictions for all sixteen nibbles in each slot of ``_SINGLE_NIBBLE_COUNTS``."""
    cells = np.arange(16 * len(_SINGLE_NIBBLE_COUNTS))
    return get_cell_predictions(
        build_prediction_rows(_SINGLE_NIBBLE_COUNTS, left_out), cells >> 4, cells
    )


def _repartition_and_sort(rows: DataFrame, key: str, *order: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key, *order)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (record for batch in batches for record in zip(*batch.to_pydict().values()))


def _group_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batch slices by the value of the first column, which must be sorted."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[start:stop]
                for start, stop in pairwise(
                    [*find_run_starts(batch[0].to_numpy()), len(batch)]
                )
            )

    return groupby(split_batches(), lambda part: part[0][0].as_py())


def _to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column in which each row holds the values between two consecutive bounds."""
    offsets = (bounds * values[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _from_binary_column(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a binary column and the row offsets into them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _packed(values: np.ndarray) -> bytes:
    """Compress integers as byte planes, least significant first, keeping only the planes the largest value needs."""
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, values.itemsize)[:, :width].T.copy()
    return (
        len(values).to_bytes(4)
        + width.to_bytes()
        + pa.compress(planes.tobytes(), "zstd", asbytes=True)
    )


def _decompress_array(compressed: bytes, dtype: type = np.int64) -> np.ndarray:
    size = int.from_bytes(compressed[:4])
    width = compressed[4]
    planes = np.frombuffer(
        pa.decompress(compressed[5:], size * width, "zstd"), np.uint8
    ).reshape(width, size)
    values = planes[0].astype(dtype)
    for byte in range(1, width):
        values.view(np.uint8)[byte :: values.itemsize] = planes[byte]
    return values


def _compress_cells(cells: np.ndarray) -> bytes:
    """Compress sorted, distinct cells as the first key, the key deltas, and a nibble bitmask per key."""
    starts = find_run_starts(cells >> 4)
    keys = take_unchecked(cells, starts) >> 4
    bit_sums = lengths_to_offsets(1 << (cells.view(np.int64) & 15))
    deltas = _packed(np.diff(keys, prepend=keys[:1]))
    nibble_masks = _packed(
        np.diff(take_unchecked(bit_sums, starts), append=bit_sums[-1])
    )
    return (
        int(keys[:1].sum()).to_bytes(8)
        + len(deltas).to_bytes(4)
        + deltas
        + nibble_masks
    )


def _decompress_keys(compressed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode compressed cells into their keys and a bitmask of observed nibbles per key."""
    first_key = int.from_bytes(compressed[:8])
    deltas_end = 12 + int.from_bytes(compressed[8:12])
    return np.cumsum(
        _decompress_array(compressed[12:deltas_end], np.uint64)
    ) + first_key, _decompress_array(compressed[deltas_end:], np.uint16)


def _decompress_cells(compressed: bytes) -> np.ndarray:
    keys, nibble_masks = _decompress_keys(compressed)
    bit_positions = np.flatnonzero(
        np.unpackbits(nibble_masks.view(np.uint8), bitorder="little").view(bool)
    )
    return (
        take_unchecked(keys, bit_positions >> 4) << 4
        | bit_positions.view(np.uint64) & 15
    )


def _find_shard_bounds(cells: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids present in ``cells`` and their offsets. Cells must be sorted by their leading bits."""
    shard_ids = (cells >> 40).view(np.int64) * shards >> 24
    starts = find_run_starts(shard_ids)
    return shard_ids[starts], np.append(starts, len(cells))


def _count_cells(
    batches: Iterator[pa.RecordBatch], contexts: ContextEncoder, shards: int, own: range
) -> Iterator[pa.RecordBatch]:
    def build_count_batch(cells: np.ndarray) -> pa.RecordBatch:
        cells.sort()
        starts = find_run_starts(cells)
        cells, counts = take_unchecked(cells, starts), np.diff(
            starts, append=len(cells)
        )
        shard_ids, bounds = _find_shard_bounds(cells, shards)
        compressed = [
            (_compress_cells(cells[start:stop]), _packed(counts[start:stop]))
            for start, stop in pairwise(bounds)
        ]
        return pa.record_batch(
            [shard_ids, *zip(*compressed)], ["shard", "cells", "counts"]
        )

    low, high = (
        math.ceil((shard << 24) / shards) << 40 for shard in (own.start, own.stop)
    )
    buffer = np.empty(_COUNT_BUFFER_CELLS, np.uint64)
    num_buffered = 0
    for texts in (
        batch[0][row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[0])
    ):
        cells = contexts.keyed_events(texts).cells.ravel()
        cells = take_unchecked(
            cells, np.flatnonzero((cells >= low) & (cells <= high - 1))
        )
        while num_buffered + len(cells) > len(buffer):
            buffer[num_buffered:], cells = np.split(cells, [len(buffer) - num_buffered])
            yield build_count_batch(buffer)
            num_buffered = 0
        buffer[num_buffered : num_buffered + len(cells)] = cells
        num_buffered += len(cells)
    if num_buffered:
        yield build_count_batch(buffer[:num_buffered])


def _merge_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_id, records in groupby(_iter_records(batches), itemgetter(0)):
        for block in Shard.summed([record[1:] for record in records]).pieces():
            values = (
                shard_id,
                _compress_cells(block.cells),
                _packed(block.counts),
                np.bincount(block.levels()),
            )
            yield pa.record_batch(
                [[value] for value in values], ["shard", "cells", "counts", "levels"]
            )


def _filter_above_level(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        filtered = [
            Shard.unpacked(*record).above(level) for record in _iter_records([batch])
        ]
        yield pa.record_batch(list(zip(*filtered)), ["cells", "counts"])


def _serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch[0], _CHUNK_BYTES):
            stream = (
                batch.schema.serialize().to_pybytes()
                + batch[row_slice].serialize().to_pybytes()
            )
            yield pa.record_batch({"data": [stream]})


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], contexts: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    for chunk_id, data in _iter_records(batches):
        texts = pa.ipc.open_stream(data).read_next_batch()["text"]
        cells_per_slice = (
            contexts.value.keyed_events(texts[row_slice]).cells.ravel()
            for row_slice in iter_text_slices(texts)
        )
        rare_cells = listed_cells(
            np.concatenate(
                [
                    take_unchecked(cells, contexts.value.slots(cells)[1])
                    for cells in cells_per_slice
                ]
            )
        )[0]
        if len(rare_cells):
            shard_ids, bounds = _find_shard_bounds(rare_cells, shards)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "chunk": np.full(len(shard_ids), chunk_id),
                    "cells": _to_binary_column(rare_cells, bounds),
                }
            )


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], left_out: int
) -> Iterator[pa.RecordBatch]:
    for _, parts in _group_batches_by_key(batches):
        blocks, lookup = [], None
        for part in parts:
            num_blocks = part["chunk"].null_count
            blocks += _iter_records([part[:num_blocks].select(["cells", "counts"])])
            if num_blocks == len(part):
                continue
            lookup = lookup or ShardLookup(blocks, left_out)
            requests = part[num_blocks:]
            cells, bounds = _from_binary_column(requests["cells"], np.uint64)
            responses = _to_binary_column(lookup.opinions(cells), bounds)
            yield pa.record_batch(
                {
                    "chunk": requests["chunk"],
                    "shard": requests["shard"],
                    "data": responses,
                }
            )
