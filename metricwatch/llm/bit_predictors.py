"""Bit-level text prediction from hashed context counts.

Each byte is encoded as one to three nibbles (one for frequent bytes), and each nibble is four binary decisions.
Each context has its own slot, which counts how often each of the sixteen nibble values followed it. A single
lookup therefore yields predictions for four bits, which allows the bitwise coder to be vectorised with numpy.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from metricwatch.llm.words import (
    GOLDEN_GAMMA,
    NON_SPACE_MASK,
    lengths_to_offsets,
    sliding_uint64_view,
    mix64,
)

# Context lengths of the byte-level predictors. Two more predictors use the current word prefix, without and with
# the previous word. Word contexts are limited to the last eight bytes of each word.
BYTE_ORDERS = (3, 5)
NUM_PREDICTORS = len(BYTE_ORDERS) + 2
WORD_PREDICTOR_INDEX = len(BYTE_ORDERS)

# Predictions are logits, quantised to a signed byte with this step size.
LOGIT_STEP = 0.1

# A slot's row holds the logits of the 30 branches of its binary tree, followed by its confidence level.
ROW_BYTES = 31
CONFIDENCE_LEVELS = 16

# The part of a row needed for one nibble: the logits of its four bits and the confidence level.
_CELL_DTYPE = np.dtype([("path", np.int32), ("confidence", np.int8)])
CELL_BYTES = _CELL_DTYPE.itemsize

# Tabs never occur in normalised text, so they are used as left padding to keep contexts from crossing text boundaries.
_PADDING = b"\t" * 8

_NIBBLE_PATHS = np.array(
    [
        [2**depth - 2 + (nibble >> (4 - depth)) for depth in (1, 2, 3, 4)]
        for nibble in range(16)
    ]
)
_CELL_COLUMNS = np.column_stack([_NIBBLE_PATHS, np.full(16, ROW_BYTES - 1)])
_NORMALISATION_TABLE = bytes(
    byte if NON_SPACE_MASK[byte] else 0x20 for byte in range(256)
).lower()
_PRIOR_COUNT = 0.2
_NO_NIBBLE = 0xFFFF

# Cells are processed in batches of this size so that the working set fits in the CPU cache.
_CELLS_PER_BATCH = 1 << 14

# Maximum number of linear probes over keys with the same prefix before falling back to a full binary search.
_MAX_PROBES = 3


def encode_normalised_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised, left-padded texts as one byte array, along with their unpadded lengths.

    Normalisation lowercases ASCII letters, collapses whitespace to single spaces and appends a line feed.
    """
    stripped = (
        text.translate(_NORMALISATION_TABLE).strip()
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    normalised = [
        (b" ".join(text.split()) if b"  " in text else text) + b"\n"
        for text in stripped
    ]
    return np.frombuffer(_PADDING + _PADDING.join(normalised), np.uint8), np.array(
        [len(text) for text in normalised]
    )


class NibbleEvents(NamedTuple):
    """A batch of texts encoded as nibble events.

    Attributes:
        cells: ``16 * context slot + nibble value`` for each predictor and nibble.
        places: the byte offset of each nibble within its word, capped at eight.
        starts: the index of the first nibble of each text.
        lengths: the length of each text in bytes.
    """

    cells: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ContextEncoder:
    """Encodes texts as events, given all byte values by descending frequency and the keys of the frequent contexts.

    A key is a 60-bit hash of a predictor and its context. The frequent keys are sorted and occupy the first slots.
    """

    bytes_by_frequency: tuple[int, ...]
    frequent: np.ndarray

    def events(self, texts: pa.Array) -> NibbleEvents:
        """Encode texts as events. Frequent contexts map to their own slots, and all others to a trailing empty slot."""
        return self.events_and_rare(texts)[0]

    def events_and_rare(
        self, texts: pa.Array
    ) -> tuple[NibbleEvents, np.ndarray, np.ndarray]:
        """Return the ``events`` of the texts, plus the flat indices and keyed cells of the rare contexts."""
        keyed = self.keyed_events(texts)
        cells = keyed.cells.ravel()
        slot_cells, rare_indices = self.slots(cells)
        rare_cells = take_unchecked(cells, rare_indices)
        cells &= 15
        slot_cells <<= 4
        slot_cells |= cells.view(np.int64)
        return (
            keyed._replace(cells=slot_cells.reshape(keyed.cells.shape)),
            rare_indices,
            rare_cells,
        )

    def slots(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot of each ``keyed_events`` cell and the indices of the rare cells, which get the empty slot."""
        sorted_keys, prefix_offsets, shift = self._index
        slots = np.empty(len(cells), np.int64)
        is_rare = np.empty(len(cells), bool)
        for start in range(0, len(cells), _CELLS_PER_BATCH):
            batch = slice(start, start + _CELLS_PER_BATCH)
            keys, indices = cells[batch] >> 4, slots[batch]
            indices[:] = take_unchecked(prefix_offsets, (keys >> shift).view(np.int64))
            found_keys = take_unchecked(sorted_keys, indices)
            pending = np.flatnonzero(found_keys < keys)
            indices[pending] = bounds = _find_lower_bound(
                sorted_keys,
                take_unchecked(keys, pending),
                take_unchecked(indices, pending),
            )
            found_keys[pending] = take_unchecked(sorted_keys, bounds)
            np.not_equal(found_keys, keys, out=is_rare[batch])
        rare_indices = np.flatnonzero(is_rare)
        slots[rare_indices] = len(self.frequent)
        return slots, rare_indices

    def keyed_events(self, texts: pa.Array) -> NibbleEvents:
        """Encode texts as nibbles and hash each nibble's contexts. The cells hold keys instead of slots."""
        data, lengths = encode_normalised_texts(texts)
        encoded = take_unchecked(self._code, data).view(np.uint16)
        nibble_indices = np.flatnonzero(encoded != _NO_NIBBLE)
        byte_indices = nibble_indices >> 2
        code_prefixes = take_unchecked(encoded, nibble_indices).astype(np.uint64)
        history = sliding_uint64_view(np.pad(data, (8, 0))).copy()
        word_offsets, previous_word = (
            take_unchecked(per_byte, byte_indices)
            for per_byte in _compute_word_contexts(data, history)
        )
        history = take_unchecked(history, byte_indices)

        cells = np.empty((NUM_PREDICTORS, len(byte_indices)), np.uint64)
        for row, order in zip(cells, BYTE_ORDERS):
            np.right_shift(history, 64 - 8 * order, out=row)
        cells[WORD_PREDICTOR_INDEX] = _extract_word_prefix(history, word_offsets)
        np.add(cells[WORD_PREDICTOR_INDEX], previous_word, out=cells[-1])
        salts = (code_prefixes >> 4) * NUM_PREDICTORS * GOLDEN_GAMMA
        nibbles = code_prefixes & 15
        for row in cells:
            row += salts
            row *= GOLDEN_GAMMA
            row &= ~np.uint64(15)
            row += nibbles
            salts += GOLDEN_GAMMA
        starts = np.searchsorted(
            byte_indices, lengths_to_offsets(lengths + len(_PADDING))[:-1]
        )
        return NibbleEvents(cells, word_offsets, starts, lengths)

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, int]:
        """The frequent keys plus a sentinel, the start offset of each key prefix, and the shift that extracts it."""
        bits = len(self.frequent).bit_length() + 1
        gaps = np.diff(
            (self.frequent >> 60 - bits).view(np.int64),
            prepend=-1,
            append=(1 << bits) - 1,
        )
        return (
            np.append(self.frequent, ~np.uint64(0)),
            np.arange(len(gaps), dtype=np.uint32).repeat(gaps),
            60 - bits,
        )

    @cached_property
    def _code(self) -> np.ndarray:
        """The prefix code table: for each byte, its codeword truncated after each nibble, packed into 64 bits."""
        codewords = [(1, code) for code in range(0xD)] + [
            (2, code) for code in range(0xD0, 0xF0)
        ]
        codewords += [(3, code) for code in range(0xF00, 0x1000)]
        codes = np.full((256, 4), _NO_NIBBLE, np.uint16)
        for byte, (length, code) in zip(
            [byte for byte in self.bytes_by_frequency if byte not in _PADDING],
            codewords,
        ):
            codes[byte, :length] = [
                code >> 4 * remaining for remaining in reversed(range(length))
            ]
        return codes.view(np.uint64).ravel()


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Gather values at indices known to be valid. Bounds checking would more than double the run time."""
    return values.take(indices, axis, mode="wrap")


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def listed_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the deduplicated cells, the sort order that groups equal cells, and the start of each run in that order.

    Cells are sorted by the high bits of their keys. The low bits are dropped to make room for the cell index, as a
    plain sort is several times faster than ``argsort``. Duplicates may remain among cells that differ only in those bits.
    """
    index_bits = len(cells).bit_length()
    order = np.arange(len(cells), dtype=np.uint64)
    for start in range(0, len(cells), _CELLS_PER_BATCH):
        batch = cells[start : start + _CELLS_PER_BATCH]
        order[start : start + _CELLS_PER_BATCH] |= (
            batch >> (index_bits + 4) << 4 | batch & 15
        ) << index_bits
    order.sort()
    order &= (1 << index_bits) - 1
    cells = take_unchecked(cells, order.view(np.int64))
    starts = find_run_starts(cells)
    return take_unchecked(cells, starts), order.view(np.int64), starts


def get_inverse_indices(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each cell's index in the deduplicated array, given the sort order and run starts from ``listed_cells``."""
    is_run_start = np.zeros(len(order), np.uint32)
    inverse = np.empty(len(order), np.uint32)
    is_run_start[starts[1:]] = 1
    inverse[order] = is_run_start.cumsum(out=is_run_start)
    return inverse


def find_key_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)


def build_prediction_rows(counts: np.ndarray, left_out: int = 0) -> np.ndarray:
    """Convert each slot's sixteen counts into a prediction row of ``ROW_BYTES`` bytes.

    ``left_out=1`` gives leave-one-out estimates by excluding one of each branch's own events. A training text then
    looks like unseen data, so a mixer trained on it does not overfit to contexts that have merely memorised it.
    """
    branch_counts = np.hstack(
        [
            counts.reshape(len(counts), 2**depth, -1).sum(axis=2)
            for depth in (1, 2, 3, 4)
        ]
    )
    return compute_branch_predictions(
        branch_counts, branch_counts[:, np.arange(30) ^ 1], left_out
    )


def compute_branch_predictions(
    branch_counts: np.ndarray, sibling_counts: np.ndarray, left_out: int
) -> np.ndarray:
    """Return each slot's quantised branch logits followed by its confidence. The first branch must start at the root."""
    odds = (np.maximum(branch_counts - left_out, 0) + _PRIOR_COUNT) / (
        sibling_counts + _PRIOR_COUNT
    )
    total_counts = np.maximum(
        branch_counts[:, :1] + sibling_counts[:, :1] - left_out, 0
    )
    confidence = np.minimum(
        np.ceil(np.log2(total_counts + 1) / 2), CONFIDENCE_LEVELS - 1
    )
    return np.hstack(
        [np.clip(np.rint(np.log(odds) / LOGIT_STEP), -127, 127), confidence]
    ).astype(np.int8)


def get_cell_predictions(
    rows: np.ndarray, slots: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Gather each cell's logits and confidence (``CELL_BYTES`` bytes) from its slot's row. Slot -1 is the last row."""
    predictions = np.empty((len(cells), CELL_BYTES), np.int8)
    for start in range(0, len(cells), _CELLS_PER_BATCH):
        batch = slice(start, start + _CELLS_PER_BATCH)
        columns = take_unchecked(
            _CELL_COLUMNS, cells[batch].view(np.int64) & 15, axis=0
        )
        predictions[batch] = take_unchecked(
            rows, columns + ROW_BYTES * slots[batch, None]
        )
    return predictions


class PredictionTable:
    """Predictions for all slots, laid out so that a nibble's four logits are read in one lookup."""

    def __init__(self, rows: np.ndarray):
        self._paths = (
            take_unchecked(rows, _NIBBLE_PATHS.ravel(), axis=1).view(np.int32).ravel()
        )
        self._confidence = rows[:, -1].copy()

    def opinions(self, cells: np.ndarray) -> np.ndarray:
        """Return the logits of the observed bits in units of ``LOGIT_STEP``, indexed by (predictor, bit, nibble)."""
        packed = (
            take_unchecked(self._paths, cells).view(np.int8).reshape(*cells.shape, 4)
        )
        return packed.transpose(0, 2, 1).astype(np.float32, order="C")

    def confidence(self, cells: np.ndarray) -> np.ndarray:
        """Return the log-scaled observation count of each cell's slot."""
        return take_unchecked(self._confidence, cells >> 4)

    def listed(
        self, cells: np.ndarray, rare_indices: np.ndarray, overrides: np.ndarray
    ) -> "ListedPredictors":
        """Look up predictions for ``cells``, applying ``overrides`` from ``get_cell_predictions`` at ``rare_indices``."""
        paths = take_unchecked(self._paths, cells)
        confidence = self.confidence(cells)
        overrides = overrides.view(_CELL_DTYPE).ravel()
        paths[rare_indices], confidence[rare_indices] = (
            overrides["path"],
            overrides["confidence"],
        )
        return ListedPredictors(paths, confidence)


class ListedPredictors(PredictionTable):
    """Predictions for a list of cells, used with events whose cells are indices into that list."""

    def __init__(self, paths: np.ndarray, confidence: np.ndarray):
        self._paths, self._confidence = paths, confidence

    def confidence(self, cells: np.ndarray) -> np.ndarray:
        """Return the log-scaled observation count of each cell's context."""
        return take_unchecked(self._confidence, cells)


def _find_lower_bound(
    sorted_keys: np.ndarray, keys: np.ndarray, start_after: np.ndarray
) -> np.ndarray:
    """Return each key's insertion index in ``sorted_keys``. It must lie past ``start_after`` and is usually close to it."""
    indices = start_after + 1
    for _ in range(_MAX_PROBES - 1):
        indices += take_unchecked(sorted_keys, indices) < keys
    pending = np.flatnonzero(take_unchecked(sorted_keys, indices) < keys)
    indices[pending] = sorted_keys.searchsorted(take_unchecked(keys, pending))
    return indices


def _compute_word_contexts(
    data: np.ndarray, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's offset within its word, capped at eight, and the hash of the previous word."""
    in_word = (data != ord(" ")) & (data != ord("\n")) & (data != _PADDING[0])
    word_offsets = np.zeros(len(data), np.uint8)
    all_in_word = in_word
    for lag in range(1, 9):
        word_offsets[lag:] += all_in_word[:-1].view(np.uint8)
        all_in_word = all_in_word[:-1] & in_word[lag:]
    word_ends = np.flatnonzero(~in_word)
    word_hashes = mix64(
        _extract_word_prefix(
            take_unchecked(history, word_ends), take_unchecked(word_offsets, word_ends)
        )
    )
    return word_offsets, np.repeat(
        np.append(np.uint64(0), word_hashes[:-1]), np.diff(word_ends, prepend=-1)
    )


def _extract_word_prefix(history: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    return history >> (64 - 8 * word_offsets)
