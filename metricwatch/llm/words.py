"""Vectorised word tokenisation and character n-gram hashing for batches of texts, using NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Lookup table indexed by byte value: 0 for ASCII whitespace, 1 for bytes that are part of a word.
NON_SPACE_MASK = np.array(
    [not bytes([byte]).isspace() for byte in range(256)], np.uint8
)

_MAX_VECTORISED_SPAN = 96


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values whose output bits appear independent."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and each text's offsets."""
    buffer = b"".join(texts.cast(pa.large_binary()).to_pylist())
    return np.frombuffer(buffer, np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and each text's offsets."""
    buffer = "".join(texts.to_pylist()).encode("utf-32-le")
    return np.frombuffer(buffer, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


@dataclass(frozen=True)
class Words:
    """Word spans over an array of bytes or code points. Word ``i`` is ``units[starts[i]:ends[i]]``."""

    units: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, units: np.ndarray, text_offsets: np.ndarray, char_classes: np.ndarray
    ) -> tuple["Words", np.ndarray]:
        """Tokenise texts, returning the words and each text's offsets into them.

        A word is a maximal run of units in the same nonzero class. Units beyond ``char_classes`` use its last entry.
        """
        unit_classes = char_classes.take(units, mode="clip")
        is_boundary = np.ones(len(units) + 1, bool)
        is_boundary[1:-1] = unit_classes[1:] != unit_classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(unit_classes[boundaries[:-1]])
        words = cls(units, boundaries[word_runs], boundaries[word_runs + 1])
        return words, np.searchsorted(words.starts, text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. All but very long words are hashed in vectorised eight-byte steps."""
        data = self.units.view(np.uint8)
        unit_size = self.units.itemsize
        starts = self.starts * unit_size
        lengths = (self.ends - self.starts) * unit_size
        chunks = sliding_uint64_view(data)
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        for word_id in np.flatnonzero(lengths > _MAX_VECTORISED_SPAN):
            hashes[word_id] = xxhash.xxh3_64_intdigest(
                data[starts[word_id] : starts[word_id] + lengths[word_id]]
            )
        active = np.flatnonzero(lengths <= _MAX_VECTORISED_SPAN)
        for offset in range(0, _MAX_VECTORISED_SPAN, 8):
            remaining = lengths[active] - offset
            excess_bits = (np.maximum(8 - remaining, 0) * 8).astype(np.uint64)
            hashes[active] = mix64(
                hashes[active] ^ (chunks[starts[active] + offset] << excess_bits)
            )
            active = active[remaining > 8]
        return hashes

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Deduplicate by hash, returning the unique words and each original word's index into them."""
        inverse, unique_hashes = pd.factorize(self.hashes())
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse] = np.arange(len(self))
        return (
            Words(self.units, self.starts[unique_indices], self.ends[unique_indices]),
            inverse,
        )

    def subwords(
        self, ngram_sizes: range, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and hash buckets, with an entry per word and per n-gram.

        Words are padded with a boundary marker on each side, to distinguish prefixes and suffixes from other n-grams.
        """
        offsets = lengths_to_offsets(self.ends - self.starts + 2)
        word_ids = offsets_to_segment_ids(offsets)
        positions = np.arange(len(word_ids))
        remaining = offsets[1:][word_ids] - positions
        padded = self.units.take(
            positions + (self.starts - offsets[:-1] - 1)[word_ids], mode="clip"
        ) + np.uint64(2)
        padded[offsets[:-1]] = padded[offsets[1:] - 1] = 1

        feature_word_ids = [np.arange(len(self))]
        hashes = [self.hashes()]
        rolling_hashes = np.zeros(len(word_ids), np.uint64)
        for size in range(1, ngram_sizes.stop):
            rolling_hashes = (
                (rolling_hashes ^ (rolling_hashes >> 32)) + np.roll(padded, 1 - size)
            ) * GOLDEN_GAMMA
            if size in ngram_sizes:
                in_bounds = remaining >= size
                feature_word_ids.append(word_ids[in_bounds])
                hashes.append(rolling_hashes[in_bounds])
        return np.concatenate(feature_word_ids), (
            np.concatenate(hashes) >> (64 - bucket_bits)
        ).astype(np.int64)
