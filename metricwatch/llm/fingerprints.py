"""Document fingerprints from prefix polynomial hashes, after Karp and Rabin (1987).

A text's prefix array gives the hash of any span in constant time. Two spans can so be compared without
reading them, and a binary search finds how far two texts agree from any two positions.

The functions here make columns. They work row by row without a shuffle, so other columns and repeated rows
do not matter. Positions count code points from 0, and a null text is empty.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from metricwatch.llm.tasks import map_text_batches, readable

# Three primes just under 2**31, each with a base. Products fit 64 bits, and a hash has 93.
_PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
_BASES = (1_103_515_245, 1_664_525_021, 1_812_433_253)


def base_powers(count: int) -> np.ndarray:
    """For each prime, at least the first ``count`` powers of its base."""
    primes = np.array(_PRIMES)[:, None]
    powers = np.ones_like(primes)
    leap = np.array(_BASES)[:, None]
    while powers.shape[1] < count:
        powers = np.hstack([powers, powers * leap % primes])
        leap = leap * leap % primes
    return powers


class PrefixHashes:
    """For each prime, the running sums of ``(code point + 1) * base ** position`` over a text."""

    def __init__(self, text: str, powers: np.ndarray):
        """``powers`` must be longer than this text and every text that it is compared with."""
        self.length, self._powers = len(text), powers
        terms = (np.frombuffer(text.encode("utf-32-le"), "<i4") + 1) * powers[
            :, : len(text)
        ]
        for row, prime in zip(terms, _PRIMES):
            row -= row // prime * prime
        self._sums = np.zeros((len(_PRIMES), len(text) + 1), np.int64)
        np.cumsum(terms, axis=1, out=self._sums[:, 1:])

    def digest(self) -> str:
        """The length and the hash of the whole text, as 32 hexadecimal digits."""
        hashes = [
            total % prime for total, prime in zip(self._sums[:, -1].tolist(), _PRIMES)
        ]
        return "".join(f"{number:08x}" for number in (self.length, *hashes))

    def span_equals(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Whether two spans are equal. One that reaches outside its text equals nothing."""
        if (
            min(start, other_start, length) < 0
            or start + length > self.length
            or other_start + length > other.length
        ):
            return False
        for row, prime in enumerate(_PRIMES):
            here = self._sums.item(row, start + length) - self._sums.item(row, start)
            there = other._sums.item(row, other_start + length) - other._sums.item(
                row, other_start
            )
            if (
                here * self._powers.item(row, other_start)
                - there * self._powers.item(row, start)
            ) % prime:
                return False
        return True

    def extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """How many code points agree from two positions on."""
        most = min(self.length - start, other.length - other_start)
        return _find_max_length(
            most, lambda length: self.span_equals(start, other, other_start, length)
        )

    def likeness(self, other: "PrefixHashes") -> float:
        """The share of the longer text that the common start and the common end cover. Equal texts have 1."""
        front = self.extension(0, other, 0)
        back = _find_max_length(
            min(self.length, other.length) - front,
            lambda length: self.span_equals(
                self.length - length, other, other.length - length, length
            ),
        )
        longer = max(self.length, other.length)
        return (front + back) / longer if longer else 1.0


def fingerprint(text: str | Column) -> Column:
    """A text's digest. Equal texts have equal ones."""
    return compare_texts(text)["fingerprint"]


def compare_texts(text: str | Column, *others: str | Column) -> Column:
    """A text's ``fingerprint``, and as ``others`` the ``fingerprint`` and ``likeness`` of each further text."""

    def compute(*columns: pa.Array) -> dict[str, list]:
        found = {"fingerprint": [], "others": []}
        for first, *rest in _iter_prefix_hashes(*columns):
            found["fingerprint"].append(first.digest())
            found["others"].append(
                [(other.digest(), first.likeness(other)) for other in rest]
            )
        return found

    schema = "fingerprint STRING, others ARRAY<STRUCT<fingerprint: STRING, likeness: DOUBLE>>"
    return map_text_batches(compute, schema, text, *map(readable, others))


def spans_equal(text: str | Column, other: str | Column, spans: Column) -> Column:
    """For each struct of a start in ``text``, a start in ``other`` and a length, whether the two spans are equal."""
    return _run_hash_queries(PrefixHashes.span_equals, "BOOLEAN", text, other, spans)


def common_prefix_lengths(
    text: str | Column, other: str | Column, starts: Column
) -> Column:
    """For each struct of a start in ``text`` and one in ``other``, how far the two agree. It is 0 outside a text."""
    return _run_hash_queries(PrefixHashes.extension, "INT", text, other, starts)


def _run_hash_queries(
    ask: Callable,
    answer_type: str,
    text: str | Column,
    other: str | Column,
    questions: Column,
) -> Column:
    """Hash two texts once and answer an array of questions. A null in a question gives a null answer."""

    def answer(one: PrefixHashes, two: PrefixHashes, question: dict | None):
        if question is None or None in question.values():
            return None
        start, *rest = question.values()
        return ask(one, start, two, *rest)

    def compute(texts: pa.Array, others: pa.Array, asked: pa.Array) -> dict[str, list]:
        rows = zip(_iter_prefix_hashes(texts, others), asked.to_pylist())
        return {
            "answers": [
                own and [answer(*pair, question) for question in own]
                for pair, own in rows
            ]
        }

    return map_text_batches(
        compute, f"answers ARRAY<{answer_type}>", text, readable(other), questions
    )["answers"]


def _iter_prefix_hashes(*columns: pa.Array) -> Iterator[list[PrefixHashes]]:
    powers = base_powers(
        max(pc.max(pc.binary_length(column)).as_py() for column in columns) + 1
    )
    for row in zip(*columns):
        yield [PrefixHashes(text.as_py(), powers) for text in row]


def _find_max_length(most: int, holds: Callable[[int], bool]) -> int:
    """The greatest length up to ``most`` for which something holds that also holds for all shorter ones."""
    return bisect_left(range(1, most + 1), True, key=lambda length: not holds(length))
