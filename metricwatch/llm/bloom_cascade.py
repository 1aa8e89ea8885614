"""Exact set membership from a cascade of Bloom filters, with built-in functions only.

See Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers" (2017).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.rows import stored_steps

# Every level after the first lets about one in sixteen of the keys that it should stop through.
_LATER_LEVEL_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that travels as a literal in the plan."""

    seed: int
    hashes: int
    bits: bytes

    @classmethod
    def of(cls, keys: DataFrame, count: int, hashes: int, seed: int) -> "BloomFilter":
        """A filter of ``count`` values of ``key`` that passes about ``2 ** -hashes`` of all others."""
        longs = math.ceil(count * hashes / math.log(2) / 64)
        bit = F.explode(
            F.array(*_bit_positions(F.col("key"), seed, hashes, longs * 64))
        )
        words = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6))
        set_bits = dict(
            words.agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))"))).collect()
        )
        return cls(
            seed,
            hashes,
            b"".join(
                set_bits.get(n, 0).to_bytes(8, "little", signed=True)
                for n in range(longs)
            ),
        )

    def passes(self, key: Column) -> Column:
        """True for every key that was put in, and for a few others."""
        positions = _bit_positions(key, self.seed, self.hashes, len(self.bits) * 8)

        def is_set(position: Column) -> Column:
            byte = F.substring(
                F.lit(self.bits), (F.shiftright(position, 3) + 1).cast("int"), 1
            )
            return (
                F.getbit(
                    F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
                )
                == 1
            )

        return F.forall(F.array(*positions), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that correct one another.

    The first holds the listed keys, the second the other keys that pass the first, the third the listed keys
    that pass the second, and so on until no key is mistaken.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> "BloomCascade":
        """A cascade that is exact for every key of ``universe``. Both tables have one column, of the same type.

        The first level is sized to pass about as many wrong keys as there are listed ones. The cascade thus
        takes about ``1.44 * log2(universe / listed) + 7`` bits for each listed key, and only the keys that
        pass the first level are ever shuffled. Null keys are ignored, and repeated ones count once.
        """
        listed, universe = (keys.toDF("key").dropna() for keys in (listed, universe))
        with stored_steps(listed.sparkSession) as store:
            held = store(listed.distinct())
            if not (count := held.count()):
                return cls(())
            hashes = math.ceil(math.log2(max(universe.count() / count, 2)))
            levels = [BloomFilter.of(held, count, hashes, seed=0)]
            mistaken = store(
                universe.filter(levels[0].passes(F.col("key"))).distinct()
            ).join(held, "key", "left_anti")
            while count := (mistaken := store(mistaken)).count():
                levels.append(
                    BloomFilter.of(
                        mistaken, count, _LATER_LEVEL_HASHES, seed=len(levels)
                    )
                )
                held, mistaken = mistaken, held.filter(levels[-1].passes(F.col("key")))
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed. Null is not."""
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.passes(key) & ~answer
        return key.isNotNull() & answer


def _bit_positions(key: Column, seed: int, hashes: int, size: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(seed), F.lit(number), key), F.lit(size))
        for number in range(hashes)
    ]
