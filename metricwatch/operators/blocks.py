"""Mitigate data skew by splitting hot keys into blocks, so that no task has to process a whole hot key.

A window or a shuffle join sends all rows of a key to one task, and a cloned machine image can put a
third of a fleet's samples under one name. ``Blocks.plan`` detects such keys and range-partitions each
into blocks of roughly equal size. Operators then work per key and block, and pass only what they
need across block boundaries: a few rows, a subtotal or a copy of a lookup row.

Boundaries affect where a row is processed, never the result. A key that is not hot is a single block.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType

from metricwatch.operators.columns import (
    with_column_computed_once,
    key_hash,
    sort_prefix,
)
from metricwatch.session import shuffle_partitions

BLOCK_COL = "_block"

HOT_KEY_ROWS_SETTING = "spark.metricwatch.hotKeyRows"

# Blocks are hashed to shuffle partitions. Each is a fraction of a partition in size, so that a partition
# that receives several does not become a straggler.
_BLOCKS_PER_PARTITION = 4
_MIN_BLOCKS_PER_HOT_KEY = 8
_SAMPLES_PER_BLOCK = 32

# Boundaries are serialised as JSON to support order columns of any type.
_BOUNDARY_JSON_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a key. Smaller keys are faster to process in a single task."""
    return max(int(spark.conf.get(HOT_KEY_ROWS_SETTING, "50000")), 1)


class BlockBoundary(NamedTuple):
    """The start of a block: its key hash, and its sort key (that hash plus the order values) as JSON."""

    key_hash: int
    place: str


@dataclass(frozen=True)
class Blocks:
    """A plan for splitting the hot keys of a table into blocks.

    Operators plan their own blocks by default. Operators that are passed the same ``Blocks`` keep
    the block column in their output and share one shuffle. Their keys must include ``keys``, and they
    must sort by ``order`` or its reverse.

    Attributes:
        keys: the key columns. If empty, the whole table is treated as one key.
        order: the columns by which a key is range-partitioned. They are unique within a key.
        cuts: the block boundaries, sorted by key hash and order.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[BlockBoundary, ...] = ()

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total: int | None = None,
    ) -> "Blocks":
        """Detect the hot keys in ``rows`` and compute their block boundaries. Pass ``total`` to skip the row count."""
        keys = tuple(keys)
        order = tuple(order)
        spark = rows.sparkSession
        total = rows.count() if total is None else total
        rows_per_partition = total // shuffle_partitions(spark) + 1
        if not keys:
            return cls(
                keys,
                order,
                _find_block_boundaries(rows, keys, order, rows_per_partition),
            )

        hot_key_threshold = get_hot_key_threshold(spark)
        if total < hot_key_threshold:
            return cls(keys, order)
        rows_per_block = max(
            rows_per_partition // _BLOCKS_PER_PARTITION,
            hot_key_threshold // _MIN_BLOCKS_PER_HOT_KEY,
            1,
        )
        boundaries = _find_block_boundaries(rows, keys, order, rows_per_block)
        boundaries_per_key = Counter(boundary.key_hash for boundary in boundaries)
        return cls(
            keys,
            order,
            tuple(
                boundary
                for boundary in boundaries
                if boundaries_per_key[boundary.key_hash] * rows_per_block
                >= hot_key_threshold
            ),
        )

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row's key is split into multiple blocks."""
        return key_hash(self.keys).isin(
            sorted({boundary.key_hash for boundary in self.cuts})
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the block column unless already present. Within a key, block IDs increase with the sort order."""
        if BLOCK_COL in rows.columns:
            return rows
        if not self.cuts:
            return rows.withColumn(BLOCK_COL, self._only_block)

        # For a hot key, a row's block ID is the number of boundaries before it. The binary search uses one
        # projection per bit, which Spark compiles; a loop in a lambda would be interpreted.
        rows = rows.withColumns(
            {
                BLOCK_COL: F.when(self.is_hot, 0),
                "_place": _sort_key(self.keys, self.order),
            }
        )
        sort_keys = [boundary.place for boundary in self.cuts]
        sort_key_type = rows.schema["_place"].dataType
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = _constant_array(
                sort_keys[2**bit - 1 :: 2 ** (bit + 1)], sort_key_type
            )
            is_past_pivot = F.get(pivots, BLOCK_COL) <= F.col("_place")
            rows = rows.withColumn(
                BLOCK_COL, F.col(BLOCK_COL) * 2 + F.when(is_past_pivot, 1).otherwise(0)
            )
        return with_column_computed_once(
            rows, BLOCK_COL, F.coalesce(BLOCK_COL, self._only_block)
        ).drop("_place")

    def copy_to_blocks(self, lookup_df: DataFrame) -> DataFrame:
        """Add the block column to a lookup table, replicating each hot key's row across all of its blocks."""
        if not self.cuts:
            return lookup_df.withColumn(BLOCK_COL, self._only_block)
        boundaries_per_key = Counter(boundary.key_hash for boundary in self.cuts)
        key_index = F.array_position(
            _constant_array(boundaries_per_key, LongType()), key_hash(self.keys)
        ).cast("int")
        offsets = _constant_array(
            accumulate(boundaries_per_key.values(), initial=0), IntegerType()
        )
        hot_block_ids = F.sequence(
            F.get(offsets, key_index - 1), F.get(offsets, key_index)
        )
        return lookup_df.withColumn(
            BLOCK_COL,
            F.explode(
                F.when(self.is_hot, hot_block_ids).otherwise(F.array(self._only_block))
            ),
        )

    def grouping(self, keys: Sequence[str]) -> list[str]:
        """Return the partition columns for a window or join: the block, the planned keys, then any extra keys."""
        if not set(self.keys) <= set(keys):
            raise ValueError(
                f"blocks planned for {list(self.keys)} cannot serve the keys {list(keys)}"
            )
        return [BLOCK_COL, *self.keys, *(key for key in keys if key not in self.keys)]

    def window(self, keys: Sequence[str]) -> WindowSpec:
        """Return an ordered window per key and block. It needs no shuffle after an operator that used these blocks."""
        return Window.partitionBy(*self.grouping(keys)).orderBy(*self.order)

    def is_among_last(self, keys: Sequence[str], num_rows: int) -> Column:
        """Check whether a row is in the last ``num_rows`` of its key and block, a superset of the key's last rows."""
        return F.lead(BLOCK_COL, num_rows).over(self.window(keys)).isNull()

    def shuffle(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and block. Without keys, partition ``n`` holds block ``n``."""
        return (
            rows.repartition(BLOCK_COL, *self.keys)
            if self.keys
            else rows.repartitionById(len(self.cuts) + 1, BLOCK_COL)
        )

    @property
    def _only_block(self) -> Column:
        """The block ID of an unsplit key. Any negative number works; using the sort prefix speeds up sorting."""
        return F.bitwise_not(sort_prefix(self.keys))


def _find_block_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_block: int
) -> tuple[BlockBoundary, ...]:
    """Sample rows at a rate that yields a fixed number N per block, and use each key's every Nth sample as a boundary.

    The sample and the collected boundaries scale with the number of blocks, not with the data size.
    """
    samples_per_block = min(_SAMPLES_PER_BLOCK, rows_per_block)
    uniform_hash = F.xxhash64(*order) / 2.0**64 + 0.5
    sample_df = rows.filter(uniform_hash <= samples_per_block / rows_per_block).select(
        _sort_key(keys, order).alias("place")
    )
    boundary_rows = (
        sample_df.withColumn(
            "probe_no",
            F.row_number().over(Window.partitionBy("place._key_hash").orderBy("place")),
        )
        .filter(F.col("probe_no") % samples_per_block == 0)
        .select(
            "place._key_hash", "probe_no", F.to_json("place", _BOUNDARY_JSON_OPTIONS)
        )
        .collect()
    )
    return tuple(
        BlockBoundary(hashed_key, sort_key_json)
        for hashed_key, _, sort_key_json in sorted(boundary_rows)
    )


def _constant_array(items: Iterable[int | str], item_type: DataType) -> Column:
    """Build an array from numbers or JSON strings that Spark constant-folds regardless of its length."""
    return F.from_json(
        F.lit(f"[{','.join(map(str, items))}]"),
        ArrayType(item_type),
        _BOUNDARY_JSON_OPTIONS,
    )


def _sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(key_hash(keys).alias("_key_hash"), *order)
