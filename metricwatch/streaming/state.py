"""Per-key streaming state persisted across micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricwatch.operators.columns import key_hash
from metricwatch.operators.sizes import estimate_size_bytes, can_broadcast
from metricwatch.sources.scratch import cached
from metricwatch.sources.versioned import VersionedTable

# Compact the recent changes into the base once they reach this fraction of its size.
_COMPACTION_RATIO = 1 / 8


class KeyedState:
    """A table-backed state store holding a few rows per key, versioned by batch ID.

    Batch ``n`` reads only versions before ``n``, so retrying it after an interruption produces the same state.

    The storage layout is independent of state size. A batch loads only its own keys and saves them in a new version
    of ``recent``. A key's rows come from the latest version of ``recent``, falling back to the latest version
    of ``base``. Once the changes reach a set fraction of the base's size, the next batch first compacts them into it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self._key_hash = key_hash(keys)
        self._base = VersionedTable(spark, f"{path}/base", schema)
        self._recent = VersionedTable(spark, f"{path}/recent", schema)

    def seed(self, rows: DataFrame) -> None:
        """Write the initial state for batch 0, unless a base version already exists."""
        if not self._base.versions():
            self._base.write(rows, version=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest state of all keys, or their state prior to batch ``before``."""
        return self._overlay(*self._layers(before))

    @contextmanager
    def recall(
        self, batch: DataFrame, batch_id: int
    ) -> Iterator[tuple[DataFrame, Callable[[DataFrame], None]]]:
        """Yield the state rows for the batch's keys and a callback that saves their updated state.

        The callback must receive rows for every key that was loaded or is in the batch. The batch stays
        cached until the context exits.
        """
        require_state(batch_id, self._base, self._recent)
        base, recent = self._layers(batch_id)
        if recent is not None and estimate_size_bytes(
            recent
        ) >= _COMPACTION_RATIO * estimate_size_bytes(base):
            self._base.write(self._overlay(base, recent), version=batch_id - 1)
            base, recent = self._layers(batch_id)
        keys = self._keys_of(batch)

        def save_state(rows: DataFrame) -> None:
            updates = rows.select(*base.columns)
            if recent is not None:
                updates = updates.unionByName(self._by_keys(recent, keys, "left_anti"))
            self._recent.write(updates, version=batch_id)

        with cached(batch), ExitStack() as stack:
            current_state = self._overlay(base, recent)
            if can_broadcast(current_state):
                yield self._by_keys(current_state, keys, "left_semi"), save_state
            else:
                # Materialize the keys so Spark knows their size and broadcasts them instead of shuffling the state.
                stack.enter_context(cached(keys)).count()
                yield stack.enter_context(
                    cached(self._by_keys(current_state, keys, "left_semi"))
                ), save_state

    def _layers(self, before: int | None) -> tuple[DataFrame, DataFrame | None]:
        """Return ``(base, recent)``, where ``recent`` is None if there are no uncompacted changes."""
        # Look up the recent version first, so that a concurrently written base already includes its changes.
        recent_version = self._recent.latest(before)
        base_version = self._base.latest(before)
        if base_version is None:
            if recent_version:
                raise FileNotFoundError(f"{self._base.path} is lost")
            base_version = -1
        if recent_version is None or recent_version <= base_version:
            return self._base.read(before), None
        return self._base.read(before=base_version + 1), self._recent.read(
            before=recent_version + 1
        )

    def _overlay(self, base: DataFrame, recent: DataFrame | None) -> DataFrame:
        return (
            base
            if recent is None
            else self._by_keys(base, self._keys_of(recent), "left_anti").unionByName(
                recent
            )
        )

    def _keys_of(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._key_hash.alias("_key_hash")).distinct()

    def _by_keys(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Join on the key hash. Collisions are harmless: colliding keys move between the layers together."""
        return rows.join(keys, self._key_hash == F.col("_key_hash"), how)


def require_state(batch_id: int, *tables: VersionedTable) -> None:
    """Raise if no table has the previous batch's state, so that lost state is not mistaken for a first run."""
    if batch_id > 0 and all(
        table.latest(before=batch_id) != batch_id - 1 for table in tables
    ):
        raise FileNotFoundError(
            f"{tables[0].path} lacks the state of batch {batch_id - 1}"
        )
