"""Skew-aware left joins against a lookup table with one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from metricwatch.operators.blocks import BLOCK_COL, Blocks
from metricwatch.operators.sizes import can_broadcast


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    blocks: Blocks | None = None,
    count: Callable[[], int] | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``. Rows with null or unmatched join keys get null lookup columns.

    Spark broadcasts a lookup table within the session's broadcast threshold, so ``rows`` is not
    shuffled. A larger one uses a shuffle join in which each hot key is split into blocks by
    ``spread_by``, with its lookup row replicated to every block. Planning those blocks requires the
    row count; pass ``count`` if there is a cheaper way to get it.
    """
    if can_broadcast(lookup_df):
        return rows.join(lookup_df, list(join_keys), "left")
    if blocks is None:
        planned_blocks = Blocks.plan(
            rows, join_keys, spread_by, total=(count or rows.count)()
        )
        return lookup_join(
            rows.drop(BLOCK_COL), lookup_df, join_keys, spread_by, planned_blocks
        ).drop(BLOCK_COL)
    return blocks.assign(rows).join(
        blocks.copy_to_blocks(lookup_df), blocks.grouping(join_keys), "left"
    )
