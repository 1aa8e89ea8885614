"""Count-based sliding windows over each row and the preceding rows with the same key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators.blocks import BLOCK_COL, Blocks
from metricwatch.operators.columns import sort_prefix


def count_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    members: Sequence[str],
    size: int,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add a ``frame`` array with the ``members`` columns of each row and up to ``size - 1`` prior rows, oldest first.

    Null keys compare equal, and ``order`` must be unique within a key. The rows are shuffled once. Each
    block of a hot key gets copies of the few rows that precede it, so frames span block boundaries.
    """
    if size < 1:
        raise ValueError(f"a frame holds at least one row, not {size}")
    if blocks is None:
        return count_window(
            rows.drop(BLOCK_COL),
            keys,
            order,
            members,
            size,
            Blocks.plan(rows, keys, order),
        ).drop(BLOCK_COL)

    rows = blocks.assign(rows).withColumn("_borrowed", F.lit(False))
    if blocks.cuts and size > 1:
        hot_df = rows.filter(blocks.is_hot).select(
            *dict.fromkeys([BLOCK_COL, *keys, *order, *members])
        )
        lookback_df = _get_block_lookback_rows(hot_df, keys, order, size - 1)
        rows = rows.unionByName(
            lookback_df.withColumn("_borrowed", F.lit(True)), allowMissingColumns=True
        )

    window = Window.partitionBy(*blocks.grouping(keys)).orderBy(*order)
    lagged_structs = [
        F.struct(
            *[
                (F.lag(name, offset).over(window) if offset else F.col(name)).alias(
                    name
                )
                for name in members
            ]
        )
        for offset in reversed(range(size))
    ]
    frame_length = F.least(F.row_number().over(window), F.lit(size))
    windowed_df = blocks.shuffle(rows).withColumn(
        "frame", F.slice(F.array(*lagged_structs), -frame_length, size)
    )
    return windowed_df.filter(~F.col("_borrowed")).drop("_borrowed")


def window_apply(
    windowed_df: DataFrame,
    keys: Sequence[str],
    frame_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Emit zero or more rows for each frame produced by ``count_window``.

    ``frame_func`` takes the key as a struct and the frame as an array, oldest first, and returns an array of
    structs. Each struct becomes a row: the frame's latest row, with the struct's fields set as columns.
    """
    exploded_df = windowed_df.withColumn(
        "_emitted", F.explode(frame_func(F.struct(*keys), F.col("frame")))
    )
    fields = {
        name: F.col("_emitted")[name]
        for name in exploded_df.schema["_emitted"].dataType.names
    }
    return exploded_df.drop("frame").withColumns(fields).drop("_emitted")


def frame_lag(offset: int) -> Column:
    """Return the element of ``frame`` that is ``offset`` rows before the latest, or null if there is none."""
    return F.try_element_at("frame", F.lit(-1 - offset))


def get_last_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_rows: int,
    index: str | None = None,
) -> DataFrame:
    """Return the last ``num_rows`` rows per key, optionally with an ``index`` column in which the last row is -1.

    Spark applies this rank filter both before and after the shuffle, so each task shuffles at most
    ``num_rows`` rows per key, regardless of skew.
    """
    latest_first_window = Window.partitionBy(sort_prefix(keys), *keys).orderBy(
        *[F.desc(name) for name in order]
    )
    latest_df = rows.withColumn(
        "_age", F.row_number().over(latest_first_window)
    ).filter(F.col("_age") <= num_rows)
    return (latest_df.withColumn(index, -F.col("_age")) if index else latest_df).drop(
        "_age"
    )


def _get_block_lookback_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int
) -> DataFrame:
    """Return copies of the ``reach`` rows preceding each block, assigned to that block.

    Later blocks can only need a block's last rows. Among those, each row is copied to the blocks of
    the next ``reach`` rows, which also handles blocks that are shorter than a frame. The window over
    a whole key therefore processes only ``reach`` rows per block.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    next_block_ids = F.array(
        *[F.lead(BLOCK_COL, offset).over(window) for offset in range(1, reach + 1)]
    )
    return (
        get_last_rows(rows, [*keys, BLOCK_COL], order, reach)
        .withColumn(
            BLOCK_COL, F.array_except(next_block_ids, F.array(BLOCK_COL, F.lit(None)))
        )
        .withColumn(BLOCK_COL, F.explode(BLOCK_COL))
    )
