"""Running aggregates per key, and the row numbering and as-of join built on them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators.blocks import BLOCK_COL, Blocks


def running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    agg_func: Callable[[str], Column] = F.sum,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Replace ``value_col`` with its aggregate over the current row and all preceding rows with the same key.

    ``agg_func`` must be able to merge its own partial results, as ``sum`` and ``max`` can.
    Each block of a hot key is seeded with one extra row that holds the aggregate of the preceding blocks.
    """
    if blocks is None:
        return running_aggregate(
            rows.drop(BLOCK_COL),
            keys,
            order,
            value_col,
            agg_func,
            Blocks.plan(rows, keys, order),
        ).drop(BLOCK_COL)

    rows = blocks.assign(rows)
    if blocks.cuts:
        # This window processes only one partial aggregate per block.
        prior_blocks_window = (
            Window.partitionBy(*keys)
            .orderBy(BLOCK_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_df = (
            rows.filter(blocks.is_hot)
            .groupBy(*keys, BLOCK_COL)
            .agg(agg_func(value_col).alias(value_col))
            .withColumns(
                {
                    value_col: agg_func(value_col).over(prior_blocks_window),
                    "_own": F.lit(False),
                }
            )
        )
        rows = rows.withColumn("_own", F.lit(True)).unionByName(
            seed_df, allowMissingColumns=True
        )
        order = ["_own", *order]

    running_window = (
        Window.partitionBy(*blocks.grouping(keys))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregated_df = blocks.shuffle(rows).withColumn(
        value_col, agg_func(value_col).over(running_window)
    )
    return aggregated_df.filter("_own").drop("_own") if blocks.cuts else aggregated_df


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "position",
    total: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key. With no keys, sort and number the whole table.

    Pass an approximate ``total`` to skip the row count.
    """
    rows = rows.drop(BLOCK_COL).withColumn(output_col, F.lit(1).cast("long"))
    return running_aggregate(
        rows, keys, order, output_col, blocks=Blocks.plan(rows, keys, order, total)
    ).drop(BLOCK_COL)


def as_of_lookup(
    rows: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    row_order: Sequence[str],
    change_order: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest change at or before each row's time, or null if there is none.

    Both orderings consist of a time column followed by tiebreaker columns. A change with a null time is
    effective from the beginning, and null keys compare equal. Rows and changes are unioned into one timeline,
    so the cost scales with their combined size, whereas a range join would pair every row of a key with every change.
    """
    row_time_col, *row_tiebreakers = row_order
    change_time_col = change_order[0]
    timeline_df = rows.withColumns(
        {"_time": F.col(row_time_col), "_is_row": F.lit(True)}
    ).unionByName(
        changes_df.select(
            *keys,
            F.col(change_time_col).alias("_time"),
            F.lit(False).alias("_is_row"),
            F.struct(*change_order, value_col).alias("_change"),
        ),
        allowMissingColumns=True,
    )
    timeline_df = timeline_df.withColumn("_in_force", F.col("_change"))
    return (
        running_aggregate(
            timeline_df,
            keys,
            ["_time", "_is_row", *row_tiebreakers, "_change"],
            "_in_force",
            F.max,
        )
        .filter("_is_row")
        .select(*rows.columns, F.col("_in_force")[value_col].alias(value_col))
    )
