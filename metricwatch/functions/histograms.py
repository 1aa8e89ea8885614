"""Exact percentiles from histograms: tables with one weighted row per group and value."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def reaches_percentile(
    group_cols: Sequence[str], value_col: str, percent: int, weight: str = "count"
) -> Column:
    """Check whether the cumulative weight through a row's value is at least ``percent`` of its group's total."""
    group_window = Window.partitionBy(*group_cols)
    return (
        F.sum(weight).over(group_window.orderBy(value_col)) * 100
        >= F.sum(weight).over(group_window) * percent
    )


def min_where(value_col: str, flag_col: str) -> Column:
    """Return the minimum value among flagged rows. With a ``reaches_percentile`` flag, this is the percentile."""
    return F.min(F.when(F.col(flag_col), F.col(value_col)))
