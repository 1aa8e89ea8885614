"""Helpers for building column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to 64 bits. Spark's hash skips nulls, so null flags distinguish (null, x) from (x, null)."""
    hash_inputs = [expr for key in keys for expr in (F.col(key), F.col(key).isNull())]
    return F.xxhash64(*hash_inputs) if hash_inputs else F.lit(0).cast("long")


def sort_prefix(keys: Sequence[str]) -> Column:
    """Return a short hash to prepend to the keys of a window or a sort-based aggregation.

    Spark's fast sort path compares the first eight bytes of the first column, but names in a fleet share a prefix.
    """
    return key_hash(keys).bitwiseAND(0xFFFF).cast("int")


def with_column_computed_once(
    rows: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    """Set a column through a generator, so predicate pushdown cannot inline an expensive expression into filters."""
    return rows.withColumn(col_name, F.explode(F.array(expr)))
