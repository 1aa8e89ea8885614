"""Simple metrics on string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def length_filter(
    lines: DataFrame, column: str = "line_text", longer_than: int = 3
) -> DataFrame:
    """Replace a text column with its ``line_length`` in code points and keep rows that exceed ``longer_than``."""
    lengths = lines.withColumn("line_length", F.length(column)).drop(column)
    return lengths.filter(F.col("line_length") > longer_than)


def count_matching(
    lines: DataFrame, suffix: str, column: str = "line_text"
) -> DataFrame:
    """Return a single row with the count of values that end with the literal ``suffix``."""
    return lines.agg(F.count_if(F.col(column).endswith(suffix)).alias("matching"))
