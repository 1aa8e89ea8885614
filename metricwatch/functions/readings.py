"""Numeric parsing for the metric values that agents send as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept formats that agents must not send (exponents, "NaN", DEL as padding), so a
# regex guards each cast. Any character up to U+0020 counts as padding.
_INTEGER_PATTERN = r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"
_DECIMAL_PATTERN = r"\A[\x00-\x20]*+[+-]?[0-9]++(\.[0-9]++)?[\x00-\x20]*+\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and padding as a 32-bit integer, returning null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse like ``parse_integer``, but allow a fractional part and return a double. Normalize -0.0 to 0.0."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double") + 0.0)
