"""Helpers for running NumPy code over a text column in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

# Per-row overhead added to the text size. It keeps a slice under 2**15 rows.
_ROW_BYTES = 128

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def readable(text: str | Column) -> Column:
    """Sanitise text so Python can decode it: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of about ``slice_bytes`` each. A text is never split across slices."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + np.int64(_ROW_BYTES)
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if start < stop
    )


def map_text_batches(
    batch_fn: Callable[..., Mapping[str, object]],
    schema: str,
    text: str | Column,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to each slice of rows in an Arrow UDF and return the results as a struct column.

    ``batch_fn`` receives the texts, sanitised by ``readable``, and ``extra_cols`` as Arrow arrays. It must return
    a sequence for each field of ``schema``. Only these input columns are sent to the Python worker.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_slices(*columns: pa.Array) -> pa.Array:
        struct_arrays = [pa.array([], pa.struct(fields))]
        for row_slice in iter_slices(columns[0], slice_bytes):
            result = batch_fn(*(column[row_slice] for column in columns))
            field_arrays = [
                pa.array(result[field.name], field.type) for field in fields
            ]
            struct_arrays.append(
                pa.StructArray.from_arrays(field_arrays, fields=fields)
            )
        return pa.concat_arrays(struct_arrays)

    _limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    return F.arrow_udf(process_slices, result_type).asNondeterministic()(
        readable(text), *extra_cols
    )


def aggregate_partitions(
    rows: DataFrame, agg_fn: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Apply ``agg_fn`` to each partition's iterator of Arrow batches and return the rows it produces."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(agg_fn, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Several copies of each batch are held off-heap."""
    spark.conf.set(
        _ARROW_BATCH_SETTING,
        spark.conf.get(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES)),
    )
