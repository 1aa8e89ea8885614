"""Substring deduplication with content-defined chunking.

The rolling hash is the gear hash of Xia et al., "FastCDC" (2016). Texts are split at its local maxima, as in
Bjørner et al., "Content-Dependent Chunking for Differential Compression, the Local Maximum Approach" (2010).
A chunk boundary depends only on the surrounding bytes, so an insertion does not affect distant boundaries.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.llm.rows import (
    join_to_documents,
    deduplicate_documents,
    document_key,
    find_duplicates_after_first,
    let,
    stored_steps,
)
from metricwatch.llm.tasks import map_text_batches, readable
from metricwatch.llm.words import GOLDEN_GAMMA, NON_SPACE_MASK, mix64
from metricwatch.operators.sizes import repartition_if_small
from metricwatch.sources.scratch import materialize

# A random 16-bit value for each byte. The hash shifts one bit per step, giving a 16-byte rolling window.
GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA) >> 48).astype(
    np.uint16
)

# The top two bits of a position's rank prioritise word starts, then UTF-8 character starts.
_RANK_AFTER = np.where(NON_SPACE_MASK, 0, 1 << 15).astype(np.uint16)
_RANK_BEFORE = np.where(np.arange(256) & 0xC0 == 0x80, 0, 1 << 14).astype(np.uint16)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = 2 * h + GEAR_TABLE[byte]`` at every byte. Each pass doubles the window size."""
    hashes = GEAR_TABLE.take(data)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def find_chunk_boundaries(text: bytes, reach: int = 16) -> list[int]:
    """Return the start offset of each chunk, followed by the text length.

    A boundary has the highest rank within ``reach`` positions on either side. Interior chunks are therefore
    longer than ``reach``, and about twice that on average.
    """
    if len(text) <= 2 * reach + 1:
        return [0, len(text)] if text else [0]
    data = np.frombuffer(text, np.uint8)
    ranks = (
        compute_gear_hashes(data[:-1]) >> 2
        | _RANK_AFTER.take(data[:-1])
        | _RANK_BEFORE.take(data[1:])
    )
    rolling_max, width = ranks, 1
    while width < reach:
        step = min(width, reach - width)
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        width = width + step
    inner_ranks = ranks[reach:-reach]
    cut_points = (
        np.flatnonzero(
            (inner_ranks > rolling_max[: -reach - 1])
            & (inner_ranks >= rolling_max[reach + 1 :])
        )
        + reach
        + 1
    )
    return [0, *cut_points.tolist(), len(text)]


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = 150,
    reach: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate spans of text, keeping the first occurrence by document id and offset.

    A duplicate span is a contiguous run of chunks, at least ``min_bytes`` long, whose digests have all occurred
    before. The chunks that straddle the ends of a duplicate differ, so about 35 bytes remain at each end. The
    defaults detect duplicates of 50 words and preserve common phrases.

    Returns the documents with their remaining text, ``removed_spans`` (UTF-8 byte offsets into the original)
    and ``removed_bytes``. These replace input columns of the same name. Null and empty texts are unchanged,
    and a fully duplicated text becomes empty. Null ids sort first, and ties are broken by a hash of the text.
    Rows with the same id and text count as one document and are returned once.
    """
    if reach < 4:
        raise ValueError("a reach under 4 bytes could cut a character in two")
    docs = deduplicate_documents(docs, id_col, text_col)
    doc_key = document_key(id_col, text_col)
    chunks_expr = map_text_batches(
        partial(_chunk_texts, reach=reach),
        "bounds ARRAY<INT>, digests ARRAY<BIGINT>",
        text_col,
    )
    with stored_steps(docs.sparkSession) as checkpoint:
        chunked_docs = checkpoint(
            repartition_if_small(docs).select(
                doc_key.alias("doc"), chunks_expr.alias("chunks")
            )
        )
        start, end = (
            F.get("chunks.bounds", F.col("number") + offset) for offset in (0, 1)
        )
        chunks = chunked_docs.select(
            "*", F.posexplode("chunks.digests").alias("number", "digest")
        ).select("digest", "doc", start.alias("start"), end.alias("end"))
        duplicate_spans = materialize(
            _find_long_runs(
                find_duplicates_after_first(chunks, "digest", checkpoint), min_bytes
            )
        )

    docs, spans_col = join_to_documents(docs, doc_key, duplicate_spans)
    spans = F.coalesce(spans_col, F.array())
    deduped_text = F.when(
        F.size(spans) > 0, _remove_spans(readable(text_col), spans)
    ).otherwise(F.col(text_col))
    removed_bytes = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return docs.withColumns(
        {text_col: deduped_text, "removed_spans": spans, "removed_bytes": removed_bytes}
    ).drop(spans_col)


def _chunk_texts(texts: pa.Array, reach: int) -> dict[str, list]:
    result = {"bounds": [], "digests": []}
    for text in texts.cast(pa.large_binary()).to_pylist():
        offsets = find_chunk_boundaries(text, reach)
        digests = b"".join(
            [xxhash.xxh3_64_digest(text[start:end]) for start, end in pairwise(offsets)]
        )
        result["bounds"].append(offsets)
        result["digests"].append(np.frombuffer(digests, np.int64))
    return result


def _find_long_runs(chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each document's adjacent chunks into spans and keep those of at least ``min_bytes``.

    Uses gaps-and-islands grouping: the end offset minus the cumulative chunk length is constant within a run.
    """
    cumulative_bytes = F.sum(F.col("end") - F.col("start")).over(
        Window.partitionBy("doc").orderBy("start")
    )
    return (
        chunks.withColumn("run", F.col("end") - cumulative_bytes)
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(F.col("end") - F.col("start") >= min_bytes)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_remaining_segments(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(let(text.cast("binary"), extract_remaining_segments), "")
