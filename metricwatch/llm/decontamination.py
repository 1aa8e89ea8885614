"""Benchmark contamination detection using a word-level Aho-Corasick automaton."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.rows import unique_column_name, with_struct_fields
from metricwatch.llm.tasks import map_text_batches, readable
from metricwatch.operators.sizes import repartition_if_small
from metricwatch.sources.scratch import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_NORMALISATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_UNKNOWN_WORD_SYMBOL = "\x01"
_MATCHES_SCHEMA = "ARRAY<STRUCT<first_word: INT, end_word: INT, start: INT, end: INT, item_id: STRING>>"


def normalised_words(text: str) -> list[bytes]:
    """Split a text into words, lowercasing ASCII letters only."""
    return text.encode().translate(_NORMALISATION_TABLE).split()


class BenchmarkScanner:
    """Matches all word n-grams of the given benchmark items with one automaton, using one symbol per word."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int):
        self._window = window
        self._symbols: dict[bytes, str] = {}
        self._spelt_items = [
            (item_id, "".join(map(self._symbol, normalised_words(text))))
            for item_id, text in items
        ]

    def scan(self, texts: pa.Array) -> dict[str, list]:
        """Return ``n_words`` and ``matches`` for each text."""
        result = {"n_words": [], "matches": []}
        for text in texts.to_pylist():
            encoded = "".join(
                map(
                    self._symbols.get,
                    normalised_words(text),
                    repeat(_UNKNOWN_WORD_SYMBOL),
                )
            )
            spans = self._stretches(encoded) if self._symbols else []
            word_offsets = (
                [word.span() for word in WORD_PATTERN.finditer(text)] if spans else []
            )
            matches = [
                (first, end, word_offsets[first][0], word_offsets[end - 1][1], item_id)
                for first, end, item_id in spans
            ]
            result["n_words"].append(len(encoded))
            result["matches"].append(matches)
        return result

    def _symbol(self, word: bytes) -> str:
        return self._symbols.setdefault(word, chr(len(self._symbols) + 2))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build the automaton lazily in the first task that needs it, since it is far larger than the items."""
        item_ids_by_pattern = defaultdict(set)
        for item_id, encoded in self._spelt_items:
            for start in range(
                max(len(encoded) - self._window + 1, 1) if encoded else 0
            ):
                item_ids_by_pattern[encoded[start : start + self._window]].add(item_id)
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in item_ids_by_pattern.items():
            automaton.add_word(pattern, (len(pattern), tuple(item_ids)))
        automaton.make_automaton()
        return automaton

    def _stretches(self, encoded: str) -> list[tuple[int, int, str | None]]:
        """Return the matched word spans, merging overlapping or adjacent spans of the same item."""
        spans_by_item = defaultdict(list)
        for last, (length, item_ids) in self._automaton.iter(encoded):
            for item_id in item_ids:
                first = last + 1 - length
                item_spans = spans_by_item[item_id]
                while item_spans and item_spans[-1][1] >= first:
                    first = min(first, item_spans.pop()[0])
                item_spans.append((first, last + 1, item_id))
        return [span for spans in spans_by_item.values() for span in spans]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate documents with the spans that match ``window`` consecutive words of a benchmark item.

    Each of ``item_text_cols``, such as a question and its answer, is matched independently, and a value with
    fewer than ``window`` words must match in full. Matching ignores ASCII case and punctuation. Documents are
    scanned once without a shuffle. If the items exceed ``automaton_bytes`` in total, they are split across
    several automata, with one scan each; an automaton needs about 100 times its text size in memory.

    Adds these columns, replacing any with the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``matches``: the matched spans per item, as word indices and as code point offsets in the original text;
    - ``item_ids``: the ids of the matched items, as sorted strings.

    Null or empty texts and items have no words. An item with a null id is matched but omitted from ``item_ids``,
    and items are deduplicated. Rows are evaluated independently, so duplicate rows get the same result.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    texts = F.explode(F.array(*map(readable, item_text_cols)))
    items = items.select(
        F.col(item_id_col).cast("string").alias("item_id"), texts.alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    passes = max(math.ceil((total_bytes or 0) / automaton_bytes), 1)

    all_matches_col = unique_column_name(docs, "_matches")
    docs = repartition_if_small(docs).withColumn(
        all_matches_col, F.array().cast(_MATCHES_SCHEMA)
    )
    for pass_index in range(passes):
        pass_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == pass_index
        ).collect()
        scan = map_text_batches(
            BenchmarkScanner(pass_items, window).scan,
            f"n_words BIGINT, matches {_MATCHES_SCHEMA}",
            text_col,
        )
        docs = with_struct_fields(
            materialize(docs) if pass_index else docs, scan
        ).withColumn(all_matches_col, F.concat(all_matches_col, "matches"))
    return docs.withColumns(_summarise_matches(F.col(all_matches_col))).drop(
        all_matches_col
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, with their columns unchanged."""
    wrapped_docs = docs.select(
        F.struct("*").alias("row"), F.col(text_col).alias("text")
    )
    return (
        find_contamination(wrapped_docs, items, **options)
        .filter(F.col("n_hit") == 0)
        .select("row.*")
    )


def _summarise_matches(matches: Column) -> dict[str, Column]:
    hit_words = F.flatten(
        F.transform(
            matches,
            lambda match: F.sequence(match["first_word"], match["end_word"] - 1),
        )
    )
    return {
        "matches": F.array_sort(matches),
        "n_hit": F.size(F.array_distinct(hit_words)).cast("long"),
        "item_ids": F.array_sort(F.array_distinct(F.array_compact(matches["item_id"]))),
    }
