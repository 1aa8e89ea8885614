"""Keys on which lines with several edits meet, made with built-in functions only.

A few changed words spoil every block of a fingerprint. Each of these keys depends on a small part of a long line,
or on all but a small part of a short one, so that some of them survive.
"""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.rows import (
    Store,
    split_by_hash,
    let,
    prepare_for_skew_join,
    stacked,
    stored_steps,
)

# With a quarter of the words replaced, a third of the passages survive, and all of 20 are lost once in 3,000 lines.
_PASSAGE_CHARS = 18
_LEAST_PASSAGES = 20
_CHARS_PER_FURTHER_PASSAGE = 100

# Lines of up to these lengths may have no whole passage between their edits.
_SHORT_LINE_CHARS, _TINY_LINE_CHARS = 72, 19

# A passage of more lines than this may be a stock phrase. It gives several keys, each with some words of the line.
_CROWD_LINES, _CROWD_KEYS, _CROWD_WORDS = 8, 3, 3


def build_blocking_keys(
    lines: DataFrame,
    contents: DataFrame,
    min_similarity: float,
    parts: int,
    store: Store,
) -> list[DataFrame]:
    """A row with a line's ``node`` and a key as ``bucket``, for each key on which the line may meet another.

    Both tables have one row for each ``node``: ``lines`` with its words' ``least_hashes`` under some hash functions,
    and ``contents`` with its words, parted by single spaces, as ``content``. Passages are counted in so many
    ``parts``, one after another, and only those of several lines are kept. The rows come in as many tables of
    whole buckets. A passage's keys stay in its part, so that no part has to make the keys of the others.
    """
    line = F.col("content")
    by_words = F.when(
        F.length(line) <= _SHORT_LINE_CHARS,
        deletion_variant_hashes(F.split(line, "(?<= )"), 0.5),
    )
    by_characters = F.when(
        F.length(line) <= _TINY_LINE_CHARS,
        deletion_variant_hashes(F.split(line, ""), min_similarity),
    )
    shortened = F.array_distinct(
        F.flatten(F.array_compact(F.array(by_words, by_characters)))
    )
    with stored_steps(lines.sparkSession) as briefly:
        hashed = briefly(
            contents.select(
                "node",
                _min_passage_hashes(line).alias("passages"),
                shortened.alias("keys"),
            )
        )
        passages = hashed.select("node", F.explode("passages").alias("bucket"))
        shared = [
            store(_find_shared_passages(part))
            for part in split_by_hash(passages, "bucket", parts)
        ]
        short = store(hashed.select("node", "keys").filter(F.size("keys") > 0))

    crowded = stacked(
        own.filter("crowded").withColumn("part", F.lit(part))
        for part, own in enumerate(shared)
    )
    crowded = crowded.groupBy("node", "part").agg(
        F.collect_list("bucket").alias("passages")
    )
    crowded = store(
        lines.select("node", "least_hashes").join(crowded.hint("shuffle_hash"), "node")
    )
    of_short_lines = split_by_hash(
        short.select("node", F.explode("keys").alias("bucket")), "bucket", parts
    )

    def keys_of(part: int) -> DataFrame:
        own = crowded.filter(F.col("part") == part).withColumn(
            "passage", F.explode("passages")
        )
        narrowed = own.select("node", F.explode(_hot_bucket_keys()).alias("bucket"))
        return stacked(
            [
                of_short_lines[part],
                narrowed,
                shared[part].filter("NOT crowded").drop("crowded"),
            ]
        )

    return [keys_of(part) for part in range(parts)]


def _find_shared_passages(passages: DataFrame) -> DataFrame:
    counts = prepare_for_skew_join(
        passages.groupBy("bucket").count().filter("count > 1")
    )
    return passages.join(counts, "bucket").select(
        "node", "bucket", (F.col("count") > _CROWD_LINES).alias("crowded")
    )


def _hot_bucket_keys() -> Column:
    """Lines with a crowded ``passage`` meet if they also agree in the words that it draws, as near copies often do."""

    def drawn(draw: int) -> Column:
        return F.get(
            "least_hashes",
            F.pmod(F.hash("passage", F.lit(draw)), F.size("least_hashes")),
        )

    draws = batched(range(_CROWD_KEYS * _CROWD_WORDS), _CROWD_WORDS)
    return F.array_distinct(
        F.array(*[F.xxhash64("passage", *map(drawn, own)) for own in draws])
    )


def _min_passage_hashes(line: Column) -> Column:
    """The least hashes of the passages that start at a word. Alike lines thus choose alike, wherever the edits lie."""
    passages = F.regexp_extract_all(
        F.concat(F.lit(" "), line, F.lit(" ")),
        F.lit(f" (?=(.{{{_PASSAGE_CHARS}}}))"),
        1,
    )
    hashes = F.sort_array(
        F.array_distinct(F.transform(passages, lambda passage: F.xxhash64(passage)))
    )
    return F.slice(
        hashes,
        1,
        (_LEAST_PASSAGES + F.length(line) / _CHARS_PER_FURTHER_PASSAGE).cast("int"),
    )


def deletion_variant_hashes(pieces: Column, least_share: float) -> Column:
    """The different hashes of a text without any two, one or none of its pieces, where ``least_share`` of it remains.

    The later piece is cut out first, which leaves the earlier ones where they were. An empty piece stands for none.
    """

    def span_of(own: Column, piece: Column, place: Column) -> Column:
        start = F.length(F.array_join(F.slice(own, 1, place), "")) + 1
        return F.struct(start.alias("start"), F.length(piece).alias("size"))

    def without(text: Column, span: Column) -> Column:
        return F.overlay(text, F.lit(""), span["start"], span["size"])

    def hashed(text: Column, spans: Column) -> Column:
        def with_earlier(later: Column, place: Column) -> Column:
            def hashes(left: Column) -> Column:
                def also(span: Column) -> Column:
                    return F.when(
                        span["size"] <= left["spare"],
                        F.xxhash64(F.rtrim(without(left["text"], span))),
                    )

                return F.transform(F.slice(spans, 1, F.greatest(place, F.lit(1))), also)

            spare = F.length(text) - later["size"] + 1e-9 - least_share * F.length(text)
            return let(
                F.struct(without(text, later).alias("text"), spare.alias("spare")),
                hashes,
            )

        return F.array_except(
            F.flatten(F.transform(spans, with_earlier)), F.array(F.lit(None))
        )

    def of_pieces(own: Column) -> Column:
        spans = F.transform(own, lambda piece, place: span_of(own, piece, place))
        return let(
            F.array_join(own, ""),
            lambda text: let(spans, lambda known: hashed(text, known)),
        )

    return let(F.array_prepend(pieces, ""), of_pieces)
