"""Group similar items using locality-sensitive hashing (LSH) buckets."""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.llm.rows import (
    Store,
    prepare_for_skew_join,
    find_rows_with_duplicate_keys,
    stacked,
    stored_steps,
)
from metricwatch.operators.components import connected_components
from metricwatch.session import shuffle_partitions

# Buckets are split into tiles of about this many members, so that each tile can be processed by a different task.
_TILE_SIZE = 64

# Buckets up to this size produce few pairs per member, no matter how similar the members are.
_SMALL_BUCKET_SIZE = 16


def find_similar_groups(
    items: DataFrame,
    buckets: Column,
    may_be_similar: Callable[[Column, Column], Column],
    fetch_contents: Callable[[DataFrame], DataFrame],
    is_similar: Callable[[Column, Column], Column],
    store: Store,
) -> DataFrame:
    """Find the connected components of the graph whose edges join similar items that share a bucket.

    The result matches an all-pairs comparison within each bucket, without materialising every pair.
    Each bucket member is first compared with one pivot, which resolves a group of duplicates in linear time.
    After that, only members still in different components are compared. In hot buckets, where many of those pass
    the prefilter (e.g. texts quoting the same long passage), contents are shuffled into the join and only edges
    are emitted. Each near-miss pair in a hot bucket still costs a comparison, but produces no row.

    Args:
        items: one row per item, with a unique numeric ``node`` ID and a small ``sketch``.
        buckets: an array column of each item's buckets. Nulls are ignored.
        may_be_similar: a cheap prefilter on two sketches that rejects most accidental collisions.
        fetch_contents: maps a subset of ``items`` to their ``node`` and ``content``.
        is_similar: the exact similarity predicate on two contents. Must be symmetric.
        store: materialises intermediate DataFrames.

    Returns:
        Each ``node`` with the smallest node in its component as ``root``. Roots and singletons are omitted.
    """
    shared_buckets = filter_shared_buckets(
        [items.select("node", F.explode(buckets).alias("bucket"))], store
    )
    return find_groups_in_buckets(
        items, shared_buckets, may_be_similar, fetch_contents, is_similar, store
    )


def filter_shared_buckets(parts: Iterable[DataFrame], store: Store) -> list[DataFrame]:
    """Materialise each part's (``node``, ``bucket``) rows for buckets with multiple members. Buckets must not span parts."""
    return [
        store(find_rows_with_duplicate_keys(part.dropna(), "bucket")) for part in parts
    ]


def find_groups_in_buckets(
    items: DataFrame,
    shared_buckets: Sequence[DataFrame],
    may_be_similar: Callable[[Column, Column], Column],
    fetch_contents: Callable[[DataFrame], DataFrame],
    is_similar: Callable[[Column, Column], Column],
    store: Store,
) -> DataFrame:
    """Like ``find_similar_groups``, for ``filter_shared_buckets`` output. Searches each part separately, keeping only its pairs."""
    bucket_counts = (
        stacked(shared_buckets).groupBy("node").agg(F.count("*").alias("reach"))
    )
    candidates = store(items.select("node", "sketch").join(bucket_counts, "node"))

    def search_parts(
        node_attrs: DataFrame, search: Callable[[DataFrame, Store], list[DataFrame]]
    ) -> list[DataFrame]:
        results = []
        for part in shared_buckets:
            with stored_steps(items.sparkSession) as temp_store:
                results.append(
                    [
                        store(rows)
                        for rows in search(
                            temp_store(part.join(node_attrs, "node")), temp_store
                        )
                    ]
                )
        return [
            stacked(parts).distinct() if len(parts) > 1 else parts[0]
            for parts in zip(*results)
        ]

    def fetch_pair_contents(pairs: DataFrame, *extra_nodes: DataFrame) -> DataFrame:
        endpoints = pairs.select(F.explode(F.array("node", "other")).alias("node"))
        return fetch_contents(
            items.join(
                stacked([endpoints, *extra_nodes]).distinct(), "node", "left_semi"
            )
        ).toDF("node", "content")

    def verify_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
        for endpoint in ("other", "node"):
            pairs = pairs.join(contents.toDF(endpoint, f"{endpoint}_content"), endpoint)
        is_match = is_similar(F.col("node_content"), F.col("other_content"))
        return store(
            pairs.withColumn("similar", is_match).drop("node_content", "other_content")
        )

    (pivot_pairs,) = search_parts(
        candidates, lambda members, _: [_generate_pivot_pairs(members, may_be_similar)]
    )
    with stored_steps(items.sparkSession) as temp_store:
        pivot_pairs = verify_pairs(
            pivot_pairs, temp_store(fetch_pair_contents(pivot_pairs))
        )
    roots = connected_components(pivot_pairs.filter("similar").select("node", "other"))
    remaining_pairs, hot_members = search_parts(
        with_roots(candidates, roots),
        lambda members, temp_store: _find_candidates_and_hot_buckets(
            members, may_be_similar, temp_store
        ),
    )
    remaining_pairs = store(
        _exclude_known_pairs(remaining_pairs, pivot_pairs.filter("NOT similar"))
    )
    has_hot_buckets = not hot_members.isEmpty()
    if remaining_pairs.isEmpty() and not has_hot_buckets:
        return roots
    with stored_steps(items.sparkSession) as temp_store:
        contents = temp_store(
            fetch_pair_contents(remaining_pairs, hot_members.select("node"))
        )
        edges = (
            verify_pairs(remaining_pairs, contents)
            .filter("similar")
            .select("root", "other_root")
        )
        if has_hot_buckets:
            merged_buckets = temp_store(
                _merge_hot_buckets(hot_members)
                .join(candidates, "node")
                .join(contents, "node")
            )

            def find_hot_edges(
                current_roots: DataFrame, within_tiles: bool
            ) -> DataFrame:
                members = temp_store(
                    _get_unresolved_members(with_roots(merged_buckets, current_roots))
                )
                return temp_store(
                    _find_edges_in_hot_buckets(
                        members, within_tiles, may_be_similar, is_similar
                    )
                )

            # Most high-degree nodes find a match within their own tile, which avoids comparisons for their other edges.
            roots = _merge_components(
                roots, edges.union(find_hot_edges(roots, within_tiles=True)), store
            )
            edges = find_hot_edges(roots, within_tiles=False)
        return _merge_components(roots, edges, store)


def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, using the result of ``find_similar_groups``."""
    return rows.join(roots.hint("shuffle_hash"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _merge_components(roots: DataFrame, edges: DataFrame, store: Store) -> DataFrame:
    """Merge components whose roots are connected by ``edges`` and return the updated node-to-root mapping."""
    if edges.isEmpty():
        return roots
    merged = connected_components(edges)
    return store(
        merged.union(
            with_roots(roots.toDF("member", "node"), merged).select("member", "root")
        )
    )


def _exclude_known_pairs(pairs: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Drop the pairs that appear in ``known_pairs`` in either order."""
    join_keys = {"low": F.least("node", "other"), "high": F.greatest("node", "other")}
    return (
        pairs.withColumns(join_keys)
        .join(known_pairs.withColumns(join_keys), list(join_keys), "left_anti")
        .drop(*join_keys)
    )


def _generate_pivot_pairs(
    members: DataFrame, may_be_similar: Callable[..., Column]
) -> DataFrame:
    """Pair a bucket's members with its pivot, the member in the most shared buckets (among duplicates, usually the original)."""
    pivots = prepare_for_skew_join(
        members.groupBy("bucket").agg(
            F.max(F.struct("reach", "node", "sketch")).alias("pivot")
        )
    )
    return (
        members.join(pivots, "bucket")
        .filter(
            (F.col("node") != F.col("pivot.node"))
            & may_be_similar(F.col("sketch"), F.col("pivot.sketch"))
        )
        .select("node", F.col("pivot.node").alias("other"))
        .distinct()
    )


def _find_candidates_and_hot_buckets(
    members: DataFrame, may_be_similar: Callable[..., Column], store: Store
) -> list[DataFrame]:
    """Return the cross-component candidate pairs of buckets that have few, and the members of hot buckets that have many.

    A large bucket is considered hot if two adjacent members of a tile form a candidate pair. This heuristic only
    decides where pairs are verified, and on average a large bucket materialises fewer than one pair per member.
    """
    members = store(_get_unresolved_members(members))
    previous = F.lag(F.struct("root", "sketch")).over(
        Window.partitionBy("bucket", "tile").orderBy("node")
    )
    adjacent_pairs = members.filter(F.col("size") > _SMALL_BUCKET_SIZE).withColumn(
        "before", previous
    )
    is_candidate = (F.col("root") != F.col("before.root")) & may_be_similar(
        F.col("sketch"), F.col("before.sketch")
    )
    hot_buckets = store(adjacent_pairs.filter(is_candidate).select("bucket").distinct())
    left_df, right_df = _replicate_to_cells(
        members.join(hot_buckets, "bucket", "left_anti"),
        *_get_grid_cells(members.sparkSession),
        "node",
    )
    pairs = (
        left_df.join(right_df, ["bucket", "cell"])
        .filter(_is_candidate_pair(may_be_similar))
        .select(
            "one.node",
            "one.root",
            F.col("other.node").alias("other"),
            F.col("other.root").alias("other_root"),
        )
    )
    return [
        pairs.distinct(),
        members.join(hot_buckets, "bucket", "left_semi").select(
            "bucket", "size", "node"
        ),
    ]


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components and hold more than the one pair the pivot pass covered.

    Adds each member's ``tile`` and its bucket's ``size``, ``main`` (the root of the largest component) and
    ``outsiders`` (the number of members outside that component).
    """
    size, largest = F.col("size"), F.col("largest")
    bucket_stats = prepare_for_skew_join(
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "root")).alias("largest"),
        )
        .select(
            "bucket",
            "size",
            largest["root"].alias("main"),
            (size - largest["count"]).alias("outsiders"),
        )
        .filter("outsiders > 0 AND size > 2")
    )
    return members.join(bucket_stats, "bucket").withColumn(
        "tile", F.pmod(F.xxhash64("node"), F.ceil(size / _TILE_SIZE))
    )


def _merge_hot_buckets(hot_members: DataFrame) -> DataFrame:
    """Merge heavily overlapping buckets so that each item's content is shuffled once per merged bucket.

    Each member votes for its largest bucket, and a bucket is merged into the one chosen by a majority of its members.
    Returns one row per ``node`` and merged ``bucket``, with the node's original buckets in this merged bucket
    (``here``) and in merged buckets with smaller IDs (``earlier``).
    """
    largest_buckets = hot_members.groupBy("node").agg(
        F.max(F.struct("size", "bucket"))["bucket"].alias("home")
    )
    votes = (
        hot_members.join(largest_buckets, "node")
        .groupBy("bucket", "size", "home")
        .count()
    )
    assigned = hot_members.join(
        votes.filter("2 * count > size").select("bucket", "home"), "bucket", "left"
    )
    assignment = F.struct(F.coalesce("home", "bucket").alias("crowd"), "bucket")
    by_node = assigned.groupBy("node").agg(F.collect_list(assignment).alias("places"))
    return by_node.withColumn(
        "crowd", F.explode(F.array_distinct("places.crowd"))
    ).select(
        "node",
        F.col("crowd").alias("bucket"),
        F.filter("places", lambda x: x["crowd"] == F.col("crowd"))["bucket"].alias(
            "here"
        ),
        F.filter("places", lambda x: x["crowd"] < F.col("crowd"))["bucket"].alias(
            "earlier"
        ),
    )


def _find_edges_in_hot_buckets(
    members: DataFrame,
    within_tiles: bool,
    may_be_similar: Callable[..., Column],
    is_similar: Callable[..., Column],
) -> DataFrame:
    """Find edges between roots, within or across tiles. A pair is compared only in the first merged bucket where it collides."""
    spark = members.sparkSession
    left = F.col("one")
    right = F.col("other")
    cells = [F.array("tile")] * 2 if within_tiles else _get_grid_cells(spark)
    members = members if within_tiles else members.filter(F.col("size") > _TILE_SIZE)
    # These partitions are small but expensive to process, so Spark must not coalesce them by size.
    left_df, right_df = (
        side.repartition(shuffle_partitions(spark), "bucket", "cell").hint("merge")
        for side in _replicate_to_cells(
            members, *cells, "tile", "here", "earlier", "content"
        )
    )
    is_first_collision = F.arrays_overlap(
        left["here"], right["here"]
    ) & ~F.arrays_overlap(left["earlier"], right["earlier"])
    should_compare = (
        ((left["tile"] == right["tile"]) == within_tiles)
        & _is_candidate_pair(may_be_similar)
        & is_first_collision
    )
    # Use a single condition so that the expensive predicate is evaluated last. Spark would reorder separate filters.
    return (
        left_df.join(right_df, ["bucket", "cell"])
        .filter(should_compare & is_similar(left["content"], right["content"]))
        .select("one.root", right["root"].alias("other_root"))
        .distinct()
    )


def _get_grid_cells(spark: SparkSession) -> list[Column]:
    """Return the cells in a member's row and column of its bucket's join grid. Any row and column share one cell.

    The cell count is capped at about twice the number of shuffle partitions, which bounds the replication factor.
    """
    max_side = F.lit(math.isqrt(2 * shuffle_partitions(spark)) + 1)
    num_rows, num_cols = (
        F.least(F.ceil(F.col(count_col) / _TILE_SIZE), max_side)
        for count_col in ("outsiders", "size")
    )
    row_start = F.col("tile") % num_rows * num_cols
    col_index = F.col("tile") % num_cols
    return [
        F.sequence(row_start, row_start + num_cols - 1),
        F.sequence(col_index, num_rows * num_cols - 1, num_cols),
    ]


def _replicate_to_cells(
    members: DataFrame, left_cells: Column, right_cells: Column, *fields: str
) -> list[DataFrame]:
    """Explode both join sides by ``cell``: members outside the largest component as ``one``, and all members as ``other``."""
    member = F.struct("root", "sketch", *fields)
    minority_members = members.filter(F.col("root") != F.col("main"))
    return [
        minority_members.select(
            "bucket", "main", F.explode(left_cells).alias("cell"), member.alias("one")
        ),
        members.select(
            "bucket", F.explode(right_cells).alias("cell"), member.alias("other")
        ),
    ]


def _is_candidate_pair(may_be_similar: Callable[..., Column]) -> Column:
    """Return whether a pair spans two components and passes the prefilter. Symmetric pairs match in one order only."""
    is_canonical_order = (F.col("other.root") == F.col("main")) | (
        F.col("other.root") < F.col("one.root")
    )
    return is_canonical_order & may_be_similar(
        F.col("one.sketch"), F.col("other.sketch")
    )
