"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.operators.lookup import lookup_join
from metricwatch.sources.scratch import materialize, temporary_tables


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its ``root``, the smallest node in its component.

    Roots are omitted from the output, and so are nodes with no edge to another node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and chains shrink geometrically. Each step is
    a partial aggregation and a ``lookup_join``, so no task collects all neighbours of a high-degree node.
    """
    src_col, dst_col = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    with temporary_tables(edges_df.sparkSession) as store:
        edges_df = store(oriented_df.filter(F.col("node") != F.col("root")).distinct())
        while not _is_star_forest(edges_df):
            edges_df = store(_small_star(store(_large_star(edges_df))))
        return materialize(edges_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if the neighbour is smaller."""
    min_neighbour_df = (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return (
        lookup_join(edges_df, min_neighbour_df, ["root"], spread_by=["node"])
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges_df, min_neighbour_df, ["node"], spread_by=["root"])
        .select(node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node is either a root or has exactly one edge, which points to its root."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("edges"), F.max("points_down").alias("points_down")
    )
    return degrees_df.filter(
        (F.col("edges") > 1) & (F.col("points_down") == 1)
    ).isEmpty()
