"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from closebook.operators.skew import skew_safe_aggregate
from closebook.workspace import stage_with_metrics


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to the smallest node in its component as ``root``. Roots have no row.

    The number of edges never grows, and long chains halve in each iteration. A node's edges are only aggregated or
    joined, never collected into a list, so a high-degree node does not end up in a single task.
    """
    oriented_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges_df, metrics = stage_with_metrics(
        oriented_df.where("node != root").distinct(), "edges", moved=count("*")
    )
    while metrics["moved"]:
        edges_df, metrics = stage_with_metrics(
            _small_star(_large_star(edges_df)), "edges", moved=count_if("moved")
        )
    return edges_df.select("node", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours_df = skew_safe_aggregate(
        edges_df, ["node"], lowest=F.min("root")
    ).withColumnRenamed("node", "root")
    return edges_df.join(min_neighbours_df, "root", "left").select(
        "node",
        coalesce("lowest", "root").alias("root"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its other smaller neighbours to its smallest neighbour."""
    needs_relink = col("root") != col("lowest")
    relinked_df = edges_df.join(
        skew_safe_aggregate(edges_df, ["node"], lowest=F.min("root")), "node"
    ).select(
        when(needs_relink, col("root")).otherwise(col("node")).alias("node"),
        col("lowest").alias("root"),
        (needs_relink | col("moved")).alias("moved"),
    )
    return relinked_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
