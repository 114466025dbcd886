"""Connected components of a graph given as an edge list."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from millrace.sources.scratch import materialize


def _with_min_neighbour(edges: DataFrame, join_key: str, how: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )
    # Spark splits a skewed join only if both sides come directly from a shuffle.
    return edges.join(min_neighbours.hint("rebalance"), join_key, how)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots, and that no node both has a root and is a root."""
    endpoints = array(
        struct(col("node").alias("end"), lit(1).alias("roots")),
        struct(col("root").alias("end"), lit(0).alias("roots")),
    )
    violates_star = (F.sum("roots") > 0) & (count("*") > 1)
    nodes = (
        edges.select(inline(endpoints))
        .groupBy("end")
        .agg(violates_star.alias("tangled"))
    )
    return nodes.where("tangled").count() == 0


def find_connected_components(
    df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Given edges ``(node, root)``, return each ``node`` with the smallest node of its component as its ``root``.

    Roots themselves are omitted. Large-star and small-star steps alternate (Kiveris et al., 2014), so even a long
    chain converges in few iterations. A node's neighbours are only aggregated, never collected into a list.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("least")
    oriented = df.select(
        greatest(node, root).alias("node"), least(node, root).alias("root")
    )
    edges = checkpoint(oriented.where(node != root).distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(edges, "root", "left").select(
            node, coalesce(min_neighbour, root).alias("root")
        )
        relinked_node = when(root == min_neighbour, node).otherwise(root)
        joined = _with_min_neighbour(large_star, "node", "inner")
        edges = checkpoint(
            joined.select(
                relinked_node.alias("node"), min_neighbour.alias("root")
            ).distinct()
        )
    return edges
