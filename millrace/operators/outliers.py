"""Local outlier factor (Breunig, Kriegel, Ng and Sander, 2000), computed with joins on the k-NN graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
)

from millrace.functions.columns import or_zero, sum_columns
from millrace.operators.neighbours import nearest_neighbours
from millrace.operators.ranking import top_k_per_group
from millrace.sources.scratch import materialize


def _standardise_features(
    df: DataFrame, id_col: str, features: Sequence[str]
) -> DataFrame:
    stats = df.agg(*(struct(avg(name), stddev_pop(name)) for name in features)).first()
    z_scores = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, stats)
    )
    return df.select(col(id_col).alias("id"), array(*z_scores).alias("point"))


def local_outlier_factors(
    df: DataFrame, id_col: str, features: Sequence[str], k: int
) -> DataFrame:
    """Compute each row's ``lof`` over standardised features, with per-feature contributions in ``influence``.

    Duplicate points share a score, and at most ``k + 1`` of them can be neighbours of any point. Only
    those are included in the search, so further duplicates add no search cost. The input is read
    several times.
    """
    points = _standardise_features(df, id_col, features)
    search_points = materialize(top_k_per_group(points, ["point"], ["id"], k + 1))
    knn_graph = materialize(nearest_neighbours(search_points, k))
    edges = knn_graph.select("id", inline("neighbours"))

    k_distance = array_max("neighbours.distance").alias("farthest")
    neighbour_points = knn_graph.select(
        col("id").alias("neighbour"), "point", k_distance
    )
    axes = range(len(features))
    local_stats = (
        edges.join(neighbour_points, "neighbour")
        .groupBy("id")
        .agg(
            (1 / (avg(greatest("distance", "farthest")) + 1e-10)).alias("density"),
            array(*(avg(col("point")[axis]) for axis in axes)).alias("centre"),
        )
    )
    local_stats = materialize(local_stats)
    densities = local_stats.select(col("id").alias("neighbour"), "density")
    neighbour_density = (
        edges.join(densities, "neighbour")
        .groupBy("id")
        .agg(avg("density").alias("around"))
    )

    distinct_points = (
        search_points.where(col("rank_no") == 1)
        .join(local_stats, "id")
        .join(neighbour_density, "id")
    )
    squared_diffs = [
        or_zero(F.pow(col("point")[axis] - col("centre")[axis], 2)) for axis in axes
    ]
    return points.join(distinct_points.drop("id"), "point", "left").select(
        col("id").alias(id_col),
        coalesce(col("around") / col("density"), lit(1.0)).alias("lof"),
        array(
            *(
                or_zero(try_divide(diff, sum_columns(squared_diffs)))
                for diff in squared_diffs
            )
        ).alias("influence"),
    )
