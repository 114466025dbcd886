"""Exact k-nearest-neighbour search for low-dimensional points.

A k-d tree partitions the space into cells of similar row count. Each point is first searched in its
own cell, which gives an upper bound on its k-th neighbour distance, and then only in the cells within
that radius. Within a task, a finer k-d tree groups the points so that distant groups can be pruned.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from millrace.operators.ordered import MAX_SLICES, SLICES_PER_TASK, hot_key_rows
from millrace.sources.scratch import materialize

# A k-d tree node (axis, threshold, left: < threshold, right: >= threshold), or None for a leaf cell.
Cuts = tuple[int, float, "Cuts", "Cuts"] | None

_SAMPLES_PER_CELL = 32
_GROUP_ROWS = 96
_NEIGHBOURS_SCHEMA = "array<struct<distance double, neighbour string>>"


def _build_kd_tree(points: np.ndarray, leaf_size: int) -> Cuts:
    """Split on the highest-variance axis until each leaf has at most ``leaf_size`` points or only duplicates."""
    if len(points) <= leaf_size or not np.ptp(points, axis=0).any():
        return None
    axis = int((points - points[0]).std(axis=0).argmax())
    values = points[:, axis]
    second_lowest = values[values > values.min()].min()
    threshold = float(max(np.median(values), second_lowest))
    is_left = values < threshold
    return (
        axis,
        threshold,
        _build_kd_tree(points[is_left], leaf_size),
        _build_kd_tree(points[~is_left], leaf_size),
    )


def _reached(
    tree: Cuts,
    points: np.ndarray,
    radii: np.ndarray,
    indices: np.ndarray,
    cell: str = "",
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each leaf cell with the indices of the points whose search radius may overlap it."""
    if tree is None and len(indices):
        yield cell, indices
    elif len(indices):
        axis, threshold, left, right = tree
        values = points[indices, axis]
        radius = radii[indices]
        yield from _reached(
            left, points, radii, indices[values - radius < threshold], cell + "0"
        )
        yield from _reached(
            right, points, radii, indices[values + radius >= threshold], cell + "1"
        )


def _group_nearby_points(points: np.ndarray) -> list[np.ndarray]:
    all_indices = np.arange(len(points))
    cells = _reached(
        _build_kd_tree(points, _GROUP_ROWS), points, np.zeros(len(points)), all_indices
    )
    return [indices for _, indices in cells]


def _to_coordinate_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def _group_into_lists(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.Array:
    """Group ``values`` by ``row_indices`` into a list array of length ``num_rows``."""
    offsets = np.concatenate(
        [[0], np.bincount(row_indices, minlength=num_rows).cumsum()]
    )
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(row_indices, kind="stable"))
    )


def _make_cell_lookup(tree: Cuts) -> Callable[..., Column]:
    """Return a UDF that maps a point and a search radius to the cells that the radius may overlap."""

    @arrow_udf("array<string>")
    def cells_within(points: pa.Array, radii: pa.Array) -> pa.Array:
        all_indices = np.arange(len(points))
        cells, indices = zip(
            *_reached(
                tree, _to_coordinate_matrix(points), radii.to_numpy(), all_indices
            )
        )
        cell_ids = pa.array(cells).take(
            np.repeat(np.arange(len(cells)), [len(group) for group in indices])
        )
        return _group_into_lists(np.concatenate(indices), cell_ids, len(points))

    return cells_within


def _pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, [axis]] - b[:, axis]) ** 2 for axis in range(a.shape[1])))


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    if distances.shape[1] < k:
        return np.full(len(distances), np.inf)
    return np.partition(distances, k - 1, axis=1)[:, k - 1]


def _search_cell(queries: pa.Table, references: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` nearest reference points within each query point's radius, including ties."""
    query_points = _to_coordinate_matrix(queries["point"])
    ref_points = _to_coordinate_matrix(references["point"])
    radii = queries["radius"].to_numpy().copy()
    groups = _group_nearby_points(ref_points)
    box_min, box_max = (
        np.array([agg(ref_points[g], axis=0) for g in groups])
        for agg in (np.min, np.max)
    )
    matches = []
    for indices in _group_nearby_points(query_points):
        points = query_points[indices]
        axis_distances = np.maximum(
            box_min - points[:, None], points[:, None] - box_max
        ).clip(min=0)
        box_distances = np.sqrt((axis_distances**2).sum(axis=2))
        # Tighten each radius using the closest groups, then prune groups whose bounding box lies beyond it.
        closest = np.concatenate(
            [groups[i] for i in np.argsort(box_distances.mean(axis=0))[:3]]
        )
        bounds = np.minimum(
            radii[indices],
            _kth_smallest(_pairwise_distances(points, ref_points[closest]), k),
        )
        groups_in_range = np.flatnonzero(
            (box_distances <= bounds[:, None] * (1 + 1e-12)).any(axis=0)
        )
        candidates = np.concatenate(
            [closest[:0], *(groups[i] for i in groups_in_range)]
        )
        distances = _pairwise_distances(points, ref_points[candidates])
        radii[indices] = np.minimum(bounds, _kth_smallest(distances, k))
        query_idx, candidate_idx = np.nonzero(distances <= radii[indices, None])
        matches.append(
            (
                indices[query_idx],
                distances[query_idx, candidate_idx],
                candidates[candidate_idx],
            )
        )
    query_indices, match_distances, ref_indices = map(np.concatenate, zip(*matches))
    ids = references["id"].combine_chunks().take(ref_indices)
    entries = pa.StructArray.from_arrays(
        [pa.array(match_distances), ids], ["distance", "neighbour"]
    )
    updated = queries.drop_columns("radius").append_column("radius", [radii])
    return updated.append_column(
        "neighbours", _group_into_lists(query_indices, entries, len(queries))
    )


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Add the ``k`` nearest ``neighbours`` to rows with a string ``id`` and a ``point``, breaking ties by id.

    The input is read several times and should be cheap to read.
    """
    num_points = points.count()
    num_cells = min(
        MAX_SLICES,
        1 + SLICES_PER_TASK * num_points // hot_key_rows(points.sparkSession),
    )
    sample_size = num_cells * _SAMPLES_PER_CELL
    sample = points.where(
        pmod(xxhash64("id"), lit(max(num_points, 1))) < sample_size
    ).limit(2 * sample_size)
    sample_points = np.array([row.point for row in sample.select("point").collect()])
    cells_within = _make_cell_lookup(
        _build_kd_tree(sample_points, 2 * _SAMPLES_PER_CELL)
    )

    # Search for k + 1 neighbours because each point also matches itself.
    def search(queries: pa.Table, references: pa.Table) -> pa.Table:
        if len(queries) and len(references):
            return _search_cell(queries, references, k + 1)
        return pa.table({})

    schema = f"id string, point array<double>, cell string, radius double, neighbours {_NEIGHBOURS_SCHEMA}"
    own_cell = cells_within("point", lit(0.0))[0].alias("cell")
    with_cell = points.select(
        "id", "point", own_cell, lit(float("inf")).alias("radius")
    )
    in_cell_results = materialize(
        with_cell.groupBy("cell").applyInArrow(
            lambda table: search(table, table), schema
        )
    )

    search_radius = col("radius") * (1 + 1e-12)
    other_cell = explode(
        array_remove(cells_within("point", search_radius), col("cell"))
    ).alias("cell")
    queries_by_cell = in_cell_results.select(
        "id", "point", other_cell, "radius"
    ).groupBy("cell")
    references_by_cell = (
        in_cell_results.select("id", "point", "cell")
        .toDF("id", "point", "cell")
        .groupBy("cell")
    )
    cross_cell_results = queries_by_cell.cogroup(references_by_cell).applyInArrow(
        search, schema
    )

    candidates = F.filter(
        flatten(collect_list("neighbours")), lambda n: n["neighbour"] != col("id")
    )
    merged = in_cell_results.unionByName(cross_cell_results).groupBy("id", "point")
    return merged.agg(F.slice(sort_array(candidates), 1, k).alias("neighbours"))
