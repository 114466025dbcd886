"""Parse geo points and count the circles and polygons that cover them.

Points are joined to areas on a hierarchical grid whose cells split 4x4 at each level. Each area
starts in a few cells of about its own size. Hot cells with many areas and many points, as in a
city, are subdivided: an area that fully covers a cell is counted without per-point tests, and only
the areas whose boundary crosses a cell are tested against its points.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    asin,
    col,
    cos,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    pmod,
    radians,
    regexp_extract,
    sequence,
    shiftright,
    sin,
    size,
    split,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from millrace.functions import geo
from millrace.functions.columns import first_matching_rule, with_column_evaluated_once
from millrace.functions.payloads import number, with_parsed_json
from millrace.functions.text import inclusive_range
from millrace.sources.scratch import broadcast_if_small, materialize

CELL_KEY = ["level", "x", "y"]
# Cells at this level are about two metres wide.
_MAX_LEVEL = 12
# With this few areas or points in a cell, testing all pairs costs no more than splitting it.
_MIN_SPLIT_POINTS = 16
_METRES_PER_DEGREE = math.radians(geo.EARTH_RADIUS_M)
# Bounds are padded by this many degrees so that rounding errors cannot drop a boundary point.
_MARGIN = 1e-7
_DECIMAL_PATTERN = r" *[+-]?(?:\d+\.?\d*|\.\d+) *"


def parse_geo_points(df: DataFrame, json_col: str) -> DataFrame:
    """Parse JSON points into ``lat``, ``lon`` and ``encoding``; missing or invalid ones get null coordinates.

    A point is an object with lat and lon, an array ``[lon, lat]``, text ``"lat,lon"`` or a geohash.
    """

    def extract(path: str, data_type: str = "variant") -> Column:
        return try_variant_get("_json", path, data_type)

    first_char = regexp_extract(json_col, r"\S", 0)
    string = col("_string")
    encoding = col("_form")
    encoding_rules = {
        "object": first_char == "{",
        "array": (first_char == "[") & extract("$[2]").isNull(),
        "geohash": string.rlike(rf"\A[{geo.GEOHASH_ALPHABET}]{{1,12}}\z"),
        "text": string.rlike(rf"\A{_DECIMAL_PATTERN},{_DECIMAL_PATTERN}\z"),
    }
    points = with_column_evaluated_once(
        with_parsed_json(df, json_col, "_json"),
        "_string",
        when(first_char == '"', extract("$", "string")),
    )
    points = with_column_evaluated_once(
        points, "_form", first_matching_rule(encoding_rules)
    )
    for i, (axis, centre) in enumerate(zip(("lat", "lon"), geo.decode_geohash(string))):
        raw_value = (
            when(encoding == "object", to_json(extract(f"$.{axis}")))
            .when(encoding == "array", to_json(extract(f"$[{1 - i}]")))
            .when(encoding == "text", get(split(string, ","), i))
        )
        points = with_column_evaluated_once(
            points,
            axis,
            when(encoding == "geohash", centre).otherwise(number(raw_value)),
        )

    is_valid = geo.in_box((col("lat"), col("lon")), -90, 90, -180, 180)
    error_reason = first_matching_rule({"missing": isnull(json_col)}, "invalid")
    return points.select(
        *df.columns,
        when(is_valid, encoding).otherwise(error_reason).alias("encoding"),
        *(when(is_valid, col(axis)).alias(axis) for axis in ("lat", "lon")),
    )


def _is_circle() -> Column:
    return col("kind") == "circle"


def _cell_width() -> Column:
    return 360 / F.pow(lit(4), "level")


def _grid_index(degrees: Column, origin: int) -> Column:
    return floor((degrees - origin) / _cell_width())


def _with_bounding_box(areas: DataFrame) -> DataFrame:
    """Return the valid areas with their bounding boxes. A circle's box may cross the antimeridian."""
    lat = col("center.lat")
    lon = pmod("center.lon", lit(360.0))
    radius_deg = col("radius_m") / _METRES_PER_DEGREE + _MARGIN
    lon_radius = F.degrees(asin(sin(radians(radius_deg)) / cos(radians(lat))))
    lon_delta = when(F.abs(lat) + radius_deg < 90, lon_radius).otherwise(180.0)
    lat_delta = when(F.abs(lat) <= 90, radius_deg).otherwise(float("inf"))
    circle_box = {
        "south": lat - lat_delta,
        "north": lat + lat_delta,
        "west": lon - lon_delta,
        "east": lon + lon_delta,
    }

    def clamp(value: Column, limit: float) -> Column:
        return least(greatest(value, lit(-limit)), lit(limit))

    polygon_box = {
        "south": array_min("ring.lat"),
        "north": array_max("ring.lat"),
        "west": clamp(array_min("ring.lon"), 180.0),
        "east": clamp(array_max("ring.lon"), 180.0),
    }
    box = {
        side: when(_is_circle(), circle_box[side]).otherwise(polygon_box[side])
        for side in circle_box
    }
    box |= {side: clamp(box[side], 90.0) for side in ("south", "north")}

    is_valid_circle = _is_circle() & (lat + lon).isNotNull() & (col("radius_m") >= 0)
    is_valid_ring = (size("ring") >= 3) & forall(
        "ring", lambda p: (p["lat"] + p["lon"]).isNotNull()
    )
    valid_areas = areas.where(
        is_valid_circle | ((col("kind") == "polygon") & is_valid_ring)
    )
    return valid_areas.withColumns(box | {"edges": geo.ring_edges(col("ring"))}).drop(
        "ring"
    )


def _initial_cells(areas: DataFrame) -> DataFrame:
    south, north, west, east = map(col, ("south", "north", "west", "east"))
    extent = greatest(north - south, east - west, lit(_MARGIN))
    level = least(floor(log(4.0, 3 * 360 / extent)), lit(_MAX_LEVEL)).cast("int")
    x_indices = sequence(_grid_index(west - _MARGIN, -180), _grid_index(east, -180))
    return (
        areas.withColumn("level", level)
        .withColumn("x", explode(array_distinct(transform(x_indices, _wrap_grid_x))))
        .withColumn(
            "y", explode(sequence(_grid_index(south, -90), _grid_index(north, -90)))
        )
        .transform(_prune_edges)
    )


def _wrap_grid_x(column: Column) -> Column:
    return pmod(column, F.pow(lit(4), "level").cast("long"))


def _assign_points_to_cells(points: DataFrame, levels: set[int]) -> DataFrame:
    """Assign each point to one cell per level. Points at longitude 180 go to the cell west of it."""
    exploded = points.withColumn(
        "level", explode(lit(sorted(levels)).cast("array<int>"))
    )
    x = least(_grid_index(col("lon"), -180), _wrap_grid_x(lit(-1)))
    return exploded.withColumns({"x": x, "y": _grid_index(col("lat"), -90)})


def _passes_prefilter(point: geo.Point) -> Column:
    """Apply the exact containment test for a circle, or the bounding-box test for a polygon."""
    lat, lon = point
    in_circle = geo.haversine_distance_m(
        point, (col("center.lat"), col("center.lon"))
    ) <= col("radius_m")
    in_bounds = when(_is_circle(), in_circle).otherwise(
        lon.between(col("west"), col("east"))
    )
    return lat.between(col("south"), col("north")) & in_bounds


def _passes_polygon_test(point: geo.Point) -> Column:
    return _is_circle() | geo.in_polygon(point, col("edges"))


def _prune_edges(cells: DataFrame) -> DataFrame:
    """Keep the edges that overlap the cell's latitude range; no others affect containment in the cell."""
    south = col("y") * _cell_width() - 90
    cells = cells.withColumns(
        {"_south": south - _MARGIN, "_north": south + _cell_width() + _MARGIN}
    )

    def overlaps_lat_range(edge: Column) -> Column:
        endpoint_lats = edge["a"]["lat"], edge["b"]["lat"]
        return (greatest(*endpoint_lats) >= col("_south")) & (
            least(*endpoint_lats) <= col("_north")
        )

    return cells.withColumn("edges", F.filter("edges", overlaps_lat_range)).drop(
        "_south", "_north"
    )


def _split_cells(cells: DataFrame) -> DataFrame:
    """Return the child cells that each area intersects, flagged ``crossed`` unless fully covered."""
    child_index = col("part")
    children = cells.withColumn(
        "part", explode(inclusive_range(0, lit(15)))
    ).withColumns(
        {
            "level": col("level") + 1,
            "x": 4 * col("x") + child_index % 4,
            "y": 4 * col("y") + shiftright(child_index, 2),
        }
    )
    centre = (
        (col("y") + 0.5) * _cell_width() - 90,
        (col("x") + 0.5) * _cell_width() - 180,
    )
    cell_geometry = struct(
        centre[0].alias("lat"),
        centre[1].alias("lon"),
        (_cell_width() / 2 + _MARGIN).alias("reach"),
    )
    centre, half_width = (col("cell.lat"), col("cell.lon")), col("cell.reach")
    boundary_distance = geo.haversine_distance_m(
        centre, (col("center.lat"), col("center.lon"))
    ) - col("radius_m")
    circle_crosses = (
        F.abs(boundary_distance) <= half_width * math.sqrt(2) * _METRES_PER_DEGREE
    )
    polygon_crosses = exists(
        "edges", lambda edge: geo.edge_intersects_square(edge, centre, half_width)
    )
    crossed = when(_is_circle(), circle_crosses).otherwise(polygon_crosses)
    flagged = with_column_evaluated_once(
        with_column_evaluated_once(children, "cell", cell_geometry), "crossed", crossed
    )
    intersecting = flagged.where(
        col("crossed") | (_passes_prefilter(centre) & _passes_polygon_test(centre))
    )
    return _prune_edges(intersecting.select(*cells.columns, "crossed"))


def _levels(cells: DataFrame) -> set[int]:
    return {row.level for row in cells.select("level").distinct().collect()}


def _find_hot_cells(
    point_cells: DataFrame, cells: DataFrame, max_pairs: int
) -> DataFrame:
    area_counts = (
        cells.where(col("level") < _MAX_LEVEL)
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("areas"))
    )
    candidates = point_cells.join(
        broadcast_if_small(area_counts.where(col("areas") > _MIN_SPLIT_POINTS)),
        CELL_KEY,
    )
    point_counts = candidates.groupBy(*CELL_KEY, "areas").agg(
        count("*").alias("points")
    )
    return point_counts.where(
        (col("points") > _MIN_SPLIT_POINTS) & (col("points") > max_pairs / col("areas"))
    )


def _refine_cells(
    points: DataFrame, cells: DataFrame, max_pairs: int
) -> tuple[DataFrame, list[DataFrame], set[int]]:
    """Split hot cells until none remain.

    Returns the areas to test per cell, the areas that fully cover their cell, and the levels in use.
    """
    levels = active_levels = _levels(cells)
    leaf_cells, covered_cells = [], []
    while True:
        hot_cells = materialize(
            _find_hot_cells(
                _assign_points_to_cells(points, active_levels), cells, max_pairs
            )
        )
        active_levels = {level + 1 for level in _levels(hot_cells)}
        if not active_levels:
            cells_to_test = (
                materialize(reduce(DataFrame.unionByName, leaf_cells, cells))
                if leaf_cells
                else cells
            )
            return cells_to_test, covered_cells, levels
        levels = levels | active_levels
        leaf_cells.append(cells.join(hot_cells, CELL_KEY, "left_anti"))
        children = materialize(
            _split_cells(
                cells.join(hot_cells, CELL_KEY, "left_semi").repartition("area_id")
            )
        )
        covered_cells.append(children.where(~col("crossed")))
        cells = children.where("crossed").drop("crossed")


def _count_areas(areas: DataFrame, *key: str) -> DataFrame:
    return areas.groupBy(*key).agg(
        count_if(_is_circle()).alias("circle_count"),
        count_if(~_is_circle()).alias("polygon_count"),
        F.min("area_id").alias("first_area_id"),
    )


def compute_coverage(
    points: DataFrame, areas: DataFrame, max_pairs: int = 500_000
) -> DataFrame:
    """Return ``circle_count``, ``polygon_count`` and ``first_area_id`` per covered ``lat`` and ``lon``.

    Areas have an ``area_id`` and a ``kind``, plus either ``center`` and ``radius_m`` or a ``ring``.
    A cell is split while joining its areas and points would produce more than ``max_pairs`` pairs.
    """
    distinct_points = materialize(points.select("lat", "lon").distinct())
    cells = materialize(
        _initial_cells(_with_bounding_box(areas.repartition("area_id")))
    )
    cells_to_test, covered_cells, levels = _refine_cells(
        distinct_points, cells, max_pairs
    )

    point_cells = _assign_points_to_cells(distinct_points, levels)
    point = (col("lat"), col("lon"))
    pairs = point_cells.join(broadcast_if_small(cells_to_test), CELL_KEY).where(
        _passes_prefilter(point)
    )
    counts = _count_areas(
        with_column_evaluated_once(pairs, "covers", _passes_polygon_test(point)).where(
            "covers"
        ),
        "lat",
        "lon",
    )
    if not covered_cells:
        return counts
    covered_counts = point_cells.join(
        _count_areas(reduce(DataFrame.unionByName, covered_cells), *CELL_KEY), CELL_KEY
    ).drop(*CELL_KEY)
    return (
        counts.unionByName(covered_counts)
        .groupBy("lat", "lon")
        .agg(
            *(F.sum(name).alias(name) for name in ("circle_count", "polygon_count")),
            F.min("first_area_id").alias("first_area_id"),
        )
    )
