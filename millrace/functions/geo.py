"""Geospatial expressions. A point is a (latitude, longitude) pair in degrees."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    asin,
    asinh,
    coalesce,
    concat,
    concat_ws,
    conv,
    cos,
    floor,
    greatest,
    least,
    length,
    lit,
    lpad,
    radians,
    regexp_replace,
    signum,
    sin,
    size,
    sqrt,
    struct,
    tan,
    translate,
    when,
)

EARTH_RADIUS_M = 6_371_008.8
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

Point = tuple[Column | float, Column | float]


def haversine_distance_m(a: Point, b: Point) -> Column:
    """Return the haversine distance in metres."""
    lat_a, lon_a, lat_b, lon_b = map(lit, (*a, *b))
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(F.abs(haversine), lit(1.0))))


def in_box(
    point: Point, south: float, north: float, west: float, east: float
) -> Column:
    """Check whether a point is in a bounding box, edges included.

    The box crosses the antimeridian if ``west`` is greater than ``east``.
    """
    lat, lon = point
    in_lon_range = (
        lon.between(west, east) if west <= east else (lon >= west) | (lon <= east)
    )
    return lat.between(south, north) & in_lon_range


def polygon_ring(vertices: Sequence[Point]) -> Column:
    """Return a polygon's vertices as an array of structs with ``lat`` and ``lon`` fields."""
    return array(
        *(struct(lit(lat).alias("lat"), lit(lon).alias("lon")) for lat, lon in vertices)
    )


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges as structs with start ``a`` and end ``b``, including the closing edge."""
    next_vertices = concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1))
    return arrays_zip(ring.alias("a"), next_vertices.alias("b"))


def _side(point: Point, edge: Column) -> Column:
    """Return the 2D cross product: positive if the point is left of the edge, negative if right of it."""
    (lat, lon), a, b = point, edge["a"], edge["b"]
    return (b["lon"] - a["lon"]) * (lat - a["lat"]) - (b["lat"] - a["lat"]) * (
        lon - a["lon"]
    )


def edge_intersects_square(
    edge: Column, centre: Point, half_width: Column | float = 0.0
) -> Column:
    """Check whether an edge intersects the square extending ``half_width`` degrees around ``centre``."""
    bbox_overlaps = lit(True)
    manhattan_length = lit(0.0)
    for axis, coordinate in zip(("lat", "lon"), centre):
        a, b = edge["a"][axis], edge["b"][axis]
        bbox_overlaps &= coordinate.between(
            least(a, b) - half_width, greatest(a, b) + half_width
        )
        manhattan_length += F.abs(b - a)
    return bbox_overlaps & (F.abs(_side(centre, edge)) <= half_width * manhattan_length)


def in_polygon(point: Point, edges: Column) -> Column:
    """Check whether a point is in a polygon, using the even-odd rule on the longitude-latitude plane.

    Points exactly on an edge count as inside.
    """

    def spans_latitude(edge: Column) -> Column:
        return (edge["a"]["lat"] - point[0]) * (edge["b"]["lat"] - point[0]) <= 0

    # Ray casting: each edge east of the point toggles the result. A point on an edge yields null,
    # which propagates through the remaining edges and is coalesced to true.
    def toggle_on_crossing(is_inside: Column, edge: Column) -> Column:
        starts_above, ends_above = (
            edge[endpoint]["lat"] > point[0] for endpoint in "ab"
        )
        crosses_ray = (starts_above != ends_above) & (
            (_side(point, edge) > 0) == ends_above
        )
        return when(~edge_intersects_square(edge, point), is_inside != crosses_ray)

    return coalesce(
        aggregate(F.filter(edges, spans_latitude), lit(False), toggle_on_crossing),
        lit(True),
    )


def geohash(point: Point, precision: int) -> Column:
    """Encode a point as a geohash. A point on a cell boundary belongs to the cell north or east of it."""
    lat, lon = point
    lat_bits = 5 * precision // 2
    lon_bits = 5 * precision - lat_bits

    def spread_bits(coordinate: Column, span: int, num_bits: int) -> Column:
        index = least(
            floor(coordinate / (span / 2**num_bits)) + 2 ** (num_bits - 1),
            lit(2**num_bits - 1),
        )
        # Parsing binary digits as base 4 inserts a zero between adjacent bits, ready for interleaving.
        return conv(F.bin(index), 4, 10).cast("long")

    lat_code = spread_bits(lat, 180, lat_bits)
    lon_code = spread_bits(lon, 360, lon_bits)
    morton_code = (
        2 * lon_code + lat_code if lat_bits == lon_bits else lon_code + 2 * lat_code
    )
    digits = lpad(conv(morton_code.cast("string"), 10, 32), precision, "0")
    return translate(digits, _BASE_32, GEOHASH_ALPHABET)


def decode_geohash(encoded: Column) -> Point:
    """Decode a geohash of up to 12 characters to the centre of its cell."""
    unpadded_bits = conv(translate(encoded, GEOHASH_ALPHABET, _BASE_32), 32, 2)
    bits = lpad(unpadded_bits, 5 * length(encoded), "0")

    def decode_axis(deinterleave_pattern: str, span: int) -> Column:
        axis_bits = concat(regexp_replace(bits, deinterleave_pattern, "$1"), lit("1"))
        return (
            conv(axis_bits, 2, 10).cast("double")
            * span
            / F.pow(lit(2), length(axis_bits))
            - span / 2
        )

    return decode_axis(".(.?)", 180), decode_axis("(.).?", 360)


def map_tile(point: Point, zoom: int) -> Column:
    """Return a point's Web Mercator tile as ``zoom/x/y``. Polar points are clamped to the outermost row."""
    (lat, lon), tiles_per_axis = point, 2**zoom
    x = tiles_per_axis * (lon + 180) / 360
    y = (
        tiles_per_axis
        / 2
        * (1 - signum(lat) * asinh(tan(radians(F.abs(lat)))) / math.pi)
    )
    indexes = (
        least(greatest(floor(value), lit(0)), lit(tiles_per_axis - 1))
        for value in (x, y)
    )
    return concat_ws("/", lit(zoom), *indexes)
