"""Geospatial jobs over shop and depot locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, when

from millrace.functions import geo
from millrace.functions.columns import first_matching_rule
from millrace.operators.buckets import Facet, bands, facets
from millrace.operators.ordered import (
    partition_aggregate,
    row_number,
    with_running_aggregates,
)
from millrace.operators.spatial import compute_coverage, parse_geo_points
from millrace.sources.catalog import read_table
from millrace.sources.scratch import materialize

# Reference point and shapes for distance and containment checks, as latitude and longitude.
CITY_CENTRE = (37.5665, 126.978)
CITY_BOX = {"south": 37.4, "north": 37.7, "west": 126.8, "east": 127.2}
DATE_LINE_BOX = {"south": -17.0, "north": -16.0, "west": 179.9, "east": -179.9}
DOWNTOWN_POLYGON = [(37.6, 126.9), (37.6, 127.1), (37.4, 127.1), (37.4, 126.9)]
RING_LIMITS_KM = (10, 50)


def _point_columns() -> geo.Point:
    return col("lat"), col("lon")


def place_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's parsed latitude and longitude, along with their source encoding."""
    places = read_table(spark, data_dir, "places", spread=True)
    return parse_geo_points(places, "geo_point").select(
        "place_id", "encoding", "lat", "lon"
    )


def _load_geolocated_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_points(spark, data_dir).where(isnotnull("lat")).drop("encoding")


def places_nearby(
    spark: SparkSession,
    data_dir: str,
    origin: tuple[float, float] = CITY_CENTRE,
    radius_km: float = 10,
) -> DataFrame:
    """Rank places by distance from ``origin``, adding distance rings and radius, box and polygon containment flags."""
    distance = col("distance_km")
    with_distance = _load_geolocated_places(spark, data_dir).withColumn(
        "distance_km", geo.haversine_distance_m(origin, _point_columns()) / 1000
    )
    rings = bands(distance, RING_LIMITS_KM)
    ring_counts = {
        f"ring_{i}": partition_aggregate(F.sum, in_ring.cast("int"))
        for i, in_ring in enumerate(rings.values())
    }
    ranked = with_running_aggregates(
        with_distance,
        [],
        [F.round(distance, 6), "place_id"],
        rank_no=row_number(),
        **ring_counts,
    )
    ring_count = coalesce(
        *(
            when(in_ring, col(count_col))
            for in_ring, count_col in zip(rings.values(), ring_counts)
        )
    )
    return ranked.select(
        "place_id",
        "distance_km",
        "rank_no",
        first_matching_rule(rings).alias("ring"),
        ring_count.alias("ring_count"),
        (distance <= radius_km).alias("in_radius"),
        geo.in_box(_point_columns(), **CITY_BOX).alias("in_box"),
        geo.in_box(_point_columns(), **DATE_LINE_BOX).alias("in_date_line_box"),
        geo.in_polygon(
            _point_columns(), geo.ring_edges(geo.polygon_ring(DOWNTOWN_POLYGON))
        ).alias("in_polygon"),
    )


def service_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the service areas covering each place (0 if none) and return the lowest owner ID among them."""
    places = materialize(_load_geolocated_places(spark, data_dir))
    owners = read_table(spark, data_dir, "places").where(isnotnull("service_area"))
    areas = owners.select(col("place_id").alias("area_id"), "service_area.*")
    coverage = places.join(compute_coverage(places, areas), ["lat", "lon"], "left")
    count_cols = ["circle_count", "polygon_count"]
    first_owner = col("first_area_id").alias("first_owner_id")
    return coverage.fillna(0, count_cols).select("place_id", *count_cols, first_owner)


def geo_grids(
    spark: SparkSession, data_dir: str, precision: int = 3, zoom: int = 8
) -> DataFrame:
    """Compute the place count, centroid and bounding box per geohash cell and per map tile."""
    grids = {
        "geohash": Facet(geo.geohash(_point_columns(), precision)),
        "tile": Facet(geo.map_tile(_point_columns(), zoom)),
    }
    metrics = [
        count("*").alias("place_count"),
        *(avg(axis).alias(f"center_{axis}") for axis in ("lat", "lon")),
        *(
            agg_fn(axis).alias(f"{name}_{axis}")
            for axis in ("lat", "lon")
            for name, agg_fn in {"min": F.min, "max": F.max}.items()
        ),
    ]
    cells = facets(_load_geolocated_places(spark, data_dir), [], grids, metrics, "grid")
    return cells.withColumnRenamed("bucket", "cell")
