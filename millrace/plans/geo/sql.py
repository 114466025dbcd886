"""DuckDB reference queries for the geospatial jobs."""

_GEOHASH_ALPHABET = "'0123456789bcdefghjkmnpqrstuvwxyz'"


def _json_number(path: str) -> str:
    is_numeric = f"json_type(j, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return (
        f"if({is_numeric}, TRY_CAST(json_extract_string(j, '{path}') AS DOUBLE), NULL)"
    )


def _haversine(lat: str, lon: str) -> str:
    return f"""2 * asin(sqrt(least(1, sin(radians(lat - {lat}) / 2) ** 2
        + cos(radians(lat)) * cos(radians({lat})) * sin(radians(lon - {lon}) / 2) ** 2)))"""


PLACE_POINTS = rf"""
WITH parsed AS (
    SELECT *, if(json_valid(geo_point), geo_point, NULL) AS j, json_extract_string(j, '$') AS s
    FROM places),
formed AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN 'object'
        WHEN json_type(j) = 'ARRAY' AND json_array_length(j) = 2 THEN 'array'
        WHEN json_type(j) <> 'VARCHAR' THEN NULL
        WHEN regexp_full_match(s, '[0-9b-hjkmnp-z]{{1,12}}') THEN 'geohash'
        WHEN regexp_full_match(s, ' *[+-]?[\d.]+ *, *[+-]?[\d.]+ *') THEN 'text' END AS form,
        [((instr({_GEOHASH_ALPHABET}, s[b // 5 + 1]) - 1) >> (4 - b % 5) & 1) * 2 - 1
            FOR b IN range(5 * length(s))] AS halves
    FROM parsed),
decoded AS (
    SELECT *, CASE form WHEN 'object' THEN [{_json_number("$.lat")}, {_json_number("$.lon")}]
        WHEN 'array' THEN [{_json_number("$[1]")}, {_json_number("$[0]")}]
        WHEN 'text' THEN TRY_CAST(string_split(s, ',') AS DOUBLE[])
        WHEN 'geohash' THEN [
            list_sum([if(i % 2 = 0, h * 90 / 2 ** (i // 2), 0) FOR h, i IN halves]),
            list_sum([if(i % 2 = 1, h * 90 / 2 ** (i // 2), 0) FOR h, i IN halves])] END AS p,
        abs(p[1]) <= 90 AND abs(p[2]) <= 180 AS good
    FROM formed)
SELECT place_id,
    CASE WHEN geo_point IS NULL THEN 'missing' WHEN good THEN form ELSE 'invalid' END AS encoding,
    if(good, p[1], NULL) AS lat, if(good, p[2], NULL) AS lon
FROM decoded"""

_GEOLOCATED_PLACES = f"(FROM ({PLACE_POINTS}) WHERE lat IS NOT NULL)"

PLACES_BY_DISTANCE = f"""
WITH measured AS (
    SELECT *, 6371.0088 * {_haversine("37.5665", "126.978")} AS distance_km,
        CASE WHEN distance_km < 10 THEN '0-10' WHEN distance_km < 50 THEN '10-50' ELSE '50+' END
            AS ring
    FROM {_GEOLOCATED_PLACES})
SELECT place_id, distance_km, row_number() OVER (ORDER BY round(distance_km, 6), place_id) AS rank_no,
    ring, count(*) OVER (PARTITION BY ring) AS ring_count, distance_km <= 10 AS in_radius,
    lat BETWEEN 37.4 AND 37.7 AND lon BETWEEN 126.8 AND 127.2 AS in_box,
    lat BETWEEN -17 AND -16 AND abs(lon) >= 179.9 AS in_date_line_box,
    lat BETWEEN 37.4 AND 37.6 AND lon BETWEEN 126.9 AND 127.1 AS in_polygon
FROM measured"""

AREA_COVERAGE = f"""
WITH points AS MATERIALIZED {_GEOLOCATED_PLACES},
areas AS (SELECT place_id AS owner, unnest(service_area) FROM places),
edges AS (
    SELECT owner, unnest(ring) AS a, unnest(list_append(ring[2:], ring[1])) AS b FROM areas
    WHERE kind = 'polygon' AND len(ring) >= 3
        AND list_count([c.lat + c.lon FOR c IN ring]) = len(ring)),
covering AS (
    SELECT place_id, owner, kind FROM points, areas
    WHERE kind = 'circle' AND center.lat + center.lon IS NOT NULL
        AND 6371008.8 * {_haversine("center.lat", "center.lon")} <= radius_m
    UNION ALL
    SELECT place_id, owner, 'polygon'
    FROM points JOIN edges ON lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    GROUP BY 1, 2
    HAVING count(*) FILTER ((a.lat > lat) <> (b.lat > lat)
            AND lon < a.lon + (lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)) % 2 = 1
        OR bool_or((b.lon - a.lon) * (lat - a.lat) = (b.lat - a.lat) * (lon - a.lon)
            AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)))
SELECT place_id, count(*) FILTER (kind = 'circle') AS circle_count,
    count(*) FILTER (kind = 'polygon') AS polygon_count, min(owner) AS first_owner_id
FROM points LEFT JOIN covering USING (place_id) GROUP BY 1"""

GRID_CELLS = f"""
WITH indexed AS (
    SELECT *, least(floor(256 * (lon + 180) / 360), 255)::INT AS x,
        least(floor(128 * (lat + 90) / 180), 127)::INT AS band,
        least(greatest(floor(128 * (1 - asinh(tan(radians(lat))) / pi())), 0), 255)::INT AS y,
        list_sum([((x >> b & 1) + 2 * (band >> b & 1)) << (2 * b) FOR b IN range(8)])::INT AS code
    FROM {_GEOLOCATED_PLACES}),
celled AS (
    SELECT lat, lon, unnest(['geohash', 'tile']) AS grid, unnest([
        array_to_string([{_GEOHASH_ALPHABET}[(code >> b & 31) + 1] FOR b IN [10, 5, 0]], ''),
        concat_ws('/', 8, x, y)]) AS cell
    FROM indexed)
SELECT grid, cell, count(*) AS place_count, avg(lat) AS center_lat, avg(lon) AS center_lon,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM celled GROUP BY 1, 2"""
