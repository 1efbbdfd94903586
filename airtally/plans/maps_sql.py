"""DuckDB reference SQL for the queries in ``maps``, using brute-force search."""

from airtally.plans.air_sql import HOURLY
from airtally.plans.inputs_sql import GRADED, safe_corr


def _positions_cte(condition: str) -> str:
    return f"""positions AS (
        SELECT station, latitude, longitude FROM cleaned
        WHERE station IS NOT NULL AND isfinite(latitude + longitude) AND {condition}
        GROUP BY station, latitude, longitude
        QUALIFY 1 = row_number() OVER (
            PARTITION BY station ORDER BY count(*) DESC, latitude, longitude))"""


def _haversine_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({lat_b} - {lat_a}) / 2) ** 2
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * sin(radians({lon_b} - {lon_a}) / 2) ** 2)))"""


DISTRICT_MEANS = f"""
WITH {GRADED},
    edges AS (
        SELECT district_id, unnest(boundary[:-2]) AS a, unnest(boundary[2:]) AS b FROM districts),
    meetings AS (
        SELECT *, (b.longitude - a.longitude) * (latitude - a.latitude)
                  - (b.latitude - a.latitude) * (longitude - a.longitude) AS turn
        FROM (SELECT DISTINCT latitude, longitude FROM cleaned WHERE isfinite(longitude))
        JOIN edges
          ON latitude BETWEEN least(a.latitude, b.latitude) AND greatest(a.latitude, b.latitude)),
    inside AS (
        SELECT latitude, longitude, district_id FROM meetings GROUP BY ALL
        HAVING bool_or(turn = 0 AND (longitude - a.longitude) * (longitude - b.longitude) <= 0)
            OR count(*) FILTER (a.latitude <= latitude AND latitude < b.latitude AND turn > 0)
            <> count(*) FILTER (b.latitude <= latitude AND latitude < a.latitude AND turn < 0)),
    assigned AS (
        SELECT latitude, longitude, min(district_id) AS district_id FROM inside GROUP BY ALL)
SELECT district_id, item, district_name, count(DISTINCT station) AS stations,
       count(*) AS readings, avg(value) AS mean
FROM valid LEFT JOIN assigned USING (latitude, longitude) LEFT JOIN districts USING (district_id)
GROUP BY ALL"""

NEIGHBOUR_AGREEMENT = f"""
WITH {GRADED}, {HOURLY}, {_positions_cte("measured_at IS NOT NULL")},
    distances AS (
        SELECT a.station, b.station AS neighbour,
               {_haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_km
        FROM positions a JOIN positions b ON a.station <> b.station),
    closest AS (
        SELECT *, row_number() OVER (
            PARTITION BY station ORDER BY round(distance_km, 9), neighbour) AS place
        FROM distances QUALIFY place <= 3),
    shared AS (
        SELECT closest.station, neighbour, a.value AS near, b.value AS far
        FROM closest JOIN hourly a ON a.station = closest.station AND a.item = 'PM10'
        JOIN hourly b ON b.station = neighbour AND b.item = 'PM10' AND a.hour_start = b.hour_start)
SELECT station, place::INT AS place, neighbour, distance_km, count(near) AS common_hours,
       avg(abs(near - far)) AS mean_abs_diff, {safe_corr("near", "far")} AS corr
FROM closest LEFT JOIN shared USING (station, neighbour)
GROUP BY station, place, neighbour, distance_km"""

INTERPOLATED_MEAN_GRID = f"""
WITH {GRADED}, {_positions_cte("true")},
    parallels AS (
        SELECT *, round(latitude * 50)::INT + unnest(range(-6, 7)) AS grid_row FROM positions),
    in_range AS (
        SELECT *, {_haversine_sql("latitude", "longitude", "grid_row / 50", "grid_col / 50")} AS km,
               1 / greatest(km, 0.1) ** 2 AS weight
        FROM (SELECT *, unnest(range(-9000, 9000)) AS grid_col FROM parallels)
        WHERE abs(grid_row) <= 4500 AND km <= 10)
SELECT item, grid_row::INT AS grid_row, grid_col::INT AS grid_col, count(*) AS stations,
       sum(weight * mean) / sum(weight) AS estimate
FROM in_range JOIN (SELECT item, station, avg(value) AS mean FROM valid GROUP BY ALL)
USING (station) GROUP BY ALL"""

SMOG_EVENT_CLUSTERS = f"""
WITH RECURSIVE {GRADED},
    smoggy AS (
        SELECT *, row_number() OVER (ORDER BY day, cell_row, cell_col) AS id FROM (
            SELECT day, floor(latitude * 20)::INT AS cell_row,
                   floor(longitude * 20)::INT AS cell_col, round(avg(value), 9) AS mean
            FROM valid
            WHERE item = 'PM2_5' AND day IS NOT NULL AND abs(latitude) <= 90
              AND abs(longitude) <= 180
            GROUP BY ALL HAVING mean >= max(normal))),
    touching AS (
        SELECT a.id AS source, b.id AS target
        FROM (SELECT *, day + unnest([-1, 0, 1]) AS other_day FROM smoggy) a JOIN smoggy b
          ON b.day = other_day AND abs(a.cell_row - b.cell_row) <= 1
         AND abs(a.cell_col - b.cell_col) <= 1),
    reached(id, origin) AS (
        SELECT source, source FROM touching GROUP BY source HAVING source = min(target)
        UNION
        SELECT target, origin FROM reached JOIN touching ON id = source)
SELECT min(day) AS first_day, arg_min(cell_row, id) AS cell_row, arg_min(cell_col, id) AS cell_col,
       max(day) AS last_day, count(*) AS cell_days, count(DISTINCT (cell_row, cell_col)) AS cells,
       max(mean) AS peak_mean
FROM smoggy JOIN (SELECT id, min(origin) AS event FROM reached GROUP BY id) USING (id)
GROUP BY event"""
