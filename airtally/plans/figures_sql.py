"""DuckDB reference SQL for the queries in ``figures``."""

from airtally.plans.inputs_sql import GRADED
from airtally.plans.levels_sql import SHARES

_PALETTE = """palette(level, red, green, blue) AS (
    VALUES (0, 0e0, 0e0, 1e0), (1, 0, 0.8, 0), (2, 1, 0.8, 0), (3, 1, 0, 0))"""

_POINT = """if(isfinite(latitude + longitude), printf('POINT (%.6f %.6f)', longitude, latitude),
    NULL) AS point, 4326 AS srid"""

SHARE_PIE_MAP = f"""
WITH {GRADED}, {SHARES}, {_PALETTE}
SELECT item, station, level, latitude, longitude, percentage,
       360 * (sum(percentage) OVER circle - percentage) AS start_deg,
       360 * sum(percentage) OVER circle AS end_deg, red, green, blue, {_POINT}
FROM shares JOIN palette USING (level)
WINDOW circle AS (
    PARTITION BY item, station ORDER BY level, latitude NULLS FIRST, longitude NULLS FIRST)"""

MEAN_COLOUR_MAP = f"""
WITH {GRADED}, {_PALETTE},
    means AS (
        SELECT item, station, latitude, longitude, [0, good, normal, bad, very_bad] AS edges,
               avg(value) FILTER (level < 4) AS mean
        FROM reading GROUP BY ALL),
    placed AS (
        SELECT *, (mean >= edges[2])::INT + (mean >= edges[3])::INT + (mean >= edges[4])::INT AS i,
               (edges[i + 2] - mean) / (edges[i + 2] - edges[i + 1]) AS f
        FROM means)
SELECT item, station, latitude, longitude, mean, f * own.red + (1 - f) * worse.red AS red,
       f * own.green + (1 - f) * worse.green AS green, f * own.blue + (1 - f) * worse.blue AS blue,
       {_POINT}
FROM placed LEFT JOIN palette own ON own.level = i
LEFT JOIN palette worse ON worse.level = least(i + 1, 3)"""

WIND_SCATTER_POINTS = f"""
WITH {GRADED}
SELECT item, average_wind_speed AS wind_speed, value, count(*) AS points
FROM valid JOIN hourly_wind USING (measured_at) WHERE wind_speed IS NOT NULL GROUP BY ALL"""


def _overlay(period_col: str, date_func: str) -> str:
    yearly_means = ", ".join(
        f"avg(value) FILTER (level < 4 AND year(measured_at) = {year}) AS mean_{year}"
        for year in (2017, 2018, 2019)
    )
    return f"""
    WITH {GRADED}
    SELECT item, {date_func}(measured_at)::INT AS {period_col}, label, {yearly_means}
    FROM reading WHERE year(measured_at) BETWEEN 2017 AND 2019 GROUP BY ALL"""


WEEKLY_YEAR_OVERLAY = _overlay("week", "weekofyear")
DAILY_YEAR_OVERLAY = _overlay("day", "dayofyear")
HOUR_OF_DAY_YEAR_OVERLAY = _overlay("hour", "hour")

LABELLED_WEEKLY_MEANS = f"""
WITH {GRADED}
SELECT year(measured_at)::INT AS "Year", weekofyear(measured_at)::INT AS "Week",
       avg(so2) AS "SO2 in ppm", avg(no2) AS "NO2 in ppm", avg(o3) AS "O3 in ppm",
       avg(co) AS "CO in ppm", avg(pm10) AS "PM10 in µg/m³", avg(pm2_5) AS "PM2.5 in µg/m³"
FROM graded GROUP BY ALL"""
