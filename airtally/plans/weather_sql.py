"""DuckDB reference SQL for the queries in ``weather``."""

from airtally.plans.inputs_sql import GRADED, render_per_item, safe_corr

_PAIRS = """pair AS (
    SELECT *, average_wind_speed AS speed FROM valid JOIN hourly_wind USING (measured_at)
    WHERE speed IS NOT NULL)"""

PREVIEW_HOURLY_WIND = (
    f"WITH {GRADED} SELECT * FROM hourly_wind ORDER BY ALL NULLS LAST LIMIT 4"
)

PROFILE_HOURLY_WIND = f"WITH {GRADED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS non_null, avg({name}) AS mean,
               stddev_samp({name}) AS stddev,
               min({name})::DOUBLE AS minimum, max({name})::DOUBLE AS maximum
        FROM hourly_wind"""
    for name in (
        "average_wind_dir",
        "average_wind_speed",
        "max_wind_angle",
        "max_wind_speed",
    )
)

EXPORT_WIND_EXTRACT = f"""
WITH {GRADED}
SELECT measured_at, {render_per_item("{item}")}, average_wind_speed
FROM graded JOIN hourly_wind USING (measured_at)"""

WIND_SPEED_CORRELATION = f"""
WITH {GRADED},
    pair AS (
        SELECT item, if(level < 4, value, 0) AS value, coalesce(average_wind_speed, 0) AS speed
        FROM reading JOIN hourly_wind USING (measured_at))
SELECT item, count(value) AS pairs, {safe_corr("speed", "value")} AS corr
FROM scale LEFT JOIN pair USING (item) GROUP BY item"""

WIND_CORRELATION_PAIRWISE = f"""
WITH {GRADED}, {_PAIRS}
SELECT item, count(value) AS pairs, {safe_corr("speed", "value")} AS corr
FROM scale LEFT JOIN pair USING (item) GROUP BY item"""

LAGGED_WIND_CORRELATION = f"""
WITH {GRADED},
    shifted AS (
        SELECT lag_hours, measured_at + to_hours(lag_hours) AS measured_at,
               average_wind_speed AS speed
        FROM (SELECT *, unnest(range(13)) AS lag_hours FROM hourly_wind) WHERE speed IS NOT NULL),
    pair AS (SELECT item, lag_hours, speed, value FROM valid JOIN shifted USING (measured_at))
SELECT item, lag_hours::INT AS lag_hours, count(value) AS pairs,
       {safe_corr("speed", "value")} AS corr
FROM (SELECT item, unnest(range(13)) AS lag_hours FROM scale)
LEFT JOIN pair USING (item, lag_hours) GROUP BY item, lag_hours"""

STATION_WIND_SENSITIVITY = f"""
WITH {GRADED}, {_PAIRS}
SELECT item, station, count(*) AS pairs,
       if(min(speed) < max(speed), regr_slope(value, speed), NULL) AS slope,
       avg(value) - slope * avg(speed) AS intercept, {safe_corr("speed", "value")} AS corr
FROM pair WHERE station IS NOT NULL GROUP BY item, station"""

POLLUTION_ROSE = f"""
WITH {GRADED}, {_PAIRS}
SELECT item, station,
       if(speed = 0, 'calm', ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N']
           [round(average_wind_dir / 45)::INT + 1]) AS sector,
       count(*) AS pairs, avg(value) AS mean, avg((value >= normal)::INT) AS bad_share
FROM pair
WHERE station IS NOT NULL AND (speed = 0 OR speed > 0 AND average_wind_dir BETWEEN 0 AND 360)
GROUP BY ALL"""

ATTACH_LATEST_WIND = f"""
WITH {GRADED},
    speeds AS (
        SELECT measured_at AS taken_at, avg(average_wind_speed) AS speed FROM hourly_wind
        WHERE average_wind_speed IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL),
    latest AS (
        SELECT *, measured_at <= taken_at + INTERVAL 3 HOUR AS fresh
        FROM graded ASOF LEFT JOIN speeds ON measured_at >= taken_at)
SELECT station, measured_at, {render_per_item("{item}")},
       if(fresh, taken_at, NULL) AS wind_at, if(fresh, speed, NULL) AS wind_speed
FROM latest"""
