"""DuckDB reference SQL for the queries in ``instruments``."""

from airtally.plans.inputs_sql import GRADED

POINTS = """point AS (
    SELECT *, lag(value) OVER timeline AS previous_value, lead(value) OVER timeline AS next_value,
           epoch(measured_at - lag(measured_at) OVER timeline) AS seconds_before,
           epoch(lead(measured_at) OVER timeline - measured_at) AS seconds_after
    FROM (SELECT item, station, measured_at, good, max(value) AS value, max(level) AS level
          FROM series GROUP BY ALL)
    WINDOW timeline AS (PARTITION BY item, station ORDER BY measured_at))"""

STATION_LOCATION_HISTORY = """
WITH located AS (
        SELECT * FROM measurements
        WHERE station <> -1 AND measured_at IS NOT NULL AND latitude <> -1 AND longitude <> -1
          AND isfinite(latitude + longitude)),
    moves AS (
        SELECT *, spot IS DISTINCT FROM lag(spot) OVER (PARTITION BY station ORDER BY measured_at)
               AS moved
        FROM (SELECT station, measured_at, min([latitude, longitude]) AS spot
              FROM located GROUP BY ALL)),
    runs AS (
        SELECT *, max(if(moved, measured_at, NULL))
                      OVER (PARTITION BY station ORDER BY measured_at) AS valid_from
        FROM moves),
    addresses AS (
        SELECT station, valid_from, first(address ORDER BY uses DESC, address) AS address
        FROM (SELECT station, valid_from, address, count(*) AS uses
              FROM located JOIN runs USING (station, measured_at)
              WHERE address IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
SELECT station, valid_from,
       lead(valid_from) OVER (PARTITION BY station ORDER BY valid_from) AS valid_to,
       spot[1] AS latitude, spot[2] AS longitude, address, times
FROM (SELECT station, valid_from, spot, count(*) AS times FROM runs GROUP BY ALL)
LEFT JOIN addresses USING (station, valid_from)"""

STATION_MONTHLY_COMPLETENESS = f"""
WITH {GRADED}
SELECT *, valid_hours / (24 * day(last_day(month))) AS completeness FROM (
    SELECT item, station, date_trunc('month', day)::DATE AS month, count(*) AS row_count,
           count(*) FILTER (value IS NULL) AS missing, count(*) FILTER (level = 4) AS off_scale,
           count(*) FILTER (value < 0) AS negative,
           count(DISTINCT hour_start) FILTER (level < 4) AS valid_hours
    FROM reading WHERE station IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL)"""

REPORTING_GAPS = """
SELECT *, floor(epoch(gap_end - gap_start))::BIGINT AS gap_seconds FROM (
    SELECT station, lag(measured_at) OVER (PARTITION BY station ORDER BY measured_at) AS gap_start,
           measured_at AS gap_end
    FROM measurements WHERE station <> -1 AND measured_at IS NOT NULL)
WHERE epoch(gap_end - gap_start) > 3600"""

STUCK_SENSOR_RUNS = f"""
WITH {GRADED}, {POINTS},
    runs AS (
        SELECT *, sum(if(value = previous_value AND seconds_before <= 3600, 0, 1))
                      OVER (PARTITION BY item, station ORDER BY measured_at) AS run
        FROM point)
SELECT item, station, min(measured_at) AS run_start, max(measured_at) AS run_end,
       count(*) AS points, value
FROM runs GROUP BY item, station, run, value HAVING run_end >= run_start + INTERVAL 8 HOUR"""

ISOLATED_SPIKES = f"""
WITH {GRADED}, {POINTS}
SELECT item, station, measured_at, value, previous_value, next_value FROM point
WHERE seconds_before <= 3600 AND seconds_after <= 3600 AND value >= good
  AND value > 4 * previous_value AND value > 4 * next_value"""

MISCALIBRATED_DAYS = f"""
WITH {GRADED},
    days AS (
        SELECT *, geomean(mean) OVER (PARTITION BY item, day) AS network
        FROM (SELECT item, station, day, avg(value) AS mean FROM series GROUP BY ALL
              HAVING count(DISTINCT hour_start) >= 6 AND mean >= 1e-9))
SELECT *, mean / expected AS ratio FROM (
    SELECT item, station, day, mean,
           network * geomean(mean / network) OVER (PARTITION BY item, station) AS expected
    FROM days)
WHERE mean >= 3 * expected OR expected >= 3 * mean"""

DELIVERY_DELAYS = """
SELECT station, date_trunc('month', measured_at)::DATE AS month, count(*) AS records,
       count(*) FILTER (hours < 0) AS early, avg((hours <= 1)::INT) AS within_1h,
       avg((hours <= 6)::INT) AS within_6h, avg((hours <= 72)::INT) AS within_72h,
       max(hours) AS longest_hours
FROM (SELECT *, epoch(received_at - measured_at) / 3600 AS hours FROM measurements)
WHERE station <> -1 AND measured_at IS NOT NULL GROUP BY ALL"""
