"""DuckDB reference SQL for the final tables of the streaming jobs in ``backfills``."""

from airtally.plans.inputs_sql import (
    DELIVERED_MEASUREMENTS,
    GRADED,
    MEASUREMENT_LINES,
    render_per_item,
    build_graded_ctes,
)
from airtally.plans.reports_sql import MEANS

STREAM_LEVEL_SHARES = f"""
WITH {GRADED}
SELECT *, readings / sum(readings) OVER (PARTITION BY item, station) AS percentage
FROM (SELECT item, station, level, count(*) AS readings
      FROM valid WHERE station IS NOT NULL GROUP BY ALL)"""

STREAM_STATION_STATUS = f"""
WITH {GRADED}
SELECT item, station, measured_at, value, level FROM series
QUALIFY 1 = row_number() OVER (
    PARTITION BY item, station ORDER BY measured_at DESC, received_at DESC, value DESC)"""

STREAM_SLIDING_NETWORK_MEANS = f"""
WITH {GRADED}
SELECT item, period_start, period_start + INTERVAL 24 HOUR AS period_end, count(*) AS readings,
       avg(value) AS mean, avg((value >= normal)::INT) AS bad_share
FROM (SELECT *, day + to_hours(6 * (hour(measured_at) // 6 - unnest(range(4)))) AS period_start
      FROM valid WHERE measured_at IS NOT NULL)
GROUP BY ALL"""

STREAM_BAD_AIR_ALERTS = f"""
WITH {GRADED},
    pauses AS (
        SELECT *, epoch(measured_at - lag(measured_at) OVER (
            PARTITION BY item, station ORDER BY measured_at)) > 3 * 3600 AS after_pause
        FROM series WHERE level = 3),
    spells AS (
        SELECT *, sum(if(after_pause, 1, 0)) OVER (
            PARTITION BY item, station ORDER BY measured_at) AS spell
        FROM pauses)
SELECT item, station, min(measured_at) AS first_at, max(measured_at) AS last_at,
       count(*) AS readings, max(value) AS peak
FROM spells GROUP BY item, station, spell"""

STREAM_DEDUPLICATED_HOURLY_MEANS = f"""
WITH distinct_records AS (
        SELECT DISTINCT ON (station, measured_at, {render_per_item("{item}")}) * FROM measurements
        WHERE station <> -1 AND received_at <= measured_at + INTERVAL 72 HOUR),
    {build_graded_ctes("distinct_records", "thresholds", "wind")}
SELECT station, date_trunc('hour', measured_at) AS hour_start, count(*) AS records, {MEANS}
FROM graded GROUP BY ALL"""

STREAM_WIND_JOIN = f"""
WITH {GRADED}
SELECT measured_at, station, {render_per_item("{item}")}, average_wind_dir, average_wind_speed
FROM graded JOIN hourly_wind USING (measured_at)"""

STREAM_GRADE_FILES = f"""
WITH {MEASUREMENT_LINES}, {build_graded_ctes(DELIVERED_MEASUREMENTS, "thresholds", "wind")}
SELECT * EXCLUDE (address, received_at) FROM graded"""
