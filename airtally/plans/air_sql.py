"""DuckDB reference SQL for the queries in ``air``."""

from airtally.plans.inputs_sql import GRADED
from airtally.plans.instruments_sql import POINTS

HOURLY = """hourly AS (
    SELECT item, station, hour_start, avg(value) AS value, max(level) AS level
    FROM series GROUP BY ALL)"""

FILL_SHORT_GAPS = f"""
WITH {GRADED}, {HOURLY},
    spans AS (
        SELECT *, lead(value) OVER timeline AS next_value,
               date_diff('hour', hour_start, lead(hour_start) OVER timeline) AS steps
        FROM hourly WINDOW timeline AS (PARTITION BY item, station ORDER BY hour_start))
SELECT item, station, hour_start, value, false AS filled FROM hourly
UNION ALL
SELECT item, station, hour_start + to_hours(step), value + (next_value - value) * step / steps, true
FROM (SELECT *, unnest(range(1, steps)) AS step FROM spans WHERE steps BETWEEN 2 AND 4)"""

ROLLING_24H_PARTICULATES = f"""
WITH {GRADED}
SELECT DISTINCT ON (station, measured_at) station, measured_at,
       count(pm10) OVER period AS pm10_readings, avg(pm10) OVER period AS pm10_mean,
       count(pm2_5) OVER period AS pm2_5_readings, avg(pm2_5) OVER period AS pm2_5_mean
FROM graded WHERE station IS NOT NULL AND measured_at IS NOT NULL
WINDOW period AS (PARTITION BY station ORDER BY epoch_us(measured_at)
                  RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

OZONE_DAILY_PEAK_8H = f"""
WITH {GRADED}, {HOURLY},
    means AS (
        SELECT station, hour_start::DATE AS day, avg(value) OVER period AS mean
        FROM hourly WHERE item = 'O3'
        WINDOW period AS (PARTITION BY station ORDER BY hour_start
                          RANGE BETWEEN INTERVAL 7 HOUR PRECEDING AND CURRENT ROW)
        QUALIFY count(*) OVER period >= 6)
SELECT station, day, count(*)::INT AS periods, max(mean) AS peak_8h FROM means GROUP BY ALL"""

TIME_WEIGHTED_LEVEL_SHARES = f"""
WITH {GRADED}, {POINTS}
SELECT *, seconds / sum(seconds) OVER (PARTITION BY item, station) AS share
FROM (SELECT item, station, level, sum(least(seconds_after, 3600)) AS seconds
      FROM point GROUP BY ALL)"""

OVERALL_DAILY_LEVEL = f"""
WITH {GRADED}
SELECT station, day, level, item AS leading_item, leading_readings,
       (count(DISTINCT item) OVER (PARTITION BY station, day))::INT AS items_reported
FROM (SELECT station, day, level, item, item_no, count(*) AS leading_readings
      FROM series GROUP BY ALL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY station, day ORDER BY level DESC, leading_readings DESC, item_no)"""

EXCEEDANCE_DAYS = f"""
WITH {GRADED}
SELECT item, station, year(day)::INT AS year, count(*) AS counted_days,
       count(*) FILTER (mean >= normal) AS bad_days, count(*) FILTER (mean >= bad) AS very_bad_days
FROM (SELECT item, station, day, normal, bad, round(avg(value), 9) AS mean
      FROM series GROUP BY ALL HAVING count(DISTINCT hour_start) >= 18)
GROUP BY ALL"""

POLLUTION_EPISODES = f"""
WITH {GRADED},
    runs AS (
        SELECT *, hour_start - to_hours(
            dense_rank() OVER (PARTITION BY item, station ORDER BY hour_start)) AS run
        FROM series WHERE value >= normal)
SELECT item, station, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(DISTINCT hour_start) AS hours, max(value) AS peak,
       first(measured_at ORDER BY value DESC, measured_at) AS peak_at
FROM runs GROUP BY item, station, run HAVING count(DISTINCT hour_start) >= 3"""

LEVEL_TRANSITIONS = f"""
WITH {GRADED}, {HOURLY}
SELECT *, transitions / sum(transitions) OVER (PARTITION BY item, from_level) AS probability
FROM (SELECT a.item, a.level AS from_level, b.level AS to_level, count(*) AS transitions
      FROM hourly a JOIN hourly b ON a.item = b.item AND a.station = b.station
       AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
      GROUP BY ALL)"""
