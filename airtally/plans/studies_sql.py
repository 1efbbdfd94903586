"""DuckDB reference SQL for the deterministic queries in ``studies``."""

from airtally.plans.inputs_sql import GRADED

_PASSES = 10

_CLIPPING_PASSES = ", ".join(
    f"""kept_{step + 1} AS MATERIALIZED (
        SELECT * FROM kept_{step} WINDOW own AS (PARTITION BY item, station)
        QUALIFY min(value) OVER own = max(value) OVER own
             OR abs(value - avg(value) OVER own) <= 3.000000003 * stddev_samp(value) OVER own)"""
    for step in range(_PASSES)
)
_SIZES = " UNION ".join(
    f"SELECT item, station, count(*) AS size FROM kept_{step} GROUP BY ALL"
    for step in range(_PASSES + 1)
)

CLIPPED_BASELINE = f"""
WITH {GRADED},
    kept_0 AS MATERIALIZED (SELECT item, station, value FROM valid WHERE station IS NOT NULL),
    {_CLIPPING_PASSES},
    history AS (
        SELECT item, station, (count(*) - 1)::INT AS rounds, min(size) AS kept,
               max(size) - min(size) AS removed
        FROM ({_SIZES}) GROUP BY item, station)
SELECT item, station, rounds, kept, removed, avg(value) AS baseline, stddev_samp(value) AS stddev
FROM history JOIN kept_{_PASSES} USING (item, station) GROUP BY ALL"""

_FITTING_PASSES = ", ".join(
    f"""days_{step + 1} AS MATERIALIZED (
        SELECT item, day, avg(x - effect) AS effect
        FROM daily JOIN stations_{step} USING (item, station) GROUP BY ALL),
    stations_{step + 1} AS MATERIALIZED (
        SELECT item, station, avg(x - effect) AS effect, count(*) AS days, avg(x) AS raw_mean
        FROM daily JOIN days_{step + 1} USING (item, day) GROUP BY ALL)"""
    for step in range(_PASSES)
)

COVERAGE_ADJUSTED_MEANS = f"""
WITH {GRADED},
    daily AS MATERIALIZED (SELECT item, station, day, avg(value) AS x FROM series GROUP BY ALL),
    stations_0 AS (SELECT DISTINCT item, station, 0 AS effect FROM daily),
    {_FITTING_PASSES}
SELECT item, station, days, raw_mean, effect + usual_day AS adjusted_mean
FROM stations_{_PASSES}
JOIN (SELECT item, avg(effect) AS usual_day FROM days_{_PASSES} GROUP BY item) USING (item)"""
