"""DuckDB reference SQL for the queries in ``readings``."""

from airtally.plans.inputs_sql import GRADED, level_sql
from airtally.plans.loads_sql import DEFINITIONS

BUILD_GRADED_TABLE = f"WITH {GRADED} SELECT * EXCLUDE (received_at) FROM graded"

EXTREME_READINGS = f"""
WITH {GRADED}
SELECT item, measured_at, station, latitude, longitude, value FROM reading WHERE level = 4"""

VALID_READINGS_WITH_CALENDAR = f"""
WITH {GRADED}
SELECT item, station, measured_at, year(measured_at)::INT AS year,
       weekofyear(measured_at)::INT AS week, dayofyear(measured_at)::INT AS day,
       hour(measured_at)::INT AS hour, value, level
FROM valid"""

PROFILE_MEASUREMENTS = f"""
WITH {GRADED},
    before_grading AS (
        SELECT COLUMNS(* EXCLUDE (measured_at, received_at, address))::DOUBLE
        FROM cleaned RIGHT JOIN (SELECT NULL) AS at_least_one(address) ON true),
    after_grading AS (
        SELECT COLUMNS(* EXCLUDE (measured_at, received_at, address))::DOUBLE
        FROM graded RIGHT JOIN (SELECT NULL) AS at_least_one(address) ON true),
    cells AS (
        SELECT 'cleaned' AS stage, * FROM before_grading
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'graded', * FROM after_grading
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT stage, column_name, count(value) AS non_null, count(*) FILTER (isnan(value)) AS nans,
       avg(number) AS mean, stddev_samp(number) AS stddev,
       min(number) AS minimum, max(number) AS maximum
FROM (SELECT *, if(isnan(value), NULL, value) AS number FROM cells) GROUP BY ALL"""

MASKING_EFFECT = f"""
WITH {GRADED}
SELECT item, station, count(*) AS readings, count(*) FILTER (level = 4) AS masked,
       avg(value) FILTER (NOT isnan(value)) AS mean_before,
       avg(value) FILTER (level < 4) AS mean_after
FROM reading WHERE station IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""

REGRADE_UNDER_PROPOSED_BOUNDS = f"""
WITH {GRADED}, {DEFINITIONS},
    moves AS (
        SELECT item, level AS old_level,
               if(item_name IS NULL, NULL, {level_sql("value", "definition")}) AS new_level,
               count(*) AS readings
        FROM reading LEFT JOIN definition ON item = item_name AND file_name = 'proposed.csv'
        WHERE value IS NOT NULL GROUP BY ALL)
SELECT *, readings / sum(readings) OVER (PARTITION BY item) AS share FROM moves"""
