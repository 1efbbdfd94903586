"""DuckDB reference SQL for the queries in ``loads``."""

from airtally.plans.inputs_sql import (
    DELIVERED_MEASUREMENTS,
    MEASUREMENT_LINES,
    THRESHOLD_LINES,
    WIND_LINES,
    build_graded_ctes,
    safe_corr,
)
from airtally.plans.levels_sql import SHARES

DEFINITIONS = f"""{THRESHOLD_LINES},
    named AS (
        SELECT * REPLACE (replace(item_name, 'PM2.5', 'PM2_5') AS item_name) FROM threshold_rows),
    definition AS (
        SELECT *, count(*) OVER (PARTITION BY file_name, item_name) AS definitions FROM named
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, item_name))"""

AIR_QUALITY_BATCH_RUN = f"""
WITH {MEASUREMENT_LINES}, {WIND_LINES}, {DEFINITIONS},
    in_force AS (SELECT * FROM definition WHERE file_name = 'current.csv'),
    {build_graded_ctes(DELIVERED_MEASUREMENTS, "in_force", "wind_rows")}, {SHARES},
    correlations AS (
        SELECT item, {safe_corr("average_wind_speed", "if(level < 4, value, 0)")} AS wind_corr
        FROM reading JOIN hourly_wind USING (measured_at) GROUP BY item)
SELECT * FROM shares LEFT JOIN correlations USING (item)"""

LOAD_MEASUREMENT_FILES = f"""
WITH {MEASUREMENT_LINES}, {build_graded_ctes(DELIVERED_MEASUREMENTS, "thresholds", "wind")}
SELECT * EXCLUDE (received_at) FROM cleaned"""

LOAD_HOURLY_WIND_FILES = f"""
WITH {WIND_LINES}
SELECT * EXCLUDE (file_name, line_no, line_text, wind_site, reason)
FROM wind_rows WHERE measurement_period = 'H'"""

LOAD_THRESHOLD_FILES = f"""
WITH {DEFINITIONS}
SELECT file_name, item_name, item_code, unit, good, normal, bad, very_bad, definitions,
       good < normal AND normal < bad AND bad < very_bad
           AND NOT (isnan(good) OR isnan(normal) OR isnan(bad) OR isnan(very_bad)) AS ascending
FROM definition"""

QUARANTINE_BAD_LINES = f"""
WITH {MEASUREMENT_LINES}, {WIND_LINES}, {THRESHOLD_LINES}
SELECT * FROM (
    SELECT 'measurement' AS feed, file_name, line_no, line_text, reason FROM measurement_checked
    UNION ALL SELECT 'wind', file_name, line_no, line_text, reason FROM wind_checked
    UNION ALL SELECT 'threshold', file_name, line_no, line_text, reason FROM threshold_checked)
WHERE reason IS NOT NULL"""

RESUME_FILE_LOAD = f"""
WITH {MEASUREMENT_LINES}
SELECT file_name, count(*) FILTER (line_no > 1) AS data_lines, count(measured_at) AS loaded_rows,
       data_lines - loaded_rows AS rejected_lines,
       min(measured_at) AS first_time, max(measured_at) AS last_time
FROM measurement_lines LEFT JOIN measurement_rows USING (file_name, line_no) GROUP BY file_name"""
