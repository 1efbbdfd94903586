"""DuckDB reference SQL for the queries in ``levels``."""

from airtally.plans.inputs_sql import GRADED

SHARES = """
    counts AS (
        SELECT item, station, latitude, longitude, level, count(*) AS readings
        FROM valid GROUP BY ALL),
    totals AS (SELECT item, station, count(*) AS total_count FROM valid GROUP BY ALL),
    shares AS (
        SELECT item, station, latitude, longitude, level, readings / total_count AS percentage
        FROM counts JOIN totals USING (item, station))"""

LEVEL_SHARES = EXPORT_LEVEL_SHARES = f"WITH {GRADED}, {SHARES} SELECT * FROM shares"

STATION_READING_COUNTS = f"WITH {GRADED}, {SHARES} SELECT * FROM totals"

LEVEL_COUNTS_WITH_TOTALS = f"""
WITH {GRADED}, {SHARES} SELECT * FROM counts JOIN totals USING (item, station)"""

STATION_LEVEL_PROFILE = f"""
WITH {GRADED}, {SHARES}
SELECT item, station, list(struct_pack(level, percentage) ORDER BY level, percentage) AS shares
FROM shares GROUP BY ALL"""
