"""DuckDB reference SQL for the queries in ``upkeep``."""

from airtally.plans.inputs_sql import GRADED, render_per_item
from airtally.plans.reports_sql import MEANS

KEEP_LATEST_DELIVERY = f"""
SELECT *, count(*) OVER (PARTITION BY station, measured_at) AS deliveries
FROM measurements WHERE station <> -1 AND measured_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY station, measured_at
    ORDER BY received_at DESC, {render_per_item("{item} DESC NULLS LAST")},
             latitude DESC NULLS LAST, longitude DESC NULLS LAST, address DESC NULLS LAST)"""

MERGE_REVISIONS = """
WITH winner AS (
    SELECT * FROM measurement_revisions
    WHERE change_kind IN ('upsert', 'delete') AND measured_at IS NOT NULL AND station <> -1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station, measured_at ORDER BY issued_at DESC, revision_id DESC))
SELECT * EXCLUDE (received_at) FROM measurements ANTI JOIN winner USING (station, measured_at)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, change_kind) FROM winner WHERE change_kind = 'upsert'"""

REFRESH_STATION_DAILY_MEANS = f"""
WITH {GRADED}
SELECT station, measured_at::DATE AS day, count(*) AS row_count,
       count(*) FILTER (received_at > measured_at + INTERVAL 6 HOUR) AS late_rows, {MEANS}
FROM graded WHERE station IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL"""
