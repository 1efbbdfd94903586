"""DuckDB reference SQL for the exact (non-approximate) queries in ``yearbook``."""

from itertools import combinations

from airtally.items import ITEMS, column
from airtally.plans.inputs_sql import GRADED, render_per_item, safe_corr

ANNUAL_PERCENTILES = f"""
WITH {GRADED}
SELECT item, station, year, len(sorted) AS readings,
       sorted[(50 * readings + 99) // 100] AS p50, sorted[(90 * readings + 99) // 100] AS p90,
       sorted[(98 * readings + 99) // 100] AS p98, sorted[-1] AS maximum
FROM (SELECT item, station, year(day)::INT AS year, list(value ORDER BY value) AS sorted
      FROM series GROUP BY ALL)"""

WORST_STATIONS_PER_YEAR = f"""
WITH {GRADED}
SELECT item, year,
       (row_number() OVER (PARTITION BY item, year ORDER BY bad_share DESC, station))::INT AS place,
       station, readings, bad_share
FROM (SELECT item, year(day)::INT AS year, station, count(*) AS readings,
             count(*) FILTER (value >= normal) / count(*) AS bad_share
      FROM series GROUP BY ALL HAVING count(*) >= 100)
QUALIFY place <= 10"""

YEAR_ON_YEAR_CHANGE = f"""
WITH {GRADED},
    months AS (
        SELECT item, station, year(day)::INT AS year, month(day)::INT AS month, avg(value) AS mean
        FROM series GROUP BY ALL),
    year_before AS (
        SELECT item, station, year + 1 AS year, month, mean AS previous_mean FROM months)
SELECT *, if(previous_mean >= 1e-9, mean / previous_mean, NULL) AS ratio
FROM months LEFT JOIN year_before USING (item, station, year, month)"""

CALENDAR_ROLLUP = f"""
WITH {GRADED}
SELECT item, CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END grain,
       year, month, count(*) AS readings, count(DISTINCT station) AS stations, avg(value) AS mean,
       max(value) AS maximum, avg((value >= normal)::INT) AS bad_share
FROM (SELECT *, year(day)::INT AS year, month(day)::INT AS month FROM valid WHERE day IS NOT NULL)
GROUP BY item, ROLLUP (year, month)"""

WEEKDAY_WEEKEND_CYCLE = f"""
WITH {GRADED}
SELECT item, hour(measured_at)::INT AS hour,
       count(*) FILTER (isodow(day) <= 5) AS weekday_readings,
       avg(value) FILTER (isodow(day) <= 5) AS weekday_mean,
       count(*) FILTER (isodow(day) > 5) AS weekend_readings,
       avg(value) FILTER (isodow(day) > 5) AS weekend_mean
FROM valid WHERE measured_at IS NOT NULL GROUP BY ALL"""

POLLUTANT_CORRELATION_MATRIX = f"WITH {GRADED} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS item_a, '{b}' AS item_b, count(*) AS pairs,
               {safe_corr(column(a), column(b))} AS corr
        FROM graded WHERE {column(a)} IS NOT NULL AND {column(b)} IS NOT NULL"""
    for a, b in combinations(ITEMS, 2)
)


def _build_snapshot_ctes(cte_name: str, as_of_filter: str = "true") -> str:
    """Build a CTE of reconciled valid readings from the records that match ``as_of_filter``.

    ``{time}`` in the filter is replaced with ``issued_at`` for revisions and ``received_at`` for
    measurements.
    """
    item_columns = render_per_item("{item}")
    item_select = (
        "SELECT '{name}' AS item, station, measured_at, {item} AS value FROM records"
    )
    return f"""
    {cte_name} AS (
        WITH winner AS (
            SELECT * FROM measurement_revisions
            WHERE change_kind IN ('upsert', 'delete') AND {as_of_filter.format(time="issued_at")}
            QUALIFY 1 = row_number() OVER (
                PARTITION BY station, measured_at ORDER BY issued_at DESC, revision_id DESC)),
        latest AS (
            SELECT * FROM measurements WHERE {as_of_filter.format(time="received_at")}
            QUALIFY received_at = max(received_at) OVER (PARTITION BY station, measured_at)),
        records AS (
            SELECT station, measured_at, {item_columns} FROM winner WHERE change_kind = 'upsert'
            UNION ALL
            SELECT station, measured_at, {item_columns}
            FROM latest ANTI JOIN winner USING (station, measured_at))
        SELECT item, station, measured_at, label, max(value) AS value
        FROM ({render_per_item(item_select, " UNION ALL ")}) JOIN scale USING (item)
        WHERE value <> -1 AND value < very_bad AND station <> -1 AND measured_at IS NOT NULL
        GROUP BY ALL)"""


PUBLISH_RATIFIED_YEARBOOK = f"""
WITH {GRADED}, {_build_snapshot_ctes("settled")},
    verdicts AS (
        SELECT item, station, measured_at,
               count(*) FILTER (faulty) > count(*) FILTER (NOT faulty) AS is_fault
        FROM fault_labels GROUP BY ALL),
    by_hour AS (
        SELECT item, station, label, date_trunc('hour', measured_at) AS hour_start,
               count(*) FILTER (is_fault IS NOT true) AS sound,
               count(*) FILTER (is_fault) AS faults,
               avg(value) FILTER (is_fault IS NOT true) AS value
        FROM settled LEFT JOIN verdicts USING (item, station, measured_at) GROUP BY ALL)
SELECT item, station, year(hour_start)::INT AS year, label AS heading,
       sum(sound)::BIGINT AS accepted, sum(faults)::BIGINT AS rejected,
       count(value) AS hours, avg(value) AS mean
FROM by_hour GROUP BY ALL"""

RESTATEMENT_AUDIT = f"""
WITH {GRADED}, {_build_snapshot_ctes("now")},
    {_build_snapshot_ctes("early", "{time} < date_trunc('month', measured_at) + INTERVAL 1 MONTH")}
SELECT item, station, date_trunc('month', measured_at)::DATE AS month,
       count(*) FILTER (early.value IS NULL) AS added,
       count(*) FILTER (now.value IS NULL) AS withdrawn,
       count(*) FILTER (early.value <> now.value) AS changed,
       count(*) FILTER (early.value = now.value) AS unchanged,
       avg(early.value) AS first_mean, avg(now.value) AS final_mean
FROM early FULL JOIN now USING (item, station, measured_at) GROUP BY ALL"""

REGIONAL_AND_LOCAL_POLLUTION = f"""
WITH {GRADED},
    by_hour AS (
        SELECT item, station, hour_start, normal, round(avg(value), 9) AS value
        FROM series GROUP BY ALL),
    parts AS (
        SELECT *, least(value, quantile_disc(value, 0.25) OVER same_hour) AS regional
        FROM by_hour WINDOW same_hour AS (PARTITION BY item, hour_start))
SELECT item, station, year(hour_start)::INT AS year, count(*) AS hours,
       avg(regional) AS regional_mean, avg(value - regional) AS local_mean,
       count(*) FILTER (value >= normal) AS bad_hours,
       count(*) FILTER (regional >= normal) AS regional_bad_hours
FROM parts GROUP BY ALL"""
