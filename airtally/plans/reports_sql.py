"""DuckDB reference SQL for the queries in ``reports``."""

from airtally.plans.inputs_sql import GRADED, render_per_item

MEANS = render_per_item("avg({item}) AS {item}_mean")
_MEANS_AND_STDDEVS = (
    f"{MEANS}, {render_per_item('stddev_samp({item}) AS {item}_stddev')}"
)

_YEAR = "year(measured_at)::INT AS year"
_WEEK = "weekofyear(measured_at)::INT AS week"
_HOUR = "hour(measured_at)::INT AS hour"


def _build_report_sql(*columns: str) -> str:
    return f"WITH {GRADED} SELECT {', '.join(columns)} FROM graded GROUP BY ALL"


WEEKLY_REPORT = _build_report_sql(_YEAR, _WEEK, _MEANS_AND_STDDEVS)
DAILY_REPORT = _build_report_sql(
    _YEAR, "dayofyear(measured_at)::INT AS day", _MEANS_AND_STDDEVS
)
HOUR_OF_DAY_REPORT = _build_report_sql(_YEAR, _HOUR, _MEANS_AND_STDDEVS)
STATION_MEAN_REPORT = _build_report_sql("station", MEANS)
LOCATED_STATION_MEAN_REPORT = _build_report_sql(
    "station", "latitude", "longitude", MEANS
)
STATION_HOUR_OF_DAY_REPORT = _build_report_sql(
    _YEAR, _HOUR, "station", _MEANS_AND_STDDEVS
)
STATION_WEEKLY_REPORT = _build_report_sql(_YEAR, _WEEK, "station", _MEANS_AND_STDDEVS)
STATION_TIMESTAMP_REPORT = _build_report_sql(
    "measured_at", "station", _MEANS_AND_STDDEVS
)
ISO_WEEKLY_REPORT = _build_report_sql(
    "isoyear(measured_at)::INT AS iso_year",
    _WEEK,
    "date_trunc('week', measured_at)::DATE AS week_start",
    _MEANS_AND_STDDEVS,
)

SINGLE_YEAR_REPORTS = f"""
WITH {GRADED}, chosen AS (SELECT * FROM graded WHERE year(measured_at) = 2017)
SELECT 'week' AS grain, weekofyear(measured_at)::INT AS period_no, {_MEANS_AND_STDDEVS}
FROM chosen GROUP BY ALL
UNION ALL
SELECT 'day', dayofyear(measured_at)::INT, {_MEANS_AND_STDDEVS} FROM chosen GROUP BY ALL"""
