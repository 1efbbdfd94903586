"""Queries that build map and chart datasets from the exported reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.items import column
from airtally.operators import charts, sampling, summaries
from airtally.operators.shares import sort_by_station
from airtally.plans.inputs import read_graded, read_quality_scale
from airtally.plans.levels import export_level_shares
from airtally.plans.weather import export_wind_extract
from airtally.sources.folders import new_run_folder, write_table
from airtally.sources.reports import export_report
from airtally.sources.tables import read_table

OVERLAY_YEARS = (2017, 2018, 2019)


def share_pie_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the exported level shares to coloured pie wedges at each station's location."""
    output = output or new_run_folder(spark, "pies")
    shares = export_level_shares(spark, data_dir, output).select(
        "item", "station", "level", "latitude", "longitude", "percentage"
    )
    wedges = charts.with_point(charts.share_wedges(shares))
    return write_table(sort_by_station(wedges), f"{output}/wedges")


def mean_colour_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each exported station mean with a point and a colour interpolated within its level."""
    scale = read_quality_scale(spark, data_dir)
    means = export_report(
        summaries.located_station_mean(read_graded(spark, data_dir, scale)),
        f"{output or new_run_folder(spark, 'colours')}/located_station_means.csv",
    )
    return charts.with_point(charts.level_colour(means, scale)).drop("level")


def wind_scatter_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each item's distinct (wind speed, value) scatter points from the wind extract."""
    return charts.wind_scatter(export_wind_extract(spark, data_dir, output))


def sample_wind_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the wind scatter points deterministically, preserving rare wind speeds."""
    wind = read_table(spark, data_dir, "wind")
    return sampling.sample_wind_scatter(read_graded(spark, data_dir), wind)


def _overlay(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    years: Sequence[int],
    means_by_period: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    scale = read_quality_scale(spark, data_dir)
    means = means_by_period(read_graded(spark, data_dir, scale))
    period_col = means.columns[1]
    path = f"{output or new_run_folder(spark, 'overlay')}/means_by_{period_col}.csv"
    return charts.year_overlay(export_report(means, path), period_col, years, scale)


def weekly_year_overlay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] = OVERLAY_YEARS,
) -> DataFrame:
    """Pivot the exported weekly means by year into labelled series per item."""
    return _overlay(spark, data_dir, output, years, summaries.weekly_mean)


def daily_year_overlay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] = OVERLAY_YEARS,
) -> DataFrame:
    """Pivot the exported daily means by year into labelled series per item."""
    return _overlay(spark, data_dir, output, years, summaries.daily_mean)


def hour_of_day_year_overlay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] = OVERLAY_YEARS,
) -> DataFrame:
    """Pivot the exported hour-of-day means by year into labelled series per item."""
    return _overlay(spark, data_dir, output, years, summaries.hourly_mean)


def labelled_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly means with units in the column headers, for spreadsheets or chart legends."""
    scale = read_quality_scale(spark, data_dir)
    labels = {column(item, "mean"): scale[item].label for item in scale}
    means = summaries.weekly_mean(read_graded(spark, data_dir, scale))
    return charts.label_columns(means, {"year": "Year", "week": "Week", **labels})
