"""Queries for the mean and standard deviation of each item, by period and by station."""

from pyspark.sql import DataFrame, SparkSession

from airtally.items import columns
from airtally.operators import summaries
from airtally.plans.inputs import read_graded
from airtally.sources.folders import materialize, new_run_folder, require_path_absent
from airtally.sources.reports import export_report, write_report


def _export_means(summary: DataFrame, output: str | None, name: str) -> DataFrame:
    """Materialize a summary once, write its keys and means to one CSV, and return all columns."""
    spark = summary.sparkSession
    path = f"{output or new_run_folder(spark, 'report')}/{name}.csv"
    require_path_absent(spark, path)
    summary = materialize(summary)
    write_report(summary.drop(*columns("stddev")), path)
    return summary


def weekly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate readings across all stations by calendar year and week, and export the means."""
    summary = summaries.weekly_summary(read_graded(spark, data_dir))
    return _export_means(summary, output, "weekly_means")


def daily_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate readings across all stations by year and day of year, and export the means."""
    summary = summaries.daily_summary(read_graded(spark, data_dir))
    return _export_means(summary, output, "daily_means")


def hour_of_day_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate readings across all stations by year and hour of day, and export the means."""
    summary = summaries.hourly_summary(read_graded(spark, data_dir))
    return _export_means(summary, output, "hour_of_day_means")


def station_mean_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each station's all-time means."""
    path = f"{output or new_run_folder(spark, 'report')}/station_means.csv"
    return export_report(summaries.station_mean(read_graded(spark, data_dir)), path)


def located_station_mean_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all-time means by station and location."""
    path = f"{output or new_run_folder(spark, 'report')}/located_station_means.csv"
    return export_report(
        summaries.located_station_mean(read_graded(spark, data_dir)), path
    )


def station_hour_of_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by station, year and hour of day."""
    return summaries.station_hourly_summary(read_graded(spark, data_dir))


def station_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by station, calendar year and week."""
    return summaries.station_period_summary(read_graded(spark, data_dir), "week")


def station_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation per station and timestamp."""
    return summaries.station_period_summary(read_graded(spark, data_dir), "timestamp")


def iso_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all stations by ISO year and week, so no week mixes one year's start and end."""
    return summaries.weekly_summary(read_graded(spark, data_dir), year_basis="iso")


def single_year_reports(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Return the weekly and daily reports for one calendar year."""
    return summaries.single_year_summary(read_graded(spark, data_dir), year)
