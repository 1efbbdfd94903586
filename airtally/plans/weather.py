"""Queries on wind data and its effect on pollutant readings."""

from pyspark.sql import DataFrame, SparkSession

from airtally.items import columns
from airtally.operators import correlation, wind
from airtally.operators.profiling import preview, profile
from airtally.plans.inputs import read_graded
from airtally.sources.folders import new_run_folder
from airtally.sources.reports import export_report
from airtally.sources.tables import read_table


def _read_graded_and_wind(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_graded(spark, data_dir), read_table(spark, data_dir, "wind")


def preview_hourly_wind(spark: SparkSession, data_dir: str, rows: int = 4) -> DataFrame:
    """Return the earliest hourly wind records."""
    hourly = wind.hourly_wind(read_table(spark, data_dir, "wind"))
    return preview(hourly, rows, order_by=hourly.columns)


def profile_hourly_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column of the raw hourly wind records."""
    return profile(wind.hourly_wind(read_table(spark, data_dir, "wind"))).drop("nans")


def export_wind_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export measurements joined to mean wind speed on timestamp, for the scatter plots."""
    extract = wind.wind_extract(wind.join_wind(*_read_graded_and_wind(spark, data_dir)))
    path = f"{output or new_run_folder(spark, 'extract')}/wind_extract.csv"
    return export_report(extract, path, single_file=False)


def wind_speed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind speed with each item, treating nulls as zero."""
    return correlation.wind_correlation(
        *_read_graded_and_wind(spark, data_dir), nulls="zero"
    )


def wind_correlation_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind speed with each item, excluding nulls pairwise."""
    return correlation.wind_correlation(
        *_read_graded_and_wind(spark, data_dir), nulls="pairwise"
    )


def lagged_wind_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind speed with each item at lags of 0 to 12 hours to estimate dispersion time."""
    return correlation.lagged_wind_correlation(*_read_graded_and_wind(spark, data_dir))


def station_wind_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of each item on wind speed, per station."""
    return correlation.station_wind_sensitivity(*_read_graded_and_wind(spark, data_dir))


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's readings by wind direction to help locate pollution sources."""
    return wind.pollution_rose(*_read_graded_and_wind(spark, data_dir))


def attach_latest_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each measurement to the latest wind speed, with a three-hour lookback."""
    records = wind.attach_latest_wind(*_read_graded_and_wind(spark, data_dir))
    return records.select("station", "measured_at", *columns(), "wind_at", "wind_speed")
