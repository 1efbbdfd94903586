"""Queries that audit the stations and their sensors."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import audits, deliveries
from airtally.operators.cleaning import replace_sentinels_with_null
from airtally.operators.stations import build_location_history
from airtally.plans.inputs import read_graded, read_quality_scale
from airtally.sources.tables import read_table


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's location history with validity intervals (SCD Type 2)."""
    return build_location_history(
        replace_sentinels_with_null(read_table(spark, data_dir, "measurements"))
    )


def station_monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness per sensor and month."""
    return audits.monthly_completeness(read_graded(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between a station's consecutive records."""
    return audits.reporting_gaps(read_table(spark, data_dir, "measurements"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor reports the same value for at least eight hours."""
    return audits.find_stuck_runs(read_graded(spark, data_dir))


def isolated_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated spikes: likely errors that are not masked because they are within the scale."""
    scale = read_quality_scale(spark, data_dir)
    return audits.isolated_spikes(read_graded(spark, data_dir, scale), scale)


def miscalibrated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a sensor's mean differs from its expected mean by a factor of 3 or more."""
    return audits.miscalibrated_days(read_graded(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery latency per station to show how long reports should wait for late data."""
    return deliveries.delivery_delays(read_table(spark, data_dir, "measurements"))
