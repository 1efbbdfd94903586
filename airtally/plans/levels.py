"""Queries for the distribution of each station's readings across quality levels."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs import exports
from airtally.operators import shares
from airtally.plans.inputs import read_graded
from airtally.sources.folders import new_run_folder


def level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each station's valid readings at each level, per item."""
    return shares.level_shares(read_graded(spark, data_dir))


def export_level_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the level shares as one CSV report per item."""
    output = output or new_run_folder(spark, "shares")
    exports.export_level_shares(level_shares(spark, data_dir), output)
    return exports.read_level_shares(spark, output)


def station_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings per item and station, treating null stations as one group."""
    return shares.count_readings_by_station(read_graded(spark, data_dir))


def level_counts_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's valid readings per item and level, and add the station's total."""
    return shares.attach_station_totals(
        shares.count_readings_by_level(read_graded(spark, data_dir))
    )


def station_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's levels and shares into one array per item."""
    return shares.station_level_profile(level_shares(spark, data_dir))
