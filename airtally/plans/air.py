"""Time series queries on the air quality at each station."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import exposure, series
from airtally.plans.inputs import read_graded, read_quality_scale


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly series per station and item, interpolating gaps of up to three hours."""
    return series.fill_short_gaps(read_graded(spark, data_dir))


def rolling_24h_particulates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour means of PM10 and PM2.5 per station and measurement timestamp."""
    return series.rolling_day_means(read_graded(spark, data_dir), ["PM10", "PM2_5"])


def ozone_daily_peak_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum eight-hour ozone mean per station and day."""
    return series.ozone_daily_peak(read_graded(spark, data_dir))


def time_weighted_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's level shares, weighted by duration rather than record count."""
    return exposure.time_weighted_shares(read_graded(spark, data_dir))


def overall_daily_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall level per station and day, and the item that determines it."""
    return exposure.overall_daily_level(read_graded(spark, data_dir))


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with a bad or very bad mean, per station, item and year."""
    scale = read_quality_scale(spark, data_dir)
    return exposure.exceedance_days(read_graded(spark, data_dir, scale), scale)


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three hours or more in which an item stays bad or worse at a station."""
    return exposure.pollution_episodes(read_graded(spark, data_dir))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour-to-hour level transition probabilities, which show how long bad air persists."""
    return exposure.level_transitions(read_graded(spark, data_dir))
