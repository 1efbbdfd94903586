"""Queries that fit statistical and machine learning models to the readings."""

from pyspark.sql import DataFrame, SparkSession

from airtally.models import (
    apportionment,
    baseline,
    coverage,
    estimation,
    faults,
    principal,
    site_types,
    trend,
)
from airtally.plans.inputs import read_graded
from airtally.sources.tables import read_table

# Train/test split: earlier years are the training set; this year and later are the test set.
TEST_YEAR = 2019


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline per station and item, removing outliers by iterative sigma clipping."""
    return baseline.clipped_baseline(read_graded(spark, data_dir))


def coverage_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station means adjusted for differences in the days each station covers."""
    return coverage.coverage_adjusted_means(read_graded(spark, data_dir))


def wind_normalised_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's air-quality trend, controlling for wind and seasonality."""
    wind = read_table(spark, data_dir, "wind")
    return trend.wind_normalised_trend(read_graded(spark, data_dir), wind)


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components that explain most of the variance across items."""
    return principal.principal_components(read_graded(spark, data_dir))


def cluster_station_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four site types by the shape of their daily NO2 profile."""
    return site_types.cluster_profiles(
        site_types.daily_profiles(read_graded(spark, data_dir))
    )


def forecast_pm2_5(
    spark: SparkSession, data_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Train a model to forecast hourly PM2.5 six hours ahead and apply it to the test year."""
    wind = read_table(spark, data_dir, "wind")
    return estimation.forecast_pm2_5(read_graded(spark, data_dir), wind, test_year)


def impute_pm2_5(
    spark: SparkSession, data_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Train a PM2.5 model on the other items and apply it to missing values and the test year."""
    return estimation.impute_pm2_5(read_graded(spark, data_dir), test_year)


def classify_faulty_readings(
    spark: SparkSession, data_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Train an instrument fault classifier on technicians' labels and score the test year."""
    labels = read_table(spark, data_dir, "fault_labels")
    return faults.score_faults(read_graded(spark, data_dir), labels, test_year)


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each station's pollution to learned sources such as traffic, industry and dust."""
    wind = read_table(spark, data_dir, "wind")
    return apportionment.apportion_sources(read_graded(spark, data_dir), wind)
