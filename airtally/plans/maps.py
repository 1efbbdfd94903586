"""Geospatial queries on the readings."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import districts, interpolation, neighbours, smog
from airtally.plans.inputs import read_graded, read_quality_scale
from airtally.sources.tables import read_table


def district_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join measurements to districts and compute the mean per district and item."""
    boundaries = read_table(spark, data_dir, "districts")
    return districts.district_means(read_graded(spark, data_dir), boundaries)


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's PM10 with its three nearest neighbours to detect anomalous sensors."""
    return neighbours.neighbour_agreement(read_graded(spark, data_dir))


def interpolated_mean_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate station means onto a grid to estimate pollution between stations."""
    return interpolation.interpolate_means(read_graded(spark, data_dir))


def smog_event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-PM2.5 grid cells that are adjacent in space and time into regional events."""
    scale = read_quality_scale(spark, data_dir)
    return smog.summarize_smog_events(read_graded(spark, data_dir, scale), scale)
