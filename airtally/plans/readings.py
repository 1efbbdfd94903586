"""Queries on individual readings and their quality levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.jobs.loading import deduplicate_thresholds
from airtally.operators import grading
from airtally.operators.cleaning import replace_sentinels_with_null, with_calendar
from airtally.operators.profiling import profile_stages
from airtally.plans.inputs import read_archive, read_graded, read_quality_scale
from airtally.scale import collect_scale
from airtally.sources.feeds import THRESHOLD_FEED, parse_records
from airtally.sources.folders import new_run_folder, write_table
from airtally.sources.tables import read_table


def _read_unmasked(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = replace_sentinels_with_null(read_table(spark, data_dir, "measurements"))
    return grading.grade(cleaned, read_quality_scale(spark, data_dir))


def build_graded_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned, graded and masked measurements as the base table for reports."""
    graded = read_graded(spark, data_dir).drop("received_at")
    return write_table(graded, f"{output or new_run_folder(spark, 'grading')}/graded")


def extreme_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return off-scale readings with their unmasked values for review."""
    off_scale = grading.extreme_readings(_read_unmasked(spark, data_dir))
    return off_scale.select(
        "item", "measured_at", "station", "latitude", "longitude", "value"
    )


def valid_readings_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid reading, with its level and calendar columns."""
    readings = grading.valid_readings(with_calendar(read_graded(spark, data_dir)))
    return readings.select(
        "item",
        "station",
        "measured_at",
        "year",
        "week",
        "day",
        "hour",
        "value",
        "level",
    )


def profile_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric measurement column before and after grading and masking."""
    return profile_stages(
        read_table(spark, data_dir, "measurements"), read_quality_scale(spark, data_dir)
    )


def masking_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's means before and after masking."""
    return grading.masking_effect(_read_unmasked(spark, data_dir))


def regrade_under_proposed_bounds(
    spark: SparkSession, data_dir: str, scale_file: str = "proposed.csv"
) -> DataFrame:
    """Count readings by their current level and their level under the proposed thresholds."""
    lines = read_archive(spark, data_dir, THRESHOLD_FEED).filter(
        F.col("file_name") == scale_file
    )
    thresholds = parse_records(lines.filter("line_no > 1"), THRESHOLD_FEED).filter(
        "reason IS NULL"
    )
    return grading.compare_scales(
        read_table(spark, data_dir, "measurements"),
        present=read_quality_scale(spark, data_dir),
        proposed=collect_scale(
            deduplicate_thresholds(thresholds, "line_no"), allow_missing=True
        ),
    )
