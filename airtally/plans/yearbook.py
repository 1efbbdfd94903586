"""Queries for the statistics of an annual air-quality report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.ratified_yearbook import Yearbook
from airtally.operators import comparisons, percentiles, settlement, sketches
from airtally.operators.background import split_regional_and_local
from airtally.operators.correlation import pollutant_correlations
from airtally.plans.inputs import read_graded, read_quality_scale
from airtally.scale import Scale
from airtally.sources.folders import materialize, new_run_folder, write_table
from airtally.sources.tables import read_table


def _read_versions(spark: SparkSession, data_dir: str, scale: Scale) -> DataFrame:
    tables = (
        read_table(spark, data_dir, n)
        for n in ("measurements", "measurement_revisions")
    )
    return settlement.build_record_versions(*tables, scale)


def publish_ratified_yearbook(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Reconcile duplicates, revisions and fault labels, and publish ratified annual statistics."""
    scale = read_quality_scale(spark, data_dir)
    yearbook = Yearbook(spark, output or new_run_folder(spark, "yearbook"))
    fault_labels = read_table(spark, data_dir, "fault_labels")
    yearbook.publish(_read_versions(spark, data_dir, scale), fault_labels, scale, years)
    annual_stats = yearbook.figures()
    return (
        annual_stats
        if years is None
        else annual_stats.filter(annual_stats["year"].isin(*years))
    )


def restatement_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise changes since each month-end snapshot and write the restated readings."""
    versions = _read_versions(spark, data_dir, read_quality_scale(spark, data_dir))
    first_and_final = materialize(settlement.get_first_and_final_values(versions))
    folder = f"{output or new_run_folder(spark, 'restatement')}/restated_readings"
    write_table(settlement.restated_readings(first_and_final), folder)
    return settlement.restatement_summary(first_and_final)


def regional_and_local_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate the regional background from each station's local excess, per item and year."""
    scale = read_quality_scale(spark, data_dir)
    return split_regional_and_local(read_graded(spark, data_dir, scale), scale)


def annual_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, upper percentiles and maximum per item, station and year."""
    return percentiles.annual_percentiles(read_graded(spark, data_dir))


def worst_stations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten stations with the largest share of bad readings, per item and year."""
    return comparisons.rank_worst_stations(read_graded(spark, data_dir))


def year_on_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly means with the same month of the previous year."""
    return comparisons.year_on_year_change(read_graded(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each item's readings by month, by year and overall in one table."""
    return comparisons.calendar_rollup(read_graded(spark, data_dir))


def weekday_weekend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend hourly profiles to show the effect of traffic."""
    return comparisons.weekday_weekend_cycle(read_graded(spark, data_dir))


def pollutant_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each pair of items."""
    return pollutant_correlations(read_graded(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate network-wide percentiles per item and year."""
    return sketches.approx_quantiles(read_graded(spark, data_dir))


def approx_bad_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monitored and bad station-hour counts for each item, by month and overall."""
    return sketches.approx_station_hours(read_graded(spark, data_dir))
