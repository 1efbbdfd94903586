"""End-to-end batch job that computes level shares and wind correlations from raw CSV files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from airtally.items import ITEMS
from airtally.jobs.concurrency import run_concurrently
from airtally.jobs.exports import (
    export_level_shares,
    read_level_shares,
    share_report_path,
)
from airtally.jobs.loading import (
    load_hourly_wind,
    load_measurements,
    load_thresholds,
    read_scale_file,
)
from airtally.operators.correlation import wind_correlation
from airtally.operators.grading import grade, mask_outliers
from airtally.operators.shares import level_shares
from airtally.scale import Scale, collect_scale
from airtally.sources.folders import exists
from airtally.sources.reports import read_report, write_report


class BatchResult(NamedTuple):
    """The reports of a completed run, read back from its output folder."""

    shares: DataFrame
    correlations: DataFrame


def _resolve_run_scale(spark: SparkSession, thresholds: str, stored_path: str) -> Scale:
    """Return the run's scale, reusing the stored one on restart to keep reports consistent."""
    if exists(spark, stored_path):
        return collect_scale(
            load_thresholds(spark, thresholds, stored_path, resume=True).records
        )
    return read_scale_file(spark, thresholds)


def _write_share_reports(graded: DataFrame, output: str) -> DataFrame:
    spark = graded.sparkSession
    pending_items = [
        item for item in ITEMS if not exists(spark, share_report_path(output, item))
    ]
    if pending_items:
        export_level_shares(level_shares(graded, pending_items), output, pending_items)
    return read_level_shares(spark, output)


def _write_correlation_report(
    graded: DataFrame, wind: DataFrame, output: str
) -> DataFrame:
    spark = graded.sparkSession
    path = f"{output}/wind_correlations.csv"
    correlations = wind_correlation(graded, wind)
    if not exists(spark, path):
        write_report(correlations, path)
    return read_report(spark, path, correlations.schema)


def run_batch(
    spark: SparkSession, measurements: str, thresholds: str, wind: str, output: str
) -> BatchResult:
    """Load the three feeds, then write six share reports and ``wind_correlations.csv``.

    Each feed's typed records and malformed lines are stored under ``<output>/loaded``.
    Rerunning with the same ``output`` skips completed steps. Raises ``ScaleError`` before
    anything is published if an item has no bounds.
    """
    loaded_dir = f"{output}/loaded"
    scale = _resolve_run_scale(spark, thresholds, f"{loaded_dir}/thresholds")
    readings, hourly_wind, _ = run_concurrently(
        spark,
        lambda: load_measurements(
            spark, measurements, f"{loaded_dir}/measurements", resume=True
        ),
        lambda: load_hourly_wind(spark, wind, f"{loaded_dir}/wind", resume=True),
        lambda: load_thresholds(
            spark, thresholds, f"{loaded_dir}/thresholds", resume=True
        ),
    )
    graded = mask_outliers(grade(readings.records, scale))
    reports = run_concurrently(
        spark,
        lambda: _write_share_reports(graded, output),
        lambda: _write_correlation_report(graded, hourly_wind.records, output),
    )
    return BatchResult(*reports)
