"""Queries that replay the archived source files through the file loaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.jobs import loading
from airtally.jobs.batch_run import run_batch
from airtally.jobs.concurrency import run_concurrently
from airtally.jobs.ledger import FileLoader
from airtally.plans.inputs import read_archive, restore_feed
from airtally.sources.archive import restore_files
from airtally.sources.feeds import (
    MEASUREMENT_FEED,
    THRESHOLD_FEED,
    WIND_FEED,
    list_files,
)
from airtally.sources.folders import new_run_folder
from airtally.sources.reports import write_report


def air_quality_batch_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scale_file: str = "current.csv",
) -> DataFrame:
    """Run the full batch job on CSV files and return level shares joined with wind correlations."""
    landing_dir = new_run_folder(spark, "deliveries")
    scale = read_archive(spark, data_dir, THRESHOLD_FEED).filter(
        F.col("file_name") == scale_file
    )
    paths = run_concurrently(
        spark,
        lambda: restore_feed(spark, data_dir, MEASUREMENT_FEED, landing_dir),
        lambda: restore_files(scale, THRESHOLD_FEED.fields, f"{landing_dir}/scale"),
        lambda: restore_feed(spark, data_dir, WIND_FEED, landing_dir),
    )
    shares, correlations = run_batch(
        spark, *paths, output or new_run_folder(spark, "batch")
    )
    return shares.join(correlations.selectExpr("item", "corr AS wind_corr"), "item")


def load_measurement_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load measurement files into a typed table, cleaning addresses and replacing -1 with null."""
    output = output or new_run_folder(spark, "measurements")
    landing_dir = restore_feed(spark, data_dir, MEASUREMENT_FEED, output)
    return loading.load_measurements(
        spark, landing_dir, f"{output}/measurements"
    ).records


def load_hourly_wind_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the hourly records from wind files into a typed table."""
    output = output or new_run_folder(spark, "wind")
    landing_dir = restore_feed(spark, data_dir, WIND_FEED, output)
    return loading.load_hourly_wind(spark, landing_dir, f"{output}/hourly_wind").records


def load_threshold_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load threshold files, validate their bounds and report the items missing from each file."""
    output = output or new_run_folder(spark, "thresholds")
    landing_dir = restore_feed(spark, data_dir, THRESHOLD_FEED, output)
    thresholds = loading.load_thresholds(
        spark, landing_dir, f"{output}/thresholds"
    ).records
    missing_items = loading.missing_items(list_files(spark, landing_dir), thresholds)
    write_report(missing_items, f"{output}/missing_items.csv", header=True)
    return thresholds


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all malformed input lines with their rejection reasons, and count them per file."""
    feeds = (MEASUREMENT_FEED, WIND_FEED, THRESHOLD_FEED)
    archives = {feed: read_archive(spark, data_dir, feed) for feed in feeds}
    return loading.validate_archive(
        archives, output or new_run_folder(spark, "validation")
    )


def resume_file_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pause_before: str = "air_2018q3",
) -> DataFrame:
    """Load measurement files exactly once across incremental runs and return the file ledger.

    The first run loads the files whose names sort before ``pause_before``. The second receives all
    files and loads only the new ones. The third is a no-op.
    """
    lines = read_archive(spark, data_dir, MEASUREMENT_FEED)
    landing_dir = new_run_folder(spark, "deliveries")
    loader = FileLoader(
        spark, f"{output or new_run_folder(spark, 'load')}/measurements"
    )

    initial_lines = lines.filter(F.col("file_name") < pause_before)
    initial_dir, full_dir = run_concurrently(
        spark,
        lambda: restore_files(
            initial_lines, MEASUREMENT_FEED.fields, f"{landing_dir}/early"
        ),
        lambda: restore_files(lines, MEASUREMENT_FEED.fields, f"{landing_dir}/all"),
    )
    for source_dir in (initial_dir, full_dir, full_dir):
        loader.load_new_files(source_dir)
    return loader.ledger()
