"""Table maintenance queries that handle duplicate, revised and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.daily_means import DailyMeans, is_late
from airtally.jobs.revisions import RevisedMeasurements
from airtally.operators.deliveries import latest_deliveries
from airtally.plans.inputs import read_graded
from airtally.sources.folders import new_run_folder, write_table
from airtally.sources.tables import read_table


def keep_latest_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate by station and measurement time, writing the most recently received records."""
    latest = latest_deliveries(read_table(spark, data_dir, "measurements"))
    return write_table(
        latest, f"{output or new_run_folder(spark, 'latest')}/latest_deliveries"
    )


def merge_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the measurements table and merge in revisions as upserts and deletes."""
    table = RevisedMeasurements(spark, output or new_run_folder(spark, "revised"))
    table.create(read_table(spark, data_dir, "measurements"))
    table.merge(read_table(spark, data_dir, "measurement_revisions"))
    return table.read()


def refresh_station_daily_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily station means from on-time records, then update them with late arrivals."""
    graded = read_graded(spark, data_dir)
    table = DailyMeans(
        spark, f"{output or new_run_folder(spark, 'refresh')}/daily_means"
    )
    table.add_batch(graded.filter(~is_late()), "punctual")
    table.add_batch(graded.filter(is_late()), "late")
    return table.read()
