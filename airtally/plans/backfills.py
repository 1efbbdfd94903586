"""Queries that replay historical data through a streaming job and return its final table.

The data lands in batches. The job stops after each batch and resumes from its checkpoint, just as
it does when a scheduler triggers it periodically. Rerunning a backfill with the same ``output``
resumes it where it stopped.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from airtally.items import columns
from airtally.operators.grading import grade_and_mask
from airtally.plans.inputs import read_quality_scale, restore_feed
from airtally.sources.feeds import MEASUREMENT_FEED
from airtally.sources.folders import new_run_folder, list_visible_names
from airtally.sources.tables import read_table
from airtally.streaming.alerts import BadAirAlerts
from airtally.streaming.boards import (
    MaterializedView,
    LevelShareView,
    NetworkMeanView,
    StationStatusView,
)
from airtally.streaming.hourly import HourlyMeans
from airtally.streaming.ingest import GradedFileIngestJob
from airtally.streaming.replay import Replay, move_to_landing
from airtally.streaming.wind_pairs import WindJoinJob


def _replay_readings(spark: SparkSession, data_dir: str, output: str) -> Replay:
    measurements = read_table(spark, data_dir, "measurements")
    readings = measurements.select("station", "measured_at", "received_at", *columns())
    return Replay(readings, "received_at", f"{output}/measurement_replay")


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    kind: type[MaterializedView | BadAirAlerts],
) -> DataFrame:
    job = kind(spark, output or new_run_folder(spark, "stream"))
    scale = read_quality_scale(spark, data_dir)
    replay = _replay_readings(spark, data_dir, job.folder)
    graded = grade_and_mask(replay.stream(), scale)
    for _ in replay.instalments():
        job.start(graded).awaitTermination()
    return job.read()


def stream_level_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each station's level shares from the measurement stream."""
    return _backfill(spark, data_dir, output, LevelShareView)


def stream_station_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a materialized view of the latest valid reading and level per station and item."""
    return _backfill(spark, data_dir, output, StationStatusView)


def stream_sliding_network_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track network means and shares of bad readings in 24-hour windows that slide by six hours."""
    return _backfill(spark, data_dir, output, NetworkMeanView)


def stream_bad_air_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise one alert per episode of very bad air, extending and merging as readings arrive."""
    return _backfill(spark, data_dir, output, BadAirAlerts)


def stream_deduplicated_hourly_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly station means over deduplicated records that arrive within three days."""
    job = HourlyMeans(spark, output or new_run_folder(spark, "stream"))
    scale = read_quality_scale(spark, data_dir)
    measurements = read_table(spark, data_dir, "measurements")
    replay = Replay(measurements, "received_at", f"{job.folder}/measurement_replay")
    for _ in replay.instalments():
        job.start(replay.stream(), scale).awaitTermination()
    return job.read()


def stream_wind_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the measurement stream to the hourly wind stream, regardless of arrival order."""
    job = WindJoinJob(spark, output or new_run_folder(spark, "stream"))
    readings = _replay_readings(spark, data_dir, job.folder)
    wind = Replay(
        read_table(spark, data_dir, "wind"), "measured_at", f"{job.folder}/wind_replay"
    )
    graded = grade_and_mask(readings.stream(), read_quality_scale(spark, data_dir))
    for _ in zip_longest(readings.instalments(), wind.instalments()):
        job.start(graded, wind.stream()).awaitTermination()
    return job.read()


def stream_grade_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Watch a directory for measurement files, and append their graded records exactly once."""
    job = GradedFileIngestJob(spark, output or new_run_folder(spark, "stream"))
    scale = read_quality_scale(spark, data_dir)
    staging_dir = restore_feed(spark, data_dir, MEASUREMENT_FEED, job.folder)
    landing_dir = f"{job.folder}/landing"
    batch_size = len(list_visible_names(spark, staging_dir)) // 2 + 1
    for _ in move_to_landing(spark, staging_dir, landing_dir, at_a_time=batch_size):
        job.start(landing_dir, scale).awaitTermination()
    return job.read()
