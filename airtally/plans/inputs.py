"""Input readers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.grading import grade_and_mask
from airtally.scale import Scale, collect_scale
from airtally.sources.archive import restore_files
from airtally.sources.feeds import Feed
from airtally.sources.folders import exists
from airtally.sources.tables import read_table


def read_quality_scale(spark: SparkSession, data_dir: str) -> Scale:
    """Read the quality scale. Raises ``ScaleError`` if an item has no thresholds."""
    return collect_scale(read_table(spark, data_dir, "thresholds"))


def read_graded(
    spark: SparkSession, data_dir: str, scale: Scale | None = None
) -> DataFrame:
    """Read, clean, grade and mask the measurements in ``data_dir``."""
    measurements = read_table(spark, data_dir, "measurements")
    return grade_and_mask(measurements, scale or read_quality_scale(spark, data_dir))


def read_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the archived lines of a feed's files."""
    return read_table(spark, data_dir, f"{feed.name}_lines")


def restore_feed(spark: SparkSession, data_dir: str, feed: Feed, output: str) -> str:
    """Restore a feed's archived files under ``output`` if absent, and return their directory."""
    feed_dir = f"{output}/{feed.name}_files"
    if not exists(spark, feed_dir):
        restore_files(read_archive(spark, data_dir, feed), feed.fields, feed_dir)
    return feed_dir
