"""The level-share reports: one headerless CSV file per item."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airtally.items import ITEMS
from airtally.sources.folders import (
    exists,
    new_staging_folder,
    publish,
    require_path_absent,
)
from airtally.sources.reports import read_report, write_report

_LAYOUT = (
    "station bigint, latitude double, longitude double, level int, percentage double"
)
_COLUMNS = [field.split()[0] for field in _LAYOUT.split(",")]


def share_report_path(root: str, item: str) -> str:
    """Return the path of an item's report folder."""
    return f"{root}/{item}_level_percentages_cleaned.csv"


def export_level_shares(
    shares: DataFrame, root: str, items: Sequence[str] = ITEMS
) -> None:
    """Write the reports for ``items`` in one pass, failing up front if any already exists."""
    spark = shares.sparkSession
    for item in items:
        require_path_absent(spark, share_report_path(root, item))

    staging_dir = new_staging_folder(root)
    (
        shares.filter(shares["item"].isin(*items))
        .select("item", *_COLUMNS)
        .repartition("item")
        .sortWithinPartitions("item", *_COLUMNS)
        .write.partitionBy("item")
        .csv(staging_dir)
    )
    for item in items:
        if exists(spark, f"{staging_dir}/item={item}"):
            publish(spark, f"{staging_dir}/item={item}", share_report_path(root, item))
        else:
            write_report(
                shares.select(_COLUMNS).limit(0), share_report_path(root, item)
            )


def read_level_shares(
    spark: SparkSession, root: str, items: Sequence[str] = ITEMS
) -> DataFrame:
    """Read the reports under ``root`` into one DataFrame with an ``item`` column."""
    reports = (
        read_report(spark, share_report_path(root, item), _LAYOUT).selectExpr(
            f"'{item}' item", "*"
        )
        for item in items
    )
    return reduce(DataFrame.union, reports)
