"""Distribution of each station's valid readings across quality levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.items import ITEMS
from airtally.operators.cleaning import filter_known_station
from airtally.operators.reshape import aggregate_by_item
from airtally.scale import LEVELS

SITE_COLUMNS = ("station", "latitude", "longitude")

# Per-item template: the number of readings at each level, as an array indexed by level.
LEVEL_COUNTS_EXPR = "array({})".format(
    ", ".join(
        f"count(IF({{item}}_quality = {level}, {{item}}, NULL))" for level in LEVELS
    )
)


def count_readings_by_station(
    graded: DataFrame, items: Sequence[str] = ITEMS
) -> DataFrame:
    """Count valid readings per item and station, as ``total_count``."""
    totals = aggregate_by_item(graded, ["station"], items, total_count="count({item})")
    return totals.filter("total_count > 0")


def count_readings_by_level(
    graded: DataFrame, items: Sequence[str] = ITEMS
) -> DataFrame:
    """Count valid ``readings`` per item, station, position and level."""
    return (
        aggregate_by_item(graded, SITE_COLUMNS, items, tally=LEVEL_COUNTS_EXPR)
        .select("item", *SITE_COLUMNS, F.posexplode("tally").alias("level", "readings"))
        .filter("readings > 0")
    )


def attach_station_totals(
    counts: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Add the station's ``total_count`` to each level count, dropping unknown stations.

    If ``totals`` is omitted, the counts are summed instead, which avoids rescanning the readings.
    """
    if totals is not None:
        return counts.join(totals, ["item", "station"])
    total = F.sum("readings").over(Window.partitionBy("item", "station"))
    return filter_known_station(counts).withColumn("total_count", total)


def level_shares(graded: DataFrame, items: Sequence[str] = ITEMS) -> DataFrame:
    """Compute the fraction of each station's valid readings at each level, as ``percentage``.

    A relocated station has rows for each position, and its fractions sum to 1 across all of them.
    """
    return attach_station_totals(count_readings_by_level(graded, items)).selectExpr(
        "item", *SITE_COLUMNS, "level", "readings / total_count AS percentage"
    )


def sort_by_station(shares: DataFrame) -> DataFrame:
    """Sort shares by station, with a deterministic order within each station."""
    return shares.orderBy("station", "item", "level", "latitude", "longitude")


def station_level_profile(shares: DataFrame) -> DataFrame:
    """Collect shares per item and station into a sorted array, one entry per level and position."""
    sorted_shares = F.sort_array(F.collect_list(F.struct("level", "percentage")))
    return shares.groupBy("item", "station").agg(sorted_shares.alias("shares"))
