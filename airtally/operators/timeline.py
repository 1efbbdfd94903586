"""Window operations on station time series, without putting a whole station into one partition.

Each series is split into time blocks, and windows are partitioned by station and block. Rows near
a block boundary are replicated to the adjacent block, so that bounded window frames are complete.
Runs of any length are first found within each block, then merged across block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.functions.clock import hour_number
from airtally.items import ITEMS, columns
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.reshape import per_item, window_per_item
from airtally.operators.spreading import (
    Size,
    repartition_skew_aware,
    repartition_and_aggregate,
)

# Block lengths in hours: one day for series of raw timestamps, 30 days for hourly series.
POINT_BLOCK_HOURS = 24
HOURLY_BLOCK_HOURS = 720

# Per-item template: the highest level among valid readings.
HIGHEST_LEVEL = "max(nvl2({item}, {item}_quality, NULL))"


def aggregate_by_station_hour(
    graded: DataFrame,
    *aggregates: Column,
    stored: bool = False,
    at_most: Size | None = None,
) -> DataFrame:
    """Aggregate per ``station`` and ``hour`` number; ``stored`` materializes the result.

    ``at_most`` is a known upper bound on the input size, which can avoid an extra pass over the
    records; see ``repartition_skew_aware``.
    """
    records = filter_known_station_and_time(graded).withColumn(
        "hour", hour_number("measured_at")
    )
    keys = ["station", "hour"]
    return repartition_and_aggregate(
        records, keys, *aggregates, stored=stored, at_most=at_most
    )


def hourly_values(
    graded: DataFrame, items: Sequence[str] = ITEMS, *, stored: bool = False
) -> DataFrame:
    """Average valid readings per ``station`` and ``hour`` number, keeping the item column names."""
    means = (F.expr(f"avg({name}) AS {name}") for name in columns(items=items))
    return aggregate_by_station_hour(graded, *means, stored=stored)


def station_day_keys() -> list[Column | str]:
    """Return the grouping keys ``station`` and calendar ``day``."""
    return ["station", F.to_date("measured_at").alias("day")]


def assign_overlapping_blocks(
    series: DataFrame, hour: Column, block_size: int, *, before: int = 0, after: int = 0
) -> DataFrame:
    """Replicate each row to every ``block`` that needs it; ``own`` marks the block that owns it.

    A block holds all rows up to ``before`` clock hours before and ``after`` after each row it owns.
    """
    blocks = F.sequence(
        F.floor((hour - after) / block_size), F.floor((hour + before) / block_size)
    )
    return series.withColumn("block", F.explode(blocks)).withColumn(
        "own", F.col("block") == F.floor(hour / block_size)
    )


def block_window(order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by station and block, ordered by ``order_by``."""
    return Window.partitionBy("station", "block").orderBy(order_by)


def get_points_with_lag_lead(graded: DataFrame) -> DataFrame:
    """Return one row per station and timestamp, with each item's current, previous and next point.

    A point is the maximum valid reading at a timestamp: ``<item>_value`` and ``<item>_level``. Its
    neighbours are ``<item>_previous`` and ``<item>_next``, measured at ``<item>_previous_at`` and
    ``<item>_next_at``. A neighbour's timestamp is null if it is more than an hour away.
    """
    hour = hour_number("measured_at")
    records = assign_overlapping_blocks(
        filter_known_station_and_time(graded),
        hour,
        POINT_BLOCK_HOURS,
        before=1,
        after=1,
    )
    # The aggregation and the window share a single shuffle.
    points = (
        repartition_skew_aware(records, "station", "block")
        .groupBy("station", "measured_at", "block", "own")
        .agg(*per_item(value="max({item})", level=HIGHEST_LEVEL))
    )
    point_time = "nvl2({item}_value, measured_at, NULL)"
    windowed = window_per_item(
        points,
        block_window("measured_at"),
        previous="lag({item}_value) IGNORE NULLS",
        next="lead({item}_value) IGNORE NULLS",
        before=f"lag({point_time}) IGNORE NULLS",
        after=f"lead({point_time}) IGNORE NULLS",
    )
    neighbour_times = per_item(
        previous_at="IF({item}_before >= measured_at - INTERVAL 1 HOUR, {item}_before, NULL)",
        next_at="IF({item}_after <= measured_at + INTERVAL 1 HOUR, {item}_after, NULL)",
    )
    return (
        windowed.filter("own")
        .select("*", *neighbour_times)
        .drop("own", *columns("before"), *columns("after"))
    )


def merge_adjacent_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, str],
    min_length: Column | None = None,
) -> DataFrame:
    """Merge each key's intervals into runs wherever one starts exactly where the previous ends.

    ``intervals`` has the columns ``start``, ``end``, ``block`` and ``at_edge``, which must be true
    if an interval could continue in another block. ``agg_funcs`` maps additional columns to
    ``sum``, ``min`` or ``max``. Only boundary runs, at most two per block, merge across blocks.

    Runs shorter than ``min_length`` are filtered out. Those not at a block boundary cannot grow,
    so they are dropped within their block, before the cross-block shuffle.
    """
    is_long = (
        F.lit(True)
        if min_length is None
        else F.col("end") - F.col("start") >= min_length
    )
    all_agg_funcs = {"start": "min", "end": "max", "at_edge": "max", **agg_funcs}
    aggregates = [
        F.expr(f"{func}(`{name}`) AS `{name}`") for name, func in all_agg_funcs.items()
    ]

    def merge_within(df: DataFrame, partition_col: str) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("start")
        is_run_start = ~F.lag("end").over(window).eqNullSafe(F.col("start"))
        with_run_id = df.withColumn("run", F.count_if(is_run_start).over(window))
        return with_run_id.groupBy(*keys, partition_col, "run").agg(*aggregates)

    block_runs = merge_within(intervals, "block").filter(F.col("at_edge") | is_long)
    runs = merge_within(
        block_runs.withColumn("alone", F.expr("IF(at_edge, NULL, start)")), "alone"
    )
    return runs.filter(is_long).select(*keys, "start", "end", *agg_funcs)
