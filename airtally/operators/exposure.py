"""Duration and frequency of poor air quality at each station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import hour_number, hour_start
from airtally.items import ITEMS, column, columns
from airtally.operators.audits import VALID_HOURS
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.grading import attach_thresholds, readings_at_levels
from airtally.operators.reshape import (
    aggregate_by_item,
    per_item,
    unpivot_items,
    window_per_item,
)
from airtally.operators.shares import LEVEL_COUNTS_EXPR
from airtally.operators.timeline import (
    HIGHEST_LEVEL,
    HOURLY_BLOCK_HOURS,
    block_window,
    aggregate_by_station_hour,
    merge_adjacent_intervals,
    assign_overlapping_blocks,
    get_points_with_lag_lead,
    station_day_keys,
)
from airtally.scale import BAD, VERY_BAD, Scale


def time_weighted_shares(graded: DataFrame) -> DataFrame:
    """Compute the share of time per level. A reading lasts until the next, capped at one hour."""
    durations = unpivot_items(
        get_points_with_lag_lead(graded),
        ["station"],
        level="{item}_level",
        duration="coalesce({item}_next_at - measured_at, INTERVAL 1 HOUR)",
    )
    return (
        durations.filter("level IS NOT NULL")
        .groupBy("item", "station", "level")
        .agg(F.expr("double(cast(sum(duration) AS decimal(18, 6))) AS seconds"))
        .withColumn(
            "share", F.expr("seconds / sum(seconds) OVER (PARTITION BY item, station)")
        )
    )


def overall_daily_level(graded: DataFrame) -> DataFrame:
    """Return each station's worst daily level and the item with the most readings at that level."""
    daily_levels = (
        filter_known_station_and_time(graded)
        .groupBy(*station_day_keys())
        .agg(*per_item(level=HIGHEST_LEVEL, tally=LEVEL_COUNTS_EXPR))
    )

    def build_rank_key(index: int, item: str) -> str:
        level_col = column(item, "level")
        counts_col = column(item, "tally")
        return (
            f"struct({level_col} AS level, get({counts_col}, {level_col}) AS readings, "
            f"{-index} AS precedence, '{item}' AS item)"
        )

    rank_keys = ", ".join(
        build_rank_key(index, item) for index, item in enumerate(ITEMS)
    )
    return (
        daily_levels.withColumn("leader", F.expr(f"greatest({rank_keys})"))
        .selectExpr(
            "station",
            "day",
            "leader.level",
            "leader.item AS leading_item",
            "leader.readings AS leading_readings",
            " + ".join(f"nvl2({name}, 1, 0)" for name in columns("level"))
            + " AS items_reported",
        )
        .filter("items_reported > 0")
    )


def exceedance_days(graded: DataFrame, scale: Scale, min_hours: int = 18) -> DataFrame:
    """Count days per year with a bad or very bad mean and at least ``min_hours`` valid hours."""
    # Round so that summation order cannot push a mean on a threshold to either side of it.
    daily_means = aggregate_by_item(
        filter_known_station_and_time(graded),
        station_day_keys(),
        mean="round(avg({item}), 9)",
        valid_hours=VALID_HOURS,
    )
    return (
        attach_thresholds(daily_means.filter(F.col("valid_hours") >= min_hours), scale)
        .groupBy("item", "station", F.year("day").alias("year"))
        .agg(
            F.expr("count(*) AS counted_days"),
            F.expr("count_if(mean >= normal) AS bad_days"),
            F.expr("count_if(mean >= bad) AS very_bad_days"),
        )
    )


def pollution_episodes(graded: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find pollution episodes and their peak values.

    An episode is at least ``min_hours`` consecutive clock hours, each with a bad or very bad
    reading.
    """
    start, end = F.col("start"), F.col("end")
    bad_hours = (
        readings_at_levels(filter_known_station_and_time(graded), [BAD, VERY_BAD])
        .groupBy("item", "station", hour_number("measured_at").alias("start"))
        .agg(F.expr("min(struct(-value AS negated, measured_at)) AS peak"))
        .withColumns(
            {
                "end": start + 1,
                "block": F.floor(start / HOURLY_BLOCK_HOURS),
                "at_edge": F.pmod(start, F.lit(HOURLY_BLOCK_HOURS)).isin(
                    0, HOURLY_BLOCK_HOURS - 1
                ),
            }
        )
    )
    episodes = merge_adjacent_intervals(bad_hours, ["item", "station"], {"peak": "min"})
    return episodes.filter(end - start >= min_hours).select(
        "item",
        "station",
        hour_start(start).alias("first_hour"),
        hour_start(end - 1).alias("last_hour"),
        (end - start).cast("bigint").alias("hours"),
        F.expr("-peak.negated AS peak"),
        F.expr("peak.measured_at AS peak_at"),
    )


def level_transitions(graded: DataFrame) -> DataFrame:
    """Compute hour-to-hour level transition counts and probabilities across all stations."""
    hourly = aggregate_by_station_hour(graded, *per_item(level=HIGHEST_LEVEL))
    hour_window = block_window("hour")
    blocks = assign_overlapping_blocks(
        hourly, F.col("hour"), HOURLY_BLOCK_HOURS, after=1
    )
    consecutive_hours = (
        window_per_item(blocks, hour_window, next="lead({item}_level)")
        .withColumn("next_hour", F.lead("hour").over(hour_window))
        .filter("own AND next_hour = hour + 1")
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("item", "from_level"))
    return (
        unpivot_items(
            consecutive_hours, [], from_level="{item}_level", to_level="{item}_next"
        )
        .dropna()
        .groupBy("item", "from_level", "to_level")
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / outgoing_total)
    )
