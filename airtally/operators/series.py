"""Gap filling and rolling means for per-station time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import day_number, hour_start
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.reshape import per_item, unpivot_items, window_per_item
from airtally.operators.spreading import repartition_by_keys
from airtally.operators.timeline import (
    HOURLY_BLOCK_HOURS,
    block_window,
    hourly_values,
    assign_overlapping_blocks,
)


def fill_short_gaps(graded: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Compute hourly means per item and station, filling short gaps by linear interpolation."""
    lookahead = max_gap_hours + 1
    blocks = assign_overlapping_blocks(
        hourly_values(graded), F.col("hour"), HOURLY_BLOCK_HOURS, after=lookahead
    )
    with_next = window_per_item(
        repartition_by_keys(blocks, graded.count(), "station", "block"),
        block_window("hour"),
        next="lead({item}) IGNORE NULLS",
        next_hour="lead(nvl2({item}, hour, NULL)) IGNORE NULLS",
    )
    observed = unpivot_items(
        with_next.filter("own"),
        ["station", "hour"],
        value="{item}",
        rise="{item}_next - {item}",
        steps=f"IF({{item}}_next_hour - hour <= {lookahead}, {{item}}_next_hour - hour, 1)",
    ).filter("value IS NOT NULL")
    return observed.withColumn(
        "step", F.expr("explode(sequence(0, steps - 1))")
    ).select(
        "item",
        "station",
        hour_start(F.expr("hour + step")).alias("hour_start"),
        F.expr("IF(step = 0, value, value + rise * step / steps) AS value"),
        F.expr("step > 0 AS filled"),
    )


def rolling_day_means(graded: DataFrame, items: Sequence[str]) -> DataFrame:
    """Compute the trailing 24-hour count and mean of valid readings per station and timestamp.

    The window is split into two cumulative sums: the current day so far and the rest of the
    previous day. A sliding frame would re-aggregate all of its rows for every output row.
    """
    # Emit two events per record: one when it enters the window and one a day later when it expires.
    events = (
        filter_known_station_and_time(graded)
        .withColumn("enters", F.expr("explode(array(true, false))"))
        .withColumn(
            "measured_at",
            F.expr("IF(enters, measured_at, measured_at + INTERVAL 1 DAY)"),
        )
        .groupBy("station", "measured_at")
        .agg(
            F.max("enters").alias("reported"),
            *per_item(
                items,
                new_count="count(IF(enters, {item}, NULL))",
                new_sum="sum(IF(enters, {item}, NULL))",
                old_count="count(IF(enters, NULL, {item}))",
                old_sum="sum(IF(enters, NULL, {item}))",
            ),
        )
        .withColumn("block", day_number("measured_at"))
    )
    cumulative_window = block_window("measured_at").rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_window = block_window(F.desc("measured_at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    events = window_per_item(
        events,
        cumulative_window,
        items,
        new_count="sum({item}_new_count)",
        new_sum="sum({item}_new_sum)",
    )
    events = window_per_item(
        events,
        remaining_window,
        items,
        old_count="sum({item}_old_count)",
        old_sum="sum({item}_old_sum)",
    )

    count_expr = "{item}_new_count + zeroifnull({item}_old_count)"
    mean_expr = f"try_divide(zeroifnull({{item}}_new_sum) + zeroifnull({{item}}_old_sum), {count_expr})"
    output_cols = [
        col
        for item in items
        for col in per_item([item], readings=count_expr, mean=mean_expr)
    ]
    return events.filter("reported").select("station", "measured_at", *output_cols)


def ozone_daily_peak(graded: DataFrame, min_hours: int = 6) -> DataFrame:
    """Compute the daily maximum 8-hour ozone mean over windows with ``min_hours`` or more hours."""
    ozone = hourly_values(graded.filter("o3 IS NOT NULL"), ["O3"])
    window_8h = block_window("hour").rangeBetween(-7, 0)
    return (
        assign_overlapping_blocks(ozone, F.col("hour"), HOURLY_BLOCK_HOURS, before=7)
        .withColumns(
            {
                "known": F.count("o3").over(window_8h),
                "mean": F.avg("o3").over(window_8h),
            }
        )
        .filter(f"own AND known >= {min_hours:d}")
        # Blocks span whole days, so adding block to the grouping key is safe and avoids a shuffle.
        .groupBy("station", "block", F.to_date(hour_start("hour")).alias("day"))
        .agg(F.count("*").cast("int").alias("periods"), F.max("mean").alias("peak_8h"))
        .drop("block")
    )
