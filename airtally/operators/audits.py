"""Data quality checks for stations and their instruments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import day_number, hours, month_start, seconds_between
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.grading import IS_OFF_SCALE, attach_thresholds
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.reshape import (
    aggregate_by_item,
    per_item,
    unpivot_items,
    window_per_item,
)
from airtally.operators.timeline import (
    HOURLY_BLOCK_HOURS,
    block_window,
    aggregate_by_station_hour,
    merge_adjacent_intervals,
    get_points_with_lag_lead,
    station_day_keys,
)
from airtally.scale import Scale
from airtally.sources.folders import materialize

# Per-item SQL template that uses a bitset to count a day's distinct hours with a valid reading.
VALID_HOURS = "bit_count(bit_or(nvl2({item}, shiftleft(1, hour(measured_at)), 0)))"

# Smallest mean treated as positive; anything less may be rounding error from readings that cancel.
_EPSILON = 1e-9


def monthly_completeness(graded: DataFrame) -> DataFrame:
    """Count missing, off-scale and negative readings and covered hours per station and month."""
    count_exprs = {
        "row_count": "count(*)",
        "missing": "count_if({item}_quality IS NULL)",
        "off_scale": f"count_if({IS_OFF_SCALE})",
        "negative": "count_if({item} < 0)",
        "valid_hours": VALID_HOURS,
    }
    daily = (
        filter_known_station_and_time(graded)
        .groupBy(*station_day_keys())
        .agg(*per_item(**count_exprs))
    )
    monthly = aggregate_by_item(
        daily,
        ["station", month_start("day").alias("month")],
        **{name: f"sum({{item}}_{name})" for name in count_exprs},
    )
    return monthly.withColumn(
        "completeness", F.expr("valid_hours / (24 * day(last_day(month)))")
    )


def reporting_gaps(measurements: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between a station's consecutive records.

    Such a gap cannot fit inside a clock hour, so only each hour's first and last timestamps are
    needed.
    """
    hourly = aggregate_by_station_hour(
        measurements,
        F.min("measured_at").alias("gap_end"),
        F.max("measured_at").alias("last_at"),
    ).withColumn("block", F.floor(F.col("hour") / HOURLY_BLOCK_HOURS))

    gap_start = F.col("gap_start")
    gap_end = F.col("gap_end")
    is_gap = gap_end - gap_start > hours(1)
    window = block_window("hour")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = hourly.withColumns(
        {
            "gap_start": F.lag("last_at").over(window),
            "block_end": F.max("last_at").over(unbounded_window),
        }
    ).filter(gap_start.isNull() | is_gap)

    # Each block's first hour has a null gap_start, so these rows share one window partition per
    # station. Each gap within a block gets its own partition.
    cross_block_window = Window.partitionBy("station", "gap_start").orderBy("block")
    return (
        candidates.withColumn(
            "previous_end", F.lag("block_end").over(cross_block_window)
        )
        .select(
            "station",
            F.coalesce(gap_start, "previous_end").alias("gap_start"),
            "gap_end",
        )
        .filter(is_gap)
        .withColumn("gap_seconds", seconds_between(gap_start, gap_end).cast("bigint"))
    )


def find_stuck_runs(graded: DataFrame, min_hours: int = 8) -> DataFrame:
    """Find runs where an instrument repeats a value, at least hourly, for ``min_hours`` or more."""
    repeats = unpivot_items(
        get_points_with_lag_lead(graded),
        ["station", "block", F.col("measured_at").alias("end")],
        value="IF({item}_value = {item}_previous, {item}_value, NULL)",
        start="{item}_previous_at",
        next_at="{item}_next_at",
    ).filter("value IS NOT NULL AND start IS NOT NULL")
    crosses_midnight = day_number("start") != day_number(F.coalesce("next_at", "end"))
    runs = merge_adjacent_intervals(
        repeats.withColumns({"at_edge": crosses_midnight, "repeats": F.lit(1)}),
        ["item", "station"],
        {"repeats": "sum", "value": "max"},
        min_length=hours(min_hours),
    )
    return runs.selectExpr(
        "item",
        "station",
        "start AS run_start",
        "end AS run_end",
        "repeats + 1 AS points",
        "value",
    )


def isolated_spikes(graded: DataFrame, scale: Scale, factor: float = 4.0) -> DataFrame:
    """Find points that reach the ``good`` threshold and exceed ``factor`` times both neighbours."""
    points = unpivot_items(
        get_points_with_lag_lead(graded),
        ["station", "measured_at"],
        value="{item}_value",
        previous_value="nvl2({item}_previous_at, {item}_previous, NULL)",
        next_value="nvl2({item}_next_at, {item}_next, NULL)",
    )
    value = F.col("value")
    spikes = points.filter(
        (value > factor * F.col("previous_value"))
        & (value > factor * F.col("next_value"))
    )
    return (
        attach_thresholds(spikes, scale).filter("value >= good").select(points.columns)
    )


def miscalibrated_days(
    graded: DataFrame, factor: float = 3.0, min_hours: int = 6
) -> DataFrame:
    """Find days on which an instrument reads at least ``factor`` times too high or too low.

    Such readings vary normally and can stay in range, so no other check detects them. A day's
    ``expected`` mean is the network mean for that day times the station's typical ratio to it. Both
    are geometric means, which are robust to a few outlier days.
    """
    is_valid_day = f"{VALID_HOURS} >= {min_hours:d} AND avg({{item}}) >= {_EPSILON}"
    daily = materialize(
        filter_known_station_and_time(graded)
        .groupBy(*station_day_keys())
        .agg(*per_item(log=f"IF({is_valid_day}, ln(avg({{item}})), NULL)"))
    )
    network_means = materialize(
        daily.groupBy("day").agg(*per_item(network="avg({item}_log)"))
    )
    with_baseline = window_per_item(
        daily.join(prepare_lookup_table(network_means), "day"),
        Window.partitionBy("station"),
        usual="avg({item}_log - {item}_network)",
    )
    daily_means = unpivot_items(
        with_baseline,
        ["station", "day"],
        mean="exp({item}_log)",
        expected="exp({item}_network + {item}_usual)",
    )
    ratio = F.col("mean") / F.col("expected")
    return daily_means.withColumn("ratio", ratio).filter(
        F.greatest(ratio, 1 / ratio) >= factor
    )
