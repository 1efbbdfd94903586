"""Station locations, derived from the measurement records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import day_number
from airtally.functions.geometry import is_located
from airtally.items import columns
from airtally.operators.cleaning import (
    filter_known_station_and_time,
    filter_known_station,
)
from airtally.operators.reshape import per_item
from airtally.operators.timeline import block_window
from airtally.sources.folders import materialize


def get_most_frequent_positions(
    graded: DataFrame, items: Sequence[str] = ()
) -> DataFrame:
    """Return each station's most frequent known position, choosing the smallest on a tie.

    For each of ``items``, ``<item>_mean`` is the station's mean over all its records.
    """
    positions = (
        filter_known_station(graded)
        .groupBy("station", "latitude", "longitude")
        .agg(
            F.count("*").alias("records"),
            *per_item(items, total="sum({item})", count="count({item})"),
        )
    )
    sort_key = F.when(
        is_located(), F.expr("struct(-records AS rarity, latitude, longitude)")
    )
    return (
        positions.groupBy("station")
        .agg(
            F.min(sort_key).alias("usual"),
            *per_item(items, mean="try_divide(sum({item}_total), sum({item}_count))"),
        )
        .filter("usual IS NOT NULL")
        .select("station", "usual.latitude", "usual.longitude", *columns("mean", items))
    )


def _sessionize_daily_positions(cleaned: DataFrame) -> DataFrame:
    """Split each station-day into sessions at one position, with a row per session and address."""
    observations = (
        filter_known_station_and_time(cleaned)
        .filter(is_located())
        .groupBy("station", "measured_at", "latitude", "longitude", "address")
        .agg(F.count("*").alias("records"))
        .withColumn("block", day_number("measured_at"))
    )
    window = block_window("measured_at")
    measured_at = F.col("measured_at")
    position = F.col("position")
    min_position_at_time = F.min(F.struct("latitude", "longitude")).over(
        window.rangeBetween(0, 0)
    )
    position_changed = ~F.lag(position).over(window).eqNullSafe(position)
    return (
        observations.withColumn("position", min_position_at_time)
        .withColumns(
            {"moved": position_changed, "next_at": F.lead(measured_at).over(window)}
        )
        .withColumn("since", F.max(F.when(F.col("moved"), measured_at)).over(window))
        .groupBy("station", "block", "since", "position", "address")
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("count_if(next_at IS DISTINCT FROM measured_at) AS times"),
            F.expr("max(next_at) AS until"),
        )
    )


def build_location_history(cleaned: DataFrame) -> DataFrame:
    """Return a row per station and continuous period at a position, with its most frequent address.

    Positions are sessionized per day. One summary row per day then identifies the sessions that
    continue past midnight.
    """
    sessions = materialize(_sessionize_daily_positions(cleaned))
    day_bounds = sessions.groupBy("station", "block").agg(
        F.expr("min(struct(since, position)) AS opening"),
        F.expr("max(struct(since, position)) AS closing"),
    )
    window = Window.partitionBy("station").orderBy("block")
    last_change_at = F.expr("IF(stayed AND opening = closing, NULL, closing.since)")
    day_bounds = day_bounds.withColumns(
        {
            "stayed": F.lag("closing.position")
            .over(window)
            .eqNullSafe(F.col("opening.position")),
            "next_day_at": F.lead("opening.since").over(window),
        }
    ).withColumn(
        "moved_at",
        F.max(last_change_at).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    segments = sessions.join(day_bounds, ["station", "block"]).withColumns(
        {
            "valid_from": F.expr(
                "IF(stayed AND since = opening.since, moved_at, since)"
            ),
            "until": F.expr("IF(since = closing.since, next_day_at, until)"),
        }
    )

    session_keys = ["station", "valid_from", "position"]
    address_counts = segments.groupBy(*session_keys, "address").agg(
        F.expr("sum(records) AS records"),
        F.expr("sum(times) AS times"),
        F.expr("max(struct(since, until)) AS last_piece"),
    )
    return (
        address_counts.groupBy(*session_keys)
        .agg(
            F.expr("max(last_piece).until AS valid_to"),
            F.expr(
                "min(nvl2(address, struct(-records, address), NULL)).address AS address"
            ),
            F.expr("sum(times) AS times"),
        )
        .select("station", "valid_from", "valid_to", "position.*", "address", "times")
    )
