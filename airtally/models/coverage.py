"""Coverage-adjusted means for comparing stations that reported on different days."""

from pyspark.sql import DataFrame, Window

from airtally.items import ITEMS
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.reshape import aggregate_by_item, per_item, window_per_item
from airtally.operators.timeline import station_day_keys
from airtally.sources.folders import materialize

_ROWS_PER_TASK = 2_000_000
_RESIDUAL = "avg({item}_mean - {item}_effect)"


def _fit_day_effects(daily: DataFrame, passes: int) -> DataFrame:
    """Alternately fit day and station effects, with station effects initialised to 0.

    Daily means are partitioned by station and cached, so each iteration shuffles only partial sums
    per day. Each station has one row per day, regardless of its reporting frequency.
    """
    day_effects = materialize(
        daily.groupBy("day").agg(*per_item(effect="avg({item}_mean)"))
    )
    num_days = day_effects.count()
    parallelism = daily.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, daily.count() // _ROWS_PER_TASK)
    by_station = (
        daily.repartition(num_partitions, "station")
        .sortWithinPartitions("station")
        .persist()
    )
    try:
        for _ in range(passes - 1):
            with_day_effects = by_station.join(
                prepare_lookup_table(day_effects, num_days), "day"
            )
            with_station_effects = window_per_item(
                with_day_effects, Window.partitionBy("station"), effect=_RESIDUAL
            )
            day_effects = materialize(
                with_station_effects.groupBy("day").agg(*per_item(effect=_RESIDUAL))
            )
    finally:
        by_station.unpersist()
    return day_effects


def coverage_adjusted_means(graded: DataFrame, passes: int = 10) -> DataFrame:
    """Adjust station means for coverage by decomposing daily means into station and day effects.

    ``adjusted_mean`` is the station's estimated mean over all days covered by any station.
    """
    daily = materialize(
        filter_known_station_and_time(graded)
        .groupBy(*station_day_keys())
        .agg(*per_item(mean="avg({item})"))
    )
    day_effects = _fit_day_effects(daily, passes)
    station_stats = aggregate_by_item(
        daily.join(prepare_lookup_table(day_effects), "day"),
        ["station"],
        days="count({item}_mean)",
        raw_mean="avg({item}_mean)",
        effect=_RESIDUAL,
    )
    mean_day_effects = aggregate_by_item(
        day_effects, [], usual_day="avg({item}_effect)"
    )
    return (
        station_stats.filter("days > 0")
        .join(prepare_lookup_table(mean_day_effects, len(ITEMS)), "item")
        .selectExpr(
            "item", "station", "days", "raw_mean", "effect + usual_day AS adjusted_mean"
        )
    )
