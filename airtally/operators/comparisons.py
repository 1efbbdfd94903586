"""Comparisons across stations, years and months, and between weekdays and weekends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import calendar
from airtally.operators.cleaning import filter_known_station_and_time, filter_known_time
from airtally.operators.grading import IS_BAD
from airtally.operators.reshape import aggregate_by_item

# Smallest mean that can be used as the denominator of a ratio.
MIN_DENOMINATOR = 1e-9


def rank_worst_stations(
    graded: DataFrame, top_n: int = 10, min_readings: int = 100
) -> DataFrame:
    """Rank the ``top_n`` stations with the largest share of bad readings, per item and year."""
    station_stats = aggregate_by_item(
        filter_known_station_and_time(graded),
        ["station", *calendar("year")],
        readings="count({item})",
        bad_share=f"try_divide(count_if({IS_BAD}), count({{item}}))",
    )
    rank_window = Window.partitionBy("item", "year").orderBy(
        F.desc("bad_share"), "station"
    )
    return (
        station_stats.filter(F.col("readings") >= min_readings)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("item", "year", "place", "station", "readings", "bad_share")
    )


def year_on_year_change(graded: DataFrame) -> DataFrame:
    """Compare each station's monthly means with the same month of the previous year."""
    monthly = aggregate_by_item(
        filter_known_station_and_time(graded),
        ["station", *calendar("year", "month")],
        mean="avg({item})",
    )
    yoy_window = (
        Window.partitionBy("item", "station", "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    previous = F.col("previous_mean")
    return (
        monthly.filter("mean IS NOT NULL")
        .withColumn("previous_mean", F.max("mean").over(yoy_window))
        .withColumn(
            "ratio", F.when(previous >= MIN_DENOMINATOR, F.col("mean") / previous)
        )
    )


def calendar_rollup(graded: DataFrame) -> DataFrame:
    """Roll up each item by month, by year and overall; ``grain`` gives the aggregation level."""
    station_months = aggregate_by_item(
        filter_known_time(graded),
        ["station", *calendar("year", "month")],
        readings="count({item})",
        total="sum({item})",
        maximum="max({item})",
        bad=f"count_if({IS_BAD})",
    )
    keys = ["item", "year", "month"]
    rolled_up = (
        station_months.filter("readings > 0")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.expr("sum(readings) AS readings"),
            F.expr("count(DISTINCT station) AS stations"),
            F.expr("sum(total) / sum(readings) AS mean"),
            F.expr("max(maximum) AS maximum"),
            F.expr("sum(bad) / sum(readings) AS bad_share"),
        )
    )
    grain = "CASE WHEN year IS NULL THEN 'all' WHEN month IS NULL THEN 'year' ELSE 'month' END"
    return rolled_up.selectExpr("item", f"{grain} AS grain", "* EXCEPT (item)")


def weekday_weekend_cycle(graded: DataFrame) -> DataFrame:
    """Compute weekday and weekend reading counts and means, per item and hour of day."""
    return aggregate_by_item(
        filter_known_time(graded).withColumn("weekend", F.weekday("measured_at") >= 5),
        calendar("hour"),
        weekday_readings="count(IF(weekend, NULL, {item}))",
        weekday_mean="avg(IF(weekend, NULL, {item}))",
        weekend_readings="count(IF(weekend, {item}, NULL))",
        weekend_mean="avg(IF(weekend, {item}, NULL))",
    ).filter("weekday_readings + weekend_readings > 0")
