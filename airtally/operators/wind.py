"""Joins between readings and the region's hourly wind.

A *pair* is a measurement and an hourly wind record with the same timestamp. The join key is not
unique on either side, so duplicates fan out. Only ``join_wind`` returns a row per pair; operators
that only count or average pairs first pre-aggregate the wind into weighted rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import hour_number, hour_start, hours
from airtally.functions.geometry import compass_sector
from airtally.items import ITEMS, columns
from airtally.operators.cleaning import filter_known_station, filter_known_time
from airtally.operators.grading import IS_BAD
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.reshape import aggregate_by_item

IS_HOURLY = "measurement_period = 'H'"


def hourly_wind(wind: DataFrame) -> DataFrame:
    """Filter to hourly records. The site is dropped, as the wind applies to the whole region."""
    return wind.filter(IS_HOURLY).drop("wind_site")


def filter_hourly_speeds(wind: DataFrame) -> DataFrame:
    """Filter to hourly records that have both a timestamp and a mean speed."""
    return filter_known_time(hourly_wind(wind)).filter("average_wind_speed IS NOT NULL")


def count_wind_speeds(wind: DataFrame) -> DataFrame:
    """Count hourly records per timestamp and ``wind_speed``, as ``copies``."""
    speed = F.col("average_wind_speed").alias("wind_speed")
    return (
        filter_hourly_speeds(wind)
        .groupBy("measured_at", speed)
        .agg(F.count("*").alias("copies"))
    )


def join_wind(graded: DataFrame, wind: DataFrame) -> DataFrame:
    """Inner join measurements to hourly wind on timestamp, returning one row per pair."""
    return graded.join(prepare_lookup_table(hourly_wind(wind)), "measured_at")


def wind_extract(joined: DataFrame, items: Sequence[str] = ITEMS) -> DataFrame:
    """Select the timestamp, readings and mean wind speed of each pair."""
    return joined.select("measured_at", *columns(items=items), "average_wind_speed")


def attach_latest_wind(
    records: DataFrame, wind: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """As-of join the latest wind within ``max_age_hours``: ``wind_at`` and its mean ``wind_speed``.

    Each wind timestamp is exploded into the clock hours in which it is the latest. That makes the
    lookup an equi-join on the hour, so the records are neither sorted nor duplicated.
    """
    wind_at = F.col("wind_at")
    replaced_at = F.col("replaced_at")
    first_hour = hour_number(wind_at)
    wind_by_hour = (
        filter_hourly_speeds(wind)
        .groupBy(F.col("measured_at").alias("wind_at"))
        .agg(F.avg("average_wind_speed").alias("wind_speed"))
        .withColumn(
            "wind_hour", F.explode(F.sequence(first_hour, first_hour + max_age_hours))
        )
        .withColumn(
            "replaced_at",
            F.lead(wind_at).over(Window.partitionBy("wind_hour").orderBy(wind_at)),
        )
        .filter(replaced_at.isNull() | (replaced_at > hour_start("wind_hour")))
    )
    measured_at = F.col("measured_at")
    join_condition = (
        (hour_number(measured_at) == F.col("wind_hour"))
        & measured_at.between(wind_at, wind_at + hours(max_age_hours))
        & (replaced_at.isNull() | (measured_at < replaced_at))
    )
    lookup = prepare_lookup_table(wind_by_hour, wind.count() * (max_age_hours + 1))
    return records.join(lookup, join_condition, "left").drop("wind_hour", "replaced_at")


def count_wind_sectors(wind: DataFrame) -> DataFrame:
    """Count hourly ``records`` per timestamp and ``sector`` (a compass point or ``calm``)."""
    speed = F.col("average_wind_speed")
    sector = F.when(speed == 0, "calm").when(
        speed > 0, compass_sector(F.col("average_wind_dir"))
    )
    return (
        filter_hourly_speeds(wind)
        .groupBy("measured_at", sector.alias("sector"))
        .agg(F.count("*").alias("records"))
        .filter("sector IS NOT NULL")
    )


def pollution_rose(graded: DataFrame, wind: DataFrame) -> DataFrame:
    """Compute the mean and the share of bad readings per item, station and wind sector."""
    totals = aggregate_by_item(
        filter_known_station(graded).join(
            prepare_lookup_table(count_wind_sectors(wind), wind.count()), "measured_at"
        ),
        ["station", "sector"],
        pairs="sum(IF({item} IS NULL, 0, records))",
        total="sum({item} * records)",
        bad=f"sum(IF({IS_BAD}, records, 0))",
    )
    return totals.filter("pairs > 0").selectExpr(
        "item",
        "station",
        "sector",
        "pairs",
        "total / pairs AS mean",
        "bad / pairs AS bad_share",
    )
