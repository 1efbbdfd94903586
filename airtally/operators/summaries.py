"""Means and standard deviations of the valid readings, by calendar period and by station.

Every summary is a single aggregation with columns ``<item>_mean`` and ``<item>_stddev``.
"""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import calendar
from airtally.items import ITEMS, columns
from airtally.operators.cleaning import filter_year, with_calendar
from airtally.operators.reshape import per_item
from airtally.operators.spreading import repartition_skew_aware

# Force the sample standard deviation to 0 when all values are equal, as merging partial aggregates
# could otherwise leave floating-point error.
STATISTICS = {
    "mean": "avg({item})",
    "stddev": "stddev_samp({item}) * int(min({item}) < max({item}))",
}
MEAN = ("mean",)
STDDEV = ("stddev",)
BOTH = ("mean", "stddev")

_WEEK_KEYS = {"calendar": ("year", "week"), "iso": ("iso_year", "week", "week_start")}


def summarise(
    graded: DataFrame,
    keys: Sequence[Column | str],
    statistics: Sequence[str] = BOTH,
    items: Sequence[str] = ITEMS,
) -> DataFrame:
    """Compute ``statistics`` for ``items``, grouped by ``keys``. Null keys form a group too.

    The summaries below forward their keyword ``options`` to this function.
    """
    templates = {name: STATISTICS[name] for name in statistics}
    return graded.groupBy(*keys).agg(*per_item(items, **templates))


def weekly_summary(
    graded: DataFrame, year_basis: Literal["calendar", "iso"] = "calendar", **options
) -> DataFrame:
    """Summarise the network per year and ISO week.

    When grouping by calendar year, one week number can include days from both ends of that year.
    ``year_basis="iso"`` uses the ISO week-numbering year and adds the Monday as ``week_start``.
    """
    if year_basis not in _WEEK_KEYS:
        raise ValueError(f"year_basis must be 'calendar' or 'iso', not {year_basis!r}")
    return summarise(graded, calendar(*_WEEK_KEYS[year_basis]), **options)


def daily_summary(graded: DataFrame, **options) -> DataFrame:
    """Summarise the network per year and day of the year."""
    return summarise(graded, calendar("year", "day"), **options)


def hourly_summary(graded: DataFrame, **options) -> DataFrame:
    """Summarise the network's daily cycle, per year and hour of the day."""
    return summarise(graded, calendar("year", "hour"), **options)


def station_hourly_summary(graded: DataFrame, **options) -> DataFrame:
    """Summarise each station's daily cycle, per year and hour of the day."""
    return summarise(graded, [*calendar("year", "hour"), "station"], **options)


def station_period_summary(
    graded: DataFrame, grain: Literal["week", "timestamp"] = "week", **options
) -> DataFrame:
    """Summarise each station per year and week, or per timestamp."""
    if grain not in ("week", "timestamp"):
        raise ValueError(f"grain must be 'week' or 'timestamp', not {grain!r}")
    if grain == "week":
        return summarise(graded, [*calendar("year", "week"), "station"], **options)
    keys = ["measured_at", "station"]
    return summarise(repartition_skew_aware(graded, *keys), keys, **options)


def station_mean(graded: DataFrame, items: Sequence[str] = ITEMS) -> DataFrame:
    """Compute all-time means per station."""
    return summarise(graded, ["station"], MEAN, items)


def located_station_mean(graded: DataFrame, items: Sequence[str] = ITEMS) -> DataFrame:
    """Compute all-time means per station and position, for plotting on a map."""
    return summarise(graded, ["station", "latitude", "longitude"], MEAN, items)


def single_year_summary(graded: DataFrame, year: int) -> DataFrame:
    """Compute a year's weekly and daily summaries in one scan, distinguished by ``grain``."""
    return (
        with_calendar(filter_year(graded, year))
        .groupingSets([["week"], ["day"]], "week", "day")
        .agg(*per_item(**STATISTICS))
        .select(
            F.when(F.col("day").isNull(), "week").otherwise("day").alias("grain"),
            F.coalesce("week", "day").alias("period_no"),
            *columns("mean"),
            *columns("stddev"),
        )
    )


weekly_mean = partial(weekly_summary, statistics=MEAN)
weekly_stddev = partial(weekly_summary, statistics=STDDEV)
daily_mean = partial(daily_summary, statistics=MEAN)
daily_stddev = partial(daily_summary, statistics=STDDEV)
hourly_mean = partial(hourly_summary, statistics=MEAN)
hourly_stddev = partial(hourly_summary, statistics=STDDEV)
station_hourly_mean = partial(station_hourly_summary, statistics=MEAN)
station_hourly_stddev = partial(station_hourly_summary, statistics=STDDEV)
station_period_mean = partial(station_period_summary, statistics=MEAN)
station_period_stddev = partial(station_period_summary, statistics=STDDEV)
