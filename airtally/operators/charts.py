"""Transformations that produce plot-ready DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.geometry import WGS84_SRID, wkt_point
from airtally.functions.levels import blended_colour, palette_colour, quality_level
from airtally.items import ITEMS, columns
from airtally.operators.grading import attach_thresholds
from airtally.operators.reshape import aggregate_by_item, unpivot_items
from airtally.scale import BOUND_NAMES, Scale


def label_columns(report: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``labels``, in that order, and rename them to their display names."""
    return report.select(*labels).toDF(*labels.values())


def with_point(df: DataFrame) -> DataFrame:
    """Add a ``point`` geometry column in well-known text (WKT), and its ``srid``."""
    return df.withColumns({"point": wkt_point(), "srid": F.lit(WGS84_SRID)})


def share_wedges(shares: DataFrame) -> DataFrame:
    """Add pie chart start and end angles and level colours to each station's level shares."""
    preceding_window = (
        Window.partitionBy("item", "station")
        .orderBy("level", "latitude", "longitude")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_share = F.coalesce(
        F.sum("percentage").over(preceding_window), F.lit(0.0)
    )
    return shares.withColumns(
        {
            "start_deg": 360 * cumulative_share,
            "end_deg": 360 * (cumulative_share + F.col("percentage")),
            **palette_colour(F.col("level")),
        }
    )


def level_colour(means: DataFrame, scale: Scale) -> DataFrame:
    """Unpivot ``means`` by item and add each mean's level and a colour interpolated within it."""
    id_cols = [name for name in means.columns if name not in columns("mean", scale)]
    unpivoted = unpivot_items(means, id_cols, list(scale), mean="{item}_mean")
    return (
        attach_thresholds(unpivoted, scale)
        .withColumn("level", quality_level("mean", BOUND_NAMES))
        .withColumns(blended_colour(F.col("mean"), F.col("level"), BOUND_NAMES))
        .drop("label", *BOUND_NAMES)
    )


def year_overlay(
    report: DataFrame, period: str, years: Sequence[int], scale: Scale
) -> DataFrame:
    """Pivot the means to one column per year, with a labelled row per item and ``period``."""
    series = {
        f"mean_{year}": f"avg(IF(year = {year}, {{item}}_mean, NULL))" for year in years
    }
    overlay = aggregate_by_item(
        report.filter(F.col("year").isin(*years)), [period], list(scale), **series
    )
    return attach_thresholds(overlay, scale).select("item", period, "label", *series)


def wind_scatter(joined: DataFrame, items: Sequence[str] = ITEMS) -> DataFrame:
    """Count occurrences of each distinct (wind speed, value) point per item, for a scatter plot."""
    speed = F.col("average_wind_speed").alias("wind_speed")
    return (
        unpivot_items(joined, [speed], items, value="{item}")
        .filter("wind_speed IS NOT NULL AND value IS NOT NULL")
        .groupBy("item", "wind_speed", "value")
        .agg(F.count("*").alias("points"))
    )
