"""Decomposition of pollution into regional background and local excess at each station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.items import ITEMS, column
from airtally.operators.grading import attach_thresholds
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.percentiles import exact_percentiles
from airtally.operators.reshape import per_item, unpivot_items
from airtally.operators.timeline import aggregate_by_station_hour
from airtally.scale import Scale
from airtally.sources.folders import materialize


def split_regional_and_local(
    graded: DataFrame, scale: Scale, percent: int = 25
) -> DataFrame:
    """Split hourly values into regional background and local excess, per item, station and year.

    An hour's background is the exact ``percent``-th percentile over all stations.
    ``regional_bad_hours`` counts the ``bad_hours`` that would have been bad without any local
    excess. Hourly values are rounded to nine decimals, so that summation order cannot move a value
    across a threshold.
    """
    year = F.min(F.year("measured_at")).alias("year")
    hourly = aggregate_by_station_hour(
        graded, year, *per_item(value="round(avg({item}), 9)"), stored=True
    )
    values = unpivot_items(hourly, ["hour"], value="{item}_value").filter(
        "value IS NOT NULL"
    )
    pivot_exprs = (
        F.max(F.when(F.col("item") == item, F.col(f"p{percent}"))).alias(
            column(item, "background")
        )
        for item in ITEMS
    )
    backgrounds = exact_percentiles(values, ["item", "hour"], [percent])
    backgrounds = prepare_lookup_table(
        materialize(backgrounds.groupBy("hour").agg(*pivot_exprs))
    )
    decomposed = unpivot_items(
        hourly.join(backgrounds, "hour"),
        ["station", "year"],
        value="{item}_value",
        regional="least({item}_value, {item}_background)",
    )
    return (
        attach_thresholds(decomposed.filter("value IS NOT NULL"), scale)
        .groupBy("item", "station", "year")
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("avg(regional) AS regional_mean"),
            F.expr("avg(value - regional) AS local_mean"),
            F.expr("count_if(value >= normal) AS bad_hours"),
            F.expr("count_if(regional >= normal) AS regional_bad_hours"),
        )
    )
