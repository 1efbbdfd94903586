"""Spatial interpolation of pollution between stations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.geometry import EARTH_RADIUS_KM, great_circle_km, unit_vector
from airtally.items import ITEMS
from airtally.operators.reshape import aggregate_by_item, per_item
from airtally.operators.stations import get_most_frequent_positions

# Distances are clamped to this minimum to cap the weight of stations very close to a grid point.
MIN_DISTANCE_KM = 0.1


def grid_points_around(locations: DataFrame, radius_km: float, steps: int) -> DataFrame:
    """Explode each location into one row per grid point within ``radius_km``.

    Adds ``grid_row``, ``grid_col`` and ``distance_km``. The grid has ``steps`` points per degree
    and wraps at the antimeridian. A search circle that covers a pole spans every grid column.
    """
    radius_rad = radius_km / EARTH_RADIUS_KM
    point = unit_vector()
    lat_rad = F.atan2(point["z"], F.hypot(point["x"], point["y"]))
    lon_rad = F.atan2(point["y"], point["x"])
    half_width = F.nanvl(F.asin(math.sin(radius_rad) / F.cos(lat_rad)), F.lit(math.pi))
    steps_per_rad = math.degrees(steps)
    half_cols = 180 * steps

    first_row = F.greatest(
        F.floor((lat_rad - radius_rad) * steps_per_rad), F.lit(-90 * steps)
    )
    last_row = F.least(
        F.ceil((lat_rad + radius_rad) * steps_per_rad), F.lit(90 * steps)
    )
    first_col = F.floor((lon_rad - half_width) * steps_per_rad)
    last_col = F.least(
        F.ceil((lon_rad + half_width) * steps_per_rad), first_col + 2 * half_cols - 1
    )

    row, col = F.col("grid_row"), F.col("grid_col")
    distance = great_circle_km(
        F.col("latitude"), F.col("longitude"), row / steps, col / steps
    )
    return (
        locations.withColumn(
            "grid_row", F.explode(F.sequence(first_row, last_row).cast("array<int>"))
        )
        .withColumn(
            "grid_col", F.explode(F.sequence(first_col, last_col).cast("array<int>"))
        )
        .withColumn(
            "grid_col", F.pmod(col + half_cols, F.lit(2 * half_cols)) - half_cols
        )
        .withColumn("distance_km", distance)
        .filter(F.col("distance_km") <= radius_km)
    )


def interpolate_means(
    graded: DataFrame, radius_km: float = 10.0, steps: int = 50
) -> DataFrame:
    """Interpolate station means onto a grid using inverse distance weighting with power 2."""
    location_totals = (
        get_most_frequent_positions(graded, ITEMS)
        .groupBy("latitude", "longitude")
        .agg(*per_item(total="sum({item}_mean)", stations="count({item}_mean)"))
    )
    weight = F.greatest("distance_km", F.lit(MIN_DISTANCE_KM)) ** -2
    return aggregate_by_item(
        grid_points_around(location_totals, radius_km, steps).withColumn(
            "weight", weight
        ),
        ["grid_row", "grid_col"],
        stations="sum({item}_stations)",
        estimate="try_divide(sum(weight * {item}_total), sum(weight * {item}_stations))",
    ).filter("stations > 0")
