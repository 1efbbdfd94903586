"""Spatial join of positions to district polygons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.geometry import is_located, ring_contains
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.reshape import per_item, unpivot_items
from airtally.sources.folders import materialize

# The largest district spans at most about this many grid cells along each axis.
MAX_CELLS_ACROSS = 16

_AXES = ("longitude", "latitude")


def locate_in_districts(positions: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the district containing each position, dropping unmatched positions.

    If several districts match, the smallest id is used. Each position is tested only against
    districts whose bounding box overlaps its grid cell. Cells are about as wide as a district.
    """
    district_bounds = districts.selectExpr(
        "*",
        *(f"array_min(boundary.{axis}) AS min_{axis}" for axis in _AXES),
        *(f"array_max(boundary.{axis}) AS max_{axis}" for axis in _AXES),
        "greatest(max_longitude - min_longitude, max_latitude - min_latitude) AS extent",
    )
    cell_size = district_bounds.selectExpr(
        f"greatest(avg(extent), max(extent) / {MAX_CELLS_ACROSS})"
    ).first()

    def cell_index(coordinate: str) -> Column:
        return F.floor(F.col(coordinate) / (cell_size[0] or 1.0))

    for axis in _AXES:
        covered_cells = F.sequence(cell_index(f"min_{axis}"), cell_index(f"max_{axis}"))
        district_bounds = district_bounds.withColumn(
            f"{axis}_cell", F.explode(covered_cells)
        )
    vertex_count = district_bounds.selectExpr(
        "zeroifnull(sum(size(boundary)))"
    ).first()[0]

    cell_keys = {f"{axis}_cell": cell_index(axis) for axis in _AXES}
    return (
        positions.filter(is_located())
        .withColumns(cell_keys)
        .join(prepare_lookup_table(district_bounds, vertex_count), list(cell_keys))
        .filter(
            " AND ".join(f"{axis} BETWEEN min_{axis} AND max_{axis}" for axis in _AXES)
        )
        .filter(ring_contains(F.col("boundary"), F.col("longitude"), F.col("latitude")))
        .groupBy(*_AXES)
        .agg(F.expr("min(struct(district_id, district_name)) AS district"))
        .select(*_AXES, "district.*")
    )


def district_means(graded: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute the mean per district and item. Records outside all districts get a null district."""
    site_totals = materialize(
        graded.groupBy("station", *_AXES).agg(
            *per_item(total="sum({item})", count="count({item})")
        )
    )
    district_lookup = locate_in_districts(
        site_totals.select(*_AXES).distinct(), districts
    )
    item_totals = unpivot_items(
        site_totals.join(
            prepare_lookup_table(district_lookup, site_totals.count()),
            list(_AXES),
            "left",
        ),
        ["district_id", "district_name", "station"],
        total="{item}_total",
        readings="{item}_count",
    )
    return (
        item_totals.filter("readings > 0")
        .groupBy("district_id", "item", "district_name")
        .agg(
            F.expr("count(DISTINCT station) AS stations"),
            F.expr("sum(readings) AS readings"),
            F.expr("sum(total) / sum(readings) AS mean"),
        )
    )
