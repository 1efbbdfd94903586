"""Exact k-nearest-neighbour search over stations, without a distance limit or a cross join.

Positions are mapped to the unit sphere and indexed in an octree, whose cubes halve in width at each
depth. Any k other stations sharing a cube with a point give an upper bound on its search radius.
The search then visits only cubes within that radius, at the depth where they are about that wide.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.geometry import great_circle_km, unit_vector
from airtally.items import column
from airtally.operators.cleaning import filter_known_time
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.stations import get_most_frequent_positions
from airtally.operators.timeline import hourly_values
from airtally.sources.folders import materialize

# The root cube (depth 0) contains the globe; cubes at the last depth are under a millimetre wide.
_ROOT_CUBE_WIDTH = 4.0
_DEPTHS = 37

# Added to every search radius so that rounding cannot exclude a station at exactly that distance.
_DISTANCE_TOLERANCE = 1e-12

_AXES = ("x", "y", "z")
_CUBE_KEY = ["depth", *(f"cube_{axis}" for axis in _AXES)]
_LOCATION_KEY = ["latitude", "longitude"]


def _cube_index(coordinate: Column) -> Column:
    return F.floor((coordinate + 1) / _ROOT_CUBE_WIDTH * 2 ** F.col("depth"))


def _top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked as ``place``. Spark limits before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def _compute_search_radii(
    octree: DataFrame, num_candidates: int, max_rows: int
) -> DataFrame:
    """Compute a Euclidean search radius, ``reach``, for each location.

    The radius covers at least ``num_candidates`` stations, or all stations if there are fewer.
    """
    cube_samples = (
        _top_n_per_group(octree, _CUBE_KEY, ["station"], num_candidates)
        .groupBy(*_CUBE_KEY)
        .agg(F.collect_list(F.struct(*_AXES)).alias("witnesses"))
        .filter(f"size(witnesses) = {num_candidates} OR depth = 0")
    )
    distances = F.expr(
        "transform(witnesses, w -> hypot(hypot(w.x - x, w.y - y), w.z - z))"
    )
    return (
        octree.join(prepare_lookup_table(cube_samples, max_rows), _CUBE_KEY)
        .groupBy(*_LOCATION_KEY, *_AXES)
        .agg((F.min(F.array_max(distances)) + _DISTANCE_TOLERANCE).alias("reach"))
    )


def nearest_stations(positions: DataFrame, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest neighbours of each station, given one position per station.

    Returns ``station, place, neighbour, distance_km``. Ties are broken by the smaller station code.
    """
    positions = materialize(positions.select("station", *_LOCATION_KEY))
    num_stations = positions.count()
    num_candidates = k + 1

    # Among co-located stations, only the k + 1 smallest codes can be selected as neighbours.
    octree = (
        _top_n_per_group(positions, _LOCATION_KEY, ["station"], num_candidates)
        .withColumns(unit_vector())
        .withColumn("depth", F.expr(f"explode(sequence(0, {_DEPTHS - 1}))"))
        .withColumns({f"cube_{axis}": _cube_index(F.col(axis)) for axis in _AXES})
    )
    search_cubes = _compute_search_radii(
        octree, num_candidates, num_stations * _DEPTHS
    ).withColumn(
        "depth",
        F.expr(f"int(least(floor(log2({_ROOT_CUBE_WIDTH} / reach)), {_DEPTHS - 1}))"),
    )
    for axis in _AXES:
        index_bounds = (
            _cube_index(F.col(axis) + sign * F.col("reach")) for sign in (-1, 1)
        )
        search_cubes = search_cubes.withColumn(
            f"cube_{axis}", F.explode(F.sequence(*index_bounds))
        )

    candidates = octree.selectExpr(
        *_CUBE_KEY,
        "station AS neighbour",
        "latitude AS far_latitude",
        "longitude AS far_longitude",
    ).join(
        prepare_lookup_table(
            search_cubes.select(*_CUBE_KEY, *_LOCATION_KEY),
            num_stations * 3 ** len(_AXES),
        ),
        _CUBE_KEY,
    )
    distance = great_circle_km(
        *map(F.col, (*_LOCATION_KEY, "far_latitude", "far_longitude"))
    )
    # Treat distances that differ only by floating-point error as ties.
    distance_order = [F.round("distance_km", 9), "neighbour"]
    nearest_by_location = _top_n_per_group(
        candidates.withColumn("distance_km", distance),
        _LOCATION_KEY,
        distance_order,
        num_candidates,
    )

    pairs = positions.join(
        prepare_lookup_table(nearest_by_location, num_stations * num_candidates),
        _LOCATION_KEY,
    )
    nearest = _top_n_per_group(
        pairs.filter("neighbour != station"), ["station"], distance_order, k
    )
    return nearest.select("station", "place", "neighbour", "distance_km")


def neighbour_agreement(graded: DataFrame, item: str = "PM10", k: int = 3) -> DataFrame:
    """Compare each station's hourly values with those of its ``k`` nearest neighbours."""
    pairs = materialize(
        nearest_stations(get_most_frequent_positions(filter_known_time(graded)), k)
    )
    hourly = hourly_values(graded.filter(F.col(column(item)).isNotNull()), [item])
    agreement = (
        hourly.toDF("station", "hour", "near")
        .join(prepare_lookup_table(pairs.select("station", "neighbour")), "station")
        .join(hourly.toDF("neighbour", "hour", "far"), ["neighbour", "hour"])
        .groupBy("station", "neighbour")
        .agg(
            F.expr("count(*) AS common_hours"),
            F.expr("avg(abs(near - far)) AS mean_abs_diff"),
            F.expr("min(near) < max(near) AND min(far) < max(far) AS both_vary"),
            # The built-in corr fails on a series with zero variance.
            F.expr(
                "try_divide(covar_pop(near, far), stddev_pop(near) * stddev_pop(far)) AS corr"
            ),
        )
    )
    return pairs.join(agreement, ["station", "neighbour"], "left").selectExpr(
        *pairs.columns,
        "zeroifnull(common_hours) AS common_hours",
        "mean_abs_diff",
        "IF(both_vary, corr, NULL) AS corr",
    )
