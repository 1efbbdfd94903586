"""Geospatial expressions for points, distances, polygons and bearings. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
WGS84_SRID = 4326
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def is_located(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Return whether both coordinates are finite numbers."""
    return F.abs(latitude) + F.abs(longitude) < float("inf")


def wkt_point(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Format a point as WKT, longitude first; null if a coordinate is null or non-finite."""
    wkt = F.format_string("POINT (%.6f %.6f)", longitude, latitude)
    return F.when(is_located(latitude, longitude), wkt)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometres, which is exactly 0 for identical points."""

    def haversine(angle: Column) -> Column:
        return F.sin(F.radians(angle) / 2) ** 2

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(hav_angle)), F.sqrt(F.abs(1 - hav_angle)))
    )


def unit_vector(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Return unit-sphere ``x, y, z`` coordinates, continuous at the poles and the antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def ring_contains(ring: Column, longitude: Column, latitude: Column) -> Column:
    """Return whether a point is inside a closed ring or on its boundary, in planar coordinates.

    Uses ray casting with an eastward ray. Edges are oriented south to north, so rings that share
    an edge get identical floating-point rounding and no point falls between them.
    """
    no_crossing, crossing, on_edge = 0, 1, 2

    def intersect(south: Column, north: Column) -> Column:
        cross_product = (north.longitude - south.longitude) * (
            latitude - south.latitude
        ) - (north.latitude - south.latitude) * (longitude - south.longitude)
        in_longitude_range = longitude.between(
            F.least(south.longitude, north.longitude),
            F.greatest(south.longitude, north.longitude),
        )
        return (
            F.when(~latitude.between(south.latitude, north.latitude), no_crossing)
            .when((cross_product == 0) & in_longitude_range, on_edge)
            .when((cross_product > 0) & (latitude < north.latitude), crossing)
            .otherwise(no_crossing)
        )

    edge_count = F.size(ring) - 1
    intersections = F.zip_with(
        F.slice(ring, 1, edge_count),
        F.slice(ring, 2, edge_count),
        lambda a, b: F.when(a.latitude <= b.latitude, intersect(a, b)).otherwise(
            intersect(b, a)
        ),
    )
    # The low bit tracks crossing parity; the high bit stays set once the point is on an edge.
    flags = F.aggregate(
        intersections,
        F.lit(no_crossing),
        lambda acc, x: F.when(x == on_edge, on_edge).otherwise(acc.bitwiseXOR(x)),
    )
    return flags != no_crossing


def compass_sector(direction: Column) -> Column:
    """Return the nearest of eight compass points, or null for a direction outside 0 to 360."""
    sector_index = F.pmod(F.floor(direction / 45 + 0.5), F.lit(8)).cast("int")
    return F.when(
        direction.between(0, 360), F.get(F.lit(list(COMPASS_SECTORS)), sector_index)
    )
