"""Test nearest-neighbour search and event grouping against brute-force implementations."""

import math
import random
from itertools import product

import pytest
from pytest import approx

from airtally.operators.components import connected_components
from airtally.operators.neighbours import nearest_stations
from airtally.operators.smog import group_into_events
from tests.building import make_df, rows

POSITIONS_SCHEMA = "station bigint, latitude double, longitude double"


def distance_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    cos_product = math.cos(lat_a) * math.cos(lat_b)
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + cos_product * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def generate_scattered_points():
    rng = random.Random(2)
    global_points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    cluster = [(rng.gauss(48, 0.001), rng.gauss(180, 0.001)) for _ in range(200)]
    grid = [(row / 100, col / 100) for row, col in product(range(-2, 3), repeat=2)]
    points = [
        *global_points,
        *cluster,
        *grid,
        *[(5.0, 5.0)] * 100,
        (90.0, 0.0),
        (90.0, 77.0),
        (-90.0, 0.0),
    ]
    rng.shuffle(points)
    return points


@pytest.mark.parametrize(
    "spots",
    [generate_scattered_points(), [(0.0, 0.0), (0.0, 180.0)], [(1.0, 1.0)]],
    ids=["uneven", "antipodes", "alone"],
)
def test_nearest_stations(spark, spots):
    expected = []
    for station, point in enumerate(spots):
        distances = [
            (round(distance_km(point, other), 9), station_id)
            for station_id, other in enumerate(spots)
        ]
        nearest = sorted(entry for entry in distances if entry[1] != station)[:3]
        for rank, (km, station_id) in enumerate(nearest, start=1):
            expected.append((station, rank, station_id, approx(km, abs=1e-6)))
    positions_df = make_df(
        spark,
        POSITIONS_SCHEMA,
        [(station_id, *point) for station_id, point in enumerate(spots)],
    )
    assert rows(nearest_stations(positions_df)) == expected


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = [(node, node + 1) for node in range(99)] + [
        (100, leaf) for leaf in range(101, 400)
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, (500, 500)])
    )
    nodes_by_component = {}
    for node, component in rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert list(nodes_by_component.values()) == [
        list(range(100)),
        list(range(100, 400)),
        [500],
    ]


@pytest.mark.parametrize("tile_size", [3, 64])
def test_event_grouping_matches_flood_fill(spark, tile_size):
    rng = random.Random(3)
    means = {
        cell_day: rng.random()
        for cell_day in product(range(-7, 8), repeat=3)
        if rng.random() < 0.09
    }
    expected, unvisited = [], set(means)
    while unvisited:
        event = [unvisited.pop()]
        for member in event:
            neighbours = unvisited & set(
                product(*(range(coord - 1, coord + 2) for coord in member))
            )
            unvisited -= neighbours
            event.extend(neighbours)
        cells = {member[1:] for member in event}
        expected.append(
            (max(map(means.get, event)), *min(event)[1:], len(event), len(cells))
        )

    schema = "day int, cell_row int, cell_col int, mean double"
    cell_days_df = make_df(
        spark, schema, [(*cell_day, mean) for cell_day, mean in means.items()]
    )
    events_df = group_into_events(cell_days_df, tile_size)
    actual = rows(events_df, "peak_mean", "cell_row", "cell_col", "cell_days", "cells")
    assert actual == sorted(expected)
