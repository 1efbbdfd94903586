"""Regional smog events: grid cells with bad daily PM2.5 that are adjacent in space and time.

Connected components of cell-days are first labelled within tiles of bounded size. Tiles overlap by
one layer, and local components that share a cell-day in the overlap are then merged into events,
so the iterative step only runs on a small graph.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import day_number
from airtally.operators.cleaning import filter_known_time
from airtally.operators.components import connected_components
from airtally.scale import Scale
from airtally.sources.folders import materialize

CELLS_PER_DEGREE = 20
TILE_SIZE = 64

# A cell-day's id is the dot product of its coordinates and these strides. Row and column offsets
# stay below half of the next larger stride, so ids are unique and neighbours are at fixed offsets.
_STRIDES = {"day": 2**26, "cell_row": 2**13, "cell_col": 1}


def find_smog_cell_days(graded: DataFrame, scale: Scale) -> DataFrame:
    """Return the day numbers and grid cells whose PM2.5 ``mean`` is bad or worse."""
    return (
        filter_known_time(graded)
        .where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .groupBy(
            day_number("measured_at").alias("day"),
            F.expr(f"int(floor(latitude * {CELLS_PER_DEGREE})) AS cell_row"),
            F.expr(f"int(floor(longitude * {CELLS_PER_DEGREE})) AS cell_col"),
        )
        # Round so that a mean at the threshold compares the same regardless of summation order.
        .agg(F.round(F.avg("pm2_5"), 9).alias("mean"))
        .where(F.col("mean") >= scale["PM2_5"].normal)
    )


def _label_components_by_tile(cell_days: DataFrame, tile_size: int) -> DataFrame:
    """Replicate cell-days to each covering tile and label their local component as ``piece``."""
    offsets = np.array(list(product((-1, 0, 1), repeat=3))) @ np.array(
        list(_STRIDES.values())
    )
    forward_offsets = offsets[offsets > 0]

    def label_components(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        tile_pdf = tile_pdf.sort_values("id")
        ids = tile_pdf["id"].to_numpy()
        neighbour_ids = ids[:, None] + forward_offsets
        neighbour_idx = np.searchsorted(ids, neighbour_ids).clip(max=len(ids) - 1)
        has_neighbour = ids[neighbour_idx] == neighbour_ids
        src = has_neighbour.nonzero()[0]
        dst = neighbour_idx[has_neighbour]

        root = np.arange(len(ids))
        while (root[src] != root[dst]).any():
            edge_roots = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, edge_roots[1], edge_roots[0])
            while (root != root[root]).any():
                root = root[root]
        return tile_pdf.assign(piece=ids[root])

    id_sql = " + ".join(
        f"bigint({axis}) * {stride}" for axis, stride in _STRIDES.items()
    )
    tiled = cell_days.selectExpr("*", f"{id_sql} AS id", "id AS piece")
    for axis in _STRIDES:
        tiles_sql = (
            f"sequence(floor(({axis} - 1) / {tile_size}), floor({axis} / {tile_size}))"
        )
        tiled = tiled.withColumn(f"{axis}_tile", F.expr(f"explode({tiles_sql})"))
    tile_keys = [f"{axis}_tile" for axis in _STRIDES]
    is_own_tile = " AND ".join(
        f"{axis}_tile = floor({axis} / {tile_size})" for axis in _STRIDES
    )
    labelled = tiled.groupBy(*tile_keys).applyInPandas(label_components, tiled.schema)
    return labelled.withColumn("own", F.expr(is_own_tile)).drop(*tile_keys)


def group_into_events(cell_days: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return one row per connected component of cell-days, identified by its first cell-day."""
    labelled = materialize(_label_components_by_tile(cell_days, tile_size))
    owned = labelled.where("own")
    overlaps = owned.join(
        labelled.where("NOT own").selectExpr("id", "piece AS other_piece"), "id"
    )
    events = connected_components(overlaps.select("piece", "other_piece")).toDF(
        "piece", "event"
    )
    return (
        owned.join(events, "piece", "left")
        .groupBy(F.coalesce("event", "piece"))
        .agg(
            F.expr("min(struct(day, cell_row, cell_col)) AS first"),
            F.expr("date_from_unix_date(max(day)) AS last_day"),
            F.expr("count(*) AS cell_days"),
            F.expr("count(DISTINCT cell_row, cell_col) AS cells"),
            F.expr("max(mean) AS peak_mean"),
        )
        .selectExpr(
            "date_from_unix_date(first.day) AS first_day",
            "first.cell_row",
            "first.cell_col",
            "last_day",
            "cell_days",
            "cells",
            "peak_mean",
        )
    )


def summarize_smog_events(graded: DataFrame, scale: Scale) -> DataFrame:
    """Return the extent, duration and peak of each regional smog event."""
    return group_into_events(find_smog_cell_days(graded, scale))
