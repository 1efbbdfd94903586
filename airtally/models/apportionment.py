"""Source apportionment by non-negative matrix factorisation (Paatero and Tapper, 1994).

Hourly readings are modelled as a mixture of a few sources, each with a fixed profile over the
items. In each iteration, the executors solve for every hour's source strengths from its non-null
items and aggregate the error and its derivatives with respect to the profiles. Only these
aggregates are collected to the driver, which takes a damped Gauss-Newton step.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import hour_number
from airtally.items import ITEMS, columns
from airtally.models.convergence import warn_not_converged
from airtally.models.mixing import (
    to_readings_matrix,
    compute_error_terms,
    iter_chunks,
    group_by_null_pattern,
    solve_source_strengths,
)
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.reshape import aggregate_by_item
from airtally.operators.timeline import hourly_values
from airtally.operators.wind import count_wind_sectors
from airtally.sources.folders import materialize

# Marker items for each source, used to initialise the fit and label the fitted profiles.
MARKERS = {
    "traffic": ("NO2", "CO"),
    "industry": ("SO2",),
    "dust": ("PM10", "PM2_5"),
    "photochemistry": ("O3",),
}

_VOLUME_WEIGHT = 0.0003
_EPSILON = 1e-9

# Packed values compress poorly, and readers hold an entire row group in memory.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 2**23,
}


class SourceModel(NamedTuple):
    """Named source ``profiles`` over the items, in multiples of each item's network mean."""

    sources: Sequence[str]
    profiles: np.ndarray
    item_means: np.ndarray


def _pack_weighted_blocks(scaled: DataFrame) -> DataFrame:
    """Materialise weighted readings as binary blocks to avoid per-row overhead in each iteration.

    Each hour's squared error is divided by its total so that spikes do not dominate the fit.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            readings = to_readings_matrix(chunk)
            totals = np.nansum(readings, axis=1, keepdims=True) + _EPSILON
            blocks = [
                {
                    "total": totals[rows].sum(),
                    "pattern": pattern,
                    "block": block.tobytes(),
                }
                for rows, pattern, block in group_by_null_pattern(
                    readings / np.sqrt(totals)
                )
            ]
            yield pa.RecordBatch.from_pylist(blocks)

    packed = scaled.mapInArrow(
        pack_partition, "total double, pattern bigint, block binary"
    )
    return materialize(packed, **_PACKED_WRITE_OPTIONS)


def _evaluate_objective(
    packed: DataFrame, profiles: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the cost, gradient and approximate Hessian for ``profiles`` over all hours.

    Any profiles that enclose the data fit it equally well, so a small minimum-volume
    regularisation term selects the tightest solution (Leplat, Gillis and Ang, 2020).
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                np.frombuffer(block.as_buffer()).reshape(len(ITEMS), -1)
                for block in batch["block"]
            )
            terms = compute_error_terms(
                zip(batch["pattern"].to_pylist(), values), profiles
            )
            terms = np.append(batch["total"].to_numpy().sum(), terms)
            yield pa.record_batch({"place": np.arange(len(terms)), "term": terms})

    num_params = profiles.size
    sums = (
        packed.mapInArrow(compute_partial_sums, "place bigint, term double")
        .groupBy("place")
        .sum("term")
    )
    terms = np.bincount(
        *sums.toArrow().columns, minlength=2 + num_params + num_params**2
    )
    (error,), gradient, hessian = np.split(
        terms[1:] / (terms[0] or 1), [1, 1 + num_params]
    )
    log_volume = (
        np.linalg.slogdet(gram := profiles @ profiles.T + 0.01 * np.eye(len(profiles)))[
            1
        ]
        / 2
    )
    volume_gradient = np.linalg.solve(gram, profiles)
    # Profiles are normalised to sum to one, so remove the gradient component due to scale.
    volume_gradient -= (volume_gradient * profiles).sum(axis=1, keepdims=True)
    return (
        error + _VOLUME_WEIGHT * log_volume,
        gradient + _VOLUME_WEIGHT * volume_gradient.ravel(),
        hessian.reshape(num_params, num_params),
    )


def _factorise(
    scaled: DataFrame, profiles: np.ndarray, tolerance: float, max_passes: int
) -> np.ndarray:
    """Optimise the initial profiles until no entry would change by more than ``tolerance``."""
    packed = _pack_weighted_blocks(scaled)
    (cost, gradient, hessian), damping = _evaluate_objective(packed, profiles), 0.01
    for _ in range(max_passes):
        params = profiles.flatten()
        is_free = (params > 0) | (gradient < 0)
        damped_hessian = hessian[np.ix_(is_free, is_free)] + damping * np.eye(
            is_free.sum()
        )
        params[is_free] -= np.linalg.solve(damped_hessian, gradient[is_free])
        candidate = params.clip(min=0).reshape(profiles.shape)
        candidate /= candidate.sum(axis=1, keepdims=True)
        if np.abs(candidate - profiles).max() <= tolerance:
            break
        if (evaluation := _evaluate_objective(packed, candidate))[0] < cost:
            profiles, (cost, gradient, hessian), damping = (
                candidate,
                evaluation,
                damping / 2,
            )
        else:
            damping *= 5
    else:
        warn_not_converged("the fit of the source profiles", max_passes)
    return profiles


def fit_source_model(
    hourly: DataFrame,
    markers: Mapping[str, Sequence[str]] = MARKERS,
    tolerance: float = 0.002,
    max_passes: int = 60,
) -> SourceModel:
    """Fit one profile per source to non-negative hourly values, including hours with nulls.

    Emits a ``ConvergenceWarning`` if the profiles do not converge within ``max_passes``.
    """
    means = hourly.groupBy().avg(*columns()).first()
    item_means = np.array([mean or 1.0 for mean in means])
    scaled = hourly.selectExpr(
        *(f"{name} / {mean}D AS {name}" for name, mean in zip(columns(), item_means))
    )
    marker_mask = np.array(
        [[item in items for item in ITEMS] for items in markers.values()]
    )
    profiles = np.where(marker_mask, 1.0, 0.1)
    profiles /= profiles.sum(axis=1, keepdims=True)
    if any(means):
        profiles = _factorise(scaled, profiles, tolerance, max_passes)
    matched_profiles = max(
        permutations(profiles), key=lambda order: (marker_mask * order).sum()
    )
    return SourceModel(list(markers), np.array(matched_profiles), item_means)


def split_among_sources(
    hourly: DataFrame, model: SourceModel, keys: Sequence[str]
) -> DataFrame:
    """Return non-null ``hours`` and the attributed ``total`` per ``item``, keys and ``source``.

    Source strengths are fitted to each hour's non-null items. Each value is then allocated in the
    implied proportions, so the contributions always sum to the measured value.
    """
    item_cols = columns()
    count_cols = columns("known")
    sources, profiles, item_means = model
    # Keep every source positive for every hour and item so that each value can be allocated.
    smoothed_profiles = profiles + _EPSILON**2
    source_cols = [columns(f"from_{index}") for index in range(len(sources))]
    sum_cols = [*count_cols, *chain(*source_cols)]

    def apportion_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            readings = to_readings_matrix(chunk.select(item_cols))
            is_observed = ~np.isnan(readings.T)
            strengths = (
                np.ascontiguousarray(
                    solve_source_strengths(readings / item_means, profiles).T
                )
                + _EPSILON
            )
            scale = np.where(is_observed, readings.T, 0) / (
                smoothed_profiles.T @ strengths
            )

            contributions = (
                scale * np.outer(profile, strength)
                for profile, strength in zip(smoothed_profiles, strengths)
            )
            values = [
                *chunk.select(keys).columns,
                *is_observed.astype(np.int8),
                *chain(*contributions),
            ]
            groups = pa.table(values, [*keys, *sum_cols]).group_by(
                keys, use_threads=False
            )
            sums = groups.aggregate([(name, "sum") for name in sum_cols])
            sums = sums.select([*keys, *(f"{name}_sum" for name in sum_cols)])
            yield from sums.rename_columns([*keys, *sum_cols]).to_batches()

    output_template = hourly.selectExpr(
        *keys,
        *(f"{'0L' if name in count_cols else '0D'} AS {name}" for name in sum_cols),
    )
    source_structs = (
        F.struct(
            F.lit(source).alias("source"),
            *(F.col(a).alias(b) for a, b in zip(cols, item_cols)),
        )
        for source, cols in zip(sources, source_cols)
    )
    return aggregate_by_item(
        hourly.select(*keys, *item_cols)
        .mapInArrow(apportion_partition, output_template.schema)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(*keys, *count_cols, F.inline(F.array(*source_structs))),
        [*keys, "source"],
        hours="sum({item}_known)",
        total="sum({item})",
    ).filter("hours > 0")


def apportion_sources(graded: DataFrame, wind: DataFrame) -> DataFrame:
    """Apportion the mean hourly value of each station and item among the fitted sources.

    ``contribution`` is in the item's unit and ``share`` is its fraction of the mean.
    ``upwind_sector`` is the wind direction with the source's highest mean contribution, which
    suggests its location. Negative hourly values are clipped to 0.
    """
    clip_exprs = (f"IF({name} < 0, 0, {name}) AS {name}" for name in columns())
    hourly = hourly_values(graded, stored=True).selectExpr(
        "station", "hour", *clip_exprs
    )
    sectors = (
        count_wind_sectors(wind)
        .filter("sector != 'calm'")
        .groupBy(hour_number("measured_at").alias("hour"))
        .agg(F.expr("max(struct(records, sector)).sector AS sector"))
    )
    with_wind = hourly.join(prepare_lookup_table(sectors, wind.count()), "hour", "left")
    by_sector = split_among_sources(
        with_wind, fit_source_model(hourly), ["station", "sector"]
    )
    top_sector = F.expr("max(nvl2(sector, struct(total / hours, sector), NULL))")
    total_contribution = F.sum("contribution").over(
        Window.partitionBy("item", "station")
    )
    return (
        by_sector.groupBy("item", "station", "source")
        .agg(
            F.expr("sum(hours) AS hours"),
            F.expr("sum(total) / sum(hours) AS contribution"),
            top_sector["sector"].alias("upwind_sector"),
        )
        .withColumn("share", F.try_divide("contribution", total_contribution))
        .select(
            "item",
            "station",
            "source",
            "hours",
            "contribution",
            "share",
            "upwind_sector",
        )
    )
