"""Cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function randomly rotates a unit vector and returns the nearest signed axis. A table
concatenates two hashes, so its buckets are pairs of axes. The *affinity* of a query to a bucket is
the sum of its rotated coordinates along the two axes: the higher it is, the closer the bucket's
members tend to be.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from airtally.llm.arrays import lengths_to_offsets, spans

AXES = 64
VERTICES = 2 * AXES
BUCKETS = VERTICES**2

_ROUNDS = 3
_ROUNDING_TOLERANCE = 1e-5
_COORDINATES_PER_BATCH = 2**17


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform along the first axis, scaled to preserve norms."""
    width, half = len(values), len(values) // 2
    current = values / np.sqrt(width, dtype=values.dtype)
    scratch = np.empty_like(values)
    for _ in range(width.bit_length() - 1):
        np.add(current[0::2], current[1::2], out=scratch[:half])
        np.subtract(current[0::2], current[1::2], out=scratch[half:])
        current, scratch = scratch, current
    return current


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Hash functions for ``tables`` hash tables over vectors with ``dimensions`` components."""

    dimensions: int
    tables: int
    seed: int

    def coordinates(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of rotated coordinates, indexed by vector, table, hash and signed axis.

        Each pseudo-rotation is three rounds of random sign flips and a Hadamard transform.
        High-dimensional vectors use only the first ``AXES`` axes. Coordinates are scaled to unit
        variance.
        """
        width = max(AXES, 1 << (self.dimensions - 1).bit_length())
        bits = (
            np.random.PCG64(self.seed).random_raw((_ROUNDS, width, 1, 2 * self.tables))
            & 1
        )
        sign_flips = 2 * bits.astype(np.float32) - 1
        batch_size = max(1, _COORDINATES_PER_BATCH // sign_flips[0].size)
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            batch = batch / np.abs(batch).max(axis=1, keepdims=True)
            rotated = np.zeros((width, len(batch), 1), np.float32)
            rotated[: self.dimensions, :, 0] = batch.T * np.sqrt(
                width / (batch**2).sum(axis=1)
            )
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            projections = np.moveaxis(rotated[:AXES], 0, -1).reshape(
                len(batch), self.tables, 2, AXES
            )
            yield np.concatenate([projections, -projections], axis=-1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table."""
        return np.concatenate(
            [nearest_buckets(batch) for batch in self.coordinates(vectors)]
        )


def nearest_buckets(coordinates: np.ndarray) -> np.ndarray:
    """Return the bucket id for each pair of nearest signed axes."""
    nearest_axes = coordinates.argmax(axis=-1)
    return (nearest_axes[..., 0] * VERTICES + nearest_axes[..., 1]).astype("<u2")


def best_affinity(coordinates: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """For each row of ``buckets``, return the highest ``min_affinity`` at which a probe finds it."""
    table_ids = np.arange(len(coordinates))
    first_axis, second_axis = np.divmod(buckets, VERTICES)
    affinity = (
        coordinates[table_ids, 0, first_axis] + coordinates[table_ids, 1, second_axis]
    )
    return np.where(buckets == nearest_buckets(coordinates), np.inf, affinity).max(
        axis=1
    )


class HashTables:
    """An inverted index from each table's buckets to the rows they contain."""

    def __init__(self, buckets: np.ndarray):
        self._rows, num_tables = buckets.shape
        self._first_bucket = BUCKETS * np.arange(num_tables)
        self._members = (
            np.argsort(buckets.T, axis=1, kind="stable").ravel().astype(np.int32)
        )
        bucket_sizes = np.bincount(
            (buckets + self._first_bucket).ravel(), None, num_tables * BUCKETS
        )
        self._starts = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def probe(self, coordinates: np.ndarray, min_affinity: float) -> np.ndarray:
        """Return the rows in the query's own buckets and in any with at least ``min_affinity``."""
        first_coords = coordinates[:, 0]
        second_coords = coordinates[:, 1]
        second_order = np.argsort(-second_coords, axis=1)
        negated_second = -np.take_along_axis(second_coords, second_order, axis=1)
        margins = first_coords - (min_affinity - _ROUNDING_TOLERANCE)
        pair_counts = np.concatenate(
            [np.searchsorted(*pair) for pair in zip(negated_second, margins)]
        )
        first_axes = np.flatnonzero(pair_counts)
        second_axes = second_order.take(
            spans(first_axes - first_axes % VERTICES, pair_counts[first_axes])
        )
        nearby_buckets = (
            np.repeat(first_axes * VERTICES, pair_counts[first_axes]) + second_axes
        )
        probes = np.concatenate(
            [nearby_buckets, self._first_bucket + nearest_buckets(coordinates)]
        )
        starts = self._starts.take(probes)
        is_candidate = np.zeros(self._rows, bool)
        is_candidate[
            self._members.take(spans(starts, self._starts.take(probes + 1) - starts))
        ] = True
        return np.flatnonzero(is_candidate)
