"""Non-negative least squares (NNLS) decomposition of readings into a few source profiles.

Missing readings are NaN and are excluded from the fit. The module is pickled by value, so it is
shipped to executors with the tasks that use it.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A source is included only if it reduces the squared error by more than this fraction of the
# row's squared norm.
_ROUNDING = 1e-10
_SINGULAR = 1e-9

# Rows are grouped into blocks one chunk at a time. Block size is capped to fit in the CPU cache.
CHUNK_ROWS = 2**18
BLOCK_ROWS = 2**12


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``CHUNK_ROWS`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def to_readings_matrix(table: pa.Table) -> np.ndarray:
    """Convert a numeric table to a column-major matrix, with nulls as NaN."""
    return np.array([column.to_numpy() for column in table.columns], float).T


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value and its indices. Values must be small non-negative integers."""
    order = np.argsort(values, kind="stable")
    start = 0
    for value, count in enumerate(np.bincount(values).tolist()):
        if count:
            yield value, order[start : (start := start + count)]


def group_by_null_pattern(
    readings: np.ndarray,
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Group rows into blocks that share the same null pattern.

    Yields each block's row indices, its pattern (a bitmask of the non-null items) and its values,
    transposed to one column per input row, with missing readings filled with 0.
    """
    not_null = ~np.isnan(readings.T)
    filled = np.ascontiguousarray(np.where(not_null, readings.T, 0))
    bits = (1 << np.arange(len(not_null))).astype(
        np.min_scalar_type(1 << len(not_null))
    )
    for pattern, indices in _group_indices_by_value(
        np.bitwise_or.reduce(not_null * bits[:, None])
    ):
        for rows in np.split(indices, range(BLOCK_ROWS, len(indices), BLOCK_ROWS)):
            yield rows, pattern, filled.take(rows, axis=1)


class _NNLSSolver:
    """NNLS solver with precomputed strength and residual matrices per pattern and source subset.

    With so few sources, one matrix product checks every subset for optimality, which is exact and
    faster than iterating. Adding a source to a subset adds an orthogonal direction to its span.
    A row's projection onto that direction has the sign of the new source's strength, and its
    square is the reduction in squared error.
    """

    def __init__(self, profiles: np.ndarray):
        num_sources, num_items = profiles.shape
        subsets = np.array(sorted(product((0, 1), repeat=num_sources), key=sum))
        masks = (
            np.arange(2**num_items)[:, None, None, None] >> np.arange(num_items)
        ) & 1
        masked_profiles = subsets[:, :, None] * profiles * masks
        self.solvers = (
            np.linalg.pinv(masked_profiles, rcond=_SINGULAR) * subsets[:, None, :]
        )
        self.leftovers = np.eye(num_items) * masks - self.solvers @ masked_profiles

        diff = subsets - subsets[:, None]
        smaller, larger = np.nonzero((diff >= 0).all(axis=2) & (diff.sum(axis=2) == 1))
        ranks = np.linalg.matrix_rank(masked_profiles, rtol=_SINGULAR)
        increases_rank = ranks[:, larger, None] > ranks[:, smaller, None]
        directions = self.solvers.mT[:, larger, diff[smaller, larger].argmax(axis=1)]
        norms = np.where(
            increases_rank, np.linalg.norm(directions, axis=2, keepdims=True), np.inf
        )
        self._directions = np.ascontiguousarray(directions / norms)
        self._trials = (
            np.argsort(np.concatenate([smaller, larger])).reshape(subsets.shape).T
        )
        preference = np.arange(len(subsets), 0, -1) * (ranks == subsets.sum(axis=1))
        self._preference = preference.astype(np.min_scalar_type(len(subsets)))[
            :, :, None
        ]

    def best(self, pattern: int, block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group a block's records by optimal source subset, yielding ``(subset, indices)``.

        Selects the first subset that has no negative strength and is not improved by adding a
        source.
        """
        projections = self._directions[pattern] @ block
        tolerances = np.sqrt(_ROUNDING * np.einsum("ij,ij->j", block, block))
        passed = np.concatenate([projections <= tolerances, projections >= 0])
        is_optimal = passed[self._trials].all(axis=0).view(np.uint8)
        for preference, indices in _group_indices_by_value(
            (is_optimal * self._preference[pattern]).max(axis=0)
        ):
            yield -preference % len(is_optimal), indices


def solve_source_strengths(readings: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Return the non-negative strength of each source profile in each row."""
    strengths = np.zeros((len(readings), len(profiles)))
    nnls = _NNLSSolver(profiles)
    for rows, pattern, block in group_by_null_pattern(readings):
        for subset, indices in nnls.best(pattern, block):
            strengths[rows[indices]] = (
                block.take(indices, axis=1).T @ nnls.solvers[pattern, subset]
            )
    return strengths.clip(min=0)


def compute_error_terms(
    blocks: Iterable[tuple[int, np.ndarray]], profiles: np.ndarray
) -> np.ndarray:
    """Compute half the squared error, and its gradient and Gauss-Newton matrix w.r.t. ``profiles``.

    ``blocks`` holds patterns and values from ``group_by_null_pattern``. The terms are returned as
    one flat array, which can be summed across any partitioning of the rows.
    """
    nnls = _NNLSSolver(profiles)
    solvers = nnls.solvers
    residual_ops = nnls.leftovers
    moments = np.zeros_like(nnls.leftovers)
    for pattern, block in blocks:
        for subset, indices in nnls.best(pattern, block):
            subset_values = block.take(indices, axis=1)
            moments[pattern, subset] += subset_values @ subset_values.T
    error = np.einsum("pcij,pcji->", moments, residual_ops) / 2
    gradient = -(solvers.mT @ moments @ residual_ops).sum(axis=(0, 1))
    gauss_newton = np.einsum(
        "pcst,pcij->sitj", solvers.mT @ moments @ solvers, residual_ops
    )
    return np.concatenate([[error], gradient.ravel(), gauss_newton.ravel()])
