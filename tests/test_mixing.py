"""Tests comparing non-negative least squares fits with a brute-force search over source subsets."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from airtally.models import mixing


def brute_force_best_fit(row, profiles):
    observed_mask = ~np.isnan(row)
    values = row[observed_mask]
    observed_profiles = profiles[:, observed_mask]
    best_strengths = np.zeros(len(profiles))
    min_error = values @ values
    for subset in np.array(
        sorted(product((False, True), repeat=len(profiles)), key=sum)
    )[1:]:
        strengths = np.zeros(len(profiles))
        strengths[subset] = np.linalg.lstsq(
            observed_profiles[subset].T, values, rcond=1e-9
        )[0]
        error = ((strengths @ observed_profiles - values) ** 2).sum()
        if (strengths >= 0).all() and error < min_error - 1e-10 * (values @ values):
            best_strengths, min_error = strengths, error
    return best_strengths


@pytest.mark.parametrize(
    ("filled", "chosen"), [(1, "0123"), (0.5, "0123"), (1, "0012"), (1, "0")]
)
def test_source_strengths_match_brute_force_with_missing_readings_and_duplicate_profiles(
    filled, chosen
):
    rng = np.random.default_rng(1)
    profiles = (rng.random((4, 6)) * (rng.random((4, 6)) < filled))[
        list(map(int, chosen))
    ]
    readings = rng.random((400, 6)) * (rng.random((400, 6)) < 0.8)
    readings[:100] = rng.integers(0, 3, (100, len(profiles))) @ profiles
    readings[rng.random(readings.shape) < 0.35] = np.nan
    expected = np.array([brute_force_best_fit(row, profiles) for row in readings])
    assert mixing.solve_source_strengths(readings, profiles) == approx(
        expected, abs=1e-8
    )
    expected_error = np.nansum((expected @ profiles - readings) ** 2) / 2
    blocks = [
        (pattern, block) for _, pattern, block in mixing.group_by_null_pattern(readings)
    ]
    assert mixing.compute_error_terms(blocks, profiles)[0] == approx(expected_error)


def test_small_batches_are_combined_into_bounded_chunks(monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_ROWS", 40)
    table = pa.table({"so2": np.arange(100.0)})
    chunks = list(mixing.iter_chunks(table.to_batches(10)))
    assert [len(chunk) for chunk in chunks] == [40, 40, 20]
    assert pa.concat_tables(chunks) == table


def test_null_pattern_blocks_are_bounded_and_contain_each_row_once(monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 2)
    readings = np.array([[1, 2], [3, np.nan], [4, 5], [np.nan, np.nan], [6, 7]])
    blocks = [
        (list(row_indices), pattern, block.T.tolist())
        for row_indices, pattern, block in mixing.group_by_null_pattern(readings)
    ]
    assert blocks == [
        ([3], 0, [[0, 0]]),
        ([1], 1, [[3, 0]]),
        ([0, 2], 3, [[1, 2], [4, 5]]),
        ([4], 3, [[6, 7]]),
    ]
