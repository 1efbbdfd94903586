"""Adaptive prefix filtering over shingle sets sorted by ascending document frequency.

Two sets with an overlap of ``o`` shingles still share at least ``m`` after the last ``o - m`` are
removed from each. A longer prefix therefore costs more lookups, but can require more matches and
so prunes more candidate pairs before verification.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airtally.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    slice_text_batches,
)
from airtally.llm.shuffling import repartition_by_part
from airtally.llm.words import NON_WHITESPACE, HASH_MULTIPLIER, hash_words, mix64

MAX_MATCHES = 32
# Fixed cost of verifying a candidate pair, measured in shingle lookups.
VERIFICATION_OVERHEAD = 200

_LOCAL_COUNTS_SCHEMA = "part int, block int, marks binary, counts binary"
_GLOBAL_COUNTS_SCHEMA = "part int, range int, totals binary"
_PROFILE_ARROW_SCHEMA = pa.schema(
    {
        "shared": pa.binary(),
        "suffix": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "family": pa.int64(),
        "typicality": pa.float64(),
    }
)
_PROFILES_SCHEMA = (
    "doc_id bigint, digest binary, n_shingles bigint, "
    "shared binary, suffix bigint, keys array<bigint>, family bigint, typicality double"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (``words``) and minimum Jaccard similarity (``percent``) for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def least_overlap(self, size):
        """Return the minimum overlap between a set of this size and any matching set."""
        return -(-self.percent * size // 100)

    def needed_overlap(self, size, other_size):
        """Return the overlap required for two sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def build_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each ``text`` as a flat array and offsets."""
    shingle_sets = []
    for batch in slice_text_batches(batches):
        word_hashes, offsets = hash_words(pc.ascii_lower(batch["text"]), NON_WHITESPACE)
        # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
        shingles = padded
        for shift in range(1, width):
            shingles = shingles[:-1] * HASH_MULTIPLIER + padded[shift:]
        shingles = mix64(shingles)
        word_counts = np.diff(offsets)
        starts = offsets[:-1] + (width - 1) * np.arange(len(word_counts))
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        for start, count in zip(starts.tolist(), shingle_counts.tolist()):
            text_shingles = np.sort(shingles[start : start + count])
            shingle_sets.append(text_shingles[_run_starts(text_shingles)])
    return np.concatenate([np.empty(0, np.uint64), *shingle_sets]), lengths_to_offsets(
        [len(text_shingles) for text_shingles in shingle_sets]
    )


def choose_min_prefix_matches(frequencies: np.ndarray, min_overlap: int) -> int:
    """Choose the required number of prefix matches that minimizes the estimated cost.

    ``frequencies`` must be sorted in ascending order. The lookup cost of a prefix is the total
    length of its posting lists. Each candidate needs one posting per required match, which bounds
    the number of candidates, and adds the cost of one verification.
    """
    match_counts = np.arange(1, min(MAX_MATCHES, min_overlap) + 1)
    posting_counts = np.cumsum(frequencies - 1)[
        len(frequencies) - min_overlap + match_counts - 1
    ]
    max_candidates = np.minimum(posting_counts // match_counts, posting_counts[0])
    costs = posting_counts + max_candidates * (len(frequencies) + VERIFICATION_OVERHEAD)
    return int(match_counts[costs.argmin()])


def _build_profile(
    shingles: np.ndarray, frequencies: np.ndarray, min_overlap: int
) -> dict:
    order = np.argsort(frequencies, kind="stable")
    frequencies = frequencies[order].astype(np.int64)
    shared = shingles[order][frequencies > 1].view(np.int64)
    return {
        "shared": shared.tobytes(),
        "suffix": min_overlap - choose_min_prefix_matches(frequencies, min_overlap),
        "keys": shared[: len(shared) - min_overlap + 1],
        "family": int(shared.min()),
        "typicality": float(np.log(frequencies).mean()),
    }


def _count_local_shingles(texts: pa.Table, num_partitions: int, width: int) -> pa.Table:
    """Return a block's distinct shingles and their local counts, with one row per hash range.

    Shingles are truncated to 32 bits within a range. A collision inflates both frequencies
    consistently across blocks, which can slow the join but never causes a missed match.
    """
    sorted_shingles = np.sort(build_shingle_sets(texts.to_batches(), width)[0])
    starts = np.flatnonzero(_run_starts(sorted_shingles))
    distinct = sorted_shingles[starts]
    counts = np.diff(starts, append=len(sorted_shingles)).astype(np.uint32)
    range_ids = ((distinct >> 32) * np.uint64(num_partitions) >> 32).astype(np.int32)
    range_starts = np.flatnonzero(_run_starts(range_ids))
    offsets = np.append(range_starts, len(distinct))
    local_counts = {
        "part": range_ids[range_starts],
        "block": pa.repeat(texts["part"][0], len(range_starts)),
        "marks": to_binary_array(distinct.astype(np.uint32), offsets),
        "counts": to_binary_array(counts, offsets),
    }
    return pa.table(local_counts)


def _aggregate_shingle_counts(questions: pa.Table) -> pa.Table:
    """Sum the local counts for one hash range and return each block's totals in input order."""
    fingerprints, offsets = flatten_bytes(questions["marks"])
    counts = flatten_bytes(questions["counts"])[0].view(np.uint32)
    sort_keys = fingerprints.view(np.uint32).astype(np.uint64) << 32 | np.arange(
        len(counts), dtype=np.uint64
    )
    sort_keys.sort()
    order = sort_keys.astype(np.uint32)
    starts = np.flatnonzero(_run_starts(sort_keys >> 32))
    sums = np.minimum(np.add.reduceat(counts[order], starts, dtype=np.int64), 2**32 - 1)
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        sums.astype(np.uint32), np.diff(starts, append=len(counts))
    )
    packed = to_binary_array(totals, offsets // totals.itemsize)
    return pa.table(
        {"part": questions["block"], "range": questions["part"], "totals": packed}
    )


def _lookup_document_frequencies(
    shingles: np.ndarray, global_counts: pa.Table
) -> np.ndarray:
    """Return the corpus-wide document frequency of each shingle in a block."""
    if not len(shingles):
        return np.empty(0, np.uint32)
    sorted_shingles = np.sort(shingles)
    totals = flatten_bytes(global_counts.sort_by("range")["totals"])[0].view(np.uint32)
    indices = pc.index_in(
        shingles, pa.array(sorted_shingles[_run_starts(sorted_shingles)][totals > 1])
    )
    return pa.array(totals[totals > 1]).take(indices).fill_null(1).to_numpy()


def _build_block_profiles(
    texts: pa.Table, global_counts: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    shingles, offsets = build_shingle_sets(texts.to_batches(), similarity.words)
    frequencies = _lookup_document_frequencies(shingles, global_counts)
    sizes = np.diff(offsets)
    min_overlaps = similarity.least_overlap(sizes)
    candidate_mask = np.diff(
        lengths_to_offsets(frequencies > 1)[offsets]
    ) >= np.maximum(min_overlaps, 1)
    rows = [
        (
            _build_profile(shingles[start:stop], frequencies[start:stop], min_overlap)
            if is_candidate
            else {}
        )
        for (start, stop), min_overlap, is_candidate in zip(
            pairwise(offsets), min_overlaps.tolist(), candidate_mask
        )
    ]
    profiles = pa.Table.from_pylist(rows, _PROFILE_ARROW_SCHEMA)
    columns = [texts["doc_id"], texts["digest"], sizes, *profiles.columns]
    return pa.table(
        columns, ["doc_id", "digest", "n_shingles", *_PROFILE_ARROW_SCHEMA.names]
    )


def profile_texts(
    texts: DataFrame, num_partitions: int, similarity: SimilarityConfig
) -> DataFrame:
    """Build prefix-filter profiles for distinct, partitioned ``part, doc_id, digest, text`` rows.

    Shingles are counted across the corpus, and the counts are shuffled back to the blocks as packed
    arrays to avoid a row per shingle. Every text gets ``n_shingles``. Most have too many shingles
    found in no other text to match anything. The remaining candidates also get:

    - ``shared``: the shingles that also occur in other texts, rarest first, as int64.
    - ``suffix``: the number of shared shingles after the chosen prefix.
    - ``keys``: the shared shingles in the shortest valid prefix. Matching texts share a key.
    - ``family``: the smallest shared shingle, a MinHash that near duplicates usually agree on.
    - ``typicality``: the mean log document frequency, highest for a group's most central text.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_local_shingles(block, num_partitions, similarity.words)

    def build_profiles(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_block_profiles(block, totals, similarity)

    local_counts = texts.groupBy("part").applyInArrow(
        count_shingles, _LOCAL_COUNTS_SCHEMA
    )
    global_counts = (
        repartition_by_part(local_counts, num_partitions)
        .groupBy("part")
        .applyInArrow(_aggregate_shingle_counts, _GLOBAL_COUNTS_SCHEMA)
    )
    blocks = texts.groupBy("part").cogroup(
        repartition_by_part(global_counts, num_partitions).groupBy("part")
    )
    return blocks.applyInArrow(build_profiles, _PROFILES_SCHEMA)
