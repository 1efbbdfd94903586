"""Approximate matching of word sequences: a pigeonhole filter followed by Myers's algorithm.

An edit inserts, deletes or substitutes one word. If an item is split into k + 1 pieces, every
occurrence with at most k edits contains at least one piece unchanged.
"""

from collections.abc import Hashable, Iterator, Sequence

import numpy as np

from airtally.llm.arrays import lengths_to_offsets, iter_row_ranges, spans
from airtally.llm.words import HASH_MULTIPLIER

# Longer pieces are looked up by a prefix of this many words, which can only add candidates.
ANCHOR_WORDS = 8

_FILTER_BITS = 22
_HITS_PER_BATCH = 2**20


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses the bit-parallel algorithm of Myers (1999). Bit ``i`` of ``v_pos`` or ``v_neg`` is set if
    the vertical delta at row ``i`` of the current distance matrix column is +1 or -1, respectively.
    """
    symbol_masks = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) >> 1
    v_pos, v_neg = full_mask, 0
    distance = len(pattern)
    best_distance = len(pattern)
    best_end = 0
    for end, symbol in enumerate(text, 1):
        eq_mask = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = ((eq_mask & v_pos) + v_pos) ^ v_pos | eq_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & last_bit:
            distance += 1
        elif h_neg & last_bit:
            distance -= 1
            if distance < best_distance:
                best_distance, best_end = distance, end
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return best_distance, best_end


def _iter_ngram_hashes(
    words: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``max_length`` with the hashes at every start position."""
    ngram_hashes = words
    for length in range(1, max_length + 1):
        yield length, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + words[length:]


def _merge_overlapping_windows(windows: np.ndarray) -> np.ndarray:
    """Merge overlapping windows per item and text. Each column is ``item, text, start, stop``."""
    item_idx, text_idx, start, stop = windows = windows[:, np.lexsort(windows[::-1])]
    is_new_window = np.ones(len(item_idx), bool)
    is_new_window[1:] = (
        (item_idx[1:] != item_idx[:-1])
        | (text_idx[1:] != text_idx[:-1])
        | (start[1:] > stop[:-1])
    )
    return np.vstack([windows[:3, is_new_window], stop[np.roll(is_new_window, -1)]])


class PieceIndex:
    """An index of item pieces, built from word hashes, offsets and per-item edit limits.

    Each item's ``max_edits`` must be less than its word count.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, max_edits: np.ndarray):
        self._words = words
        self._offsets = offsets
        self._budgets = max_edits
        self.sizes = np.diff(offsets)
        item_idx = np.repeat(np.arange(len(max_edits)), max_edits + 1)
        piece_idx = spans(0, max_edits + 1)
        item_size = self.sizes[item_idx]
        num_pieces = max_edits[item_idx] + 1
        start = piece_idx * item_size // num_pieces
        lengths = np.minimum(
            (piece_idx + 1) * item_size // num_pieces - start, ANCHOR_WORDS
        )
        self._lengths = set(lengths.tolist())
        hashes = np.zeros(len(item_idx), np.uint64)
        for length, ngram_hashes in _iter_ngram_hashes(
            words, max(self._lengths, default=0)
        ):
            hashes[lengths == length] = ngram_hashes[
                (offsets[item_idx] + start)[lengths == length]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._item = item_idx[order]
        self._start = start[order]
        self._sieve = np.zeros(2**_FILTER_BITS, bool)
        self._sieve[hashes >> (64 - _FILTER_BITS)] = True

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int, int, int]]:
        """Return ``(text_idx, item_idx, edits, end)`` for each item's best match in each text."""
        best_matches = {}
        for item_idx, text_idx, start, stop in self._windows(words, offsets).T.tolist():
            pattern = self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]]
            edits, end = find_best_match(pattern.tolist(), words[start:stop].tolist())
            if edits <= self._budgets[item_idx]:
                match = (edits, start + end - int(offsets[text_idx]))
                best_matches[text_idx, item_idx] = min(
                    match, best_matches.get((text_idx, item_idx), match)
                )
        return [(*pair, *match) for pair, match in best_matches.items()]

    def _hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of word positions and the pieces that match at those positions."""
        for length, ngram_hashes in _iter_ngram_hashes(
            words, max(self._lengths, default=0)
        ):
            if length in self._lengths:
                positions = np.flatnonzero(
                    self._sieve[(ngram_hashes >> (64 - _FILTER_BITS)).view(np.int64)]
                )
                hit_starts = np.searchsorted(self._hashes, ngram_hashes[positions])
                counts = (
                    np.searchsorted(self._hashes, ngram_hashes[positions], "right")
                    - hit_starts
                )
                for lo, hi in iter_row_ranges(
                    lengths_to_offsets(counts), _HITS_PER_BATCH
                ):
                    yield np.repeat(positions[lo:hi], counts[lo:hi]), spans(
                        hit_starts[lo:hi], counts[lo:hi]
                    )

    def _windows(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the candidate windows where an item could match, based on its piece hits."""
        windows = np.zeros((4, 0), np.int64)
        for positions, piece_idx in self._hits(words):
            item_idx = self._item[piece_idx]
            text_idx = np.searchsorted(offsets, positions, "right") - 1
            aligned_start = positions - self._start[piece_idx]
            max_edits = self._budgets[item_idx]
            start = np.maximum(aligned_start - max_edits, offsets[text_idx])
            stop = np.minimum(
                aligned_start + self.sizes[item_idx] + max_edits, offsets[text_idx + 1]
            )
            windows = _merge_overlapping_windows(
                np.hstack([windows, [item_idx, text_idx, start, stop]])
            )
        return windows
