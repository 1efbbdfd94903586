"""Tokenise batches of text into words and compute a 64-bit hash for each word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.arrays import flatten_bytes, lengths_to_offsets, spans

# Multiplier for combining word hashes into n-gram hashes: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WHITESPACE_BYTES = string.whitespace.encode()
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Tokenisation tables that map each byte to a class. A token is a run of the same non-zero class.
NON_WHITESPACE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte in _WORD_BYTES for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    0 if byte in _WHITESPACE_BYTES else 1 + (byte in _WORD_BYTES) for byte in range(256)
)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII other than letters, marks and digits with spaces."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]+", " ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        masked = (
            uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(mix64(masked) + remaining_bytes.view(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * spans(1, tail_counts)
    tail_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def hash_words(texts: pa.Array, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into that array."""
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_indices]
    return hash_spans(
        data, starts, boundaries[word_indices + 1] - starts
    ), np.searchsorted(starts, offsets)
