"""NumPy views of Arrow batches, for work inside tasks.

Rows of unequal length are held as one flat array and ``offsets``: row ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Tasks work through their texts in slices of this size, which keeps temporary arrays small.
SLICE_BYTES = 2**20


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose values are the raw bytes of the rows."""
    ends = pa.array(offsets * flat.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, ends.buffers()[1], data]
    )


def iter_row_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges that hold at most ``size`` elements plus one row."""
    firsts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*firsts.tolist(), len(offsets) - 1])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``size`` bytes in their column ``text``."""
    for batch in batches:
        if batch.num_rows:
            for start, stop in iter_row_ranges(flatten_bytes(batch["text"])[1], size):
                yield batch.slice(start, stop - start)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about ``size`` bytes of ``text``.

    The groups depend only on the order of the rows, not on how they were batched.
    """
    held, seen, number = [], 0, 0
    for batch in filter(len, batches):
        offsets = seen + flatten_bytes(batch["text"])[1] + np.arange(len(batch) + 1)
        for start, stop in iter_row_ranges(offsets, size):
            if offsets[start] // size != number:
                yield pa.Table.from_batches(held)
                held, number = [], offsets[start] // size
            held.append(batch.slice(start, stop - start))
        seen = offsets[-1]
    if held:
        yield pa.Table.from_batches(held)
