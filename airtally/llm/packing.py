"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991)."""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    spans,
    rebatch_by_text_size,
)
from airtally.llm.columns import id_column, clean_text_column
from airtally.llm.shuffling import (
    repartition_by_part,
    hash_partition_id,
    num_partitions_for,
)
from airtally.llm.tokenizing import broadcast_encoder

SEQUENCES_SCHEMA = (
    "sequence_id bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, piece: int, start: bigint, length: bigint, offset: bigint>>"
)
_SEQUENCES_PER_BATCH = 256
# Each task holds an entire pool in memory, which leaves less for the encoder's word cache.
_ENCODER_CACHE_BYTES = 7 * 2**20


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._items = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self._lengths = sorted(self._items)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self._lengths[bisect_left(self._lengths, length)]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self._lengths, length)
        self._items[length].append(item)

    def longest(self, free_space: int) -> int:
        """Return the largest item length that fits in ``free_space``, or 0 if none fits."""
        num_fitting = bisect_right(self._lengths, free_space)
        return self._lengths[num_fitting - 1] if num_fitting else 0

    def tightest_pair(self, free_space: int, best_total: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill ``free_space``.

        Return an empty tuple if no pair that fits has a total length above ``best_total``.
        """
        best_pair = ()
        low = 0
        high = bisect_right(self._lengths, free_space) - 1
        while low <= high and best_total < free_space:
            shorter = self._lengths[low]
            longer = self._lengths[high]
            if shorter + longer > free_space:
                high -= 1
                continue
            if shorter + longer > best_total and (
                low < high or len(self._items[shorter]) > 1
            ):
                best_pair = (longer, shorter)
                best_total = shorter + longer
            low += 1
        return best_pair


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items of length 1 to ``capacity`` into bins and return each bin's item indices.

    Each bin is filled greedily with the longest items that fit. Its shortest item is then swapped
    for the best-fitting pair of unpacked items, if that leaves less free space.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    unpacked, bins = _UnpackedItems(lengths), []
    while unpacked:
        items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        if pair := unpacked.tightest_pair(free_space + shortest, shortest):
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put_back(items.pop(), shortest)
            items += replacements
        bins.append(items)
    return bins


def _cut(doc_lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Split documents into pieces and return their document index, piece index, start and length.

    Only the first piece of a document can be shorter than ``capacity``.
    """
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = spans(0, piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return doc_index, piece_index.astype(np.int32), start, end - start


def _pack_pool(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    doc_index, piece_index, start, length = _cut(np.diff(offsets), capacity)
    source_offsets = offsets[doc_index] + start
    bins = best_two_fit(length.tolist(), capacity)
    for batch_start in range(0, len(bins), _SEQUENCES_PER_BATCH):
        batch_bins = bins[batch_start : batch_start + _SEQUENCES_PER_BATCH]
        batch_items, piece_counts = np.concatenate(batch_bins), [
            len(items) for items in batch_bins
        ]
        bin_offsets = lengths_to_offsets(piece_counts)
        token_offsets = lengths_to_offsets(length[batch_items])
        packed = np.concatenate(
            [
                token_ids[offset : offset + size]
                for offset, size in zip(
                    source_offsets[batch_items], length[batch_items]
                )
            ]
        )
        pieces = {
            "doc_id": doc_ids.take(doc_index[batch_items]),
            "piece": piece_index[batch_items],
            "start": start[batch_items],
            "length": length[batch_items],
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[bin_offsets[:-1]], piece_counts),
        }
        sequences = {
            "sequence_id": first_sequence_id + batch_start + np.arange(len(batch_bins)),
            "ids": to_binary_array(packed, token_offsets[bin_offsets]),
            "pieces": pa.ListArray.from_arrays(
                bin_offsets, pa.record_batch(pieces).to_struct_array()
            ),
        }
        yield pa.record_batch(sequences)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    pool_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Tokenize and pack ``doc_id, text`` rows into sequences of at most ``capacity`` tokens.

    Each output row is one sequence. ``ids`` holds its token ids as little-endian uint32, and
    ``pieces`` maps each span to its source document. ``end_id`` is appended to every document.
    Only documents longer than ``capacity`` are split, and only their first piece can be partial.
    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, so each pool has the
    corpus's length distribution and leaves about one sequence partially filled. No pool exceeds
    twice that size plus one document.

    Every row is packed, including those with null or duplicate ids, and other columns are ignored.
    A null or empty text produces only ``end_id``. Ties in length are broken by id and text, so the
    result does not depend on input partitioning. Empty input returns no sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_file, _ENCODER_CACHE_BYTES
    )
    texts = documents.select(id_column("doc_id"), clean_text_column().alias("text"))
    num_partitions = num_partitions_for(
        texts.agg(F.sum(F.octet_length("text") + 1)).first()[0], pool_bytes
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for pool in rebatch_by_text_size(batches, 2 * pool_bytes):
            pa.default_memory_pool().release_unused()
            first_sequence_id = (pool["part"][0].as_py() << 32) + num_sequences
            token_ids, offsets = get_encoder().encode(pool["text"], end_id)
            doc_ids = pool["doc_id"].combine_chunks()
            for sequences in _pack_pool(
                doc_ids, token_ids, offsets, capacity, first_sequence_id
            ):
                num_sequences += len(sequences)
                yield sequences

    pools = repartition_by_part(
        texts.withColumn("part", hash_partition_id(num_partitions, "doc_id", "text")),
        num_partitions,
    )
    return pools.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, SEQUENCES_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with ``ids`` sliced to that piece."""
    piece_tokens = F.substring("ids", 4 * F.col("offset") + 1, 4 * F.col("length"))
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_tokens
    )
