"""Detect and remove documents that contain exact or approximate copies of benchmark items."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    spans,
    slice_text_batches,
)
from airtally.llm.columns import id_column, clean_text_column
from airtally.llm.edit_search import PieceIndex
from airtally.llm.shuffling import hash_partition_id, num_partitions_for
from airtally.llm.shuffling import as_key_set
from airtally.llm.words import LETTERS_AND_DIGITS, normalize_texts, hash_words
from airtally.sources.folders import materialize

LEAKS = (
    "doc_id bigint, text_hash bigint, item_id bigint, item_words bigint, edits bigint, "
    "end_word bigint"
)
BLOCK_BYTES = 16 * 2**20

# Scripts written without spaces, in which each character counts as a word.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_THREE_BYTE_LEAD = 0xE0


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = normalize_texts(texts)
    if flatten_bytes(normalized)[0].max(initial=0) >= _THREE_BYTE_LEAD:
        normalized = pc.replace_substring_regex(normalized, _UNSPACED, r" \0 ")
    return hash_words(normalized, LETTERS_AND_DIGITS)


def _search_block(
    texts: DataFrame, items: pa.Table, edit_share: float, min_words: int
) -> DataFrame:
    """Scan all texts for one block of benchmark items and materialise the matches."""
    words, offsets = _words(items["text"].combine_chunks())
    eligible_rows = np.flatnonzero(np.diff(offsets) >= max(min_words, 1))
    word_counts = np.diff(offsets)[eligible_rows]
    max_edits = (word_counts * edit_share + 1e-9).astype(np.int64)
    patterns = (
        words[spans(offsets[eligible_rows], word_counts)],
        lengths_to_offsets(word_counts),
        max_edits,
    )
    item_ids = items["item_id"].combine_chunks().take(eligible_rows)
    broadcast_items = texts.sparkSession.sparkContext.broadcast((item_ids, patterns))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = broadcast_items.value[0]
        index = PieceIndex(*broadcast_items.value[1])
        for batch in slice_text_batches(batches):
            if matches := index.search(*_words(batch["text"])):
                row_idx, item_idx, edits, end_words = np.array(matches).T.copy()
                leaks = {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "text_hash": batch["text_hash"].take(row_idx),
                    "item_id": ids.take(item_idx),
                    "item_words": index.sizes[item_idx],
                    "edits": edits,
                    "end_word": end_words,
                }
                yield pa.record_batch(leaks)

    block_leaks = materialize(texts.mapInArrow(search_partition, LEAKS))
    broadcast_items.unpersist()
    return block_leaks


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    edit_share: float = 0.25,
    min_words: int = 5,
) -> DataFrame:
    """Return a row per document (``doc_id, text``) and benchmark item (``item_id, text``) in it.

    Texts are compared word by word, ignoring case and punctuation. An item has leaked if its
    word-level edit distance (insertions, deletions and substitutions) to some span of a document is
    at most ``edit_share`` times its word count, rounded down. There are no false negatives.
    ``edits`` is the minimum distance, ``end_word`` is the exclusive end offset in words of the first
    span at that distance, and ``text_hash`` distinguishes rows that share an id.

    Documents are never shuffled. The benchmark's size is computed, and it is broadcast in blocks of
    about ``BLOCK_BYTES``, with one scan of the documents per block.

    Null texts are treated as empty. Items with fewer than ``min_words`` words, such as "yes", are
    too short to indicate contamination and never match. Null ids are passed through. Benchmark
    items are deduplicated, but documents are not. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if not 0 <= edit_share < 1:
        raise ValueError("edit_share must be at least 0 and less than 1")
    texts = documents.select(
        id_column("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        clean_text_column().alias("text"),
    )
    items = benchmark.select(
        id_column("item_id"), clean_text_column().alias("text")
    ).distinct()
    num_blocks = num_partitions_for(
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0], BLOCK_BYTES
    )
    block_id = hash_partition_id(num_blocks, "item_id", "text")
    leaks_by_block = [
        _search_block(
            texts, items.filter(block_id == i).toArrow(), edit_share, min_words
        )
        for i in range(num_blocks)
    ]
    return reduce(DataFrame.unionByName, leaks_by_block)


def _row_key(documents: DataFrame) -> Column:
    return F.struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(documents["text"]).alias("text_hash"),
    )


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, match count (``n_items``) and closest item."""
    leaks_by_document = leaks.distinct().groupBy(
        F.struct("doc_id", "text_hash").alias("row")
    )
    leak_stats = leaks_by_document.agg(
        F.count("*").alias("n_items"),
        F.min(F.struct("edits", "item_id")).alias("closest"),
    )
    document_keys = documents.select(_row_key(documents).alias("row"))
    return document_keys.join(leak_stats, "row", "left").select(
        "row.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.edits",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` that have no leaks, keeping all columns."""
    contaminated_keys = as_key_set(
        leaks.select(F.struct("doc_id", "text_hash").alias("row")).distinct()
    )
    return documents.join(
        contaminated_keys, _row_key(documents) == contaminated_keys["row"], "left_anti"
    )
