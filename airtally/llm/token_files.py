"""Read and write compact binary files of token ids, sorted by ``doc_id``.

Token ids are replaced by their corpus-wide frequency rank and encoded with Stream VByte, so the 256
most frequent tokens take one byte each. An output directory contains:

- ``vocabulary``: Parquet with ``rank, token_id, uses``.
- ``manifest``: Parquet with one row per file, where ``start`` is the file's global token offset.
- ``tokens-NNNNN.svb``: a sequence of blocks. Documents never span blocks.

Blocks are little-endian. The header has the magic bytes ``SVB1`` and four uint32 fields: document
count, token count, data size in bytes, and the CRC-32 of the body. The body has arrays of document
ids (int64), document lengths (uint32) and null flags for the ids (one byte each), followed by the
control bytes and the data bytes.
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.llm import stream_vbyte
from airtally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_row_ranges,
    rebatch_by_text_size,
)
from airtally.llm.columns import id_column, clean_text_column
from airtally.llm.shards import (
    repartition_manifest,
    resolve_folder_uri,
    new_file,
    new_shard_folder,
    open_file,
    read_manifest,
    write_manifest,
)
from airtally.llm.shuffling import KeyRanges, repartition_by_part
from airtally.llm.tokenizing import TEXT_BYTES_AT_ONCE, Encoder, broadcast_encoder
from airtally.sources.folders import materialize

_FILES_SCHEMA = "part int, file string, documents bigint, n_tokens bigint, bytes bigint"
MANIFEST_SCHEMA = f"{_FILES_SCHEMA}, start bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
BLOCK_TOKENS = 2**16

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class CorruptTokenFileError(ValueError):
    """Raised when a token file does not match its checksums or its manifest entry."""


def _encode_block(
    doc_ids: pa.ChunkedArray, lengths: np.ndarray, ranks: np.ndarray
) -> bytes:
    control, data = stream_vbyte.encode(ranks)
    ids = np.asarray(doc_ids.fill_null(0), "<i8")
    is_null = np.asarray(doc_ids.is_null())
    body = b"".join([ids, lengths.astype("<u4"), is_null, control, data])
    return (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(lengths),
            len(ranks),
            len(data),
            zlib.crc32(body),
        )
        + body
    )


def _read_blocks(
    stream: pa.NativeFile,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Validate each block and yield its document ids, offsets and token ranks."""
    while len(header := stream.read(_HEADER_BYTES)) == _HEADER_BYTES:
        magic, num_docs, num_tokens, data_size, checksum = struct.unpack(
            _HEADER_FORMAT, header
        )
        sizes = [
            8 * num_docs,
            4 * num_docs,
            num_docs,
            stream_vbyte.control_size(num_tokens),
        ]
        if (
            magic != _MAGIC
            or zlib.crc32(body := stream.read(sum(sizes) + data_size)) != checksum
        ):
            raise CorruptTokenFileError("a block was altered or cut short")
        ids, lengths, is_null, *encoded = np.split(
            np.frombuffer(body, np.uint8), np.cumsum(sizes)
        )
        doc_ids = pa.array(ids.view("<i8"), mask=is_null.view(bool))
        yield doc_ids, lengths_to_offsets(lengths.view("<u4")), stream_vbyte.decode(
            *encoded, num_tokens
        )


def _build_vocabulary(
    texts: DataFrame, get_encoder: Callable[[], Encoder], end_id: int
) -> pa.Table:
    """Rank observed token ids by descending frequency.

    The result size is bounded by the tokenizer's vocabulary size.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(max(get_encoder().id_count, end_id + 1), np.int64)
        for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
            batch_counts = get_encoder().count(batch["text"], end_id)
            counts[: len(batch_counts)] += batch_counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token_id bigint, uses bigint"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    ranked = totals.sort_by([("uses", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    *,
    end_id: int = 0,
    range_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into a new directory of token files and return its manifest.

    The first pass counts token frequencies. The second range-partitions and sorts the texts by
    ``doc_id``, then streams each partition to a file. Partitions hold about ``range_bytes``, or
    more for large tables. Every document ends with ``end_id``.

    Every row is written in full, and other columns are ignored. Null or empty text encodes to just
    ``end_id``. Null document ids sort first, and duplicate ids are ordered by text. Empty input
    produces no token files.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file)
    texts = documents.select(id_column("doc_id"), clean_text_column().alias("text"))

    with new_shard_folder(spark, folder) as staging_dir:
        sizes = materialize(
            texts.select("doc_id", F.octet_length("text").alias("size"))
        )
        ranges = KeyRanges.balanced(sizes, "doc_id", F.col("size") + 16, range_bytes)
        vocabulary = _build_vocabulary(texts, get_encoder, end_id)
        token_ids = vocabulary["token_id"].to_numpy()
        id_to_rank = np.zeros(token_ids.max(initial=0) + 1, np.uint32)
        id_to_rank[token_ids] = np.arange(len(token_ids))
        uri = resolve_folder_uri(spark, staging_dir)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            name = f"tokens-{first_batch['part'][0].as_py():05d}.svb"
            totals = {"documents": 0, "n_tokens": 0, "bytes": 0}
            with new_file(uri, name) as stream:
                for batch in rebatch_by_text_size(
                    chain([first_batch], batches), TEXT_BYTES_AT_ONCE
                ):
                    ids, offsets = get_encoder().encode(batch["text"], end_id)
                    for start, stop in iter_row_ranges(offsets, BLOCK_TOKENS):
                        ranks = id_to_rank.take(ids[offsets[start] : offsets[stop]])
                        lengths = np.diff(offsets[start : stop + 1])
                        block = _encode_block(
                            batch["doc_id"][start:stop], lengths, ranks
                        )
                        totals["bytes"] += stream.write(block)
                    totals["documents"] += len(batch)
                    totals["n_tokens"] += len(ids)
            entry = {key: [value] for key, value in {"file": name, **totals}.items()}
            yield pa.record_batch({"part": first_batch["part"][:1], **entry})

        partitioned = repartition_by_part(
            texts.withColumn("part", ranges.part("doc_id")), len(ranges)
        )
        files = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_shard, _FILES_SCHEMA
        )
        # There is one file per range, so this unpartitioned window has a bounded number of rows.
        running_total = F.sum("n_tokens").over(Window.orderBy("part"))
        write_manifest(
            files.withColumn("start", running_total - F.col("n_tokens")), staging_dir
        )
        spark.createDataFrame(vocabulary).coalesce(1).write.parquet(
            f"{staging_dir}/vocabulary"
        )
    return read_manifest(spark, folder, MANIFEST_SCHEMA)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory written by ``write_token_files``, returning one row per document.

    ``ids`` holds the document's ``n_tokens`` token ids as little-endian uint32, and ``start`` is
    its global token offset. A corrupt file fails the job.
    """
    uri = resolve_folder_uri(spark, folder)
    vocabulary = spark.read.schema("rank bigint, token_id bigint").parquet(
        f"{folder}/vocabulary"
    )
    token_ids = np.asarray(vocabulary.toArrow().sort_by("rank")["token_id"], "<u4")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with open_file(uri, entry["file"]) as stream:
                for doc_ids, offsets, ranks in _read_blocks(stream):
                    columns = {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(token_ids.take(ranks), offsets),
                    }
                    yield pa.record_batch(columns)
                    start += len(ranks)
            if start != entry["start"] + entry["n_tokens"]:
                raise CorruptTokenFileError(
                    f"{entry['file']} does not hold the ids in the manifest"
                )

    manifest = read_manifest(spark, folder, MANIFEST_SCHEMA)
    return repartition_manifest(manifest).mapInArrow(read_shards, DOCUMENTS_SCHEMA)
