"""Read and write sharded WARC archives with deterministic, byte-identical output."""

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.llm.arrays import SLICE_BYTES
from airtally.llm.columns import text_digest, id_column, clean_text_column
from airtally.llm.shards import (
    repartition_manifest,
    resolve_folder_uri,
    new_file,
    new_shard_folder,
    open_file,
    read_manifest,
    write_manifest,
)
from airtally.llm.shuffling import KeyRanges, repartition_and_join, salted_join
from airtally.llm.warc_records import (
    CorruptArchiveError,
    build_warcinfo_member,
    build_page_member,
    parse_page,
    read_records,
)
from airtally.sources.folders import materialize

MANIFEST_SCHEMA = (
    "part int, file string, records bigint, bytes bigint, sha256 string, "
    "first_page_id bigint, last_page_id bigint"
)
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, payload binary, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_record string, "
    "file string"
)
_HEADER_BYTES = 500
_ROWS_PER_BATCH = 256


def _find_revisits(page_metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, fingerprint, original`` for pages duplicating a higher-id page's payload."""
    candidates = page_metadata.where(F.col("size") >= min_bytes)
    originals = (
        candidates.groupBy("fingerprint")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    duplicates = salted_join(
        candidates.select("page_id", "fingerprint"), originals, "fingerprint", "page_id"
    )
    return duplicates.where("NOT page_id <=> original.page_id").distinct()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _members(pages: Iterable[dict], date: str) -> Iterator[tuple[int | None, bytes]]:
    for _, identical_rows in groupby(
        pages, itemgetter("page_id", "fingerprint", "url")
    ):
        for duplicate_index, page in enumerate(identical_rows):
            yield page["page_id"], build_page_member(page, duplicate_index, date)


def _write_rolling_files(
    members: Iterator[tuple[int | None, bytes]],
    uri: str,
    partition_id: int,
    file_bytes: int,
    date: str,
) -> Iterator[dict]:
    """Write gzip members to numbered files, rolling over at ``file_bytes``; yield manifest rows."""
    page_id, member = next(members)
    for file_index in count():
        file_name = f"pages-{partition_id:05d}-{file_index:05d}.warc.gz"
        warcinfo = build_warcinfo_member(file_name, date, member)
        entry = {
            "file": file_name,
            "records": 0,
            "bytes": len(warcinfo),
            "first_page_id": page_id,
        }
        checksum = hashlib.sha256(warcinfo)
        with new_file(uri, file_name) as stream:
            stream.write(warcinfo)
            while member and (
                entry["bytes"] + len(member) <= file_bytes or not entry["records"]
            ):
                stream.write(member)
                checksum.update(member)
                entry["records"] += 1
                entry["bytes"] += len(member)
                entry["last_page_id"] = page_id
                page_id, member = next(members, (None, None))
        yield {**entry, "part": partition_id, "sha256": checksum.hexdigest()}
        if not member:
            return


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    file_bytes: int = 128 * 2**20,
    range_bytes: int = 16 * 2**20,
    revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``page_id, url, html`` rows as WARC files in a new folder and return the manifest.

    Pages are range-partitioned and sorted by ``page_id``, with about ``range_bytes`` per range
    (more for large tables). One task streams each range, rolling over to a new file before the
    compressed size would exceed ``file_bytes``; an oversized record gets its own file. Ranges,
    record ids and digests derive from the data, and every record uses ``date``, so the output is
    byte-identical regardless of input partitioning or retries. Payloads of at least
    ``revisit_bytes`` are deduplicated: the page with the highest id is stored as a response and
    the others as revisit records that refer to it.

    Every row produces a record, and extra columns are ignored. Null html becomes an empty payload,
    a null or empty url becomes ``about:blank``, and null ids sort first. Rows tied for the highest
    id are all stored as responses. Empty input produces an empty manifest and no files.
    """
    spark = pages.sparkSession
    payload = clean_text_column("html").cast("binary")
    payloads = pages.select(
        id_column("page_id"),
        clean_text_column("url").alias("url"),
        payload.alias("payload"),
        text_digest(payload).alias("fingerprint"),
    )
    page_metadata = materialize(
        payloads.withColumn("size", F.length("payload")).drop("payload")
    )
    ranges = KeyRanges.balanced(
        page_metadata, "page_id", F.col("size") + _HEADER_BYTES, range_bytes
    )
    sorted_pages = repartition_and_join(
        payloads.withColumn("part", ranges.part("page_id")),
        _find_revisits(page_metadata, revisit_bytes).withColumn(
            "part", ranges.part("page_id")
        ),
        len(ranges),
        keys=["page_id", "fingerprint"],
        then=["url"],
    )
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    with new_shard_folder(spark, folder) as staging_folder:
        uri = resolve_folder_uri(spark, staging_folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition_id, rows in groupby(_rows(batches), itemgetter("part")):
                entries = _write_rolling_files(
                    _members(rows, date), uri, partition_id, file_bytes, date
                )
                yield pa.RecordBatch.from_pylist(list(entries), schema)

        write_manifest(
            sorted_pages.mapInArrow(write_partition, MANIFEST_SCHEMA), staging_folder
        )
    return read_manifest(spark, folder, MANIFEST_SCHEMA)


def _read_file(uri: str, file_name: str, expected_records: int) -> Iterator[dict]:
    with open_file(uri, file_name) as compressed, gzip.GzipFile(
        fileobj=compressed, mode="rb"
    ) as stream:
        for fields, block in read_records(stream):
            if fields["WARC-Type"] != "warcinfo":
                expected_records -= 1
                yield {**parse_page(fields, block), "file": file_name}
    if expected_records:
        raise CorruptArchiveError(
            f"{file_name} does not hold the records in the manifest"
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by ``write_warc``, returning one ``RECORDS_SCHEMA`` row per page.

    Files are streamed, and a digest or record count mismatch fails the job. Revisit records have a
    null ``payload`` but include the length and hex SHA-1 of the original payload.
    """
    uri = resolve_folder_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in _rows(batches):
            for page in _read_file(uri, entry["file"], entry["records"]):
                buffer.append(page)
                buffered_bytes += page["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return repartition_manifest(
        read_manifest(spark, folder, MANIFEST_SCHEMA)
    ).mapInArrow(read_partition, RECORDS_SCHEMA)
