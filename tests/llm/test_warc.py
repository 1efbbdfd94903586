import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from airtally.llm.shards import new_file
from airtally.llm.warc import read_warc, write_warc
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_TEXTS, sort_rows, make_random_text, table

LISTING_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
# Synthetic pages, including one that attempts WARC header and record injection.
PAGES = [
    *(
        (n, f"http://a.example/{n}", make_random_text(n % 40, 200))
        for n in range(100, 220)
    ),
    *((n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((n, "http://b.example/", "x" * 999) for n in (20, 21)),
    *((n, "http://c.example/", "é" * 500) for n in (None, -5, 22, 22, 23, 23)),
    (
        24,
        "http://d.example/ü \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nA: 1\r\n\r\n",
    ),
    (24, "", make_random_text("long", 200_000)),
]
SMALL_FILE_OPTIONS = {"file_bytes": 8_000, "range_bytes": 60_000}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_warc(table(spark, "pages", PAGES), str(archive_dir), **SMALL_FILE_OPTIONS)
    return archive_dir


def read_warc_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_pages_round_trip_and_revisits_reference_original_response(spark, archive):
    records = read_warc(spark, str(archive)).collect()
    expected = brute_force.reference_warc_listing(
        (page_id, html) for page_id, _, html in PAGES
    )
    assert sort_rows(
        tuple(row[name] for name in LISTING_COLUMNS) for row in records
    ) == sort_rows(expected)
    records_by_id = {row.record_id: row for row in records}
    assert len(records_by_id) == len(PAGES)
    restored = [
        (row.page_id, records_by_id[row.refers_to_record or row.record_id].payload)
        for row in records
    ]
    assert sort_rows(restored) == sort_rows(
        (n, (html or "").encode()) for n, _, html in PAGES
    )


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    manifest = spark.read.parquet(f"{archive}/manifest").orderBy("file").collect()
    files = read_warc_bytes(archive)
    assert [entry.file for entry in manifest] == list(files)
    assert len(files) > len({entry.part for entry in manifest}) > 2
    page_ids = []
    for entry in manifest:
        data = files[entry.file]
        assert (entry.bytes, entry.sha256) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        assert len(data) <= SMALL_FILE_OPTIONS["file_bytes"] or entry.records == 1
        lines = gzip.decompress(data).split(b"\r\n")
        assert lines[:2] == [b"WARC/1.1", b"WARC-Type: warcinfo"]
        page_ids += [
            int(line.split()[1]) for line in lines if line.startswith(b"WARC-Page-ID")
        ]
    assert page_ids == sorted(page_id for page_id, _, _ in PAGES if page_id is not None)
    assert not list(archive.glob(".*.open"))


def test_output_bytes_are_independent_of_input_order_and_partitioning(
    spark, archive, tmp_path
):
    write_warc(
        table(spark, "pages", PAGES[::-1]).repartition(5),
        f"{tmp_path}/again",
        **SMALL_FILE_OPTIONS,
    )
    assert read_warc_bytes(tmp_path / "again") == read_warc_bytes(archive)


def test_completed_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_warc(table(spark, "pages", []), str(archive))


def test_shard_write_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(InterruptedError), new_file(
        tmp_path.as_uri(), "shard"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with new_file(tmp_path.as_uri(), "shard") as stream:
            stream.write(b"whole")
    assert (tmp_path / "shard").read_bytes() == b"whole"


def test_detects_corrupted_payload(spark, tmp_path):
    write_warc(table(spark, "pages", [(1, None, "<p>true</p>")]), f"{tmp_path}/out")
    (path,) = (tmp_path / "out").glob("*.warc.gz")
    # Corrupt the payload while keeping the gzip stream valid.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"true", b"fake"))
    )
    with pytest.raises(PythonException, match="was altered"):
        read_warc(spark, f"{tmp_path}/out").collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(table(spark, "pages", []), f"{tmp_path}/out").count() == 0
    assert read_warc(spark, f"{tmp_path}/out").count() == 0
