"""Serialise and parse WARC 1.1 records (ISO 28500) for web pages."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Constants defined by the WARC specification.
VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PLACEHOLDER_URL = "about:blank"


class CorruptArchiveError(ValueError):
    """Raised when an archive fails length, digest or manifest validation."""


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _encode_uri(url: str | None) -> str:
    """Percent-encode whitespace, newlines and non-ASCII characters to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def _record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member with no timestamp, omitting null fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([VERSION, header.encode(), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, wbits=zlib.MAX_WBITS | 16)


def build_warcinfo_member(file_name: str, date: str, first_member: bytes) -> bytes:
    """Build a file's warcinfo record, deriving its id from the file name and the next record."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, _digest(first_member)),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: airtally\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_member(page: dict, duplicate_index: int, date: str) -> bytes:
    """Build a response record for a page, or a revisit record if it has an ``original``.

    ``page`` contains ``page_id, url, fingerprint, payload, original``; ``duplicate_index`` is the
    number of identical rows before it. A revisit retains the HTTP header, which gives the length
    of the full payload.
    """
    payload = page["payload"]
    original = page["original"]
    record_key = (
        page["page_id"],
        page["url"],
        page["fingerprint"],
        date,
        duplicate_index,
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*record_key),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    original_id = original["page_id"]
    original_url = original["url"]
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original_id, original_url, page["fingerprint"], date, 0
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original_url),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original_id,
    }
    return _build_gzip_member(fields, http_header)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and validated content block from a decompressed stream."""
    while version_line := stream.readline():
        if version_line != VERSION:
            raise CorruptArchiveError(f"a record starts with {version_line[:20]!r}")
        fields = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise CorruptArchiveError(
                f"the block of {fields['WARC-Record-ID']} was altered"
            )
        yield fields, block


def parse_page(fields: dict[str, str], block: bytes) -> dict:
    """Parse a response or revisit record into a page row."""
    http_header, _, payload = block.partition(BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"]
    if is_response and _digest(payload) != digest:
        raise CorruptArchiveError(
            f"the payload of {fields['WARC-Record-ID']} was altered"
        )
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_header.rpartition(b" ")[2])
        ),
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To"),
    }
