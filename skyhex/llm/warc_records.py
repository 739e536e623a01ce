"""Single WARC 1.1 records, each a gzip member of its own so that it can be read alone."""

import base64
import gzip
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
# Some servers end their header lines with a bare line feed.
_HEADER_END = re.compile(rb"\n\r?\n")
_GZIP_LEVEL = 3
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_READ_BYTES = 64 << 10


class Record(NamedTuple):
    """A WARC response or revisit record.

    A revisit has no ``payload``; its size and digest are those of the response it refers to.
    """

    page_id: int
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def build_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None
) -> Record:
    digest = hashlib.sha1(payload).hexdigest()
    if refers_to is None:
        return Record(page_id, url, "response", None, len(payload), digest, payload)
    return Record(page_id, url, "revisit", refers_to, len(payload), digest, None)


def encode_record(record: Record, crawl_id: uuid.UUID, date: str) -> bytes:
    """Serialize a record as a gzip member.

    Whitespace, control and non-ASCII characters in the URL are percent-encoded.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(crawl_id, record.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": record.url and quote(record.url, safe=string.punctuation),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(record.payload_digest)),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(crawl_id, record.refers_to)
        fields["Refers-To-Page-ID"] = record.refers_to
    return gzip.compress(
        _encode_header("WARC/1.1", fields) + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def decode_record(member: bytes) -> Record | None:
    """Decode a gzip member, raising an error if it is corrupt or its block digest is wrong."""
    return _parse_record(gzip.decompress(member))


def scan_records(file: BinaryIO) -> Iterator[tuple[Record, int, int]]:
    """Yield each response and revisit with its offset and length, buffering one at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError(f"The record at byte {offset} is cut off.")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        length -= len(buffer)
        if record := _parse_record(b"".join(parts)):
            yield record, offset, length
        offset += length


def _parse_record(data: bytes) -> Record | None:
    """Parse a response or revisit from any crawler; return None for other record types."""
    fields, body = _split_header(data)
    record_id = fields["warc-record-id"]
    block_size = int(fields["content-length"])
    if len(body) < block_size or body[block_size:].strip():
        raise ValueError(f"Record {record_id} does not fill a gzip member of its own.")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    block = body[:block_size]
    if _parse_sha1_digest(fields.get("warc-block-digest")) not in (
        None,
        hashlib.sha1(block).hexdigest(),
    ):
        raise ValueError(f"Record {record_id} does not match its digest.")

    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_header(block) if is_http else ({}, block)
    page_id = _page_id(fields.get("page-id"), record_id)
    url = fields.get("warc-target-uri")
    if url and data.startswith(b"WARC/1.0"):
        url = url.removeprefix("<").removesuffix(">")
    if fields["warc-type"] == "response":
        return build_record(page_id, url, payload, None)
    refers_to = _page_id(fields.get("refers-to-page-id"), fields.get("warc-refers-to"))
    content_length = http_headers.get("content-length", "")
    payload_bytes = int(content_length) if content_length.isdecimal() else None
    digest = _parse_sha1_digest(fields.get("warc-payload-digest"))
    return Record(page_id, url, "revisit", refers_to, payload_bytes, digest, None)


def _page_id(explicit_id: str | None, record_id: str | None) -> int | None:
    """Return the explicit page ID, falling back to a 64-bit hash of the record ID."""
    if explicit_id:
        return int(explicit_id)
    if record_id:
        return int.from_bytes(
            hashlib.sha1(record_id.encode()).digest()[:8], signed=True
        )
    return None


def _record_id(crawl_id: uuid.UUID, page_id: int) -> str:
    return f"<{uuid.uuid5(crawl_id, str(page_id)).urn}>"


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _parse_sha1_digest(header_value: str | None) -> str | None:
    """Convert a Base32 or hex ``sha1:`` digest to plain hex; return None for other algorithms."""
    algorithm, _, digest = (header_value or "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        digest if len(digest) == 40 else base64.b32decode(digest, casefold=True).hex()
    )


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body."""
    header, *body = _HEADER_END.split(data, maxsplit=1)
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, b"".join(body)
