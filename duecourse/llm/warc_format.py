"""Encode and decode WARC 1.1 records and the ``.warc.zst`` file format.

A file starts with a skippable frame that contains its Zstandard dictionary. Each record is
compressed as a separate frame, which allows random access by offset.
"""

from __future__ import annotations

import re
import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator, Sequence
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import zstandard

# The magic number of the dictionary frame and the profile URI of a revisit record, as defined by
# the WARC specifications.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records require a target URI, so pages without a URL use this placeholder.
UNKNOWN_URL = "about:unknown"

_FRAME_HEADER_FORMAT = "<II"
_READ_CHUNK_BYTES = 1 << 14
_MIN_TRAINING_SAMPLES = 16


class Page(NamedTuple):
    """A page to encode. If ``refers_to`` is set, it is stored as a revisit with no payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    refers_to: int | None = None
    refers_to_url: str | None = None


class Record(NamedTuple):
    """A decoded record. A revisit has no ``payload`` but keeps the original's size and SHA-1."""

    record_type: str
    page_id: int | None
    url: str | None
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def encode_record(page: Page, date: str) -> bytes:
    """Serialize a page as a ``response`` or ``revisit`` record."""
    digest = b32encode(sha1(page.payload).digest()).decode()
    is_revisit = page.refers_to is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page.payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _build_record_id(page.page_id, page.url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(
                page.refers_to, page.refers_to_url, digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page.refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page.refers_to,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def decode_record(data: bytes) -> Record:
    """Parse a record written by ``encode_record``, verifying the payload digest of a response."""
    fields, body = _parse_headers(data)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return Record(
        record_type=fields["WARC-Type"],
        page_id=page_id and int(page_id),
        url=(
            None
            if fields["WARC-Target-URI"] == UNKNOWN_URL
            else fields["WARC-Target-URI"]
        ),
        refers_to=refers_to and int(refers_to),
        payload_bytes=(
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        payload_digest=digest.hex(),
        payload=None if is_revisit else payload,
    )


def train_dictionary(
    records: Sequence[bytes], max_bytes: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary of at most ``max_bytes`` bytes.

    The trainer needs a minimum number of samples, so records are repeated if there are too few.
    """
    samples = list(records) * -(-_MIN_TRAINING_SAMPLES // len(records))
    return zstandard.train_dictionary(max_bytes, samples, k=200, d=8, split_point=1.0)


def encode_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Compress the dictionary and wrap it in the skippable frame that starts a file."""
    content = zstandard.compress(dictionary.as_bytes())
    return (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(content))
        + content
    )


def read_dictionary(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read a file's dictionary frame and return a decompressor for its records."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, stream.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not open with a dictionary")
    content = stream.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records in order, holding one in memory at a time. Raise on a truncated frame."""
    decompressor = read_dictionary(stream)
    buffer = stream.read(_READ_CHUNK_BYTES)
    while buffer:
        frame_decompressor = decompressor.decompressobj()
        parts = [frame_decompressor.decompress(buffer)]
        while not frame_decompressor.eof:
            if not (chunk := stream.read(_READ_CHUNK_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame_decompressor.decompress(chunk))
        yield decode_record(b"".join(parts))
        buffer = frame_decompressor.unused_data or stream.read(_READ_CHUNK_BYTES)


def _encode_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _encode_target_uri(url: str | None) -> str:
    if url is None:
        return UNKNOWN_URL
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _build_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"
