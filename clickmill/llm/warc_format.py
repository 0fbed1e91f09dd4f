"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_MAX_LINE_BYTES = 1024**2
_MAX_BLOCK_BYTES = 2**31 - 1


class WarcFormatError(ValueError):
    """Raised when a WARC record or file is malformed."""


class Segment(NamedTuple):
    """One segment of a record's content block. Only the last segment sets ``total_length``."""

    number: int | None
    total_length: int | None
    block: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            b"\r\n\r\n",
        ]
    )


def integer(value: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing or invalid."""
    return (
        int(value)
        if value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
        else None
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("no record starts where one should")
        fields, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        length = integer(fields.get("content-length"))
        if length is None or not 0 <= length <= _MAX_BLOCK_BYTES:
            raise WarcFormatError("a record has no usable length")
        block = stream.read(length)
        if len(block) < length:
            raise WarcFormatError("the file ends within a record")
        yield fields, block


def join_segments(segments: Iterable[Segment]) -> bytes:
    """Reassemble a content block from segments, which may be out of order or duplicated."""
    sorted_segments = sorted(set(segments), key=lambda segment: segment.number or 0)
    numbers = [segment.number for segment in sorted_segments]
    if len(set(numbers)) < len(numbers):
        raise WarcFormatError("segments of one number differ")
    if (
        numbers != list(range(1, len(numbers) + 1))
        or sorted_segments[-1].total_length is None
    ):
        raise WarcFormatError("a segment is missing")
    block = b"".join(segment.block for segment in sorted_segments)
    if len(block) != sorted_segments[-1].total_length:
        raise WarcFormatError("the segments do not add up to their total length")
    return block


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload using HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunk sizes, chunk extensions and trailers."""
    header_end = _HEAD_END.search(message)
    if not header_end:
        raise WarcFormatError("the HTTP header does not end")
    offset = header_end.end()
    if not _CHUNKED.search(message, 0, offset):
        return message[offset:]
    chunks = []
    while size_line := _CHUNK_SIZE.match(message, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        line_end = _LINE_END.match(message, min(start + size, len(message)))
        if not line_end:
            break
        chunks.append(message[start : start + size])
        offset = line_end.end()
    raise WarcFormatError("the chunked body is malformed")
