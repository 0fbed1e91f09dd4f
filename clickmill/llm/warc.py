"""Write web pages as WARC archives and read archives that may contain segmented records.

A record's segments can span multiple files, so they are shuffled by origin id for reassembly. Unsegmented
records are decoded in the task that reads them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import UUID, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.arrays import to_column_batches, rows_of
from clickmill.llm.files import create_file, create_output_folder, open_file
from clickmill.llm.runtime import Scratch, map_batches, estimate_partition_count, store
from clickmill.llm.warc_format import (
    WarcFormatError,
    Segment,
    encode_chunked,
    format_record,
    extract_http_payload,
    integer,
    join_segments,
    parse_records,
)
from clickmill.operators.joins import salted_lookup_join
from clickmill.sources.dataset import EXPORT_TIME
from clickmill.sources.folders import work_folder

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, "
    "n_segments int, payload binary, payload_digest string, error string"
)

_SEGMENT_SCHEMA = "origin string, number long, total_length long, block binary, fields map<string, string>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_INVALID_FIELD_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")
_GZIP_MAGIC = b"\x1f\x8b"
_TASK_BYTES = 128 * 1024**2


def _urn(record_id: UUID) -> str:
    return f"<urn:uuid:{record_id}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds for HTTP chunking, record segmentation and file rollover, plus the gzip compression level."""

    chunk_bytes: int = 8 * 1024
    segment_bytes: int = 32 * 1024
    file_bytes: int = 128 * 1024**2
    level: int = 3


def _format_page_records(
    page: tuple, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    record_id, original_id, page_id, url, digest, payload = page
    record_id = UUID(record_id, version=3)
    original_id = original_id and UUID(original_id, version=3)
    target_uri = _INVALID_FIELD_CHARS.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": target_uri}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _urn(record_id),
        **common_fields,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original_id:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _urn(original_id),
        }
        yield format_record(fields | revisit_fields, _HTTP_HEAD)
        return
    block = _HTTP_HEAD + encode_chunked(payload, layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    yield format_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None},
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _urn(uuid5(record_id, str(segment_number))),
            **common_fields,
            "WARC-Segment-Origin-ID": _urn(record_id),
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_fields, block[start : start + segment_bytes])


def _find_revisits(records: DataFrame) -> DataFrame:
    """Return ``(record, original)`` pairs mapping each duplicate to the record that will store its payload."""
    with Scratch() as scratch:
        digests = scratch.store(
            records.select("record", "page_id", "digest").distinct()
        )
        original_id = F.max(F.struct("page_id", "record"))["record"].alias("original")
        duplicates = (
            digests.groupBy("digest")
            .agg(original_id, F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        return store(
            salted_lookup_join(digests, duplicates, "digest")
            .filter("record != original")
            .select("record", "original")
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    revisit_from_bytes: int = 1000,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` to a new or empty folder and return the files written.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the largest ``page_id`` becomes the
    response and the others become revisits; null ids sort lowest. Null html is written as an empty payload, a
    missing URL as ``about:blank``, and exact duplicate rows as one record. Task retries write the same files.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    records = (
        pages.selectExpr(
            "CAST(page_id AS long) AS page_id",
            "make_valid_utf8(CAST(url AS string)) AS url",
            "CAST(coalesce(html, '') AS binary) AS payload",
        )
        .withColumn("digest", F.sha1("payload"))
        .withColumn("record", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    revisits = _find_revisits(records.filter(F.length("payload") >= revisit_from_bytes))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        raw_records = chain.from_iterable(
            _format_page_records(page, date, layout) for page in rows_of(batches)
        )
        gzip_members = (
            zlib.compress(record, layout.level, wbits=31) for record in raw_records
        )
        for file_number, first_member in zip(count(), gzip_members):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_number:04d}.warc.gz"
            with create_file(path) as stream:
                bytes_written = stream.write(first_member)
                while bytes_written < layout.file_bytes and (
                    member := next(gzip_members, None)
                ):
                    bytes_written += stream.write(member)
            yield [[path], [bytes_written]]

    ordered = (
        records.dropDuplicates(["record"])
        .join(revisits, "record", "left")
        .sortWithinPartitions("record")
    )
    output_records = ordered.select(
        "record", "original", "page_id", "url", "digest", "payload"
    )
    return store(map_batches(output_records, write_files, "path string, n_bytes long"))


def _read_records(path: str) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield ``(fields, block, None)`` per record, followed by one error tuple if the rest of the file is corrupt."""
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1024**2)
        try:
            for fields, block in parse_records(
                gzip.open(stream) if stream.peek(2)[:2] == _GZIP_MAGIC else stream
            ):
                yield fields, block, None
        except (WarcFormatError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            yield {}, b"", f"{path}: {exc}"


def _segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the origin id used to group a record's segments, or None for an unsegmented record."""
    if (
        "warc-segment-number" not in fields
        and fields.get("warc-type") != "continuation"
    ):
        return None
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id", "")


def _extract_payload(
    fields: dict[str, str], block: bytes
) -> tuple[bytes | None, str | None]:
    if fields.get("warc-type") == "revisit":
        return None, None
    payload = (
        extract_http_payload(block)
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
    sha1 = hashlib.sha1(payload).digest()
    expected_digest = fields.get("warc-payload-digest", "")
    # Some crawlers compute the digest over the transfer-encoded body, including chunk framing.
    if re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected_digest
    ) and expected_digest != _format_digest(sha1):
        if expected_digest != _format_digest(
            hashlib.sha1(block.partition(b"\r\n\r\n")[2]).digest()
        ):
            raise WarcFormatError("the payload does not match its digest")
    return payload, sha1.hex()


def _record_row(
    fields: dict[str, str], segments: list[Segment], error: str | None = None
) -> tuple:
    payload_and_digest = None, None
    try:
        payload_and_digest = (
            payload_and_digest
            if error
            else _extract_payload(fields, join_segments(segments))
        )
    except WarcFormatError as exc:
        error = str(exc)
    id_and_type = map(fields.get, ("warc-record-id", "warc-type"))
    references = map(fields.get, ("warc-target-uri", "warc-refers-to"))
    return (
        *id_and_type,
        integer(fields.get("page-id")),
        *references,
        len(segments),
        *payload_and_digest,
        error,
    )


def _whole_records(files: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return to_column_batches(
        _record_row(fields, [Segment(1, len(block), block)], error)
        for (path,) in rows_of(files)
        for fields, block, error in _read_records(path)
        if _segment_origin_id(fields) is None
    )


def _segments(files: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return to_column_batches(
        (
            origin_id,
            *(
                integer(fields.get(f"warc-segment-{name}"))
                for name in ("number", "total-length")
            ),
            block,
            fields,
        )
        for (path,) in rows_of(files)
        for fields, block, _ in _read_records(path)
        if (origin_id := _segment_origin_id(fields)) is not None
    )


def _reassembled(segments: Iterator[pa.RecordBatch]) -> Iterator[list]:
    def build_record(origin_id: str, rows: Iterator[tuple]) -> tuple:
        fields_by_segment = {
            Segment(number, total_length, block): fields
            for _, number, total_length, block, fields in rows
        }
        origin_fields = next(
            (
                dict(fields)
                for segment, fields in fields_by_segment.items()
                if segment.number == 1
            ),
            {},
        )
        return _record_row(
            origin_fields | {"warc-record-id": origin_id}, list(fields_by_segment)
        )

    return to_column_batches(
        build_record(origin_id, rows)
        for origin_id, rows in groupby(rows_of(segments), itemgetter(0))
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``.warc`` and ``.warc.gz`` files into one ``RECORD_SCHEMA`` row per record.

    Segments are grouped by origin id, ordered by number and validated against their total length.
    ``payload`` is the HTTP body without chunk framing, and null for revisits. A record with a missing or
    conflicting segment, a malformed body or a digest mismatch has an ``error`` instead of a payload. Each
    truncated or corrupt file also produces one error row. A task holds one record in memory at a time.
    """
    file_listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    n_files, total_bytes = file_listing.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    n_partitions = max(
        1, min(n_files, estimate_partition_count(spark, total_bytes, _TASK_BYTES))
    )
    files = file_listing.select("path").repartitionByRange(n_partitions, "path")
    segments = (
        map_batches(files, _segments, _SEGMENT_SCHEMA)
        .repartition("origin")
        .sortWithinPartitions("origin")
    )
    return map_batches(files, _whole_records, RECORD_SCHEMA).union(
        map_batches(segments, _reassembled, RECORD_SCHEMA)
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit with its full payload's size and SHA-1, and the page it refers to.

    These are null for a revisit whose response is not in ``records``. Corrupt records are retained with their error.
    """
    captures = records.filter(
        "record_type IN ('response', 'revisit') OR error IS NOT NULL"
    )
    captures = store(
        captures.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload", "url"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        captures.filter(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max(
                F.struct(
                    "payload_bytes",
                    "payload_digest",
                    F.col("page_id").alias("refers_to"),
                )
            ).alias("response")
        )
        .select("refers_to_record", "response.*")
    )
    revisits = captures.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = salted_lookup_join(revisits, responses, "refers_to_record", "left")
    return resolved.unionByName(
        captures.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "error",
    )


def run_warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the capture index."""
    folder = work_folder(spark, "archives").path
    write_archives(corpus.read_table(spark, data_dir, "pages"), folder, EXPORT_TIME)
    return index_captures(read_archives(spark, folder))
