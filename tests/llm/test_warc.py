"""Tests for WARC archives, using synthetic pages and deliberately corrupted records."""

import gzip
import io
from collections import defaultdict

import pytest

from clickmill.llm import warc
from clickmill.llm.warc_format import (
    WarcFormatError,
    format_record,
    extract_http_payload,
    parse_records,
)
from tests.builders import NOW, frame
from tests.llm.texts import TextGenerator, sort_nulls_first
from tests.support import assert_matches_statement, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string, digest string, record string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def test_query_matches_reference_sql(spark, sample_dir):
    captures = warc.run_warc_round_trip(spark, sample_dir).drop("n_segments", "error")
    assert_matches_statement(captures, "warc_round_trip", sample_dir)


def test_reassembles_segments_across_files_and_resolves_revisit_records(
    spark, tmp_path
):
    long_text = TextGenerator().prose(3000)
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    warc_like_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    pages = [
        (1, "https://a.example/ b\r\nX: y", long_text),
        (2, None, long_text),
        (None, "", long_text),
        (3, "u", None),
        (4, "u", ""),
    ]
    pages += [
        (5, "u", at_threshold),
        (6, "u", at_threshold),
        (7, "u", below_threshold),
        (8, "u", below_threshold),
        (9, "u", warc_like_text),
    ]
    layout = warc.ArchiveLayout(chunk_bytes=70, segment_bytes=500, file_bytes=2000)
    manifest_df = warc.write_archives(
        frame(spark, pages * 2, PAGES_SCHEMA).repartition(3),
        str(tmp_path),
        NOW,
        layout=layout,
    )

    files_by_origin = defaultdict(set)
    for file in tmp_path.glob("*.warc.gz"):
        for headers, _ in parse_records(io.BytesIO(gzip.decompress(file.read_bytes()))):
            files_by_origin[headers.get("warc-segment-origin-id")].add(file)
    assert manifest_df.count() == len(set.union(*files_by_origin.values()))
    assert (
        max(len(files) for origin_id, files in files_by_origin.items() if origin_id) > 3
    )

    records = warc.read_archives(spark, str(tmp_path))
    expected_responses = [
        (page_id, (html or "").encode())
        for page_id, _, html in pages
        if page_id not in (None, 1, 5)
    ]
    assert (
        collect_sorted_tuples(
            records.filter("record_type = 'response'")["page_id", "payload"]
        )
        == expected_responses
    )
    assert collect_sorted_tuples(
        warc.index_captures(records)["page_id", "payload_bytes", "refers_to", "error"]
    ) == sort_nulls_first(
        (page_id, len((html or "").encode()), {None: 2, 1: 2, 5: 6}.get(page_id), None)
        for page_id, _, html in pages
    )


def test_reports_corrupt_records_without_affecting_valid_ones(spark, tmp_path):
    def build_segment(origin_id, number, block, total_length=None, **extra_headers):
        id_headers = (
            {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
            if number == 1
            else {"WARC-Segment-Origin-ID": origin_id}
        )
        segment_headers = {
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total_length,
        }
        return format_record(id_headers | segment_headers | extra_headers, block)

    cases = {
        "shuffled": [
            (10, b"j", 10),
            *((number, b"x") for number in (9, 1, 2, 3, 3, 4, 5, 6, 7, 8)),
        ],
        "gap": [(1, b"a"), (3, b"c", 2)],
        "headless": [(2, b"b", 1)],
        "open": [(1, b"a"), (2, b"b")],
        "short": [(1, b"a"), (2, b"b", 3)],
        "torn": [(1, b"a"), (2, b"b", 2), (2, b"c", 2)],
    }
    records = [
        build_segment(origin_id, *args)
        for origin_id, segments in cases.items()
        for args in segments
    ]
    records.append(
        build_segment(
            "altered", 1, b"a", 1, **{"WARC-Payload-Digest": "sha1:" + "A" * 32}
        )
    )
    archive_dir = tmp_path / "odd name 100%"
    archive_dir.mkdir()
    (archive_dir / ".left-by-a-lost-task.warc").write_bytes(b"WARC/1.1")
    (archive_dir / "plain.warc").write_bytes(b"".join(records[::2]))
    (archive_dir / "cut.warc.gz").write_bytes(
        gzip.compress(
            b"".join(records[1::2]) + build_segment("lost", 1, b"x" * 99)[:-50]
        )
    )

    (_, _, truncation_error), *actual = collect_sorted_tuples(
        warc.read_archives(spark, str(archive_dir))["record_id", "payload", "error"]
    )
    assert truncation_error.endswith("cut.warc.gz: the file ends within a record")
    assert actual == [
        ("altered", None, "the payload does not match its digest"),
        *(
            (origin_id, None, "a segment is missing")
            for origin_id in ("gap", "headless", "open")
        ),
        ("short", None, "the segments do not add up to their total length"),
        ("shuffled", b"xxxxxxxxxj", None),
        ("torn", None, "segments of one number differ"),
    ]


def test_payload_excludes_chunk_extensions_and_trailers():
    body = b"A;name=value\r\n0123\r\n6789\r\n1\nx\n000\r\nExpires: never\r\n\r\n"
    assert extract_http_payload(CHUNKED_RESPONSE_HEADER + body) == b"0123\r\n6789x"
    assert (
        extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\nTransfer-Encoding: chunked")
        == b"Transfer-Encoding: chunked"
    )
    for body in (b"", b"5\r\nabc", b"1\r\nab\r\n0\r\n\r\n", b"-1\r\n", b"1\r\na\r\n"):
        with pytest.raises(WarcFormatError):
            extract_http_payload(CHUNKED_RESPONSE_HEADER + body)


def test_empty_input_produces_no_files_or_captures(spark, tmp_path):
    assert warc.write_archives(
        frame(spark, [], PAGES_SCHEMA), str(tmp_path), NOW
    ).isEmpty()
    assert warc.index_captures(warc.read_archives(spark, str(tmp_path))).isEmpty()
