"""Test Avro encoding and decoding against Spark's bundled Apache Avro library. Corrupt frames are synthetic."""

import math
import struct
from itertools import chain
from random import Random

import pytest

from clickmill.model import CLICKS, CONVERSIONS, FRAME_SCHEMA, REGISTRATIONS
from clickmill.plans import frames, schemas
from clickmill.plans.scores import run_conversion_value_score
from clickmill.sources.dataset import Dataset
from clickmill.sources.tables import QUARANTINED_FRAMES
from tests.builders import at, click, frame, registration
from tests.support import parse_json_object, rows_of, collect_sorted_tuples

HEADER = bytes([0, 0, 0, 0, 1])
VALID_AVRO_VALUES = {
    "user_agent": "Agent",
    "device_type": "mobile",
    "page_load_time": 1.5,
    "bounce": False,
}


@pytest.fixture(scope="module")
def library_frame(spark):
    """Return a reference encoder that serializes a record with the Java Avro library."""
    encoder_factory = spark._jvm.org.apache.avro.io.EncoderFactory.get()
    new_buffer = spark._jvm.java.io.ByteArrayOutputStream

    def encode(record, kind=CLICKS):
        buffer = new_buffer()
        encoder = encoder_factory.directBinaryEncoder(buffer, None)
        for field in schemas.get_avro_fields(kind):
            value = record.get(field.name)
            if field.nullable:
                encoder.writeIndex(int(value is not None))
            if value is None:
                continue
            if field.symbols:
                encoder.writeEnum(field.symbols.index(value))
            elif field.type == "map":
                encoder.setItemCount(len(value))
                for text in chain(*dict(value).items()):
                    encoder.writeString(text)
                encoder.writeMapEnd()
            else:
                getattr(encoder, f"write{field.type.title()}")(
                    float(value) if field.type == "float" else value
                )
        return bytes([0, 0, 0, 0, schemas.SCHEMA_IDS[kind]]) + bytes(
            buffer.toByteArray()
        )

    return encode


def to_avro_record(row):
    return {
        **row,
        "timestamp": row["ts"].isoformat(timespec="microseconds"),
        "schema_version": "1.0",
    }


def make_edge_case_clicks():
    rng = Random(5)
    floats = [
        0.0,
        -0.0,
        0.1,
        1e-46,
        1e-45,
        1e-39,
        1e39,
        -math.inf,
        math.nan,
        1 - 1e-9,
        3.4028235e38,
    ]
    floats += [2.0**power for power in range(-149, 128, 3)] + list(
        struct.unpack("<40f", rng.randbytes(160))
    )
    overrides = [{"page_load_time": value, "scroll_depth": value} for value in floats]
    overrides += [{"referrer": "é" * size} for size in (0, 31, 32, 4095, 4096, 600_000)]
    overrides += [
        {"site_id": value} for value in (0, -1, 63, 64, -65, 2**63 - 1, -(2**63))
    ]
    overrides += [
        {"session_duration": value, "bounce": True} for value in (-(2**31), 2**31 - 1)
    ]
    overrides += [
        {"ts": at(microseconds=10), "city": "\U0001f600\0", "page_type": "community"}
    ]
    return [
        click(i, **{**VALID_AVRO_VALUES, **override})
        for i, override in enumerate(overrides)
    ]


def decode_to_rows(spark, raw_frames, kind=CLICKS):
    frames_df = frame(
        spark,
        [
            {"log_offset": offset, "frame": data}
            for offset, data in enumerate(raw_frames)
        ],
        FRAME_SCHEMA,
    )
    return rows_of(
        frames.decode_frames(frames_df, kind).withColumnRenamed(
            "timestamp_text", "timestamp"
        )
    )


def test_edge_case_clicks_match_reference_encoding_and_round_trip(spark, library_frame):
    clicks = make_edge_case_clicks()
    expected = [library_frame(to_avro_record(row)) for row in clicks]
    encoded_df = frames.encode_events(frame(spark, clicks, CLICKS.schema), CLICKS)
    assert [row["frame"] for row in rows_of(encoded_df)] == expected
    assert [library_frame(row) for row in decode_to_rows(spark, expected)] == expected


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (CLICKS, frames.run_avro_encode_clickstream),
        (REGISTRATIONS, frames.run_avro_encode_registrations),
        (CONVERSIONS, frames.run_avro_encode_conversions),
    ],
)
def test_stored_events_round_trip_or_are_rejected(
    spark, awkward_dir, library_frame, kind, query
):
    def is_valid_value(field, value):
        return (
            field.nullable
            if value is None
            else not field.symbols or value in field.symbols
        )

    expected = {}
    scores = dict(
        collect_sorted_tuples(
            run_conversion_value_score(spark, awkward_dir)[
                "conversion_id", "conversion_value_score"
            ]
        )
    )
    for row in rows_of(Dataset(spark, awkward_dir).events(kind)):
        record = {
            **to_avro_record(row),
            "social_handles": parse_json_object(row.get("social_handles")),
        }
        record["conversion_value_score"] = scores.get(row.get("conversion_id"))
        matches_schema = all(
            is_valid_value(field, record.get(field.name))
            for field in schemas.get_avro_fields(kind)
        )
        expected[row[kind.id_column]] = (
            library_frame(record, kind) if matches_schema else None
        )
    assert collect_sorted_tuples(query(spark, awkward_dir)) == [
        (key, "ok", data.hex()) if data else (key, "rejected", None)
        for key, data in sorted(expected.items())
    ]
    published = list(filter(None, expected.values()))
    assert (
        published
        and [library_frame(row, kind) for row in decode_to_rows(spark, published, kind)]
        == published
    )


def test_decodes_multi_block_maps_and_rejects_corrupt_maps(spark, library_frame):
    flags = dict.fromkeys(["consent_marketing", "consent_data", "kyc_completed"], True)
    signup = registration(
        "a", country="", ip_address="", verification_tier="basic", **flags
    )
    single_block = library_frame(
        {**to_avro_record(signup), "social_handles": {"k": "v", "l": "w"}},
        REGISTRATIONS,
    )
    multi_block = single_block.replace(b"\x04\x02k\x02v", b"\x01\x08\x02k\x02v\x02")
    corrupt_frames = [
        single_block[: single_block.index(b"\x02l")],
        single_block.replace(b"\x02w", b"\x02\xff"),
    ]
    rows = decode_to_rows(spark, [multi_block, *corrupt_frames], REGISTRATIONS)
    assert multi_block != single_block and [row["social_handles"] for row in rows] == [
        [("k", "v"), ("l", "w")],
        None,
        None,
    ]


def test_rejected_clicks_report_schema_violations(spark):
    invalid_df = frame(
        spark,
        [click(1, **{**VALID_AVRO_VALUES, "bounce": None, "device_type": "Mobile"})],
        CLICKS.schema,
    )
    encoded_df = frames.encode_events(invalid_df, CLICKS)
    assert collect_sorted_tuples(encoded_df.drop("event_id")) == [
        ("device_type:symbol,bounce:missing", None)
    ]


def test_archived_frames_round_trip(spark, sample_dir, library_frame):
    frames_by_offset = dict(
        collect_sorted_tuples(
            Dataset(spark, sample_dir).click_frames.select("log_offset", "frame")
        )
    )
    rows = rows_of(frames.run_avro_decode_clickstream(spark, sample_dir))
    assert sorted(row["log_offset"] for row in rows) == sorted(frames_by_offset)
    valid_rows = [row for row in rows if row["status"] == "ok"]
    assert len(valid_rows) > 0.9 * len(rows)
    for row in valid_rows:
        assert (
            library_frame({**row, "timestamp": row["timestamp_text"]})
            == frames_by_offset[row["log_offset"]]
        )


def test_corrupt_frames_are_classified_without_affecting_valid_frames(
    spark, library_frame
):
    valid = library_frame(to_avro_record(click(1, **VALID_AVRO_VALUES)))
    timestamp_end = valid.index(b"+00:00") + 6
    bad_bodies = [valid[:size] for size in range(5, len(valid))] + [
        valid + b"\0",
        valid.replace(b"Agent", b"Ag\xffnt"),
        valid.replace(b"\x0aAgent", b"\x09Agent"),
        valid[:timestamp_end] + b"\x0c" + valid[timestamp_end + 1 :],
        valid[:79] + b"\x04" + valid[80:],
        valid[:-5] + b"\x02" + valid[-4:],
        HEADER + b"\xff" * 200,
    ]
    cases = [
        (None, "bad_header"),
        (b"", "bad_header"),
        (valid[:4], "bad_header"),
        (b'{"a": 1}', "bad_header"),
    ]
    cases += [
        (b"\0\1\0\0\0" + valid[5:], "unknown_schema"),
        *((body, "bad_body") for body in bad_bodies),
    ]
    interleaved = [
        case for corrupt_case in cases for case in (corrupt_case, (valid, "ok"))
    ]
    rows = decode_to_rows(spark, [data for data, _ in interleaved])
    assert [row["status"] for row in rows] == [status for _, status in interleaved]
    assert [row["user_agent"] for row in rows] == [None, "Agent"] * len(cases)


def test_corrupt_frames_are_quarantined_once(spark, warehouse):
    archive_df = frame(spark, [{"log_offset": 4, "frame": b"junk"}] * 3, FRAME_SCHEMA)
    for _ in range(2):
        assert frames.decode_click_archive(archive_df, warehouse).count() == 1
    assert collect_sorted_tuples(warehouse.read(QUARANTINED_FRAMES)) == [
        (4, "bad_header", b"junk")
    ]
