"""Tests for the published Avro schemas, using the Apache Avro library bundled with Spark."""

import json
from pathlib import Path

import pytest

from clickmill.model import CLICKS, CONVERSIONS, REGISTRATIONS
from clickmill.plans import frames, schemas
from clickmill.sources.folders import work_folder
from tests.builders import click, conversion, frame, registration, write_tables
from tests.support import rows_of, collect_sorted_tuples

COMPLIANCE_FLAGS = {
    "consent_marketing": False,
    "consent_data": True,
    "kyc_completed": True,
    "verification_tier": "premium",
}
FUNNEL_STEP = {
    "funnel_stage": "purchase",
    "time_to_convert": 5,
    "previous_visits": 0,
    "conversion_value_score": 0.25,
}


@pytest.fixture(scope="module")
def registry(spark):
    folder = work_folder(spark, "registry")
    for _ in range(2):
        schemas.publish_schemas(folder)
    return Path(folder.path.removeprefix("file:"))


@pytest.mark.parametrize(
    ("kind", "event"),
    [
        (
            CLICKS,
            click(
                1,
                user_agent="Agent",
                device_type="tablet",
                page_load_time=1.5,
                bounce=True,
            ),
        ),
        (
            REGISTRATIONS,
            registration(
                "a",
                social_handles='{"x": "y"}',
                country=None,
                ip_address=None,
                **COMPLIANCE_FLAGS,
            ),
        ),
        (CONVERSIONS, conversion(1, "a", payment_method="BTC", **FUNNEL_STEP)),
    ],
)
def test_avro_library_decodes_frames_with_published_schema(
    spark, registry, kind, event
):
    (schema_file,) = (registry / f"{kind.topic}-value").glob("*.avsc")
    events_df = frame(spark, [event], f"{kind.schema}, conversion_value_score double")
    (encoded,) = rows_of(frames.encode_events(events_df, kind))
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        getattr(avro, "Schema$Parser")().parse(schema_file.read_text())
    )
    decoder = avro.io.DecoderFactory.get().binaryDecoder(encoded["frame"][5:], None)
    decoded = json.loads(reader.read(None, decoder).toString())

    expected = {
        name: value for name, value in event.items() if name not in ("ts", "created_at")
    }
    expected |= {"social_handles": {"x": "y"}} if kind is REGISTRATIONS else {}
    assert (
        decoder.isEnd()
        and decoded.items() >= {**expected, "schema_version": "1.0"}.items()
    )


def test_schema_declares_field_defaults(registry):
    fields = json.loads((registry / "conversions-value/0001.avsc").read_text())[
        "fields"
    ]
    defaults = {field["name"]: field.get("default", "none") for field in fields}
    expected = {
        "previous_visits": 0,
        "schema_version": "1.0",
        "conversion_metadata": None,
        "time_to_convert": "none",
    }
    assert defaults.items() >= expected.items()


def test_schema_violations_are_counted_per_field(spark, tmp_path):
    handles = ["{}", '{"a": "b"}', '{"a": 1}', '{"a": null}', "[]", None]
    signups = [
        registration(str(n), **COMPLIANCE_FLAGS, social_handles=text)
        for n, text in enumerate(handles)
    ]
    signups[0] |= {"referral_source": "Google", "verification_tier": None}
    report_df = schemas.run_publish_avro_schemas(
        spark, write_tables(tmp_path, user_registrations=signups)
    )
    assert collect_sorted_tuples(report_df.groupBy("subject").count()) == [
        ("clickstream-events-value", 23),
        ("conversions-value", 18),
        ("user-registrations-value", 19),
    ]
    assert collect_sorted_tuples(
        report_df.filter("unfit_rows > 0").drop("subject")
    ) == [
        ("referral_source", "enum", True, 1),
        ("social_handles", "map", False, 4),
        ("verification_tier", "enum", False, 1),
    ]
