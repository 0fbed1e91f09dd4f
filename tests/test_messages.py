"""Test message decoding and validation. Malformed payloads are synthetic."""

from decimal import Decimal

import pytest

from clickmill.model import CLICKS, CONVERSIONS, REGISTRATIONS
from clickmill.sources.messages import decode, rejection_reason, storable, validate
from tests.builders import click, conversion, messages, payload, registration, uuid
from tests.support import rows_of

EVENTS = {
    CLICKS: click(1),
    REGISTRATIONS: registration("u1"),
    CONVERSIONS: conversion(1, "u1"),
}

# Each case is (key, raw JSON value, expected violation).
CASES = {
    CLICKS: [
        ("event_id", None, "missing"),
        ("event_id", "null", "missing"),
        ("event_id", '""', "format"),
        ("event_id", f'"{uuid(1).upper()}"', None),
        ("event_id", f'"{uuid(1)}\\n"', "format"),
        ("event_id", "12", "type"),
        ("user_id", "null", None),
        ("user_id", '"12"', None),
        ("user_id", " \n -1.5", "type"),
        ("user_id", "false", "type"),
        ("user_id", '["a"]', "type"),
        ("user_id", '{"a": "b"}', "type"),
        ("user_id", '"\\": 1"', None),
        ("user_id", '"' + "\U0001f600" * 100 + '"', None),
        ("user_id", '"' + "x" * 100 + ' "', "length"),
        ("page_url", '""', None),
        ("timestamp", '"2024"', "format"),
        ("timestamp", "1744740000", "type"),
        ("ip_address", '"unknown"', "format"),
        ("session_duration", "2147483647", None),
        ("session_duration", "2147483648", "type"),
        ("session_duration", "1.0", "type"),
        ("session_duration", "1e2", "type"),
        ("session_duration", '"1"', "type"),
        ("site_id", "-9223372036854775808", None),
        ("site_id", "9223372036854775808", "type"),
        ("page_load_time", "3", None),
        ("page_load_time", "1" + "0" * 50, None),
        ("page_load_time", '"NaN"', "type"),
        ("bounce", "0", "type"),
        ("bounce", '"true"', "type"),
        ("schema_version", "1.0", "type"),
        ("Event_Id", "[1, {}]", None),
        ("debug", '{"site_id": "nested", "user_id": 1}', None),
    ],
    REGISTRATIONS: [
        ("social_handles", "{}", None),
        ("social_handles", '{"a": "x", "b": ""}', None),
        ("social_handles", '{"a": 1}', "type"),
        ("social_handles", '{"a": null}', "type"),
        ("social_handles", '"{}"', "type"),
        ("social_handles", "[]", "type"),
    ],
    CONVERSIONS: [
        ("amount_usd", "9999999999999.994", None),
        ("amount_usd", "9999999999999.995", "range"),
        ("amount_usd", "-1e400", "range"),
        ("amount_usd", "1e-400", None),
        ("amount_usd", '"12.50"', "type"),
        ("amount_usd", '"a lot"', "type"),
        ("token_amount", "100000000000000", "range"),
    ],
}


def violations(spark, kind, payloads):
    return [
        dict(row["violations"])
        for row in rows_of(validate(messages(spark, payloads), kind))
    ]


def stored(spark, kind, column, raw_values):
    messages_df = messages(
        spark,
        [payload(EVENTS[kind], **{column: raw_value}) for raw_value in raw_values],
    )
    return [row[column] for row in rows_of(storable(messages_df, kind))]


@pytest.mark.parametrize("kind", CASES, ids=lambda kind: kind.topic)
def test_reports_first_violation_per_field(spark, kind):
    results = violations(
        spark,
        kind,
        [
            payload(EVENTS[kind], **{key: raw_value})
            for key, raw_value, _ in CASES[kind]
        ],
    )
    for (key, raw_value, reason), actual in zip(CASES[kind], results, strict=True):
        assert actual == ({key: reason} if reason else {}), (key, raw_value)


def test_detects_type_errors_with_unusual_whitespace_and_escaped_keys(spark):
    payloads = [
        payload(click(1))[:-1] + suffix
        for suffix in (', "city"\t: 1}', ', "\\u0063ity":true}')
    ]
    assert violations(spark, CLICKS, payloads) == [{"city": "type"}] * 2


def test_reports_all_invalid_fields(spark):
    invalid_payload = payload(
        click(1), site_id='"main"', ip_address='"1.2.3"', site_name=None
    )
    assert violations(spark, CLICKS, [invalid_payload]) == [
        {"site_id": "type", "ip_address": "format", "site_name": "missing"}
    ]


def test_payload_must_be_a_single_valid_json_object(spark):
    valid = payload(click(1))
    payloads = [
        None,
        "",
        " ",
        "null",
        "1",
        '"a"',
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
        valid[:-1] + ",}",
    ]
    payloads += [
        valid + suffix
        for suffix in (" x", valid, "," + valid, "]}", '],"seal":0}', '],"x":[{}')
    ]
    payloads += [
        payload(click(1), page_load_time="NaN"),
        payload(click(1), site_id="01"),
        payload(click(1), x="[1,}]"),
    ]
    assert violations(spark, CLICKS, payloads) == [{"payload": "unreadable"}] * len(
        payloads
    )


def test_defaults_fill_missing_keys_but_not_explicit_nulls(spark):
    assert stored(spark, REGISTRATIONS, "consent_data", [None, "null", "false"]) == [
        True,
        None,
        False,
    ]
    assert stored(spark, REGISTRATIONS, "verification_tier", [None, "null", '""']) == [
        "basic",
        None,
        "",
    ]
    assert stored(
        spark, REGISTRATIONS, "social_handles", [None, "null", '{"a": "é"}']
    ) == ["{}", "null", '{"a":"é"}']
    assert stored(spark, CONVERSIONS, "previous_visits", [None]) == [None]


def test_amounts_are_parsed_without_floating_point_error(spark):
    usd_amounts = stored(
        spark,
        CONVERSIONS,
        "amount_usd",
        ["1.005", "-1.005", "1.00499999999999999999", "12e2", "2.675E0"],
    )
    assert usd_amounts == [
        Decimal(text) for text in ("1.01", "-1.01", "1.00", "1200", "2.68")
    ]
    token_amounts = stored(
        spark,
        CONVERSIONS,
        "token_amount",
        ["99999999999999.9999985", "1.2345678901234567891e13"],
    )
    assert token_amounts == [
        Decimal("99999999999999.999999"),
        Decimal("12345678901234.567891"),
    ]


def test_reports_rejection_reasons(spark):
    payloads = [
        "{",
        payload(click(1), bounce="1"),
        payload(click(1), session_id='""'),
        payload(click(1), site_id=None),
    ]
    reasons_df = decode(messages(spark, payloads), CLICKS).select(
        rejection_reason(CLICKS).alias("reason")
    )
    assert [row["reason"] for row in rows_of(reasons_df)] == [
        "unreadable",
        "wrong type",
        "no session_id",
        None,
    ]
