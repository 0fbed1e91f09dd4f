import ipaddress
import json
from datetime import datetime, timezone
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from clickmill.functions import labels, times
from clickmill.functions.formats import ascii_lower, has_format
from clickmill.functions.json_text import upsert_json_fields
from clickmill.functions.numbers import as_written, rounded_ratio
from tests.builders import frame
from tests.support import rows_of


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``x`` and maps each input value to its result."""

    def apply(expression, values, data_type="string"):
        result_df = frame(
            spark, [(value,) for value in values], f"x {data_type}"
        ).select(expression.alias("y"))
        return dict(zip(values, (row["y"] for row in rows_of(result_df))))

    return apply


@pytest.mark.parametrize(
    ("rule", "data_type", "expected"),
    [
        (
            labels.is_bot,
            "string",
            {
                "ExampleBOT/1": True,
                "web-Spider": True,
                "ſpider": False,
                "": False,
                None: False,
            },
        ),
        (
            labels.session_length_category,
            "int",
            {
                None: "quick_visit",
                29: "quick_visit",
                30: "short_session",
                299: "short_session",
                300: "medium_session",
                1799: "medium_session",
                1800: "long_session",
            },
        ),
        (
            labels.amount_size,
            "double",
            {
                -1: "micro",
                99.99: "micro",
                100: "small",
                999.99: "small",
                1000: "medium",
                10000: "large",
                None: "large",
            },
        ),
        (labels.requires_review, "double", {10000: False, 10000.01: True, None: False}),
        (
            labels.email_domain,
            "string",
            {"a@GMail.com": "GMail.com", "a@b@corp.example ": "corp.example ", "a": ""},
        ),
        (
            labels.is_corporate_domain,
            "string",
            {"GMail.com": False, "corp.example": True, "": True},
        ),
        (
            labels.agent_device,
            "string",
            {
                "iPad Mobile": "tablet",
                "iPhone": "mobile",
                "mobile": "desktop",
                None: None,
            },
        ),
        (
            labels.agent_browser,
            "string",
            {
                "Firefox Chrome": "Chrome",
                "Firefox": "Firefox",
                "": "Safari",
                None: None,
            },
        ),
        (
            lambda hour: labels.daypart_weight(labels.daypart(hour)),
            "int",
            {5: 0.3, 6: 1.0, 8: 1.0, 9: 1.5, 18: 1.5, 19: 1.0, 22: 1.0, 23: 0.3},
        ),
        (
            lambda user: labels.experiment_variant(user, "exp1"),
            "string",
            {"u1": "B", "u2": "A", "u3": "B", "u4": "A"},
        ),
        (
            lambda email: labels.pseudonym(email, 12),
            "string",
            {"": "user_d41d8cd98f00"},
        ),
        (ascii_lower, "string", {"AbC": "abc", "ÉAİ": "Éaİ"}),
    ],
)
def test_rules_handle_boundary_values(evaluate, rule, data_type, expected):
    assert evaluate(rule(F.col("x")), list(expected), data_type) == expected


def test_rounded_ratio_rounds_half_away_from_zero(evaluate):
    expected = {
        "5.35": "2.68",
        "-5.35": "-2.68",
        "5.349999999999999": "2.67",
        "0.01": "0.01",
        "0": "0",
    }
    actual = evaluate(
        rounded_ratio(F.col("x").cast("decimal(38,15)"), F.lit(2)), list(expected)
    )
    assert actual == {
        numerator: Decimal(ratio) for numerator, ratio in expected.items()
    }
    assert evaluate(rounded_ratio("x", F.lit(0)), [1], "bigint") == {1: None}


def test_double_to_decimal_conversion_matches_string_representation(evaluate):
    expected = {2.675: Decimal("2.675"), float("inf"): None, 1e300: None}
    assert evaluate(as_written("x"), list(expected), "double") == expected


def test_ip_validation_matches_standard_library(evaluate):
    def is_valid_ip(text):
        try:
            return bool(ipaddress.ip_address(text).version)
        except ValueError:
            return False

    rng = Random(1)
    groups = ["1", "aBcD", "0", "ff"] * 4 + [
        "",
        "",
        "12345",
        "g",
        "192.0.2.1",
        "192.0.2.01",
    ]
    candidates = {
        ":".join(rng.choices(groups, k=rng.randrange(1, 11))) for _ in range(20_000)
    }
    candidates |= {
        "::",
        "255.255.255.255",
        "256.1.1.1",
        "1.2.3",
        "1.2.3.4\n",
        "1.2.3.4/8",
        "1:2:3:4:5:6:7::",
        "١.2.3.4",
    }
    assert evaluate(has_format("x", "ip"), list(candidates)) == {
        text: is_valid_ip(text) for text in candidates
    }


def test_email_validation_requires_dot_inside_domain(evaluate):
    valid = ["a@b.c", "a@..c", "é@b.c."]
    invalid = ["", "@b.c", "a@.c", "a@b.", "a@b@c.d", "a @b.c", "a@b.c\n"]
    assert [
        email
        for email, is_valid in evaluate(
            has_format("x", "email"), valid + invalid
        ).items()
        if is_valid
    ] == valid


def test_parse_iso_accepts_only_complete_valid_timestamps(evaluate, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    valid = [
        "2025-03-30T02:30:00",
        "2024-02-29T23:59:59.5Z",
        "2025-01-01T00:00:00-00:30",
        "2025-01-01T00:00:00+23:59",
    ]
    invalid = [
        "2024",
        "",
        "2025-02-29T00:00:00",
        "2025-01-01 00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
        "2025-01-01T00:00:00.1234567",
        "2025-01-01T00:00:00+0100",
        "2025-01-01T00:00:00Z\n",
    ]
    timestamps = {text: datetime.fromisoformat(text) for text in valid}
    expected = {
        text: ts.replace(tzinfo=ts.tzinfo or timezone.utc)
        for text, ts in timestamps.items()
    }
    assert evaluate(times.parse_iso("x"), valid + invalid) == {
        **expected,
        **dict.fromkeys(invalid),
    }


def test_calendar_fields_use_utc_regardless_of_session_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc),
        datetime(2025, 3, 1, tzinfo=timezone.utc),
    ]
    fields = F.struct(
        times.utc_date("x"),
        times.utc_month("x"),
        times.utc_hour("x"),
        times.format_iso("x"),
    )
    for ts, actual in evaluate(fields, timestamps, "timestamp").items():
        expected = [
            ts.date(),
            f"{ts:%Y_%m}",
            ts.hour,
            ts.isoformat(timespec="microseconds"),
        ]
        assert list(actual.values()) == expected


def test_json_upsert_overwrites_matching_keys_and_preserves_others(evaluate):
    documents = [
        "{}",
        " { }\n",
        '{"a": 2.50}',
        '{"a": "}"} \n',
        '{"flag": "sent", "b": {"flag": null}}',
        '{"flag": 1}',
    ]
    for original, updated in evaluate(
        upsert_json_fields(F.col("x"), {"flag": F.lit(True)}), documents
    ).items():
        assert json.loads(updated) == {**json.loads(original), "flag": True}
        assert [key for key, _ in json.loads(updated, object_pairs_hook=list)].count(
            "flag"
        ) == 1


def test_json_upsert_preserves_fields_when_input_has_duplicate_keys(evaluate):
    original = '{"flag": 1, "deep": {"a": 1, "a": 2}, "last": 3}'
    updated = evaluate(
        upsert_json_fields(F.col("x"), {"flag": F.lit(True)}), [original]
    )[original]
    assert json.loads(updated) == {"flag": True, "deep": {"a": 2}, "last": 3}
