"""A small synthetic export of edge cases: ties, boundary timestamps, blanks, non-ASCII text and one hot key."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

from clickmill.model import CONVERSION_TYPES, EVENT_TYPES
from tests.builders import (
    NOW,
    at,
    click,
    conversion,
    message,
    payload,
    registration,
    site,
    uuid,
    write_tables,
)

USERS = [f"u{number}" for number in range(70)] + [
    "",
    "U1",
    "u1 ",
    "ü",
    "ｚ",
    "\U0001f600",
]
COUNTRIES = [
    None,
    "",
    "Aland",
    "aland",
    "Aland ",
    "unknown",
    "a=b;c",
    'q"\\',
    "ｚ",
    "\U0001f600",
    "B",
    "C",
    "D",
]
DEVICES = [None, "", "desktop", "mobile", "mobile", "tablet", "Mobile", "unknown"]
AGENTS = [
    None,
    "",
    "X (iPad) Mobile Safari",
    "X (iPhone) Firefox",
    "Chrome Firefox",
    "WebSPIDER",
    "ſpider",
    "x" * 9000,
]
AMOUNTS = [
    None,
    "0",
    "-5.25",
    "0.01",
    "99.99",
    "100",
    "999.99",
    "1000",
    "10000",
    "10000.01",
    "25000",
    "40.10",
]
LOAD_TIMES = [None, 0.0, 1.005, 2.675, 0.125, 3.0, -1.255, 600.5]

# Deliberately malformed payloads and invalid field values.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[1]",
    "7",
    '{"event_id": "cut',
    "{}",
    '{"a": 1} trailing',
    "{} {}",
]
INVALID_VALUES = [
    None,
    "null",
    '""',
    "7",
    "1.5",
    "true",
    "[]",
    '{"a": 1}',
    '"text"',
    '"' + "y" * 300 + '"',
]


class _EdgeCaseGenerator(Random):
    def busy(self, hot_value: object, other_values: list) -> object:
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def moment(self) -> datetime:
        """Return a random timestamp, usually within a microsecond of a lookback, window or day boundary."""
        days = self.choice([0] * 12 + list(range(16)) + [30, 90, 91])
        minutes = self.choice(
            [-3, 0, 0, 5, 10, 30, 35, 60, 120, 1080, self.randrange(1440)]
        )
        return at(
            days=-days, minutes=-minutes, microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def times(self) -> dict:
        ts = self.moment()
        return {
            "ts": ts,
            "created_at": ts
            + timedelta(seconds=self.choice([-2, 0, 0.25, 4.999999, 5, 5, 90000])),
        }

    def site_id(self) -> int:
        return self.busy(1, [0, 2, 3, 4, -1, 2**40])

    def click(self, number: int) -> dict:
        return click(
            number,
            **self.times(),
            session_id=uuid(self.busy("busy", list(range(150)))),
            user_id=self.busy("u1", USERS + [None] * 30),
            event_type=self.busy("page_view", [*EVENT_TYPES, "PAGE_VIEW", ""]),
            page_type=self.choice(["homepage", "register", "Register", "presale", ""]),
            user_agent=self.choice(AGENTS),
            ip_address=self.busy(
                "192.0.2.1", [None, "192.0.2.2", "2001:db8::1", "::ffff:192.0.2.1"]
            ),
            country=self.choice(COUNTRIES),
            device_type=self.choice(DEVICES),
            browser=self.choice([None, "Chrome", "Safari"]),
            session_duration=self.choice(
                [None, -4, 0, 29, 30, 299, 300, 1799, 1800, 2**31 - 1]
            ),
            page_load_time=self.choice(LOAD_TIMES),
            site_id=self.site_id(),
            site_name=self.choice(["One", "one", ""]),
            scroll_depth=self.choice([None, 0.1, 1.0]),
            bounce=self.choice([None, True, False, False]),
        )

    def registration(self, user_id: str) -> dict:
        emails = [
            "",
            " ",
            "nobody",
            "a@GMail.com",
            " A@gmail.com ",
            "a@b@corp.example",
            "É@x.example",
            "é@x.example",
        ]
        wallets = [
            None,
            "",
            "nobody",
            "0x" + "aB" * 20,
            *(f"w{number}" for number in range(25)),
        ]
        return registration(
            user_id,
            **self.times(),
            email=self.choice(
                emails + [f"m{number}@mail.example" for number in range(60)]
            ),
            wallet_address=self.busy(None, wallets),
            social_handles=self.busy(
                '{"x":"","twitter":"@é"}', [None, "{}", "{}", "[1]", "null", "{} x"]
            ),
            consent_marketing=self.busy(True, [None, True, False]),
            consent_data={
                "u2": False,
                "u5": False,
                "": False,
                "U1": False,
                "u3": None,
            }.get(user_id, True),
            kyc_completed=self.busy(False, [None, True, False]),
            ip_address="192.0.2.1",
            verification_tier=self.choice([None, "basic", "premium", "gold"]),
            country=self.choice(COUNTRIES),
            site_id=self.choice([1, 1, 1, 2, 2**40]),
            referral_source=self.choice([None, "", "google"]),
            utm_campaign=self.choice([None, "", "été"]),
        )

    def conversion(self, number: int, users: list[str]) -> dict:
        amount = self.choice(AMOUNTS)
        return conversion(
            number,
            self.busy("u1", users + ["stranger"]),
            **self.times(),
            conversion_type=self.busy(
                "presale_participate",
                [*CONVERSION_TYPES[:3], "referral_signup", "Other"],
            ),
            site_id=self.site_id(),
            amount_usd=amount and Decimal(amount),
            token_amount=self.choice([None, Decimal(0), Decimal("12345.678901")]),
            funnel_stage=self.choice([None, "purchase", "purchase", "Purchase"]),
            time_to_convert=self.choice([None, -1, 86400]),
            previous_visits=self.choice([None, 0, 3]),
            referrer_user_id=self.choice(USERS + [None]),
        )

    def topic(self, events: list[dict]) -> list[dict]:
        """Serialize events as messages that are often late, early, malformed or out of order, or have uppercase ids."""
        messages = []
        for offset, event in enumerate(events):
            received_at = at(
                minutes=self.choice([0, 1, 5, 30, 60, 95, 365]),
                microseconds=self.choice([0, 0, 1, -1]),
            )
            tz = timezone(timedelta(minutes=self.choice([0, 330, -480])))
            delay = timedelta(minutes=self.choice([0, 0, 10, 60, -900]))
            event = {**event, "ts": (received_at - delay).astimezone(tz)}
            id_column = next(iter(event))
            event[id_column] = self.choice([str.lower, str.lower, str.upper])(
                event[id_column]
            )
            raw_fields = (
                {"extra": '{"site_id": "nested", "list": [1.0]}'}
                if self.random() < 0.1
                else {}
            )
            if "social_handles" in event:
                raw_fields["social_handles"] = self.choice(
                    [None, "null", "{}", '{"twitter": "@a"}']
                )
            if self.random() < 0.3:
                raw_fields[self.choice([*event, "timestamp", "schema_version"])] = (
                    self.choice(INVALID_VALUES)
                )
            payload_text = (
                self.choice(MALFORMED_PAYLOADS)
                if self.random() < 0.05
                else payload(event, **raw_fields)
            )
            messages.append(message(offset * 3 - 50, payload_text, received_at))
        self.shuffle(messages)
        return messages


def write_awkward_tables(output_dir: Path, seed: int = 7) -> str:
    generator = _EdgeCaseGenerator(seed)
    clicks = [generator.click(number) for number in range(900)]
    for row, load_time in zip(clicks, ["nan", "inf", "-inf"] * 3):
        row["page_load_time"] = float(load_time)
    signup_users = USERS[:10] + [f"n{number}" for number in range(30)]
    site_feed = [
        site(1, name="Renamed"),
        site(20),
        site(20, name="Second"),
        site(21, domain="site1.example"),
    ]
    site_feed += [
        site(22, token_symbol="X" * 11),
        site(22, token_symbol="\U0001f600" * 10),
        site(23, name=None),
        site(None),
    ]
    return write_tables(
        output_dir,
        clickstream_events=clicks,
        user_registrations=[generator.registration(user) for user in USERS],
        conversion_events=[
            generator.conversion(number, USERS) for number in range(500)
        ],
        websites=[
            site(n, name=f"Site {n % 6}", target_raise=[None, 50000, 0][n % 3])
            for n in range(1, 14)
        ],
        website_feed=[
            {**line, "line_no": number, "launch_date": NOW.date()}
            for number, line in enumerate(site_feed * 2)
        ],
        clickstream_messages=generator.topic(
            [generator.click(generator.busy(950, range(850, 1300))) for _ in range(700)]
        ),
        registration_messages=generator.topic(
            [generator.registration(generator.choice(signup_users)) for _ in range(150)]
        ),
        conversion_messages=generator.topic(
            [
                generator.conversion(generator.randrange(470, 700), signup_users)
                for _ in range(300)
            ]
        ),
    )
