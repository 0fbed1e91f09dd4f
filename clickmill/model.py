"""Schemas for the three event kinds, shared by decoding, validation, storage and publishing."""

from __future__ import annotations

from dataclasses import dataclass

# Allowed symbols for each enum field, in schema order.
EVENT_TYPES = (
    "page_view",
    "click",
    "scroll",
    "form_interaction",
    "download",
    "video_play",
)
PAGE_TYPES = (
    "homepage",
    "whitepaper",
    "team",
    "roadmap",
    "tokenomics",
    "presale",
    "register",
    "kyc",
    "dashboard",
    "faq",
    "contact",
    "blog",
    "news",
    "community",
)
DEVICE_TYPES = ("desktop", "mobile", "tablet")
REFERRAL_SOURCES = (
    "google",
    "twitter",
    "reddit",
    "telegram",
    "facebook",
    "direct",
    "email",
    "affiliate",
)
VERIFICATION_TIERS = ("basic", "advanced", "premium", "institutional")
CONVERSION_TYPES = (
    "wallet_connect",
    "presale_participate",
    "newsletter_signup",
    "whitepaper_download",
    "kyc_complete",
    "referral_signup",
    "social_follow",
    "community_join",
)
PAYMENT_METHODS = (
    "ETH",
    "BTC",
    "USDT",
    "USDC",
    "BNB",
    "MATIC",
    "credit_card",
    "bank_transfer",
)
FUNNEL_STAGES = (
    "awareness",
    "interest",
    "consideration",
    "purchase",
    "retention",
    "advocacy",
)


@dataclass(frozen=True)
class Field:
    """A message field, its table column and the column's constraints.

    ``format`` is ``uuid``, ``ip`` or ``object`` (a JSON object of strings, stored as text).
    ``default`` is the JSON-encoded value stored when a message omits the key. ``message_default`` is a
    default that applies only to the message schema, not the table.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    format: str | None = None
    symbols: tuple[str, ...] = ()
    default: str | None = None
    message_default: str | None = None

    @property
    def key(self) -> str:
        """The field's name in messages."""
        return "timestamp" if self.name == "ts" else self.name

    @property
    def is_fractional(self) -> bool:
        return self.type == "double" or self.type.startswith("decimal")


SCHEMA_VERSION = Field("schema_version", default='"1.0"')


@dataclass(frozen=True)
class EventKind:
    """An event stream definition: its source topic, target table and shared fields.

    ``archive`` names the table of raw messages. Messages are deduplicated on ``unique_key``,
    keeping the first. Live analytics skip messages with an empty ``identity`` field.
    """

    table: str
    topic: str
    archive: str
    unique_key: str
    identity: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def message_fields(self) -> tuple[Field, ...]:
        return (*self.fields, SCHEMA_VERSION)

    @property
    def message_defaults(self) -> dict[str, str]:
        """JSON-encoded defaults for missing message keys, excluding keys that default to null."""
        return {
            field.key: default
            for field in self.message_fields
            if (default := field.message_default or field.default)
        }

    @property
    def columns(self) -> list[str]:
        return [*(field.name for field in self.fields), "created_at"]

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                *(f"{field.name} {field.type}" for field in self.fields),
                "created_at timestamp",
            ]
        )


CLICKS = EventKind(
    table="clickstream_events",
    topic="clickstream-events",
    archive="clickstream_messages",
    unique_key="event_id",
    identity=("event_id", "session_id"),
    fields=(
        Field("event_id", required=True, format="uuid"),
        Field("session_id", required=True, format="uuid"),
        Field("user_id", max_length=100),
        Field("ts", "timestamp", required=True),
        Field("event_type", required=True, max_length=50, symbols=EVENT_TYPES),
        Field("page_type", required=True, max_length=50, symbols=PAGE_TYPES),
        Field("page_url", required=True),
        Field("referrer"),
        Field("user_agent"),
        Field("ip_address", format="ip"),
        Field("country", max_length=100),
        Field("city", max_length=100),
        Field("device_type", max_length=20, symbols=DEVICE_TYPES),
        Field("browser", max_length=50),
        Field("session_duration", "int"),
        Field("page_load_time", "double"),
        Field("site_id", "bigint", required=True),
        Field("site_name", required=True, max_length=100),
        Field("button_clicked", max_length=100),
        Field("form_filled", max_length=100),
        Field("scroll_depth", "double"),
        Field("bounce", "boolean", default="false"),
    ),
)

REGISTRATIONS = EventKind(
    table="user_registrations",
    topic="user-registrations",
    archive="registration_messages",
    unique_key="user_id",
    identity=("user_id", "email"),
    fields=(
        Field("registration_id", required=True, format="uuid"),
        Field("user_id", required=True, max_length=100),
        Field("ts", "timestamp", required=True),
        Field("email", required=True, max_length=255),
        Field("wallet_address", max_length=100),
        Field("social_handles", format="object", default="{}"),
        Field("consent_marketing", "boolean", default="false"),
        Field("consent_data", "boolean", default="true"),
        Field("country", max_length=100),
        Field("ip_address", format="ip"),
        Field("site_id", "bigint", required=True),
        Field("referral_source", max_length=100, symbols=REFERRAL_SOURCES),
        Field("kyc_completed", "boolean", default="false"),
        Field(
            "verification_tier",
            max_length=20,
            symbols=VERIFICATION_TIERS,
            default='"basic"',
        ),
        Field("utm_source"),
        Field("utm_medium"),
        Field("utm_campaign"),
    ),
)

CONVERSIONS = EventKind(
    table="conversion_events",
    topic="conversions",
    archive="conversion_messages",
    unique_key="conversion_id",
    identity=(),
    fields=(
        Field("conversion_id", required=True, format="uuid"),
        Field("user_id", required=True, max_length=100),
        Field("session_id", required=True, format="uuid"),
        Field("ts", "timestamp", required=True),
        Field(
            "conversion_type", required=True, max_length=50, symbols=CONVERSION_TYPES
        ),
        Field("site_id", "bigint", required=True),
        Field("amount_usd", "decimal(15,2)"),
        Field("token_amount", "decimal(20,6)"),
        Field("payment_method", max_length=20, symbols=PAYMENT_METHODS),
        Field("funnel_stage", max_length=50, symbols=FUNNEL_STAGES),
        Field("time_to_convert", "int"),
        Field("previous_visits", "int", message_default="0"),
        Field("transaction_hash"),
        Field("discount_code"),
        Field("referrer_user_id"),
    ),
)

EVENT_KINDS = (CLICKS, REGISTRATIONS, CONVERSIONS)

SITE_FIELDS = (
    Field("site_id", "bigint", required=True),
    Field("name", required=True, max_length=100),
    Field("domain", required=True, max_length=255),
    Field("token_symbol", max_length=10),
    Field("category", max_length=50),
    Field("target_raise", "bigint"),
    Field("launch_date", "date"),
)
SITE_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in SITE_FIELDS)

MESSAGE_SCHEMA = (
    "log_offset bigint, received_at timestamp, message_key string, payload string"
)
FRAME_SCHEMA = (
    "log_offset bigint, received_at timestamp, message_key string, frame binary"
)
FRAUD_CASE_SCHEMA = "case_id bigint, user_id string, opened_at timestamp, reported_by string, outcome string"
