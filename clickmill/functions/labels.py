"""Row-level business rules for classifying bots, purchases, amounts and other attributes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# User agent substrings that identify a bot.
BOT_KEYWORDS = ("bot", "spider", "crawler", "scraper")

# Personal email providers; every other domain is treated as corporate.
PERSONAL_EMAIL_DOMAINS = (
    "gmail.com",
    "yahoo.com",
    "hotmail.com",
    "outlook.com",
    "freemail.example",
    "postbox.example",
)

# Exclusive bucket upper bounds: session durations in seconds, amounts in dollars.
SESSION_DURATION_BUCKETS = {
    "quick_visit": 30,
    "short_session": 300,
    "medium_session": 1800,
}
AMOUNT_BUCKETS = {"micro": 100, "small": 1000, "medium": 10000}

# Amounts above this threshold require manual review.
REVIEW_THRESHOLD_USD = 10000

# Expected traffic per daypart, relative to the shoulder hours.
DAYPART_WEIGHTS = {"business": 1.5, "shoulder": 1.0, "night": 0.3}


def _first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    return F.coalesce(
        *(F.when(condition, value) for condition, value in cases), F.lit(default)
    )


def _bucketize(value: Column, bounds: Mapping[str, int], default_label: str) -> Column:
    return _first_match(
        ((value < bound, label) for label, bound in bounds.items()), default_label
    )


def is_page_view() -> Column:
    return F.col("event_type") == "page_view"


def is_purchase() -> Column:
    return F.col("conversion_type") == "presale_participate"


def is_bot(user_agent: Column) -> Column:
    """Check whether the user agent contains a bot keyword, ignoring ASCII case. Null returns false."""
    return F.coalesce(user_agent.rlike("(?i)" + "|".join(BOT_KEYWORDS)), F.lit(False))


def session_length_category(seconds: Column) -> Column:
    """Return the session duration bucket, treating a null duration as zero."""
    return _bucketize(
        F.coalesce(seconds, F.lit(0)), SESSION_DURATION_BUCKETS, "long_session"
    )


def amount_size(amount: Column) -> Column:
    """Return the amount bucket. Null matches no upper bound, so it falls through to ``large``."""
    return _bucketize(amount, AMOUNT_BUCKETS, "large")


def requires_review(amount: Column) -> Column:
    return F.coalesce(amount > REVIEW_THRESHOLD_USD, F.lit(False))


def email_domain(email: Column) -> Column:
    """Extract the text after the last ``@``, preserving case, or return ``''`` if there is no ``@``."""
    return F.when(email.contains("@"), F.substring_index(email, "@", -1)).otherwise("")


def is_corporate_domain(domain: Column) -> Column:
    return ~F.lower(domain).isin(*PERSONAL_EMAIL_DOMAINS)


def agent_device(user_agent: Column) -> Column:
    """Infer the device type. Tablets are checked first because their user agents also contain ``Mobile``."""
    return _first_match(
        [
            (user_agent.contains("iPad"), "tablet"),
            (user_agent.contains("Mobile") | user_agent.contains("iPhone"), "mobile"),
            (user_agent.isNotNull(), "desktop"),
        ]
    )


def agent_browser(user_agent: Column) -> Column:
    return _first_match(
        [
            (user_agent.contains("Chrome"), "Chrome"),
            (user_agent.contains("Firefox"), "Firefox"),
            (user_agent.isNotNull(), "Safari"),
        ]
    )


def daypart(hour: Column) -> Column:
    return _first_match(
        [(hour.between(9, 18), "business"), (hour.between(6, 22), "shoulder")], "night"
    )


def daypart_weight(label: Column) -> Column:
    return _first_match(
        (label == name, weight) for name, weight in DAYPART_WEIGHTS.items()
    )


def experiment_variant(user_id: Column, experiment_id: str) -> Column:
    """Assign variant ``A`` or ``B`` deterministically from the user and experiment IDs.

    The variant is the parity of the digest's first eight hex digits, which depends only on the eighth.
    """
    digest = F.md5(F.concat(user_id, F.lit(f":{experiment_id}")))
    return F.when(F.substring(digest, 8, 1).isin(*"02468ace"), "A").otherwise("B")


def pseudonym(email: Column, digits: int = 8) -> Column:
    """Pseudonymize an email deterministically. With eight digits, collisions start at roughly ten thousand users."""
    return F.concat(F.lit("user_"), F.substring(F.md5(email), 1, digits))
