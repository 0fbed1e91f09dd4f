"""Explainable scores for user fraud risk and conversion value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.formats import blank_to_null, has_format
from clickmill.functions.json_text import to_json_record
from clickmill.functions.labels import REVIEW_THRESHOLD_USD, is_bot, is_purchase
from clickmill.functions.numbers import null_to_zero
from clickmill.functions.times import to_micros, micros_between
from clickmill.operators.joins import salted_lookup_join
from clickmill.operators.ordering import with_running_totals
from clickmill.plans.funnels import MIN_TIME_TO_CONVERT
from clickmill.plans.users import extract_identifiers
from clickmill.sources.dataset import Dataset, EventTables
from clickmill.sources.folders import materialize

# Heuristic weights, for when there are no labeled fraud cases to train on. Each signal adds its weight
# to the log-odds of fraud, starting from BASE_LOG_ODDS (a probability of about 8%).
BASE_LOG_ODDS = -2.5
RISK_WEIGHTS = {
    "shared_wallet": 2.0,
    "shared_email": 1.5,
    "crowded_address": 0.5,
    "malformed_email": 1.0,
    "malformed_wallet": 0.5,
    "robot_agent": 2.0,
    "many_countries": 1.0,
    "hasty_purchase": 1.0,
    "large_unverified_spend": 2.0,
    "refund": 1.0,
    "self_referral": 1.5,
    "several_addresses": 1.0,
    "hasty_conversion": 1.0,
    "referred_signup": 0.5,
    "card_payment": 0.5,
}
VERIFIED_IDENTITY_WEIGHT = -1.0

SHARED_IP_ACCOUNT_THRESHOLD = 5
COUNTRY_COUNT_THRESHOLD = 3

# The conversion value that maps to a score of 0.5.
MIDPOINT_VALUE_USD = 1000

# Smoothing prior: each cohort's estimate includes this many pseudo-users at its conversion type's mean.
PRIOR_USERS = 20


def _count_shared_identifiers(registrations: DataFrame) -> DataFrame:
    """For each user with a shared wallet, email or IP address, count the accounts that use each identifier."""
    identifier_cols = ["wallet_address", "email", "ip_address"]
    identifiers = extract_identifiers(registrations, identifier_cols)
    shared_identifiers = (
        identifiers.groupBy("identifier")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        salted_lookup_join(identifiers, shared_identifiers, "identifier")
        .groupBy("user_id")
        .agg(
            *(
                F.max(F.when(F.col("kind") == kind, F.col("holders"))).alias(
                    f"{kind}_holders"
                )
                for kind in identifier_cols
            )
        )
    )


def risk_signals(tables: EventTables) -> DataFrame:
    """Return one row per registration with a ``verified`` flag and a flag for each signal in ``RISK_WEIGHTS``."""
    browsing_stats = (
        tables.clicks.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(is_bot(F.col("user_agent"))).alias("robot"),
            F.count_distinct(blank_to_null(F.lower(F.trim("country")))).alias(
                "countries"
            ),
            (F.min("ip_address") != F.max("ip_address")).alias("roams"),
        )
    )
    conversion_stats = tables.conversions.groupBy("user_id").agg(
        F.min(F.when(is_purchase(), F.col("ts"))).alias("first_purchase"),
        F.sum("amount_usd").alias("spent"),
        F.min("amount_usd").alias("lowest_amount"),
        F.max(F.col("referrer_user_id") == F.col("user_id")).alias("referred_self"),
        F.max(F.col("referrer_user_id") != "").alias("referred"),
        F.max(F.col("payment_method") == "credit_card").alias("paid_by_card"),
        F.min("ts").alias("first_conversion"),
    )
    users = tables.registrations
    for user_stats in (
        _count_shared_identifiers(tables.registrations),
        browsing_stats,
        conversion_stats,
    ):
        users = users.join(user_stats, "user_id", "left")

    is_verified = F.coalesce("kyc_completed", F.lit(False))
    signals = {
        "shared_wallet": F.col("wallet_address_holders") > 1,
        "shared_email": F.col("email_holders") > 1,
        "crowded_address": F.col("ip_address_holders") >= SHARED_IP_ACCOUNT_THRESHOLD,
        "malformed_email": ~has_format("email", "email"),
        "malformed_wallet": ~has_format("wallet_address", "wallet"),
        "robot_agent": F.col("robot"),
        "many_countries": F.col("countries") >= COUNTRY_COUNT_THRESHOLD,
        "hasty_purchase": micros_between("ts", "first_purchase")
        < to_micros(MIN_TIME_TO_CONVERT),
        "large_unverified_spend": (F.col("spent") > REVIEW_THRESHOLD_USD)
        & ~is_verified,
        "refund": F.col("lowest_amount") < 0,
        "self_referral": F.col("referred_self"),
        "several_addresses": F.col("roams"),
        "hasty_conversion": micros_between("ts", "first_conversion")
        < to_micros(MIN_TIME_TO_CONVERT),
        "referred_signup": F.col("referred"),
        "card_payment": F.col("paid_by_card"),
    }
    signal_cols = (
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in signals.items()
    )
    return users.select(
        "registration_id", "user_id", is_verified.alias("verified"), *signal_cols
    )


def user_risk_score(tables: EventTables) -> DataFrame:
    """Compute each registered user's ``risk_score`` from 0 to 1 and list the ``signals`` that raised it."""
    weights = {"verified": VERIFIED_IDENTITY_WEIGHT, **RISK_WEIGHTS}
    log_odds = sum(
        (
            F.when(F.col(name), weight).otherwise(0.0)
            for name, weight in weights.items()
        ),
        BASE_LOG_ODDS,
    )
    return risk_signals(tables).select(
        "user_id",
        (1 / (1 + F.exp(-log_odds))).alias("risk_score"),
        F.concat_ws(",", *(F.when(F.col(name), name) for name in RISK_WEIGHTS)).alias(
            "signals"
        ),
    )


def run_user_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each registered user's fraud risk from identity, browsing and spending signals."""
    return user_risk_score(Dataset(spark, data_dir))


def _expected_values(conversions: DataFrame) -> DataFrame:
    """Estimate the expected value of a conversion per ``cohort`` (conversion type and verification tier).

    A purchase is valued at its amount. Any other conversion is valued at the user's subsequent purchases,
    divided by their number of non-purchase conversions. Values are averaged per user first so that highly
    active users count only once, and small cohorts are smoothed toward the mean of their conversion type.
    """
    purchase_amount = F.when(is_purchase(), F.col("amount_usd"))
    with_sort_key = conversions.withColumn("age", -F.unix_micros("ts"))
    with_later_spend = with_running_totals(
        with_sort_key, ["user_id"], ["age", "conversion_id"], {"later": purchase_amount}
    )
    per_user = with_later_spend.groupBy("user_id", "conversion_type", "cohort").agg(
        F.count_if(~is_purchase()).alias("steps"),
        F.avg(F.when(is_purchase(), purchase_amount).otherwise(F.col("later")))
        .cast("double")
        .alias("worth"),
    )
    divisor = F.when(is_purchase(), 1).otherwise(
        F.sum("steps").over(Window.partitionBy("user_id"))
    )
    cohorts = (
        per_user.withColumn("worth", F.col("worth") / divisor)
        .groupBy("conversion_type", "cohort")
        .agg(
            null_to_zero(F.sum("worth")).alias("worth"), F.count("worth").alias("users")
        )
    )
    type_window = Window.partitionBy("conversion_type")
    type_mean = null_to_zero(
        F.try_divide(F.sum("worth").over(type_window), F.sum("users").over(type_window))
    )
    smoothed_mean = (F.col("worth") + PRIOR_USERS * type_mean) / (
        F.col("users") + PRIOR_USERS
    )
    return cohorts.select("cohort", smoothed_mean.alias("expected"))


def conversion_value_score(
    conversions: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Compute each conversion's value in USD and as a score from 0 to 1.

    The conversion's amount is used when present. Otherwise the row is flagged ``is_estimated`` and gets
    the expected value of conversions with the same type and verification tier.
    """
    with_tier = salted_lookup_join(
        conversions.select(
            "conversion_id", "user_id", "conversion_type", "ts", "amount_usd"
        ),
        registrations.select("user_id", "verification_tier"),
        "user_id",
        "left",
    )
    with_cohort = materialize(
        with_tier.withColumn(
            "cohort", to_json_record("conversion_type", "verification_tier")
        )
    )
    value = F.coalesce(F.col("amount_usd").cast("double"), "expected")
    clamped_value = F.greatest(value, F.lit(0.0))
    return salted_lookup_join(
        with_cohort, _expected_values(with_cohort), "cohort"
    ).select(
        "conversion_id",
        "user_id",
        "conversion_type",
        value.alias("value_usd"),
        F.col("amount_usd").isNull().alias("is_estimated"),
        (clamped_value / (clamped_value + MIDPOINT_VALUE_USD)).alias(
            "conversion_value_score"
        ),
    )


def run_conversion_value_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each conversion's value, using an estimate when the amount is null."""
    data = Dataset(spark, data_dir)
    return conversion_value_score(data.conversions, data.registrations)
