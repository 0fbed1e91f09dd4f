"""Classification models for purchase propensity, bot detection and fraud risk."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.formats import has_format
from clickmill.functions.labels import is_bot
from clickmill.functions.numbers import null_to_zero
from clickmill.functions.times import DAY, seconds_between
from clickmill.model import EVENT_TYPES, PAGE_TYPES
from clickmill.operators.classifier import holdout_split, log2_bucket, with_score
from clickmill.operators.joins import salted_lookup_join
from clickmill.plans.revenue import with_early_purchase
from clickmill.plans.scores import RISK_WEIGHTS, risk_signals
from clickmill.sources.dataset import EXPORT_TIME, Dataset, EventTables
from clickmill.sources.folders import materialize

# Page types that indicate purchase intent.
_SALE_PAGES = ("presale", "tokenomics", "whitepaper")


def _pre_signup_click_features(tables: EventTables) -> DataFrame:
    clicks = tables.clicks.filter(F.col("user_id").isNotNull()).select(
        "event_id", "user_id", "ts", "page_type"
    )
    signups = tables.registrations.selectExpr("user_id", "ts AS signed_up_at")
    return (
        salted_lookup_join(clicks, signups, "user_id")
        .filter("ts <= signed_up_at")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(F.col("page_type").isin(*_SALE_PAGES)).alias("sale_clicks"),
        )
    )


def purchase_propensity(
    tables: EventTables, as_of: datetime, horizon: timedelta = 7 * DAY
) -> DataFrame:
    """Predict each user's probability of purchasing within ``horizon`` of signup, using features as of signup.

    Users whose horizon has not elapsed are unlabeled and assigned to the ``open`` split. The holdout set is
    25% of the remaining users.
    """
    registration_cols = (
        "verification_tier",
        "kyc_completed",
        "consent_marketing",
        "referral_source",
    )
    features = {
        **{name: F.col(name) for name in registration_cols},
        "has_wallet": F.coalesce(has_format("wallet_address", "wallet"), F.lit(False)),
        "clicks": F.log1p(null_to_zero("clicks")),
        "sale_clicks": F.log1p(null_to_zero("sale_clicks")),
    }
    horizon_elapsed = F.col("ts") <= F.lit(as_of - horizon)
    users = with_early_purchase(tables.registrations, tables.conversions, horizon)
    examples = users.join(_pre_signup_click_features(tables), "user_id", "left").select(
        "user_id",
        F.when(horizon_elapsed, holdout_split(F.col("registration_id")))
        .otherwise("open")
        .alias("split"),
        F.when(horizon_elapsed, F.col("bought")).alias("bought"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    return with_score(materialize(examples), list(features), "bought", penalty=5).drop(
        *features
    )


def run_purchase_propensity(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Train on past registrations and predict each user's probability of purchasing within a week of signup."""
    return purchase_propensity(Dataset(spark, data_dir), as_of)


def bot_session_model(clicks: DataFrame) -> DataFrame:
    """Predict each session's probability of being a bot, using only behavioral features.

    The training label, ``flagged``, marks sessions with a bot user agent. A high score on an unflagged
    session indicates bot-like behavior. The holdout set is 25% of sessions.
    """
    # Use a bitmask of page types to count distinct pages per session without a second shuffle.
    page_bit = F.expr(
        f"shiftleft(1, int(array_position(array{PAGE_TYPES!r}, page_type)))"
    )
    sessions = clicks.groupBy("session_id").agg(
        F.max(is_bot(F.col("user_agent"))).alias("flagged"),
        F.count("*").alias("events"),
        seconds_between(F.min("ts"), F.max("ts")).alias("seconds"),
        F.max("session_duration").alias("active_seconds"),
        F.bit_count(F.bit_or(page_bit)).alias("pages"),
        F.count_if(F.col("user_id") != "").alias("signed_in"),
        F.count("referrer").alias("referred"),
        *(
            F.count_if(F.col("event_type") == event_type).alias(event_type)
            for event_type in EVENT_TYPES
        ),
    )
    event_count = F.col("events")
    features = {
        "length": log2_bucket(event_count),
        "pace": log2_bucket(F.try_divide("seconds", event_count - 1)),
        "active_pace": log2_bucket(F.try_divide("active_seconds", event_count - 1)),
        "pages": F.log1p("pages"),
        "page_variety": F.col("pages") / F.least(event_count, F.lit(len(PAGE_TYPES))),
        "signed_in": F.col("signed_in") > 0,
        "referred": F.col("referred") > 0,
        **{event_type: F.log1p(event_type) for event_type in EVENT_TYPES},
    }
    examples = sessions.select(
        "session_id",
        holdout_split(F.col("session_id")).alias("split"),
        "flagged",
        *(expr.alias(name) for name, expr in features.items()),
    )
    return with_score(materialize(examples), list(features), "flagged", penalty=2).drop(
        *features
    )


def run_bot_session_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for bot-like behavior, using labels derived from the user agent."""
    return bot_session_model(Dataset(spark, data_dir).clicks)


def fraud_risk_model(tables: EventTables, cases: DataFrame) -> DataFrame:
    """Predict each user's probability of having a ``confirmed`` fraud case from their risk signals.

    Users without a confirmed case are treated as negative examples. The holdout set is 25% of users.
    """
    fraud_labels = (
        cases.filter("outcome = 'confirmed'")
        .select("user_id", F.lit(True).alias("confirmed"))
        .distinct()
    )
    examples = (
        risk_signals(tables)
        .join(fraud_labels, "user_id", "left")
        .fillna({"confirmed": False})
    )
    examples = materialize(
        examples.withColumn("split", holdout_split(F.col("registration_id")))
    )
    predictions = with_score(
        examples, ["verified", *RISK_WEIGHTS], "confirmed", penalty=2
    )
    return predictions.select("user_id", "split", "confirmed", "score")


def run_fraud_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each registered user's fraud risk, with signal weights learned from confirmed cases."""
    dataset = Dataset(spark, data_dir)
    return fraud_risk_model(dataset, dataset.fraud_cases)
