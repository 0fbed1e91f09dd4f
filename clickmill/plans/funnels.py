"""Funnels from visit to sign-up to conversion.

Clicks and sign-ups are each pre-aggregated to one row per site before the join. Joining first would
fan out to every click-user pair on the site and count each purchase once per click.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.labels import is_page_view, is_purchase
from clickmill.functions.numbers import to_money, null_to_zero, percent, rounded_percent
from clickmill.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    start_of_utc_day,
    whole_seconds_between,
)
from clickmill.operators.filters import filter_since
from clickmill.operators.joins import salted_lookup_join
from clickmill.operators.ordering import with_rank, top_k
from clickmill.plans.revenue import with_spending
from clickmill.sources.dataset import EXPORT_TIME, Dataset, EventTables

# Conversions that occur sooner than this after a sign-up are treated as part of the sign-up flow.
MIN_TIME_TO_CONVERT = 10 * MINUTE

_FUNNEL_STEPS = ("visitors", "register_views", "registrations", "conversions")


def _aggregate_site_traffic(clicks: DataFrame, *group_keys: str) -> DataFrame:
    sessions = clicks.groupBy(*group_keys, "session_id").agg(
        F.max(is_page_view()).alias("viewed"),
        F.max(F.col("page_type") == "register").alias("saw_form"),
    )
    return sessions.groupBy(*group_keys).agg(
        F.count("*").alias("sessions"),
        F.count_if("viewed").alias("visitors"),
        F.count_if("saw_form").alias("register_views"),
    )


def _aggregate_site_outcomes(tables: EventTables) -> DataFrame:
    """Aggregate all-time registrations, converted users and revenue, attributed to each user's sign-up site."""
    return (
        with_spending(tables.registrations, tables.conversions)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("registrations"),
            F.count_if("converted").alias("conversions"),
            F.sum("spent").alias("revenue"),
        )
    )


def _funnel_counts_by_site(traffic: DataFrame, tables: EventTables) -> DataFrame:
    joined = traffic.join(_aggregate_site_outcomes(tables), "site_id", "left")
    return joined.withColumns(
        {step: null_to_zero(step) for step in _FUNNEL_STEPS}
    ).withColumn("revenue", to_money("revenue"))


def _funnel_rate_columns(rate_fn: Callable[[str, str], Column]) -> list[Column]:
    return [
        rate_fn("registrations", "visitors").alias("registration_rate"),
        rate_fn("conversions", "registrations").alias("conversion_rate"),
    ]


def _percent_or_zero(part: str, whole: str) -> Column:
    return null_to_zero(percent(part, whole))


def conversion_funnel(tables: EventTables, as_of: datetime, days: int = 7) -> DataFrame:
    """Compute visitors, sign-ups, converted users and revenue for every site in the sites table.

    Only clicks are limited to the last ``days`` days plus today, so the registration rate can exceed 100%.
    """
    traffic = _aggregate_site_traffic(
        filter_since(tables.clicks, start_of_utc_day(as_of) - days * DAY), "site_id"
    )
    return _funnel_counts_by_site(
        tables.sites.join(traffic, "site_id", "left"), tables
    ).select(
        "site_id",
        F.col("name").alias("site_name"),
        "token_symbol",
        *_FUNNEL_STEPS,
        F.col("revenue").alias("total_revenue"),
        *_funnel_rate_columns(_percent_or_zero),
        F.lit(as_of).alias("last_updated"),
    )


def run_conversion_funnel(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return visitors, registrations, conversions and revenue for every site in the sites table."""
    return conversion_funnel(Dataset(spark, data_dir), as_of)


def traffic_funnel(tables: EventTables, as_of: datetime, days: int = 7) -> DataFrame:
    """Compute the funnel for each site id and name in recent clicks, including sites missing from the sites table."""
    traffic = _aggregate_site_traffic(
        filter_since(tables.clicks, start_of_utc_day(as_of) - days * DAY),
        "site_id",
        "site_name",
    )
    return _funnel_counts_by_site(traffic, tables).select(
        "site_id",
        "site_name",
        *_FUNNEL_STEPS,
        *_funnel_rate_columns(_percent_or_zero),
        F.lit(as_of).alias("last_updated"),
    )


def run_traffic_funnel(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the funnel for every site with recent traffic, using the site name recorded in its clicks."""
    return traffic_funnel(Dataset(spark, data_dir), as_of)


def funnel_top_sites(funnel: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows of a :func:`conversion_funnel` by visitors, with rates rounded to two decimals."""
    site_metrics = funnel.select(
        "site_id",
        F.col("site_name").alias("name"),
        "visitors",
        "registrations",
        "conversions",
        *_funnel_rate_columns(
            lambda part, whole: null_to_zero(rounded_percent(part, whole))
        ),
    )
    return top_k(site_metrics, k, "visitors", ["site_id"])


def run_funnel_top_sites(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the funnel for the top five sites by visitors."""
    return funnel_top_sites(run_conversion_funnel(spark, data_dir, as_of))


def session_funnel(
    tables: EventTables, as_of: datetime, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Compute a rolling funnel that counts every session as a visitor. Rates with a zero denominator are null."""
    traffic = _aggregate_site_traffic(
        filter_since(tables.clicks, as_of - lookback), "site_id"
    )
    funnel = _funnel_counts_by_site(
        traffic.withColumn("visitors", F.col("sessions")), tables
    )
    return with_rank(
        funnel.select(
            "site_id", *_FUNNEL_STEPS, *_funnel_rate_columns(rounded_percent)
        ),
        "visitors",
        ["site_id"],
    )


def run_session_funnel(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the rolling seven-day funnel per site, ranked by sessions."""
    return session_funnel(Dataset(spark, data_dir), as_of)


def site_performance(
    tables: EventTables, as_of: datetime, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Rank sites in the sites table that have recent traffic by all-time revenue from their users."""
    traffic = _aggregate_site_traffic(
        filter_since(tables.clicks, as_of - lookback), "site_id"
    )
    funnel = _funnel_counts_by_site(tables.sites.join(traffic, "site_id"), tables)
    return with_rank(
        funnel.select("site_id", "name", "sessions", "registrations", "revenue"),
        "revenue",
        ["site_id"],
    )


def run_site_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return sessions, registrations and revenue for sites with traffic in the last week."""
    return site_performance(Dataset(spark, data_dir), as_of)


def ordered_user_funnel(tables: EventTables) -> DataFrame:
    """Count users per site who viewed a page, signed up, connected a wallet and purchased there, in that order.

    No per-user sort is needed: the earliest page view, the earliest wallet connection since sign-up and the
    latest purchase are enough to check the sequence.
    """
    visits = (
        tables.clicks.filter(is_page_view() & (F.col("user_id") != ""))
        .groupBy("site_id", "user_id")
        .agg(F.min("ts").alias("visited_at"))
    )
    signups = tables.registrations.selectExpr(
        "user_id", "site_id", "ts AS signed_up_at"
    )
    is_wallet_connect = F.col("conversion_type") == "wallet_connect"
    step_events = tables.conversions.filter(
        is_wallet_connect | is_purchase()
    ).selectExpr(
        "conversion_id", "user_id", "site_id AS step_site", "ts", "conversion_type"
    )
    step_times = (
        salted_lookup_join(step_events, signups, "user_id")
        .filter("step_site = site_id AND ts >= signed_up_at")
        .groupBy("site_id", "user_id")
        .agg(
            F.min(F.when(is_wallet_connect, F.col("ts"))).alias("connected_at"),
            F.max(F.when(is_purchase(), F.col("ts"))).alias("purchased_at"),
        )
    )
    journeys = visits.join(signups, ["site_id", "user_id"], "left").join(
        step_times, ["site_id", "user_id"], "left"
    )
    signed_up = F.col("signed_up_at") >= F.col("visited_at")
    return journeys.groupBy("site_id").agg(
        F.count("*").alias("visited"),
        F.count_if(signed_up).alias("signed_up"),
        F.count_if(signed_up & F.col("connected_at").isNotNull()).alias("connected"),
        F.count_if(signed_up & (F.col("purchased_at") >= F.col("connected_at"))).alias(
            "purchased"
        ),
    )


def run_ordered_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-site user counts for the ordered funnel: visit, sign-up, wallet connection, purchase."""
    return ordered_user_funnel(Dataset(spark, data_dir))


def time_to_convert(
    conversions: DataFrame,
    registrations: DataFrame,
    min_elapsed: timedelta = MIN_TIME_TO_CONVERT,
) -> DataFrame:
    """Return conversions at least ``min_elapsed`` after sign-up, with the elapsed whole seconds and sign-up site."""
    joined = salted_lookup_join(
        conversions.select("conversion_id", "user_id", "conversion_type", "ts"),
        registrations.selectExpr("user_id", "site_id", "ts AS signed_up_at"),
        "user_id",
    )
    elapsed = whole_seconds_between("signed_up_at", "ts").alias("elapsed_seconds")
    with_elapsed = joined.select(
        "conversion_id", "user_id", "conversion_type", "site_id", elapsed
    )
    return with_elapsed.filter(F.col("elapsed_seconds") >= min_elapsed // SECOND)


def run_time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from registration to each subsequent conversion."""
    data = Dataset(spark, data_dir)
    return time_to_convert(data.conversions, data.registrations)
