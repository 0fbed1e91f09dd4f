"""Registration, buyer and revenue metrics by day, site, transaction size and campaign."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.labels import amount_size, is_purchase, requires_review
from clickmill.functions.numbers import (
    MONEY_TYPE,
    to_money,
    null_to_zero,
    percent,
    rounded_percent,
    rounded_ratio,
)
from clickmill.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_start,
    utc_date,
)
from clickmill.operators.filters import filter_since
from clickmill.operators.joins import salted_lookup_join, union_all
from clickmill.operators.ordering import with_running_totals, top_k
from clickmill.sources.dataset import EXPORT_TIME, Dataset, EventTables
from clickmill.sources.folders import materialize


def with_spending(registrations: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add a ``converted`` flag and the total ``spent`` to each user. ``spent`` is null without conversions."""
    user_spend = conversions.groupBy("user_id").agg(
        F.lit(True).alias("converted"), F.sum("amount_usd").alias("spent")
    )
    return registrations.join(user_spend, "user_id", "left").withColumn(
        "converted", F.col("converted").isNotNull()
    )


def with_early_purchase(
    registrations: DataFrame, conversions: DataFrame, horizon: timedelta
) -> DataFrame:
    """Add a ``bought`` flag indicating whether the user made a purchase within ``horizon`` after signup."""
    purchases = conversions.filter(is_purchase()).selectExpr(
        "conversion_id", "user_id", "ts AS bought_at"
    )
    buyers = (
        salted_lookup_join(purchases, registrations.select("user_id", "ts"), "user_id")
        .filter(micros_between("ts", "bought_at").between(0, to_micros(horizon)))
        .groupBy("user_id")
        .agg(F.lit(True).alias("bought"))
    )
    return registrations.join(buyers, "user_id", "left").withColumn(
        "bought", F.col("bought").isNotNull()
    )


def business_stats(registrations: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return a single row of all-time business metrics.

    Revenue and paying users include buyers who never registered. The conversion rate is the percentage of
    registered users with at least one purchase.
    """
    signups = registrations.select("user_id", F.lit(True).alias("registered"))
    purchases = conversions.filter(is_purchase()).select(
        "user_id", F.lit(True).alias("paid"), "amount_usd"
    )
    users = (
        union_all([signups, purchases])
        .groupBy("user_id")
        .agg(
            F.max("registered").alias("registered"),
            F.max("paid").alias("paid"),
            F.sum("amount_usd").alias("spent"),
        )
    )
    registered_count = F.count("registered")
    paying_count = F.count("paid")
    revenue = to_money(F.sum("spent"))
    return users.agg(
        registered_count.alias("total_users"),
        revenue.alias("total_revenue"),
        paying_count.alias("paying_users"),
        rounded_ratio(revenue, paying_count).alias("revenue_per_paying_user"),
        rounded_percent(
            F.expr("count_if(registered AND paid)"), registered_count
        ).alias("user_conversion_rate"),
    )


def run_business_dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time user counts, revenue, revenue per paying user and conversion rate."""
    dataset = Dataset(spark, data_dir)
    return business_stats(dataset.registrations, dataset.conversions)


def daily_registrations(
    registrations: DataFrame, as_of: datetime, lookback: timedelta = 30 * DAY
) -> DataFrame:
    """Count registrations per day within ``lookback``. The first day is partial, and empty days are omitted."""
    by_day = filter_since(registrations, as_of - lookback).groupBy(
        utc_date("ts").alias("day")
    )
    return by_day.agg(F.count("*").alias("registrations")).orderBy("day")


def run_daily_registrations(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count registrations per day over the last 30 days."""
    return daily_registrations(Dataset(spark, data_dir).registrations, as_of)


def daily_revenue(
    conversions: DataFrame, as_of: datetime, lookback: timedelta = 30 * DAY
) -> DataFrame:
    """Sum purchase revenue per day within ``lookback``, including refunds. Empty days are omitted."""
    by_day = (
        filter_since(conversions, as_of - lookback)
        .filter(is_purchase())
        .groupBy(utc_date("ts").alias("day"))
    )
    return by_day.agg(to_money(F.sum("amount_usd")).alias("revenue")).orderBy("day")


def run_daily_revenue(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return purchase revenue per day over the last 30 days."""
    return daily_revenue(Dataset(spark, data_dir).conversions, as_of)


def site_revenue_ranking(tables: EventTables, k: int = 10) -> DataFrame:
    """Return the top ``k`` sites in the site table, ranked by their registered users' spend across all sites."""
    site_totals = (
        with_spending(tables.registrations, tables.conversions.filter(is_purchase()))
        .groupBy("site_id")
        .agg(
            F.count("*").alias("registrations"),
            F.count_if("converted").alias("buyers"),
            F.sum("spent").alias("revenue"),
        )
    )
    site_metrics = tables.sites.join(site_totals, "site_id", "left").select(
        "site_id",
        "name",
        null_to_zero("registrations").alias("registrations"),
        null_to_zero("buyers").alias("buyers"),
        to_money("revenue").alias("revenue"),
        null_to_zero(rounded_percent("buyers", "registrations")).alias(
            "conversion_rate"
        ),
    )
    return top_k(site_metrics, k, "revenue", ["site_id"])


def run_site_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites by purchase revenue from their registered users."""
    return site_revenue_ranking(Dataset(spark, data_dir))


def revenue_by_size(
    conversions: DataFrame, as_of: datetime, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Sum purchase revenue per hour and size class within ``lookback``. Null amounts are classified as ``large``."""
    return (
        filter_since(conversions, as_of - lookback)
        .filter(is_purchase())
        .groupBy(
            period_start("ts", HOUR).alias("hour_start"),
            amount_size(F.col("amount_usd")).alias("size_class"),
        )
        .agg(F.sum("amount_usd").cast(MONEY_TYPE).alias("revenue"))
        .orderBy("hour_start", "size_class")
    )


def run_revenue_by_size(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return hourly purchase revenue by transaction size over the last seven days."""
    return revenue_by_size(Dataset(spark, data_dir).conversions, as_of)


def campaign_performance(registrations: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate registrations, KYC completions, buyers and revenue by referral source and campaign."""
    users = with_spending(registrations, conversions.filter(is_purchase()))
    return (
        users.groupBy("referral_source", "utm_campaign")
        .agg(
            F.count("*").alias("registrations"),
            F.count_if("kyc_completed").alias("kyc_users"),
            F.count_if("converted").alias("buyers"),
            to_money(F.sum("spent")).alias("revenue"),
        )
        .withColumn("conversion_rate", percent("buyers", "registrations"))
    )


def run_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user acquisition and revenue metrics per referral source and campaign."""
    dataset = Dataset(spark, data_dir)
    return campaign_performance(dataset.registrations, dataset.conversions)


def raise_progress(conversions: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute daily cumulative revenue for each site in ``sites`` against its fundraising target, if any.

    Revenue is attributed to the site where the purchase was made.
    """
    daily = (
        conversions.filter(is_purchase())
        .groupBy("site_id", utc_date("ts").alias("day"))
        .agg(to_money(F.sum("amount_usd")).alias("revenue"))
    )
    totals = daily.withColumn(
        "raised",
        to_money(F.sum("revenue").over(Window.partitionBy("site_id").orderBy("day"))),
    )
    target = F.when(F.col("target_raise") > 0, F.col("target_raise"))
    return totals.join(sites.select("site_id", "target_raise"), "site_id").withColumns(
        {
            "progress_pct": percent("raised", target),
            "target_met": F.col("raised") >= target,
        }
    )


def run_raise_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's cumulative purchase revenue against its fundraising target."""
    dataset = Dataset(spark, data_dir)
    return raise_progress(dataset.conversions, dataset.sites)


def review_queue(conversions: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return high-value conversions that require manual review, with each user's KYC status and prior spend.

    Each such conversion is duplicated in its user's timeline as a zero-weight marker row that sorts before all
    conversions with the same timestamp. The running totals at a marker cover only strictly earlier conversions.
    """
    weights = F.when(requires_review(F.col("amount_usd")), F.lit([0, 1])).otherwise(
        F.lit([1])
    )
    conversion_cols = ["conversion_id", "user_id", "site_id", "ts", "amount_usd"]
    timeline = with_running_totals(
        conversions.select(*conversion_cols, F.explode(weights).alias("weight")),
        ["user_id"],
        ["ts", "weight", "conversion_id"],
        {
            "earlier_conversions": F.col("weight"),
            "earlier_spend": F.expr("IF(weight = 1, amount_usd, NULL)"),
        },
    )
    kyc_status = registrations.select(
        "user_id", F.lit(True).alias("registered"), "kyc_completed", "verification_tier"
    )
    return salted_lookup_join(
        materialize(timeline.filter("weight = 0")), kyc_status, "user_id", "left"
    ).select(
        *conversion_cols,
        F.col("registered").isNotNull().alias("is_registered"),
        "kyc_completed",
        "verification_tier",
        "earlier_conversions",
        to_money("earlier_spend").alias("earlier_spend_usd"),
    )


def run_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions above 10,000 USD, enriched with each user's KYC status and prior spend."""
    dataset = Dataset(spark, data_dir)
    return review_queue(dataset.conversions, dataset.registrations)
