"""Registered user analytics: profiles, referral chains and linked accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.formats import ascii_lower
from clickmill.functions.labels import is_page_view
from clickmill.functions.numbers import to_money, null_to_zero
from clickmill.operators.graphs import connected_components, trace_roots
from clickmill.operators.joins import (
    first_per_key,
    salted_lookup_join,
    with_group_minimum,
)
from clickmill.operators.ordering import top_k
from clickmill.operators.timelines import prune_hours_for_top_k
from clickmill.sources.dataset import EXPORT_TIME, Dataset, EventTables
from clickmill.sources.tables import USER_PROFILES
from clickmill.sources.warehouse import Warehouse

MAX_PREFERRED_SITES = 3
DEFAULT_RISK_SCORE = 0.5


def latest_registrations(registrations: DataFrame, k: int = 10_000) -> DataFrame:
    """Return the latest ``k`` registrations by client event time."""
    return top_k(
        prune_hours_for_top_k(registrations, k).select(
            "user_id", "ts", "site_id", "country"
        ),
        k,
        "ts",
        ["user_id"],
    )


def run_latest_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most recently registered users."""
    return latest_registrations(Dataset(spark, data_dir).registrations)


def _aggregate_browsing_stats(clicks: DataFrame) -> DataFrame:
    """Aggregate each user's sessions, preferred sites and devices in a single scan using grouping sets."""
    dimensions = ("session_id", "site_id", "device_type")
    dimension_stats = clicks.groupingSets(
        [["user_id", dim] for dim in dimensions], "user_id", *dimensions
    ).agg(
        F.count("*").alias("clicks"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(is_page_view()).alias("views"),
        F.max("session_duration").alias("seconds"),
    )
    # Rank each user's sites. Session and device rows each have their own window partition, so they always rank first.
    rank_window = Window.partitionBy("user_id", "session_id", "device_type").orderBy(
        F.desc("clicks"), "site_id"
    )
    ranked = dimension_stats.dropna(how="all", subset=dimensions).withColumn(
        "place", F.row_number().over(rank_window)
    )
    ranked_sites = F.expr(
        "collect_list(struct(place, site_id)) FILTER (WHERE site_id IS NOT NULL)"
    )
    return (
        ranked.filter(F.col("place") <= MAX_PREFERRED_SITES)
        .groupBy("user_id")
        .agg(
            F.min("first_ts").alias("first_seen"),
            F.max("last_ts").alias("last_seen"),
            F.count("session_id").alias("total_sessions"),
            F.expr(
                "sum(views) FILTER (WHERE session_id IS NOT NULL) AS total_page_views"
            ),
            F.expr(
                "sum(seconds) FILTER (WHERE session_id IS NOT NULL) AS total_time_spent"
            ),
            F.sort_array(ranked_sites)["site_id"].alias("preferred_sites"),
            F.expr("sort_array(collect_list(nullif(device_type, ''))) AS device_types"),
        )
    )


def user_profiles(
    tables: EventTables, risk_scores: DataFrame | None = None
) -> DataFrame:
    """Build one profile per registered user from their registration, clicks and conversions across all sites.

    ``risk_scores`` provides a ``risk_score`` per ``user_id``; unscored users get ``DEFAULT_RISK_SCORE``.
    """
    clicks = tables.clicks.filter(F.col("user_id").isNotNull())
    conversion_stats = tables.conversions.groupBy("user_id").agg(
        F.count("*").alias("conversion_count"), F.sum("amount_usd").alias("spent")
    )
    users = tables.registrations
    for user_stats in (_aggregate_browsing_stats(clicks), conversion_stats):
        users = users.join(user_stats, "user_id", "left")
    risk_score = F.lit(DEFAULT_RISK_SCORE)
    if risk_scores is not None:
        users = users.join(
            risk_scores.select("user_id", "risk_score"), "user_id", "left"
        )
        risk_score = F.coalesce("risk_score", risk_score)
    metric_cols = (
        "total_sessions",
        "total_page_views",
        "total_time_spent",
        "conversion_count",
    )
    return users.select(
        "user_id",
        "email",
        "wallet_address",
        "country",
        F.col("ts").alias("registration_date"),
        "first_seen",
        "last_seen",
        *(null_to_zero(column).alias(column) for column in metric_cols),
        to_money("spent").alias("total_spent_usd"),
        *(
            F.coalesce(column, F.array()).alias(column)
            for column in ("preferred_sites", "device_types")
        ),
        F.coalesce("consent_marketing", F.lit(False)).alias("marketing_consent"),
        F.when(F.col("kyc_completed"), "completed")
        .otherwise("pending")
        .alias("kyc_status"),
        risk_score.alias("risk_score"),
    )


def upsert_profiles(warehouse: Warehouse, profiles: DataFrame, as_of: datetime) -> None:
    """Upsert user profiles, preserving ``created_at`` on existing rows."""
    with_timestamps = profiles.withColumns(
        {"created_at": F.lit(as_of), "updated_at": F.lit(as_of)}
    )
    warehouse.upsert(
        USER_PROFILES, with_timestamps, update=[*profiles.columns, "updated_at"]
    )


def run_user_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Populate the profile table and return one profile per registered user."""
    warehouse = Warehouse.temporary(spark)
    upsert_profiles(warehouse, user_profiles(Dataset(spark, data_dir)), as_of)
    return warehouse.read(USER_PROFILES).drop("created_at", "updated_at")


def referral_chains(conversions: DataFrame) -> DataFrame:
    """Return each referred user's first referrer, the root of their referral chain and their depth in it.

    Root and depth are null if the chain leads to a cycle. Self-referrals are ignored.
    """
    referrals = conversions.filter(
        "conversion_type = 'referral_signup' AND referrer_user_id NOT IN ('', user_id)"
    )
    first_referrals = first_per_key(referrals, ["user_id"], ["ts", "conversion_id"])
    chains = trace_roots(
        first_referrals.selectExpr("user_id AS node", "referrer_user_id AS parent")
    )
    return chains.toDF("user_id", "referrer_user_id", "root_user_id", "depth")


def run_referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each referred user back to the root of their referral chain."""
    return referral_chains(Dataset(spark, data_dir).conversions)


def extract_identifiers(registrations: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot each user's non-blank ``columns`` into ``kind`` and ``identifier``, trimming and lowercasing values."""
    unpivoted = registrations.unpivot("user_id", columns, "kind", "value").filter(
        F.trim("value") != ""
    )
    return unpivoted.select(
        "user_id",
        "kind",
        F.concat_ws(":", "kind", ascii_lower(F.trim("value"))).alias("identifier"),
    )


def linked_accounts(registrations: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared wallet or email, labeled by their minimum user ID.

    Accounts that share an identifier each get an edge to the minimum user ID among them, rather than pairwise edges.
    """
    identifiers = extract_identifiers(registrations, ["wallet_address", "email"])
    edges = with_group_minimum(
        identifiers, "identifier", "user_id", "neighbour"
    ).selectExpr("user_id AS node", "neighbour")
    non_root_members = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = salted_lookup_join(non_root_members, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("user_id", F.col("group_id"))
    )
    return registrations.join(members, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(group_id, user_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def run_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared wallets and emails to detect people with multiple accounts."""
    return linked_accounts(Dataset(spark, data_dir).registrations)
