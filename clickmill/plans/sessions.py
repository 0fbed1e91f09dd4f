"""Session analytics: recent activity, click sequence numbers and gap-based sessionization."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.labels import is_page_view
from clickmill.functions.times import (
    MINUTE,
    period_number,
    seconds_between,
    whole_seconds_between,
)
from clickmill.operators.filters import filter_since
from clickmill.operators.joins import salt
from clickmill.operators.ordering import with_running_totals
from clickmill.operators.timelines import sessionize
from clickmill.sources.dataset import EXPORT_TIME, Dataset
from clickmill.sources.tables import SESSION_WINDOWS
from clickmill.sources.warehouse import Warehouse

# An inactivity gap longer than this ends a visit.
SESSION_GAP = 30 * MINUTE


def session_activity(
    clicks: DataFrame,
    as_of: datetime,
    lookback: timedelta = 30 * MINUTE,
    by_site: bool = True,
) -> DataFrame:
    """Return the recent event count and last activity time per session, and also per site if ``by_site`` is set."""
    keys = ["session_id", "site_id"] if by_site else ["session_id"]
    recent_clicks = filter_since(clicks, as_of - lookback)
    return recent_clicks.groupBy(*keys).agg(
        F.count("*").alias("event_count"), F.max("ts").alias("last_activity")
    )


def run_session_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the sessions of the last 30 minutes with their event count and last activity time."""
    return session_activity(Dataset(spark, data_dir).clicks, as_of)


def session_progress(clicks: DataFrame) -> DataFrame:
    """Compute each click's sequence number within its session and the whole seconds since the session started."""
    numbered_clicks = with_running_totals(
        clicks.select("event_id", "session_id", "ts"),
        ["session_id"],
        ["ts", "event_id"],
        sums={"event_number": F.lit(1)},
        minima={"began_at": F.col("ts")},
    )
    return numbered_clicks.select(
        "event_id",
        "session_id",
        "event_number",
        whole_seconds_between("began_at", "ts").alias("elapsed_seconds"),
        (F.col("event_number") == 1).alias("is_first"),
    )


def run_session_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click's sequence number and elapsed time within its session."""
    return session_progress(Dataset(spark, data_dir).clicks)


def _aggregate_time_buckets(
    clicks: DataFrame, keys: list[Column | str], gap: timedelta
) -> DataFrame:
    return clicks.groupBy(*keys, period_number("ts", gap).alias("slot")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("events"),
        F.count_if(is_page_view()).alias("page_views"),
    )


def _time_range_aggregates() -> list[Column]:
    return [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]


def _count_aggregates() -> list[Column]:
    return [F.sum("events").alias("events"), F.sum("page_views").alias("page_views")]


def build_session_intervals(
    clicks: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate each session's clicks into intervals too short to contain inactivity longer than ``gap``."""
    buckets = _aggregate_time_buckets(clicks, ["session_id"], gap).drop("slot")
    return buckets.withColumnsRenamed({"first_ts": "first_at", "last_ts": "last_at"})


def merge_session_intervals(
    intervals: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge a session's intervals that overlap or are at most ``gap`` apart."""
    sessionized = sessionize(intervals, ["session_id"], "first_at", "last_at", gap)
    merged = sessionized.groupBy("session_id", "burst_start").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *_count_aggregates(),
    )
    return merged.drop("burst_start").withColumn(
        "duration_seconds", seconds_between("first_at", "last_at")
    )


def session_windows(clicks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Split each session ID's clicks into session windows wherever inactivity exceeds ``gap``."""
    return merge_session_intervals(build_session_intervals(clicks, gap), gap)


def backfill_session_windows(clicks: DataFrame, warehouse: Warehouse) -> None:
    """Append historical session windows to the streaming job's table, skipping sessions it already contains."""
    missing_windows = session_windows(clicks).join(
        warehouse.read(SESSION_WINDOWS), "session_id", "left_anti"
    )
    warehouse.append(SESSION_WINDOWS, missing_windows)


def run_session_windows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the session table from stored clicks using a 30-minute inactivity gap, and return it."""
    warehouse = Warehouse.temporary(spark)
    backfill_session_windows(Dataset(spark, data_dir).clicks, warehouse)
    return warehouse.read(SESSION_WINDOWS).drop("event_date")


def visitor_sessions(clicks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize clicks into visits per IP address and device type, counting the distinct session IDs in each.

    Inactivity longer than ``gap`` ends a visit. A gateway IP can have any number of sessions, so only salted
    time buckets are sorted to limit skew. Sessions are assigned to visits by joining with those buckets.
    """
    visitor = F.struct("ip_address", "device_type").alias("visitor")
    session_buckets = _aggregate_time_buckets(
        clicks.filter(F.col("ip_address").isNotNull()), [visitor, "session_id"], gap
    )
    session_buckets = session_buckets.withColumn("salt", salt("session_id"))
    bucket_keys = ["visitor", "slot", "salt"]
    sessionized = sessionize(
        session_buckets.groupBy(*bucket_keys).agg(*_time_range_aggregates()),
        ["visitor"],
        "first_ts",
        "last_ts",
        gap,
    )
    visits = (
        session_buckets.join(
            sessionized.select(*bucket_keys, "burst_start"), bucket_keys
        )
        .groupBy("visitor", "burst_start")
        .agg(
            *_time_range_aggregates(),
            *_count_aggregates(),
            F.count_distinct("session_id").alias("client_sessions"),
        )
    )
    duration = seconds_between("first_ts", "last_ts").alias("duration_seconds")
    return visits.select(
        "visitor.*",
        "first_ts",
        "last_ts",
        "events",
        "page_views",
        "client_sessions",
        duration,
    )


def run_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct visits from IP address and device type, regardless of client-provided session IDs."""
    return visitor_sessions(Dataset(spark, data_dir).clicks)
