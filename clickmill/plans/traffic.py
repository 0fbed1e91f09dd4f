"""Traffic metrics: real-time activity, top sites and pages, and breakdowns by country, device and hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions import labels
from clickmill.functions.numbers import (
    as_written,
    finite_or_null,
    null_to_zero,
    outsized,
    percent,
    rounded_mean,
    rounded_percent,
)
from clickmill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    start_of_utc_day,
    period_start,
    seconds_between,
    utc_hour,
)
from clickmill.operators.filters import filter_latest_partitions, filter_since
from clickmill.operators.ordering import with_rank, top_k
from clickmill.operators.timelines import filter_latest_hours
from clickmill.sources.dataset import EXPORT_TIME, Dataset

SEGMENT_COLUMNS = ("site_id", "country", "device_type")


def active_sessions(
    clicks: DataFrame, as_of: datetime, lookback: timedelta = 30 * MINUTE
) -> DataFrame:
    """Count recently active sessions per site, country and device. A session can count in multiple segments."""
    return (
        filter_since(clicks, as_of - lookback)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(F.count_distinct("session_id").alias("active_sessions"))
        .withColumn("last_updated", F.lit(as_of))
    )


def run_active_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count sessions active in the last 30 minutes by site, country and device."""
    return active_sessions(Dataset(spark, data_dir).clicks, as_of)


def top_pages_today(clicks: DataFrame, as_of: datetime) -> DataFrame:
    """Rank (site, page type) pairs globally by page views since midnight UTC."""
    pages = (
        filter_since(clicks, start_of_utc_day(as_of))
        .filter(labels.is_page_view())
        .groupBy("page_type", "site_id", "site_name")
        .agg(
            F.count("*").alias("page_views"),
            F.count_distinct("session_id").alias("unique_sessions"),
            F.avg("page_load_time").alias("avg_load_time"),
        )
        .withColumn("last_updated", F.lit(as_of))
    )
    return with_rank(pages, "page_views", ["site_id", "page_type", "site_name"]).select(
        *pages.columns, "rank"
    )


def run_top_pages_today(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Rank today's pages by views, with their session count and average load time."""
    return top_pages_today(Dataset(spark, data_dir).clicks, as_of)


def realtime_stats(
    clicks: DataFrame,
    as_of: datetime,
    activity_lookback: timedelta = 30 * MINUTE,
    rate_lookback: timedelta = 5 * MINUTE,
    bounce_lookback: timedelta = HOUR,
) -> DataFrame:
    """Compute one row of summary metrics in a single scan, each over its own lookback.

    The event rate is computed over the time between the first and last event rather than over the whole
    lookback. A bounce is a session with exactly one page view, regardless of what the client reported.
    """

    def is_within(lookback: timedelta) -> Column:
        return F.col("ts") >= F.lit(as_of - lookback)

    load_time = F.when(is_within(rate_lookback), F.col("page_load_time"))
    sessions_and_segments = (
        filter_since(
            clicks, as_of - max(activity_lookback, rate_lookback, bounce_lookback)
        )
        .groupingSets(
            [["session_id"], list(SEGMENT_COLUMNS)], "session_id", *SEGMENT_COLUMNS
        )
        .agg(
            (F.grouping("session_id") == 0).alias("is_session"),
            F.max(is_within(activity_lookback)).alias("active"),
            F.count_if(is_within(bounce_lookback) & labels.is_page_view()).alias(
                "views"
            ),
            F.count_if(is_within(rate_lookback)).alias("events"),
            F.min(F.when(is_within(rate_lookback), F.col("ts"))).alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum(load_time).alias("load_time"),
            F.count(load_time).alias("loads"),
        )
    )

    def sum_over_sessions(column: str) -> Column:
        return F.sum(F.when(F.col("is_session"), F.col(column)))

    elapsed_seconds = seconds_between(F.min("first_ts"), F.max("last_ts"))
    bounced_sessions = F.expr("count_if(is_session AND views = 1)")
    sessions_with_views = F.expr("count_if(is_session AND views > 0)")
    return sessions_and_segments.agg(
        F.expr("count_if(active AND NOT is_session)").alias("active_segments"),
        F.expr("count_if(active AND is_session)").alias("active_sessions"),
        F.try_divide(sum_over_sessions("events"), elapsed_seconds).alias(
            "events_per_second"
        ),
        (
            1000
            * F.try_divide(sum_over_sessions("load_time"), sum_over_sessions("loads"))
        ).alias("avg_load_time_ms"),
        rounded_percent(bounced_sessions, sessions_with_views).alias("bounce_rate"),
    )


def run_realtime_dashboard_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the current activity, event rate, load time and bounce rate."""
    return realtime_stats(Dataset(spark, data_dir).clicks, as_of)


def events_by_site_series(
    clicks: DataFrame,
    as_of: datetime,
    lookback: timedelta = 2 * HOUR,
    window_duration: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count each site's events per tumbling window, keeping only windows that start within the lookback."""
    start = as_of - lookback
    return (
        filter_since(clicks, start)
        .groupBy(period_start("ts", window_duration).alias("window_start"), "site_id")
        .agg(F.count("*").alias("total_events"))
        .filter(F.col("window_start") >= F.lit(start))
        .orderBy("window_start", "site_id")
    )


def run_events_by_site_series(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count each site's events in five-minute windows over the last two hours."""
    return events_by_site_series(Dataset(spark, data_dir).clicks, as_of)


def top_sites(
    sites: DataFrame,
    clicks: DataFrame,
    as_of: datetime,
    lookback: timedelta = DAY,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` of ``sites`` by recent event count. Sites without traffic are ranked with zero counts."""
    load_time_sums = (
        F.sum(extract_part("page_load_time")) for extract_part in (as_written, outsized)
    )
    traffic = (
        filter_since(clicks, as_of - lookback)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            rounded_mean(
                *load_time_sums, F.count(finite_or_null("page_load_time"))
            ).alias("avg_load_time"),
        )
    )
    joined = sites.select("site_id", "name", "token_symbol").join(
        traffic, "site_id", "left"
    )
    site_stats = joined.withColumns(
        {column: null_to_zero(column) for column in ("events", "sessions", "users")}
    )
    return top_k(site_stats, k, "events", ["site_id"])


def run_top_sites(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the ten sites with the most events in the last 24 hours."""
    data = Dataset(spark, data_dir)
    return top_sites(data.sites, data.clicks, as_of)


def _count_events_by(clicks: DataFrame, column: str) -> DataFrame:
    return (
        clicks.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("events"))
    )


def traffic_by_country(
    clicks: DataFrame, as_of: datetime, lookback: timedelta = DAY, k: int = 10
) -> DataFrame:
    """Return the top ``k`` countries by recent event count. Shares are relative to the total of those ``k``."""
    top_countries = top_k(
        _count_events_by(filter_since(clicks, as_of - lookback), "country"),
        k,
        "events",
        ["country"],
    )
    return top_countries.withColumn(
        "share_pct", percent("events", F.sum("events").over(Window.partitionBy()))
    )


def run_traffic_by_country(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the ten countries with the most events in the last 24 hours."""
    return traffic_by_country(Dataset(spark, data_dir).clicks, as_of)


def traffic_by_device(
    clicks: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Count recent events per reported device type, with each type's rank and share."""
    device_counts = _count_events_by(
        filter_since(clicks, as_of - lookback), "device_type"
    )
    share = percent("events", device_counts.agg(F.sum("events")).scalar())
    return with_rank(device_counts, "events", ["device_type"]).withColumn(
        "share_pct", share
    )


def run_traffic_by_device(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count events in the last 24 hours by device type."""
    return traffic_by_device(Dataset(spark, data_dir).clicks, as_of)


def hourly_metrics(clicks: DataFrame) -> DataFrame:
    """Count ``sessions`` and ``visitors`` (sessions with a page view) per hour and site."""
    return (
        clicks.groupBy(
            period_start("ts", HOUR).alias("hour_start"), "site_id", "session_id"
        )
        .agg(F.max(labels.is_page_view()).alias("viewed"))
        .groupBy("hour_start", "site_id")
        .agg(F.count("*").alias("sessions"), F.count_if("viewed").alias("visitors"))
    )


def hourly_trend(clicks: DataFrame, hours: int = 5) -> DataFrame:
    """Sum :func:`hourly_metrics` across sites for the latest hours that have events."""
    return (
        hourly_metrics(filter_latest_hours(clicks, hours))
        .groupBy("hour_start")
        .agg(
            F.sum("sessions").alias("total_sessions"),
            F.sum("visitors").alias("total_visitors"),
        )
        .orderBy(F.desc("hour_start"))
    )


def run_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session and visitor totals across all sites for the latest five hours that have events."""
    return hourly_trend(Dataset(spark, data_dir).clicks)


def latest_events(clicks: DataFrame, k: int = 10) -> DataFrame:
    """Return the latest ``k`` clicks by client event time. For stored tables, read only the latest date partitions."""
    recent_clicks = filter_latest_partitions(clicks, lambda df: df.count() >= k)
    return top_k(
        recent_clicks.select("event_id", "ts", "event_type", "site_name", "country"),
        k,
        "ts",
        ["event_id"],
    )


def run_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent clicks."""
    return latest_events(Dataset(spark, data_dir).clicks)


def traffic_by_daypart(clicks: DataFrame) -> DataFrame:
    """Return each site's event count and share per UTC daypart, with the daypart's expected weight."""
    daypart_counts = clicks.groupBy(
        "site_id", labels.daypart(utc_hour("ts")).alias("daypart")
    ).count()
    return daypart_counts.select(
        "site_id",
        "daypart",
        labels.daypart_weight(F.col("daypart")).alias("weight"),
        F.col("count").alias("events"),
        percent("count", F.sum("count").over(Window.partitionBy("site_id"))).alias(
            "share_pct"
        ),
    )


def run_traffic_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's traffic into business, shoulder and night hours."""
    return traffic_by_daypart(Dataset(spark, data_dir).clicks)


def classify_user_agents(clicks: DataFrame) -> DataFrame:
    """Infer device and browser from each click's user agent and flag whether they match the client-reported values."""
    device = labels.agent_device(F.col("user_agent"))
    browser = labels.agent_browser(F.col("user_agent"))
    return clicks.select(
        "event_id",
        device.alias("agent_device"),
        browser.alias("agent_browser"),
        (device == F.col("device_type")).alias("device_agrees"),
        (browser == F.col("browser")).alias("browser_agrees"),
    )


def run_classify_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each click's user agent and compare the result with the client-reported device and browser."""
    return classify_user_agents(Dataset(spark, data_dir).clicks)
