"""Approximate aggregations using mergeable sketches, where exact results would require shuffling every event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.formats import blank_to_null
from clickmill.functions.times import utc_date
from clickmill.sources.dataset import Dataset

# 2^13 registers: 8 KB sketches with a standard error of 1.15%.
HLL_LG_CONFIG_K = 13


def audience_rollup(
    clicks: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count events, sessions and users over each trailing window in ``window_days``, per site and day with traffic.

    Event counts are exact. Distinct counts are estimated from daily HyperLogLog sketches, merged for longer windows.
    """
    daily = clicks.groupBy("site_id", utc_date("ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("session_id", HLL_LG_CONFIG_K).alias("sessions"),
        F.hll_sketch_agg(blank_to_null("user_id"), HLL_LG_CONFIG_K).alias("users"),
    )

    def build_rollup_expr(days: int) -> str:
        window = f"OVER (PARTITION BY site_id ORDER BY day RANGE {days - 1} PRECEDING)"
        estimates = (
            f"hll_sketch_estimate(hll_union_agg({col}) {window}) AS {col}"
            for col in ("sessions", "users")
        )
        return f"struct({days} AS span_days, sum(events) {window} AS events, {', '.join(estimates)})"

    rollups = daily.selectExpr(
        "site_id",
        "day",
        f"array({', '.join(map(build_rollup_expr, window_days))}) AS spans",
    )
    return rollups.select("site_id", "day", F.inline("spans"))


def run_approx_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly distinct sessions and users per site and day."""
    return audience_rollup(Dataset(spark, data_dir).clicks)


def load_time_percentiles(clicks: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate load time percentiles per site and device, with a relative rank error of at most ``1 / accuracy``."""
    load_time = F.col("page_load_time")
    stats = (
        clicks.filter((load_time > 0) & (load_time < float("inf")))
        .groupBy("site_id", "device_type")
        .agg(
            F.count("*").alias("measurements"),
            F.percentile_approx(load_time, [0.50, 0.95, 0.99], accuracy).alias("found"),
        )
    )
    return stats.selectExpr(
        "site_id",
        "device_type",
        "measurements",
        "found[0] AS p50",
        "found[1] AS p95",
        "found[2] AS p99",
    )


def run_approx_load_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 page load times per site and device."""
    return load_time_percentiles(Dataset(spark, data_dir).clicks)
