"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickmill.plans import estimates
from clickmill.sources.dataset import Dataset
from tests.support import connect, collect_sorted_tuples


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(pairs):
    """Assert that at least 99% of estimates are within 5% or 2 of the exact count.

    Every estimate must be within 15% or 5, and must be zero when the exact count is zero.
    """
    assert sum(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)
    assert all(
        abs(estimate - exact) <= max(5, 0.15 * exact) and (exact or not estimate)
        for estimate, exact in pairs
    )


def test_audience_rollup_is_within_tolerance(spark, data_dir):
    ids_by_site_day = defaultdict(list)
    for site, ts, *ids in collect_sorted_tuples(
        Dataset(spark, data_dir).clicks.select("site_id", "ts", "session_id", "user_id")
    ):
        ids_by_site_day[site, ts.date()].append(ids)
    rows = collect_sorted_tuples(estimates.run_approx_audience_rollup(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*key, window_days)
        for key in sorted(ids_by_site_day)
        for window_days in (1, 7, 30)
    ]

    pairs = []
    for site, day, window_days, events, sessions, users in rows:
        clicks = [
            ids
            for days_ago in range(window_days)
            for ids in ids_by_site_day.get((site, day - timedelta(days_ago)), [])
        ]
        assert events == len(clicks)
        pairs.append((sessions, len({session for session, _ in clicks})))
        pairs.append((users, len({user for _, user in clicks if user})))
    assert_close(pairs)


def test_audience_rollup_handles_cardinality_far_above_sketch_size(spark):
    clicks_df = spark.range(1_000_000).select(
        (F.col("id") % 5).alias("site_id"),
        F.expr("timestamp_seconds(id div 250000 * 86400)").alias("ts"),
        F.col("id").cast("string").alias("session_id"),
        (F.col("id") % 100_000).cast("string").alias("user_id"),
    )
    rows = collect_sorted_tuples(estimates.audience_rollup(clicks_df))
    assert_close(
        [(sessions, events) for *_, events, sessions, _ in rows]
        + [(users, 20_000) for *_, users in rows]
    )


def test_load_time_percentiles(spark, data_dir):
    groups = defaultdict(list)
    clicks_df = Dataset(spark, data_dir).clicks.filter(
        "page_load_time > 0 AND page_load_time < 1e308"
    )
    for site, device, seconds in collect_sorted_tuples(
        clicks_df.select("site_id", "device_type", "page_load_time")
    ):
        groups[site, device].append(seconds)
    rows = collect_sorted_tuples(
        estimates.run_approx_load_time_percentiles(spark, data_dir)
    )
    assert [row[:3] for row in rows] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for site, device, row_count, *percentiles in rows:
        values = groups[site, device]
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.005) * row_count
            assert bisect_right(values, value) >= (quantile - 0.005) * row_count
