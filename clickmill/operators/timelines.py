"""Event-time operators: tumbling windows of multiple sizes, trailing counts and sessionization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import HOUR, to_micros, micros_between, period_start
from clickmill.operators.filters import filter_latest_partitions
from clickmill.operators.ordering import with_running_totals


def explode_time_windows(
    df: DataFrame, time_col: str, window_minutes: Sequence[int]
) -> DataFrame:
    """Emit each row once per window size, adding ``window_minutes``, ``window_start`` and ``window_end``."""
    start_expr = f"unix_seconds({time_col}) - pmod(unix_seconds({time_col}), window_minutes * 60)"
    return df.withColumn(
        "window_minutes", F.explode(F.lit(list(window_minutes)))
    ).withColumns(
        {
            "window_start": F.expr(f"timestamp_seconds({start_expr})"),
            "window_end": F.expr(
                f"timestamp_seconds({start_expr} + window_minutes * 60)"
            ),
        }
    )


def with_trailing_counts(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreaker: str,
    lookback: timedelta,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Add ``event_count``, the number of events per key less than ``lookback`` old, up to and including this one.

    Events are ordered by ``time_col`` and ``tiebreaker``. Each contributes +1 when it occurs and -1 when it expires.
    This turns a sliding window into a running total, which parallelizes even if many events share a timestamp.
    For each boolean column in ``flags``, ``<flag>_count`` counts the events in the window where it is true.
    """
    deltas = events.select("*", F.explode(F.lit([1, -1])).alias("_step")).withColumn(
        "_due",
        F.unix_micros(time_col)
        + F.when(F.col("_step") < 0, to_micros(lookback)).otherwise(0),
    )
    count_exprs = {
        "event_count": F.col("_step"),
        **{f"{flag}_count": F.expr(f"IF({flag}, _step, 0)") for flag in flags},
    }
    running_counts = with_running_totals(
        deltas, [key], ["_due", "_step", tiebreaker], count_exprs
    )
    return running_counts.filter("_step > 0").drop("_step", "_due")


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add ``burst_start``, the session start time per key. A gap longer than ``max_gap`` starts a new session.

    Intervals may overlap. Build them by grouping events into time buckets no wider than ``max_gap``: such a bucket
    cannot contain a session boundary, and rows per key are then bounded by the time range rather than event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    gap = micros_between(
        F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        start_col,
    )
    marked_df = intervals.withColumn(
        "burst_start",
        F.when(gap.isNull() | (gap > to_micros(max_gap)), F.col(start_col)),
    )
    return marked_df.withColumn("burst_start", F.max("burst_start").over(window))


def with_trailing_daily_sums(
    daily_df: DataFrame, keys: Sequence[str], count_cols: Sequence[str], days: int
) -> DataFrame:
    """Return each count per key and ``day``, plus its sum over the preceding ``days`` days as ``<column>_before``.

    Missing days are filled with counts of 0 as long as their lookback window contains data.
    """
    exploded_df = daily_df.withColumn(
        "_age", F.explode(F.sequence(F.lit(0), F.lit(days)))
    )
    return exploded_df.groupBy(*keys, F.date_add("day", "_age").alias("day")).agg(
        *(
            F.expr(f"sum(IF(_age = 0, {column}, 0)) AS {column}")
            for column in count_cols
        ),
        *(
            F.expr(f"sum(IF(_age > 0, {column}, 0)) AS {column}_before")
            for column in count_cols
        ),
    )


def filter_latest_hours(events: DataFrame, hours: int) -> DataFrame:
    """Return events from the latest ``hours`` non-empty clock hours.

    Only the latest partitions are read. The cutoff hour is computed from ``ts`` alone and then pushed
    down to the scan to skip older data.
    """

    def get_latest_hours(df: DataFrame) -> DataFrame:
        return (
            df.select(period_start("ts", HOUR).alias("hour"))
            .distinct()
            .orderBy(F.desc("hour"))
            .limit(hours)
        )

    events = filter_latest_partitions(
        events, lambda recent_df: get_latest_hours(recent_df).count() == hours
    )
    cutoff_df = get_latest_hours(events).agg(F.min("hour"))
    return events.filter(F.col("ts") >= cutoff_df.scalar())


def prune_hours_for_top_k(events: DataFrame, k: int) -> DataFrame:
    """Filter to the fewest clock hours that contain the latest ``k`` events, reducing the input to a top-k query."""
    events = filter_latest_partitions(events, lambda recent_df: recent_df.count() >= k)
    hourly_counts = (
        events.groupBy(period_start("ts", HOUR).alias("hour"))
        .count()
        .orderBy(F.desc("hour"))
        .limit(k)
    )
    newer_count = F.sum("count").over(Window.orderBy(F.desc("hour"))) - F.col("count")
    cutoff_df = (
        hourly_counts.withColumn("newer", newer_count)
        .filter(F.col("newer") < k)
        .agg(F.min("hour"))
    )
    return events.filter(F.col("ts") >= cutoff_df.scalar())
