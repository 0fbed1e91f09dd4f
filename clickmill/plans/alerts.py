"""Batch alerts on historical data: traffic spikes, revenue drops and deviations from a 7-day baseline.

Threshold checks use exact integer or decimal arithmetic, so a value equal to a threshold never fires an alert.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.labels import is_purchase
from clickmill.functions.numbers import to_money, null_to_zero, percent, to_wide_decimal
from clickmill.functions.times import (
    DAY,
    MINUTE,
    start_of_utc_day,
    period_number,
    utc_date,
)
from clickmill.operators.timelines import with_trailing_counts, with_trailing_daily_sums
from clickmill.plans.revenue import with_early_purchase
from clickmill.sources.dataset import EXPORT_TIME, Dataset

SPIKE_WINDOW = 5 * MINUTE
BASELINE_MINUTES = 1440
BASELINE_DAYS = 7


def trailing_event_counts(
    clicks: DataFrame, window_duration: timedelta = SPIKE_WINDOW
) -> DataFrame:
    """Return each click with its site's click count over the trailing window, for tuning spike thresholds."""
    return with_trailing_counts(
        clicks.select("event_id", "site_id", "ts"),
        "site_id",
        "ts",
        "event_id",
        window_duration,
    )


def run_trailing_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored click with its site's five-minute trailing count."""
    return trailing_event_counts(Dataset(spark, data_dir).clicks)


def _scaled_variance(minutes: int) -> Column:
    """Return the sample variance scaled by ``minutes * (minutes - 1)``, which makes it an integer."""
    return to_wide_decimal("squares") * minutes - to_wide_decimal("total") * F.col(
        "total"
    )


def baseline_statistics(minutes: int) -> list[Column]:
    """Return the mean and sample standard deviation of ``minutes`` per-minute counts.

    Expects their sum in the ``total`` column and their sum of squares in ``squares``.
    """
    return [
        (F.col("total") / minutes).alias("baseline_mean"),
        F.sqrt(
            _scaled_variance(minutes).cast("double") / (minutes * (minutes - 1))
        ).alias("baseline_std"),
    ]


def filter_above_baseline(counts: DataFrame, minutes: int, sigmas: int) -> DataFrame:
    """Keep rows whose ``events`` exceed the baseline mean by more than ``sigmas`` standard deviations."""
    excess = to_wide_decimal("events") * minutes - F.col("total")
    is_anomaly = (excess > 0) & (
        excess * excess * (minutes - 1)
        > _scaled_variance(minutes) * (sigmas**2 * minutes)
    )
    alerts = counts.filter((F.col("total") > 0) & is_anomaly)
    return alerts.select(
        "site_id", "minute_start", "events", *baseline_statistics(minutes)
    )


def detect_traffic_anomalies(
    clicks: DataFrame, minutes: int = BASELINE_MINUTES, sigmas: int = 3
) -> DataFrame:
    """Detect per-minute traffic spikes against each site's preceding ``minutes``, counting empty minutes as 0."""
    counts = clicks.groupBy("site_id", period_number("ts", MINUTE).alias("minute")).agg(
        F.count("*").alias("events")
    )
    # Partition each site's timeline into blocks. Replicate each minute into the next block as lookback data.
    block_id = F.floor(F.col("minute") / minutes)
    blocks = counts.withColumn("block", F.explode(F.array(block_id, block_id + 1)))
    block_window = Window.partitionBy("site_id", "block").orderBy("minute")

    def trailing_sum(value: Column) -> Column:
        # Subtract two running sums, because Spark would recompute a sliding frame for every row.
        running_sum = F.sum(value).over(
            block_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        expired_sum = F.sum(value).over(
            block_window.rangeBetween(Window.unboundedPreceding, -minutes - 1)
        )
        return running_sum - null_to_zero(expired_sum)

    with_baseline = blocks.withColumns(
        {
            "minute_start": F.timestamp_seconds(F.col("minute") * 60),
            "total": trailing_sum(F.col("events")),
            "squares": trailing_sum(to_wide_decimal("events") * F.col("events")),
        }
    )
    return filter_above_baseline(
        with_baseline.filter(F.col("block") == block_id), minutes, sigmas
    )


def run_sigma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which a site's traffic was over three standard deviations above its 24-hour mean."""
    return detect_traffic_anomalies(Dataset(spark, data_dir).clicks)


def _rolling_revenue_sums(conversions: DataFrame, hold_minutes: int) -> DataFrame:
    """Compute revenue for the trailing and the previous 24 hours at every minute in which either changes.

    ``level`` has both sums at that minute, ``previous`` just before it and ``held`` ``hold_minutes`` later.
    Each day is a separate window partition containing all the purchases that can affect it.
    """
    minutes_per_day = DAY // MINUTE
    # Round the purchase timestamp up to a whole minute, the first one in which it counts.
    first_minute = (
        F.floor(F.unix_seconds(F.timestamp_micros(F.unix_micros("ts") - 1)) / 60) + 1
    )
    sales = (
        conversions.filter(is_purchase())
        .groupBy(first_minute.alias("sold"))
        .agg(to_money(F.sum("amount_usd")).alias("amount"))
    )
    deltas = sales.selectExpr(
        "*",
        f"explode(sequence(floor((sold - {hold_minutes}) / {minutes_per_day}), floor(sold / {minutes_per_day}) + 2)) AS day",
    ).selectExpr(
        "day",
        "amount",
        f"""stack(3,
            sold, 1, 0,
            sold + {minutes_per_day}, -1, 1,
            sold + {2 * minutes_per_day}, 0, -1) AS (minute, to_revenue, to_baseline)""",
    )

    def running_sums(offset: int) -> Column:
        window = (
            Window.partitionBy("day")
            .orderBy("minute")
            .rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.struct(
            *(
                to_money(
                    F.sum(F.col("amount") * F.col(f"to_{name}")).over(window)
                ).alias(name)
                for name in ("revenue", "baseline")
            )
        )

    totals = deltas.withColumns(
        {
            "previous": running_sums(-1),
            "level": running_sums(0),
            "held": running_sums(hold_minutes),
        }
    )
    return (
        totals.filter(f"day = floor(minute / {minutes_per_day})")
        .select("day", "minute", "previous", "level", "held")
        .distinct()
    )


def revenue_drop_alerts(
    conversions: DataFrame,
    as_of: datetime,
    ratio: Fraction = Fraction(4, 5),
    hold_duration: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Find periods of at least ``hold_duration`` with 24-hour revenue below ``ratio`` of the previous 24 hours.

    The condition is evaluated at every whole minute up to ``as_of``. Only state transitions, two per
    low-revenue period, go through the global sort.
    """
    hold_minutes = hold_duration // MINUTE
    last_minute = int(as_of.timestamp() // 60)

    def is_low(sums_col: str) -> Column:
        revenue = F.col(f"{sums_col}.revenue")
        baseline = F.col(f"{sums_col}.baseline")
        return (baseline > 0) & (
            revenue * ratio.denominator < baseline * ratio.numerator
        )

    transitions = _rolling_revenue_sums(conversions, hold_minutes).filter(
        (is_low("level") != is_low("previous")) & (F.col("minute") <= last_minute)
    )
    periods = transitions.withColumn(
        "until",
        F.lead("minute", default=last_minute + 1).over(Window.orderBy("minute")) - 1,
    )
    return periods.filter(
        is_low("level") & (F.col("until") - F.col("minute") >= hold_minutes)
    ).selectExpr(
        "timestamp_seconds(minute * 60) AS low_from",
        f"timestamp_seconds((minute + {hold_minutes}) * 60) AS fired_at",
        "timestamp_seconds(until * 60) AS low_until",
        "held.revenue AS revenue_24h",
        "held.baseline AS baseline_24h",
    )


def run_revenue_drop_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the periods in which 24-hour revenue stayed below 80% of the previous day's for at least 15 minutes."""
    return revenue_drop_alerts(Dataset(spark, data_dir).conversions, as_of)


def _shift_direction(
    actual: Column, expected: Column, tolerance: Fraction, increase_label: str
) -> Column:
    """Return ``drop`` or ``increase_label`` if ``actual`` is outside the relative ``tolerance`` of ``expected``.

    The result is null within the tolerance or if ``expected`` is not positive.
    """
    is_shift = (expected > 0) & (
        F.abs(actual - expected) * tolerance.denominator
        > expected * tolerance.numerator
    )
    return F.when(
        is_shift, F.when(actual < expected, "drop").otherwise(increase_label)
    ).alias("direction")


def traffic_shift_alerts(
    clicks: DataFrame,
    as_of: datetime,
    tolerance: Fraction = Fraction(1, 2),
    days: int = BASELINE_DAYS,
) -> DataFrame:
    """Find complete days on which a site's event count deviated from its mean over the preceding ``days``.

    A site is evaluated once it has ``days`` days of history. A day with no events can count as a drop.
    """
    daily = clicks.groupBy("site_id", utc_date("ts").alias("day")).agg(
        F.count("*").alias("events")
    )
    eligible_days = (
        with_trailing_daily_sums(daily, ["site_id"], ["events"], days)
        .withColumn(
            "age", F.datediff("day", F.min("day").over(Window.partitionBy("site_id")))
        )
        .filter(
            (F.col("age") >= days)
            & (F.col("day") < F.lit(start_of_utc_day(as_of).date()))
        )
    )
    scaled_events = F.col("events") * days
    baseline_total = F.col("events_before")
    return eligible_days.select(
        "site_id",
        "day",
        "events",
        (baseline_total / days).alias("baseline"),
        percent(scaled_events - baseline_total, baseline_total).alias("change_pct"),
        _shift_direction(scaled_events, baseline_total, tolerance, "spike"),
    ).filter("direction IS NOT NULL")


def run_traffic_shift_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the days on which a site's traffic was more than 50% above or below its prior 7-day mean."""
    return traffic_shift_alerts(Dataset(spark, data_dir).clicks, as_of)


def conversion_rate_shifts(
    registrations: DataFrame,
    conversions: DataFrame,
    as_of: datetime,
    tolerance: Fraction = Fraction(1, 2),
    days: int = BASELINE_DAYS,
) -> DataFrame:
    """Find daily sign-up cohorts whose 24-hour purchase rate deviated from that of the site's preceding ``days``.

    A cohort is evaluated once the 24-hour conversion window has closed for all of its users.
    """
    daily = (
        with_early_purchase(registrations, conversions, DAY)
        .groupBy("site_id", utc_date("ts").alias("day"))
        .agg(F.count("*").alias("registrations"), F.count_if("bought").alias("buyers"))
    )
    eligible_days = with_trailing_daily_sums(
        daily, ["site_id"], ["registrations", "buyers"], days
    ).filter(F.col("day") < F.lit(start_of_utc_day(as_of - DAY).date()))
    actual = to_wide_decimal("buyers") * F.col("registrations_before")
    expected = to_wide_decimal("buyers_before") * F.col("registrations")
    return eligible_days.select(
        "site_id",
        "day",
        "registrations",
        "buyers",
        percent("buyers", "registrations").alias("rate"),
        percent("buyers_before", "registrations_before").alias("baseline_rate"),
        _shift_direction(actual, expected, tolerance, "rise"),
    ).filter("direction IS NOT NULL")


def run_conversion_rate_shifts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the days on which a site's new-user purchase rate deviated by over 50% from its 7-day baseline."""
    data = Dataset(spark, data_dir)
    return conversion_rate_shifts(data.registrations, data.conversions, as_of)


def country_share_shifts(
    clicks: DataFrame, threshold_points: int = 5, days: int = BASELINE_DAYS
) -> DataFrame:
    """Find days on which a country's traffic share shifted by more than ``threshold_points`` percentage points.

    The baseline is the country's share over the preceding ``days``.
    """
    daily = (
        clicks.filter(F.col("country").isNotNull())
        .groupBy("country", utc_date("ts").alias("day"))
        .agg(F.count("*").alias("events"))
    )
    day_window = Window.partitionBy("day")
    shares = with_trailing_daily_sums(daily, ["country"], ["events"], days).withColumns(
        {
            "total": F.sum("events").over(day_window),
            "total_before": F.sum("events_before").over(day_window),
        }
    )
    # Compare the shares over a common denominator. If either total is 0, the denominator and shift are both 0.
    shift = to_wide_decimal("events") * F.col("total_before") - to_wide_decimal(
        "events_before"
    ) * F.col("total")
    denominator = to_wide_decimal("total") * F.col("total_before")
    return shares.filter(F.abs(shift) * 100 > denominator * threshold_points).select(
        "day",
        "country",
        "events",
        percent("events", "total").alias("share_pct"),
        percent("events_before", "total_before").alias("baseline_pct"),
        percent(shift, denominator).alias("shift_points"),
    )


def run_country_share_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a country's traffic share shifted by more than five percentage points."""
    return country_share_shifts(Dataset(spark, data_dir).clicks)
