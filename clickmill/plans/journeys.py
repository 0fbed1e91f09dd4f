"""User journey analytics: page transitions, purchase attribution and weekly cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.labels import is_page_view, is_purchase
from clickmill.functions.numbers import to_money, null_to_zero, percent
from clickmill.functions.times import seconds_between, utc_date
from clickmill.operators.joins import salted_lookup_join, union_all
from clickmill.operators.ordering import with_running_totals
from clickmill.sources.dataset import Dataset, EventTables
from clickmill.sources.folders import materialize


def page_flow(clicks: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions, per site. A null page marks a session entry or exit.

    Page views are numbered with a running total and paired with the next view by grouping on that number.
    This avoids sorting a whole session in a single task, regardless of its length.
    """
    session_keys = ["site_id", "session_id"]
    views = clicks.filter(is_page_view()).select(
        *session_keys, "ts", "event_id", "page_type"
    )
    numbered_views = with_running_totals(
        views, session_keys, ["ts", "event_id"], {"number": F.lit(1)}
    )
    stacked = numbered_views.selectExpr(
        *session_keys,
        """stack(2,
        number, page_type, ts, NULL, NULL,
        number - 1, NULL, NULL, page_type, ts) AS (move, from_page, left_at, to_page, reached_at)""",
    )
    transitions = stacked.groupBy(*session_keys, "move").agg(
        *(F.max(col).alias(col) for col in stacked.columns[-4:])
    )
    flows = transitions.groupBy("site_id", "from_page", "to_page").agg(
        F.count("*").alias("moves"),
        F.count_distinct("session_id").alias("sessions"),
        F.avg(seconds_between("left_at", "reached_at")).alias("avg_seconds"),
    )
    share_pct = percent(
        "moves", F.sum("moves").over(Window.partitionBy("site_id", "from_page"))
    )
    return flows.select(
        *flows.columns[:-1], share_pct.alias("share_pct"), "avg_seconds"
    )


def run_page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry pages, page transitions and exit pages for each site."""
    return page_flow(Dataset(spark, data_dir).clicks)


def purchase_attribution(conversions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return each purchase with its touch count and first-touch and last-touch referrers.

    A touch is a click with a referrer, by the same user on the same site, at or before the purchase time.
    Touches and purchases are unioned into one timeline per user and site and attributed using running totals,
    so the cost for a high-volume user is O(clicks + purchases) rather than O(clicks * purchases).
    """
    keys = ["user_id", "site_id"]
    purchases = conversions.filter(is_purchase()).select(
        "conversion_id", *keys, "amount_usd", "ts"
    )
    clicks_by_ts = (
        clicks.filter("user_id != '' AND referrer != ''")
        .groupBy(*keys, "ts")
        .agg(
            F.count("*").alias("clicks"),
            F.min_by("referrer", "event_id").alias("opening"),
            F.max_by("referrer", "event_id").alias("closing"),
        )
    )
    touches = salted_lookup_join(
        clicks_by_ts, purchases.select(keys).distinct(), keys, "left_semi"
    )
    timeline = materialize(union_all([purchases, touches]))
    touch_exprs = {
        "earliest": F.expr("IF(clicks > 0, struct(ts, opening), NULL)"),
        "latest": F.expr(
            "IF(clicks > 0, struct(-unix_micros(ts) AS age, ts, closing), NULL)"
        ),
    }
    # Touches have a null conversion_id, so they sort before purchases with the same timestamp.
    totals = with_running_totals(
        timeline,
        keys,
        ["ts", "conversion_id"],
        {"touches": F.col("clicks")},
        touch_exprs,
    )
    return totals.filter("conversion_id IS NOT NULL").selectExpr(
        *purchases.columns[:-1],
        "touches",
        "earliest.opening AS first_referrer",
        "latest.closing AS last_referrer",
        "latest.ts AS last_touch_ts",
    )


def run_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-touch and last-touch referrers for each purchase."""
    dataset = Dataset(spark, data_dir)
    return purchase_attribution(dataset.conversions, dataset.clicks)


def _week_start(time_col: str) -> Column:
    return F.trunc(utc_date(time_col), "week")


def cohort_retention(tables: EventTables) -> DataFrame:
    """Compute weekly retention, buyers and revenue for each cohort (site and signup week).

    Any click or conversion on any site counts as activity. Week 0 always has a row; later weeks appear only
    if they have activity. Events are pre-aggregated by user and week before the join with registrations.
    """
    cohort_keys = ["site_id", "cohort_week"]
    users = tables.registrations.select(
        "user_id", "site_id", _week_start("ts").alias("cohort_week")
    )
    events = union_all(
        [
            tables.clicks.select("user_id", "ts"),
            tables.conversions.select(
                "user_id", "ts", is_purchase().alias("bought"), "amount_usd"
            ),
        ]
    )
    user_weeks = (
        events.filter("user_id != ''")
        .groupBy("user_id", _week_start("ts").alias("week"))
        .agg(
            F.expr("any(bought) AS bought"),
            F.expr("sum(amount_usd) FILTER (WHERE bought) AS spent"),
        )
    )
    activity = user_weeks.join(users, "user_id").withColumn(
        "week_no", F.expr("int(datediff(week, cohort_week) / 7)")
    )
    signups = users.withColumns({"week_no": F.lit(0), "joined": F.lit(1)})
    cohort_metrics = (
        union_all([activity.filter("week_no >= 0"), signups])
        .groupBy(*cohort_keys, "week_no")
        .agg(
            F.sum(null_to_zero(F.sum("joined")))
            .over(Window.partitionBy(*cohort_keys))
            .alias("cohort_users"),
            F.count("week").alias("active_users"),
            F.count_if("bought").alias("buyers"),
            to_money(F.sum("spent")).alias("revenue"),
        )
    )
    return cohort_metrics.withColumn(
        "retention_pct", percent("active_users", "cohort_users")
    )


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and revenue for each site's signup cohorts."""
    return cohort_retention(Dataset(spark, data_dir))
