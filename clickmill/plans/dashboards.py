"""Dashboard snapshots: the three analytics views and the data for every panel."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.times import DAY
from clickmill.model import CLICKS, EventKind
from clickmill.operators.filters import filter_since
from clickmill.operators.joins import union_all
from clickmill.plans import funnels, revenue, traffic
from clickmill.session import cached, run_in_parallel
from clickmill.sources.dataset import EXPORT_TIME, Dataset, EventTables
from clickmill.sources.warehouse import Warehouse

Report = Callable[[EventTables, datetime], DataFrame]

VIEWS: dict[str, Report] = {
    "current_active_sessions": lambda tables, as_of: traffic.active_sessions(
        tables.clicks, as_of
    ),
    "top_pages_today": lambda tables, as_of: traffic.top_pages_today(
        tables.clicks, as_of
    ),
    "conversion_funnel": funnels.conversion_funnel,
}


def create_temp_views(tables: EventTables, as_of: datetime) -> None:
    """Register each view as a session-scoped temp view, for querying without a warehouse."""
    for name, view in VIEWS.items():
        view(tables, as_of).createOrReplaceTempView(name)


def refresh_views(
    tables: EventTables, warehouse: Warehouse, as_of: datetime
) -> dict[str, DataFrame]:
    """Overwrite each view's snapshot with one for ``as_of`` and return the stored snapshots by name."""

    def refresh(name: str) -> DataFrame:
        return warehouse.snapshot(name, VIEWS[name](tables, as_of))

    return dict(
        zip(
            VIEWS,
            run_in_parallel(
                warehouse.spark, [partial(refresh, name) for name in VIEWS]
            ),
        )
    )


def run_refresh_analytics_views(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Refresh the views for one day before ``as_of``, then for ``as_of``, and summarize each view per site."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    refresh_views(data, warehouse, as_of - DAY)
    snapshots = refresh_views(data, warehouse, as_of)
    combined = union_all(
        snapshot.withColumn("view_name", F.lit(name))
        for name, snapshot in snapshots.items()
    )
    return combined.groupBy("view_name", "site_id").agg(
        F.count("*").alias("row_count"),
        F.sum(F.coalesce("active_sessions", "page_views", "visitors")).alias("total"),
        F.sum("conversions").alias("converted_users"),
        F.min("last_updated").alias("last_updated"),
    )


@dataclass(frozen=True)
class DashboardFeed:
    """A dashboard data source: a report, the metric columns for each panel, and SQL expressions for the axes.

    Unless ``needs_history`` is set, the report receives only the last 24 hours of clicks.
    """

    dashboard: str
    report: Report
    panels: Mapping[str, Sequence[str]]
    axes: Sequence[str] = ()
    needs_history: bool = False

    def points(self, tables: EventTables, as_of: datetime) -> DataFrame:
        entries = [
            f"'{panel}', '{metric}', double({metric})"
            for panel, metrics in self.panels.items()
            for metric in metrics
        ]
        unpivot_expr = (
            f"stack({len(entries)}, {', '.join(entries)}) AS (panel, metric, value)"
        )
        return self.report(tables, as_of).selectExpr(
            f"'{self.dashboard}' AS dashboard", *self.axes, unpivot_expr
        )


_SITE_AXES = ("rank", "site_id", "name AS label")
_DAY_AXES = ("timestamp_seconds(unix_date(day) * 86400L) AS time",)

DASHBOARD_FEEDS = (
    DashboardFeed(
        "realtime",
        lambda tables, as_of: traffic.realtime_stats(tables.clicks, as_of),
        {
            "activity": ["active_segments", "active_sessions"],
            "event_rate": ["events_per_second"],
            "load_time": ["avg_load_time_ms"],
            "bounce_rate": ["bounce_rate"],
        },
    ),
    DashboardFeed(
        "realtime",
        lambda tables, as_of: traffic.events_by_site_series(tables.clicks, as_of),
        {"events_by_site": ["total_events"]},
        ("window_start AS time", "site_id"),
    ),
    DashboardFeed(
        "realtime",
        lambda tables, as_of: traffic.top_sites(tables.sites, tables.clicks, as_of),
        {"top_sites": ["events", "sessions", "users", "avg_load_time"]},
        _SITE_AXES,
    ),
    DashboardFeed(
        "realtime",
        lambda tables, as_of: traffic.traffic_by_country(tables.clicks, as_of),
        {"countries": ["events", "share_pct"]},
        ("rank", "country AS label"),
    ),
    DashboardFeed(
        "realtime",
        lambda tables, as_of: traffic.traffic_by_device(tables.clicks, as_of),
        {"devices": ["events", "share_pct"]},
        ("rank", "device_type AS label"),
    ),
    DashboardFeed(
        "realtime",
        lambda tables, as_of: funnels.funnel_top_sites(
            funnels.conversion_funnel(tables, as_of)
        ),
        {
            "funnel": [
                "visitors",
                "registrations",
                "conversions",
                "registration_rate",
                "conversion_rate",
            ]
        },
        _SITE_AXES,
        needs_history=True,
    ),
    DashboardFeed(
        "business",
        lambda tables, _: revenue.business_stats(
            tables.registrations, tables.conversions
        ),
        {
            "users": ["total_users"],
            "revenue": ["total_revenue"],
            "revenue_per_user": ["paying_users", "revenue_per_paying_user"],
            "conversion_rate": ["user_conversion_rate"],
        },
    ),
    DashboardFeed(
        "business",
        lambda tables, as_of: revenue.daily_registrations(tables.registrations, as_of),
        {"daily_registrations": ["registrations"]},
        _DAY_AXES,
    ),
    DashboardFeed(
        "business",
        lambda tables, as_of: revenue.daily_revenue(tables.conversions, as_of),
        {"daily_revenue": ["revenue"]},
        _DAY_AXES,
    ),
    DashboardFeed(
        "business",
        lambda tables, _: revenue.site_revenue_ranking(tables),
        {"site_ranking": ["registrations", "buyers", "revenue", "conversion_rate"]},
        _SITE_AXES,
    ),
    DashboardFeed(
        "business",
        lambda tables, as_of: revenue.revenue_by_size(tables.conversions, as_of),
        {"revenue_by_size": ["revenue"]},
        ("hour_start AS time", "size_class AS label"),
    ),
)


@dataclass(frozen=True)
class _ClicksOverrideTables(EventTables):
    tables: EventTables
    substitute: DataFrame

    def events(self, kind: EventKind) -> DataFrame:
        return self.substitute if kind is CLICKS else self.tables.events(kind)

    @property
    def sites(self) -> DataFrame:
        return self.tables.sites


def refresh_dashboards(
    tables: EventTables, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Overwrite the ``dashboard_panels`` snapshot so that all panels are refreshed to ``as_of`` together.

    The snapshot is in long format, with one value per row. Each panel populates only the axis columns it
    uses (``time``, ``rank``, ``site_id``, ``label``). The five reports on the last 24 hours of clicks share
    one cached scan.
    """
    click_columns = (
        "ts",
        *traffic.SEGMENT_COLUMNS,
        "session_id",
        "user_id",
        "event_type",
        "page_load_time",
    )
    with cached(
        filter_since(tables.clicks, as_of - DAY).select(*click_columns)
    ) as recent_clicks:
        recent_tables = _ClicksOverrideTables(tables, recent_clicks)
        tasks = [
            partial(feed.points, tables if feed.needs_history else recent_tables, as_of)
            for feed in DASHBOARD_FEEDS
        ]
        points = union_all(run_in_parallel(warehouse.spark, tasks)).withColumn(
            "last_updated", F.lit(as_of)
        )
        columns = (
            "dashboard",
            "panel",
            "time",
            "rank",
            "site_id",
            "label",
            "metric",
            "value",
            "last_updated",
        )
        return warehouse.snapshot(
            "dashboard_panels", points.select(*columns).hint("rebalance")
        )


def run_refresh_dashboards(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Refresh the nine real-time panels and the eight business panels, and return their data."""
    return refresh_dashboards(
        Dataset(spark, data_dir), Warehouse.temporary(spark), as_of
    )
