from collections import Counter
from datetime import datetime, time, timezone

import pytest

from clickmill.plans.dashboards import refresh_dashboards, run_refresh_dashboards
from clickmill.sources.dataset import Dataset
from clickmill.statements import load_statement
from tests.builders import NOW
from tests.support import connect, get_physical_plan, rows_of

# Maps each panel to the SQL statement that computes its expected values.
PANELS = {
    **dict.fromkeys(
        ["activity", "event_rate", "load_time", "bounce_rate"],
        "realtime_dashboard_stats",
    ),
    "events_by_site": "events_by_site_series",
    "top_sites": "top_sites",
    "countries": "traffic_by_country",
    "devices": "traffic_by_device",
    "funnel": "funnel_top_sites",
    **dict.fromkeys(
        ["users", "revenue", "revenue_per_user", "conversion_rate"],
        "business_dashboard_stats",
    ),
    "daily_registrations": "daily_registrations",
    "daily_revenue": "daily_revenue",
    "site_ranking": "site_revenue_ranking",
    "revenue_by_size": "revenue_by_size",
}


def get_panel_axes(row):
    """Return the ``(time, rank, site_id, label)`` key that identifies a report row within its panel."""
    timestamp = row.get("window_start") or row.get("hour_start")
    if "day" in row:
        timestamp = datetime.combine(row["day"], time(), timezone.utc)
    label = next(
        (
            row[column]
            for column in ("name", "country", "device_type", "size_class")
            if column in row
        ),
        None,
    )
    return timestamp, row.get("rank"), row.get("site_id"), label


def test_all_panels_match_reference_sql(spark, awkward_dir):
    points = rows_of(run_refresh_dashboards(spark, awkward_dir))
    dashboard_by_panel = {point["panel"]: point["dashboard"] for point in points}
    assert dashboard_by_panel.keys() == PANELS.keys()
    assert Counter(dashboard_by_panel.values()) == {"realtime": 9, "business": 8}

    for panel, metric in {(point["panel"], point["metric"]) for point in points}:
        metric_points = [
            point
            for point in points
            if (point["panel"], point["metric"]) == (panel, metric)
        ]
        report_rows = (
            connect(awkward_dir)
            .sql(load_statement(PANELS[panel]))
            .to_arrow_table()
            .to_pylist()
        )
        expected = {
            get_panel_axes(row): None if row[metric] is None else float(row[metric])
            for row in report_rows
        }
        assert len(metric_points) == len(report_rows)
        assert {
            (p["time"], p["rank"], p["site_id"], p["label"]): p["value"]
            for p in metric_points
        } == pytest.approx(expected)


def test_panels_share_two_clickstream_scans(spark, warehouse, awkward_dir, monkeypatch):
    monkeypatch.setattr(warehouse, "snapshot", lambda _, df: get_physical_plan(df))
    plan = refresh_dashboards(Dataset(spark, awkward_dir), warehouse, NOW)
    assert (
        len(
            {
                line
                for line in plan.splitlines()
                if line.startswith("ReadSchema") and "session_id" in line
            }
        )
        == 2
    )
    assert (
        sum(
            line.startswith("ReadSchema") and "device_type" in line
            for line in plan.splitlines()
        )
        == 1
    )
