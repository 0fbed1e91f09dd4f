"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from clickmill.catalog import discover_queries
from clickmill.model import CLICKS
from clickmill.plans import dashboards, funnels, traffic, users
from clickmill.sources.dataset import EXPORT_TIME, Dataset
from clickmill.sources.messages import accepted, storable
from clickmill.sources.tables import EVENT_TABLES
from clickmill.streaming.enrich import enriched_records
from tests.builders import at, click, frame
from tests.support import get_physical_plan, collect_sorted_tuples

REPORT_MODULES = (
    "alerts",
    "estimates",
    "experiments",
    "funnels",
    "monitoring",
    "revenue",
    "sessions",
    "traffic",
)
REPORTS = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.removeprefix("clickmill.plans.") in REPORT_MODULES
}


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def data(spark, configure, sample_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return Dataset(spark, sample_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_non_equi_joins(spark, data, name):
    plan = get_physical_plan(REPORTS[name](spark, data.folder))
    assert not [
        operator
        for operator in steps(plan)
        if re.search("Python|Pandas|Cartesian|NestedLoop", operator)
    ]


def test_funnel_pushes_down_time_filter_and_prunes_columns_without_forcing_broadcast(
    data,
):
    plan = get_physical_plan(funnels.conversion_funnel(data, EXPORT_TIME))
    assert "GreaterThanOrEqual(ts," in plan
    assert (
        "struct<session_id:string,ts:timestamp,event_type:string,page_type:string,site_id:bigint>"
        in plan
    )
    assert "BroadcastExchange" not in steps(plan)


def test_headline_metrics_use_a_single_scan(data):
    assert (
        steps(
            get_physical_plan(dashboards.DASHBOARD_FEEDS[0].points(data, EXPORT_TIME))
        ).count("Scan")
        == 1
    )


def test_profiles_limit_sites_per_user_before_shuffle(data):
    assert "WindowGroupLimit" in steps(get_physical_plan(users.user_profiles(data)))


def test_profiles_scan_each_table_once(data):
    assert steps(get_physical_plan(users.user_profiles(data))).count("Scan") == 3


@pytest.mark.parametrize("report", [traffic.latest_events, traffic.hourly_trend])
def test_latest_click_reports_prune_partitions_when_recent_days_are_sparse(
    spark, warehouse, report
):
    timestamps = [
        at(days=9),
        at(days=3),
        *(at(days=-day, hours=-hour) for day in range(12) for hour in range(3)),
    ]
    clicks_df = frame(
        spark, [click(i, ts=ts) for i, ts in enumerate(timestamps)], CLICKS.schema
    )
    warehouse.append(EVENT_TABLES[CLICKS], clicks_df)
    partition_filters = re.findall(
        r"PartitionFilters: (.*)", get_physical_plan(report(warehouse.clicks))
    )
    assert partition_filters and all(
        ">= 2025-04-10" in predicate for predicate in partition_filters
    )
    assert collect_sorted_tuples(report(warehouse.clicks)) == collect_sorted_tuples(
        report(clicks_df)
    )


@pytest.mark.parametrize("reader", [accepted, storable, enriched_records])
def test_messages_are_parsed_once_despite_downstream_filters(data, reader):
    df = reader(data.messages(CLICKS), CLICKS)
    assert (
        get_physical_plan(df.dropna(how="all")).count("from_json(StructField(items")
        == 1
    )
