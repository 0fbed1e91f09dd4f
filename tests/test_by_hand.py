"""Tests of report results and invariants on small inputs with hand-computed expected values."""

import json
from datetime import date
from decimal import Decimal

import pytest

from clickmill.model import CLICKS, CONVERSIONS
from clickmill.plans import alerts, funnels, journeys
from clickmill.plans.publishing import upgrade_messages
from clickmill.sources.dataset import Dataset
from tests.builders import (
    NOW,
    at,
    click,
    conversion,
    frame,
    messages,
    registration,
    site,
    uuid,
    write_tables,
)
from tests.support import rows_of, collect_sorted_tuples


@pytest.fixture
def shop(spark, tmp_path):
    """Return a factory that builds a two-site dataset with the given clicks.

    Ann registers on site 1 and makes one purchase on each site. Bob only registers.
    An unregistered user makes one purchase.
    """

    def build_dataset(name, *clicks):
        return Dataset(
            spark,
            write_tables(
                tmp_path / name,
                websites=[site(1), site(2)],
                clickstream_events=clicks,
                user_registrations=[
                    registration("ann", country="A"),
                    registration("bob"),
                ],
                conversion_events=[
                    conversion(1, "ann", amount_usd=Decimal(30)),
                    conversion(
                        2, "ann", amount_usd=Decimal(70), site_id=2, ts=at(days=6)
                    ),
                    conversion(3, "stranger", amount_usd=Decimal(500)),
                ],
            ),
        )

    return build_dataset


def test_funnel_attributes_revenue_to_registration_site_regardless_of_click_count(shop):
    metric_columns = (
        "visitors",
        "registrations",
        "conversions",
        "total_revenue",
        "registration_rate",
        "conversion_rate",
    )
    for n_sessions in (1, 8):
        dataset = shop(
            f"with-{n_sessions}",
            *(click(n, session_id=uuid(n % n_sessions)) for n in range(3 * n_sessions)),
        )
        assert collect_sorted_tuples(
            funnels.conversion_funnel(dataset, NOW).select("site_id", *metric_columns)
        ) == [
            (1, n_sessions, 2, 1, Decimal(100), 200 / n_sessions, 50.0),
            (2, 0, 0, 0, Decimal(0), 0.0, 0.0),
        ]


def test_trailing_count_excludes_click_exactly_five_minutes_old(spark, shop):
    dataset = shop(
        "trailing",
        *(
            click(n, event_id=str(n), ts=at(seconds=s))
            for n, s in enumerate([0, 0, 299, 300])
        ),
    )
    counts = alerts.run_trailing_event_counts(spark, dataset.folder)[
        "event_id", "event_count"
    ]
    assert collect_sorted_tuples(counts) == [("0", 1), ("1", 2), ("2", 3), ("3", 2)]


def test_sigma_anomaly_requires_events_in_baseline_window(spark, shop):
    dataset = shop(
        "sigma",
        *(click(n, ts=at(minutes=minute)) for n, minute in enumerate([0, 1440, 2881])),
    )
    assert collect_sorted_tuples(alerts.run_sigma_anomalies(spark, dataset.folder)) == [
        (1, at(minutes=1440), 1, pytest.approx(1 / 1440), pytest.approx(1440**-0.5))
    ]


@pytest.mark.parametrize(("low_minutes", "fires"), [(15, False), (16, True)])
def test_revenue_alert_requires_drop_sustained_for_15_minutes(
    spark, tmp_path, low_minutes, fires
):
    purchase = conversion(
        1, "ann", amount_usd=Decimal(50), ts=at(days=-1, minutes=1 - low_minutes)
    )
    alerts_df = alerts.run_revenue_drop_alerts(
        spark, write_tables(tmp_path, conversion_events=[purchase])
    )
    assert (
        collect_sorted_tuples(alerts_df)
        == [(at(minutes=-15), NOW, NOW, Decimal(0), Decimal(50))] * fires
    )


def test_traffic_alert_requires_over_50_percent_change_from_prior_week_average(
    spark, shop
):
    day_offsets = [
        day for day, count in enumerate([2] * 7 + [3, 0], -9) for _ in range(count)
    ]
    dataset = shop(
        "shifts", *(click(n, ts=at(days=day)) for n, day in enumerate(day_offsets))
    )
    assert collect_sorted_tuples(
        alerts.run_traffic_shift_alerts(spark, dataset.folder)
    ) == [(1, date(2025, 4, 14), 0, pytest.approx(15 / 7), -100.0, "drop")]


def test_message_upgrade_preserves_numbers_outside_double_range_and_is_idempotent(
    spark,
):
    raw_payload = '{"other": {"page_load_time": 7}, "page_load_time" : 1e400, "scroll_depth": -2.50E-400}'
    (upgraded_row,) = rows_of(upgrade_messages(messages(spark, [raw_payload]), CLICKS))
    parsed_payload = json.loads(upgraded_row["payload"], parse_float=str)
    assert (parsed_payload["page_load_time"], parsed_payload["scroll_depth"]) == (
        "1e400",
        "-2.50E-400",
    )
    assert collect_sorted_tuples(
        upgrade_messages(messages(spark, [upgraded_row["payload"]]), CLICKS)[
            "added_keys", "payload"
        ]
    ) == [(0, upgraded_row["payload"])]


def test_page_flow_includes_entries_transitions_and_exits(shop):
    page_views = [
        ("a", "home", 0),
        ("a", "faq", 10),
        ("a", "faq", 40),
        ("b", "home", 5),
    ]
    dataset = shop(
        "paths",
        *(
            click(n, session_id=s, page_type=p, ts=at(seconds=t))
            for n, (s, p, t) in enumerate(page_views)
        ),
    )
    assert collect_sorted_tuples(
        journeys.page_flow(dataset.clicks).drop("site_id")
    ) == [
        (None, "home", 2, 2, 100.0, None),
        ("faq", None, 1, 1, 50.0, None),
        ("faq", "faq", 1, 1, 50.0, 30.0),
        ("home", None, 1, 1, 50.0, None),
        ("home", "faq", 1, 1, 50.0, 10.0),
    ]


def test_attribution_counts_only_touches_at_or_before_purchase_time(spark):
    touches = [
        ("2", "early", -9),
        ("1", "first", -9),
        ("3", "", -1),
        ("4", "last", 0),
        ("5", "afterwards", 1),
    ]
    clicks = [
        click(0, event_id=event_id, user_id="ann", referrer=referrer, ts=at(seconds=t))
        for event_id, referrer, t in touches
    ]
    purchases = frame(
        spark,
        [conversion(1, "ann"), conversion(2, "ann", site_id=2)],
        CONVERSIONS.schema,
    )
    attribution_df = journeys.purchase_attribution(
        purchases, frame(spark, clicks, CLICKS.schema)
    )
    assert collect_sorted_tuples(
        attribution_df[
            "site_id", "touches", "first_referrer", "last_referrer", "last_touch_ts"
        ]
    ) == [
        (1, 3, "first", "last", NOW),
        (2, 0, None, None, None),
    ]


def test_retention_counts_cross_site_activity_from_monday_of_cohort_week(shop):
    dataset = shop(
        "weeks",
        click(1, user_id="bob", ts=at(days=-2)),
        click(2, user_id="ann", ts=at(days=-1)),
    )
    assert collect_sorted_tuples(journeys.cohort_retention(dataset)) == [
        (1, date(2025, 4, 14), 0, 2, 1, 1, Decimal(30), 50.0),
        (1, date(2025, 4, 14), 1, 2, 1, 1, Decimal(70), 50.0),
    ]
