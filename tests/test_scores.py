import math
from decimal import Decimal

import pytest

from clickmill.plans import scores
from clickmill.sources.dataset import Dataset
from tests.builders import at, click, conversion, registration, uuid, write_tables
from tests.support import collect_sorted_tuples

WALLET = "0x" + "ab" * 20


def test_each_risk_signal_adds_its_weight_to_log_odds(spark, tmp_path):
    signups = [
        *map(
            registration,
            [
                "plain",
                "robot",
                "traveller",
                "hasty",
                "spender",
                "refunded",
                "referrer",
                "roamer",
            ],
        ),
        registration("verified", kyc_completed=True),
        registration("twin", wallet_address=WALLET, email="same@mail.example"),
        registration(
            "other twin", wallet_address="0x" + "AB" * 20, email="Same@mail.example"
        ),
        registration("sloppy", wallet_address="0x1", email="nobody"),
        *(registration(f"crowd{i}", ip_address="192.0.2.1") for i in range(5)),
    ]
    clicks = [click(0, user_id="robot", user_agent="ExampleBot")]
    clicks += [
        click(i, user_id="traveller", country=country)
        for i, country in enumerate("ABC", 1)
    ]
    clicks += [
        click(i, user_id="plain", country=country)
        for i, country in enumerate(["A", "a ", "", "B"], 4)
    ]
    clicks += [click(i, user_id="roamer", ip_address=f"192.0.2.{i}") for i in (8, 9)]
    conversions = [
        conversion(1, "hasty", ts=at(seconds=599)),
        conversion(2, "spender", ts=at(days=1), amount_usd=Decimal("10000.01")),
        conversion(3, "verified", ts=at(days=1), amount_usd=Decimal("10000.01")),
        conversion(
            4,
            "refunded",
            ts=at(days=1),
            amount_usd=Decimal(-1),
            payment_method="credit_card",
        ),
        conversion(
            5,
            "referrer",
            conversion_type="referral_signup",
            referrer_user_id="referrer",
        ),
    ]
    expected = {
        "plain": "",
        "verified": "",
        "robot": "robot_agent",
        "traveller": "many_countries",
        "hasty": "hasty_purchase,hasty_conversion",
        "spender": "large_unverified_spend",
        "refunded": "refund,card_payment",
        "roamer": "several_addresses",
        "referrer": "self_referral,hasty_conversion,referred_signup",
        "twin": "shared_wallet,shared_email",
        "other twin": "shared_wallet,shared_email",
        "sloppy": "malformed_email,malformed_wallet",
        **{f"crowd{i}": "crowded_address" for i in range(5)},
    }
    data_dir = write_tables(
        tmp_path,
        user_registrations=signups,
        clickstream_events=clicks,
        conversion_events=conversions,
    )
    rows = collect_sorted_tuples(scores.run_user_risk_score(spark, data_dir))
    assert {user: signals for user, _, signals in rows} == expected
    for user, risk, signals in rows:
        weights = [
            scores.RISK_WEIGHTS[signal] for signal in signals.split(",") if signal
        ]
        log_odds = (
            scores.BASE_LOG_ODDS
            + sum(weights)
            + (user == "verified") * scores.VERIFIED_IDENTITY_WEIGHT
        )
        assert math.log(risk / (1 - risk)) == pytest.approx(log_odds)


def test_purchase_value_is_attributed_to_preceding_funnel_steps(spark, tmp_path):
    conversions = [
        conversion(1, "buyer", conversion_type="wallet_connect"),
        conversion(2, "buyer", conversion_type="kyc_complete", ts=at(hours=1)),
        conversion(3, "buyer", ts=at(hours=2), amount_usd=Decimal(1000)),
        conversion(4, "buyer", conversion_type="social_follow", ts=at(hours=3)),
        conversion(5, "browser", conversion_type="wallet_connect"),
        conversion(6, "unpriced"),
        conversion(7, "refunded", amount_usd=Decimal(-200)),
    ]
    expected_values = {
        1: 1000 / 6,
        2: 1000 / 3,
        3: 1000,
        4: 0,
        5: 1000 / 6,
        6: 400,
        7: -200,
    }
    result_df = scores.run_conversion_value_score(
        spark, write_tables(tmp_path, conversion_events=conversions)
    )
    actual_by_id = {row[0]: row[3:] for row in collect_sorted_tuples(result_df)}
    for i, value in expected_values.items():
        score = max(value, 0) / (max(value, 0) + 1000)
        assert actual_by_id[uuid(i)] == (
            pytest.approx(value),
            i not in (3, 7),
            pytest.approx(score),
        )


def test_every_edge_case_row_gets_one_score_between_0_and_1(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    risk_df = scores.run_user_risk_score(spark, awkward_dir).filter(
        "risk_score BETWEEN 0 AND 1"
    )
    assert collect_sorted_tuples(risk_df.select("user_id")) == collect_sorted_tuples(
        dataset.registrations.select("user_id")
    )
    value_df = scores.run_conversion_value_score(spark, awkward_dir).filter(
        "conversion_value_score BETWEEN 0 AND 1"
    )
    assert collect_sorted_tuples(
        value_df.select("conversion_id")
    ) == collect_sorted_tuples(dataset.conversions.select("conversion_id"))
