"""Test model accuracy on the holdout set and check for label leakage."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import mean
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickmill.model import CLICKS
from clickmill.plans import predictions
from clickmill.sources.dataset import Dataset
from tests.builders import NOW, at, click, frame
from tests.support import rows_of, collect_sorted_tuples


def compute_holdout_auc(rows, label_col):
    positives = [
        row["score"] for row in rows if row["split"] == "test" and row[label_col]
    ]
    negatives = sorted(
        row["score"] for row in rows if row["split"] == "test" and not row[label_col]
    )
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def collect_scores(predictions_df):
    return [score for *_, score in collect_sorted_tuples(predictions_df)]


def test_purchase_propensity_meets_auc_threshold_and_is_calibrated(
    spark, large_sample_dir
):
    rows = rows_of(predictions.run_purchase_propensity(spark, large_sample_dir))
    assert compute_holdout_auc(rows, "bought") > 0.7
    train_rows = [row for row in rows if row["split"] == "train"]
    assert mean(row["score"] - row["bought"] for row in train_rows) == pytest.approx(
        0, abs=0.01
    )


def test_bot_model_meets_auc_threshold(spark, large_sample_dir):
    rows = rows_of(predictions.run_bot_session_model(spark, large_sample_dir))
    assert compute_holdout_auc(rows, "flagged") > 0.9


def test_fraud_model_meets_auc_threshold(spark, large_sample_dir):
    rows = rows_of(predictions.run_fraud_risk_model(spark, large_sample_dir))
    assert compute_holdout_auc(rows, "confirmed") > 0.7


def test_purchase_propensity_assigns_labels_and_splits(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    purchases = collect_sorted_tuples(
        dataset.conversions.filter("conversion_type = 'presale_participate'").select(
            "user_id", "ts"
        )
    )
    expected = []
    for user, registration_id, ts in collect_sorted_tuples(
        dataset.registrations.select("user_id", "registration_id", "ts")
    ):
        bought = any(
            buyer == user and ts <= purchase_ts <= ts + timedelta(7)
            for buyer, purchase_ts in purchases
        )
        split = "test" if registration_id[-1] in "0123" else "train"
        expected.append(
            (user, "open", None) if ts > at(days=-7) else (user, split, bought)
        )
    rows = collect_sorted_tuples(
        predictions.run_purchase_propensity(spark, awkward_dir)
    )
    assert [row[:3] for row in rows] == expected
    assert all(0 <= score <= 1 for *_, score in rows)


def test_holdout_purchases_and_post_signup_clicks_do_not_leak_into_scores(
    spark, sample_dir
):
    dataset = Dataset(spark, sample_dir)
    baseline_df = predictions.purchase_propensity(dataset, NOW)
    signups_df = dataset.registrations.selectExpr("user_id", "ts AS signed_up_at")
    censored = SimpleNamespace(
        registrations=dataset.registrations,
        conversions=dataset.conversions.join(
            baseline_df.filter("split = 'train'"), "user_id", "left_semi"
        ),
        clicks=dataset.clicks.join(signups_df, "user_id").filter("ts <= signed_up_at"),
    )
    assert collect_scores(
        predictions.purchase_propensity(censored, NOW)
    ) == pytest.approx(collect_scores(baseline_df), abs=1e-9)


def test_holdout_user_agents_do_not_leak_into_scores(spark, awkward_dir):
    clicks_df = Dataset(spark, awkward_dir).clicks
    masked_df = clicks_df.withColumns(
        {
            "user_agent": F.when(F.col("session_id").rlike("[0-3]$"), "bot").otherwise(
                F.col("user_agent")
            ),
            "browser": F.lit("other"),
            "device_type": F.lit("other"),
        }
    )
    baseline_scores = collect_scores(predictions.bot_session_model(clicks_df))
    assert collect_scores(predictions.bot_session_model(masked_df)) == pytest.approx(
        baseline_scores, abs=1e-9
    )


def test_bot_model_returns_constant_low_score_without_positive_labels(spark):
    clicks_df = frame(
        spark, [click(i, session_id=f"{i}f") for i in range(8)], CLICKS.schema
    )
    assert collect_scores(predictions.bot_session_model(clicks_df)) == [0.1] * 8
