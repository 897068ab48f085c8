"""Evaluate models on held-out rows and check that their labels do not leak into training."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallystar.plans.models.factors import dispute_risk_factors, fit_factors
from tallystar.plans.models.forecast import daily_volume_forecast
from tallystar.plans.models.risk import fraud_classifier, payment_dispute_scores
from tallystar.plans.models.segments import customer_segments
from tallystar.plans.models.unusual import unusual_payment_scores
from tallystar.session import MAX_GROUP_ROWS, settings
from tallystar.sources.dataset import Dataset
from tests.comparing import run_query, assert_same_rows, fetch_expected_rows
from tests.datasets import LISTED_CODES, payment, write_dataset


def area_under_curve(labels: list[bool], scores: list[float]) -> float:
    ranks = pd.Series(scores).rank()[labels]
    positives = sum(labels)
    return (
        (ranks.sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def copy_with_transformed_chargebacks(
    spark, data_dir: str, output_dir, transform
) -> str:
    """Copy a dataset's staging tables, applying ``transform`` to the chargebacks, and return the new path."""
    dataset = Dataset(spark, data_dir)
    dataset.payments.write.parquet(str(output_dir / "stg_payments.parquet"))
    transform(dataset.chargebacks).write.parquet(
        str(output_dir / "stg_chargebacks.parquet")
    )
    return str(output_dir)


def test_fraud_scores_meet_auc_and_calibration_thresholds(spark, medium_dir):
    scored = [
        row
        for row in fraud_classifier(spark, medium_dir).collect()
        if row.is_fraud in ("t", "f")
    ]
    labels = [row.is_fraud == "t" for row in scored]
    scores = [row.fraud_probability for row in scored]
    assert area_under_curve(labels, scores) >= 0.70
    assert abs(np.mean(scores) - np.mean(labels)) <= 0.12


def test_fraud_scores_cover_edge_cases_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    scored = fraud_classifier(spark, awkward_dir).collect()
    holdout_sql = "SELECT chargebacks_id, notified_on, is_fraud FROM chargeback_rows WHERE notified_on >= '2022-03-01'"
    assert_same_rows([row[:3] for row in scored], run_query(awkward_dir, holdout_sql))
    assert all(0 <= row.fraud_probability <= 1 for row in scored)

    label_expr = "IF(notification_date >= 20220301, 't', is_fraud) AS is_fraud"
    modified_dir = copy_with_transformed_chargebacks(
        spark,
        awkward_dir,
        tmp_path,
        lambda df: df.selectExpr("* EXCEPT (is_fraud)", label_expr),
    )
    rescored = fraud_classifier(spark, modified_dir).collect()
    assert sorted(row[3] for row in rescored) == pytest.approx(
        sorted(row[3] for row in scored), abs=1e-9
    )


def test_dispute_scores_meet_auc_and_calibration_thresholds(spark, medium_dir):
    scored = payment_dispute_scores(spark, medium_dir).collect()
    labels = [row.disputed for row in scored]
    scores = [row.dispute_probability for row in scored]
    assert area_under_curve(labels, scores) >= 0.70
    assert 0.5 <= np.mean(scores) / np.mean(labels) <= 2


def test_dispute_scores_cover_edge_cases_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    scored = payment_dispute_scores(spark, awkward_dir).collect()
    holdout_sql = """SELECT payment_id, paid_on, amount, EXISTS (
            FROM stg_chargebacks AS c WHERE c.token_customer = p.token_customer AND c.amount = p.amount
                AND c.payment_date = p.payment_date AND c.currency_code = p.currency_code)
        FROM payment_rows AS p WHERE paid_on >= '2022-01-01' AND money IS NOT NULL AND amount > 0"""
    assert_same_rows([row[:4] for row in scored], run_query(awkward_dir, holdout_sql))
    assert all(0 <= row.dispute_probability <= 1 for row in scored)

    modified_dir = copy_with_transformed_chargebacks(
        spark, awkward_dir, tmp_path, lambda df: df.where("payment_date < 20220101")
    )
    rescored = payment_dispute_scores(spark, modified_dir).collect()
    assert sorted(row[4] for row in rescored) == pytest.approx(
        sorted(row[4] for row in scored), abs=1e-9
    )


@pytest.mark.parametrize("dataset", ["small_dir", "awkward_dir"])
def test_risk_factors_reproduce_gateway_and_method_totals(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    listed = {row["code"] for row in LISTED_CODES}
    cells = dispute_risk_factors(spark, data_dir).collect()
    residuals = Counter()
    counts = [
        row[:4]
        for row in fetch_expected_rows(data_dir, "gateway_dispute_rates")
        if listed.issuperset(row[:2])
    ]
    assert_same_rows([cell[:4] for cell in cells], counts)
    for (
        gateway,
        method,
        payments,
        disputed,
        gateway_factor,
        method_factor,
        expected,
    ) in cells:
        assert expected == pytest.approx(payments * gateway_factor * method_factor)
        residuals.update({gateway: expected - disputed, method: expected - disputed})
    assert max(map(abs, residuals.values())) <= 0.01


@pytest.mark.parametrize("scale", [1, 10**3, 10**6, 10**9])
def test_factors_fit_sparse_tables_at_any_scale(scale):
    rng = np.random.default_rng(scale)
    for _ in range(200):
        exposure = (
            rng.integers(1, 100, (5, 6)) * (rng.random((5, 6)) < 0.4) * float(scale)
        )
        events = np.floor(
            exposure * rng.random((5, 6)) ** 4 * (rng.random((5, 6)) < 0.5)
        )
        row_factors, column_factors = fit_factors(exposure, events)
        for axis, factors in ((1, row_factors), (0, column_factors)):
            assert (
                np.abs(
                    (exposure * np.outer(row_factors, column_factors) - events).sum(
                        axis
                    )
                ).max()
                <= 0.01
            )
            assert ((factors > 0) == (events.sum(axis) > 0)).all()


def test_segments_are_compact_and_converged(spark, medium_dir):
    customers = customer_segments(spark, medium_dir).collect()
    points, segments = np.array([row[1:4] for row in customers]), np.array(
        [row.segment for row in customers]
    )
    points /= points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == segments).mean() >= 0.98
    assert (
        distances[np.arange(len(points)), segments - 1].sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_segment_features_handle_edge_cases(spark, awkward_dir):
    expected = run_query(
        awkward_dir,
        """SELECT token_customer, ln(count(*)), avg(size), ln(1 + max(paid_on) - min(paid_on)) FROM (
            SELECT *, ln(amount) - avg(ln(amount)) OVER (PARTITION BY currency_code) AS size FROM payment_rows
            WHERE token_customer || currency_code || paid_on || money IS NOT NULL AND amount > 0) GROUP BY ALL""",
    )
    actual = {
        row[0]: row[1:4] for row in customer_segments(spark, awkward_dir).collect()
    }
    assert actual == {row[0]: pytest.approx(row[1:]) for row in expected}


def test_single_customer_produces_one_segment(spark, tmp_path):
    data_dir = write_dataset(tmp_path, stg_payments=[payment(1)])
    assert customer_segments(spark, data_dir).collect() == [("tok_a", 0, 0, 0, 1)]


def test_forecast_outperforms_mean_baseline(spark, medium_dir):
    daily = run_query(
        medium_dir,
        "SELECT currency_code, paid_on, count(*) FROM payment_rows GROUP BY ALL",
    )
    counts = Counter({row[:2]: row[2] for row in daily})
    rows = daily_volume_forecast(spark, medium_dir).collect()
    assert len(rows) == 3 * 28 and all(row.actual == counts[row[:2]] for row in rows)

    def predict_baseline(currency: str) -> float:
        return np.mean(
            [counts[currency, date(2022, 9, 1) - timedelta(days)] for days in range(28)]
        )

    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error < sum(
        abs(predict_baseline(row.currency_code) - row.actual) for row in rows
    )


def test_forecast_captures_weekly_seasonality_without_lookahead(spark, tmp_path):
    fridays = [date(2022, 8, 26) - timedelta(weeks=weeks) for weeks in range(150)]
    history = [
        payment(None, payment_date=int(f"{day:%Y%m%d}"))
        for day in fridays
        for _ in range(10)
    ]
    future = [
        payment(None, payment_date=20220903, currency_code=code)
        for code in ("BRL", "ARS")
        for _ in range(500)
    ]
    for row in daily_volume_forecast(
        spark, write_dataset(tmp_path, stg_payments=history + future)
    ).collect():
        assert row.forecast == (
            pytest.approx(10 * (row.fecha.weekday() == 4), abs=0.2)
            if row[0] == "BRL"
            else 0
        )


def test_each_anomaly_type_ranks_above_normal_payments(spark, tmp_path):
    mondays = [
        int(f"{date(2022, 1, 3) + timedelta(weeks=week):%Y%m%d}") for week in range(34)
    ]
    history = [
        payment(0, payment_date=day, amount=10.0 + week % 3)
        for week, day in enumerate(mondays[:30])
    ]
    # Values that are anomalous for the first customer are normal for this one.
    customer_b = {
        "token_customer": "tok_b",
        "amount": 5000.0,
        "payment_method": "TRANSFER",
        "gateway_code": "KALA",
    }
    history += [payment(0, payment_date=day, **customer_b) for day in mondays]
    outliers = [payment(1, payment_date=mondays[30], amount=5000.0)]
    outliers += [payment(2, payment_date=mondays[31], payment_method="TRANSFER")]
    outliers += [
        payment(3, payment_date=mondays[32], gateway_code="KALA"),
        *[payment(4, payment_date=mondays[33])] * 4,
    ]
    scored_df = unusual_payment_scores(
        spark, write_dataset(tmp_path, stg_payments=history + outliers)
    )
    top_ranked = (
        scored_df.orderBy("score", ascending=False)
        .select("payment_id", "main_reason")
        .take(len(outliers))
    )
    assert set(top_ranked) == {
        (1, "amount"),
        (2, "method"),
        (3, "gateway"),
        (4, "timing"),
    }


def test_unseen_codes_score_the_same_whether_listed_or_unlisted(spark, tmp_path):
    history = [
        payment(payment_id, gateway_code="NEWPAY", payment_method="CRYPTO")
        for payment_id in range(30)
    ]
    outliers = [
        payment(30, gateway_code="OTHERPAY", payment_method="BARTER"),
        payment(31, gateway_code="KALA"),
    ]
    scored_df = unusual_payment_scores(
        spark, write_dataset(tmp_path, stg_payments=history + outliers)
    )
    *_, baseline, unlisted, listed = (
        scored_df.orderBy("payment_id")
        .select("gateway_score", "method_score")
        .collect()
    )
    assert unlisted == listed and min(unlisted) > 5 and max(baseline) < 0.1


def test_every_payment_gets_a_finite_score(spark, awkward_dir):
    scored = unusual_payment_scores(spark, awkward_dir).collect()
    assert_same_rows(
        [(row.payment_id,) for row in scored],
        run_query(awkward_dir, "SELECT payment_id FROM stg_payments"),
    )
    assert all(math.isfinite(row.score) and row.score >= 0 for row in scored)


def test_salting_hot_customer_keys_preserves_scores(spark, awkward_dir):
    unsalted = sorted(
        row.score for row in unusual_payment_scores(spark, awkward_dir).collect()
    )
    with settings(
        spark, {MAX_GROUP_ROWS: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert sorted(
            row.score for row in unusual_payment_scores(spark, awkward_dir).collect()
        ) == pytest.approx(unsalted)
