"""Reports that match individual payments to related chargebacks, refunds and fraud cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.model import PAYMENTS
from tallystar.operators import matching
from tallystar.operators.distinct import maybe_repeated
from tallystar.operators.joins import skew_aware_join
from tallystar.operators.matching import IS_REVERSAL, MATCH_KEY
from tallystar.operators.validation import with_valid_date
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.scratch import materialize


def chargeback_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match chargebacks to payments one-to-one on token, day, currency and amount."""
    dataset = Dataset(spark, data_dir)
    return matching.pair_one_to_one(dataset.payments, dataset.chargebacks)


def chargeback_nearest_payment(
    spark: SparkSession, data_dir: str, max_days: int = 3
) -> DataFrame:
    """Suggest a payment for each chargeback with no exact match, e.g. due to a date mismatch or partial amount."""
    dataset = Dataset(spark, data_dir)
    return matching.match_nearest_payments(
        dataset.payments, dataset.chargebacks, max_days
    )


def refund_match(spark: SparkSession, data_dir: str, max_days: int = 90) -> DataFrame:
    """Match refunds and annulments to their original charges. ``also_disputed`` flags those also charged back."""
    dataset = Dataset(spark, data_dir)
    return matching.match_reversals(dataset.payments, dataset.chargebacks, max_days)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges (same customer, day, currency and amount under different ids) and flag disputed ones."""
    dataset = Dataset(spark, data_dir)
    charges_df = matching.matchable(dataset.payments, PAYMENTS).filter(
        f"amount > 0 AND NOT {IS_REVERSAL}"
    )
    # Union chargebacks in as rows with a null payment id to avoid a join.
    disputes_df = matching.filter_matchable(dataset.chargebacks).select(MATCH_KEY)
    return (
        union_all(
            [
                maybe_repeated(charges_df.select(*MATCH_KEY, "payment_id"), MATCH_KEY),
                disputes_df,
            ]
        )
        .distinct()
        .groupBy(MATCH_KEY)
        .agg(
            F.expr("count(payment_id) AS charges"),
            F.expr("min(payment_id) AS first_payment_id"),
            F.expr("max(payment_id) AS last_payment_id"),
            F.expr("bool_or(payment_id IS NULL) AS disputed"),
        )
        .filter("charges > 1")
    )


def payments_after_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made after a fraud notification on the same token, with point-in-time fraud history.

    ``prior_frauds`` and ``last_fraud_on`` cover cases notified before the payment date. They are computed
    once per customer and day to avoid a many-to-many join of payments to cases. The full payments table is
    scanned once, to filter it to the few customers with a fraud case.
    """
    dataset = Dataset(spark, data_dir)
    cases_df = materialize(
        matching.customer_cases(dataset.chargebacks.filter("is_fraud = 't'")),
        "fraud-cases",
    )
    payments_df = with_valid_date(dataset.payments, "day").select(
        "payment_id", "token_customer", "day", "currency_code", "amount"
    )
    tokens_df = cases_df.select("token_customer").distinct()
    payments_df = materialize(
        skew_aware_join(payments_df, tokens_df, ["token_customer"], "left_semi"),
        "their-payments",
    )
    events_df = union_all(
        [
            cases_df.withColumn("day", F.col("notified_on")),
            payments_df.select("token_customer", "day"),
        ]
    )
    prior_days_window = "OVER (PARTITION BY token_customer ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    fraud_history_df = (
        events_df.groupBy("token_customer", "day")
        .agg(
            F.expr("count(notified_on) AS cases"),
            F.expr("max(notified_on) AS notified_on"),
        )
        .selectExpr(
            "token_customer",
            "day",
            f"sum(cases) {prior_days_window} AS prior_frauds",
            f"max(notified_on) {prior_days_window} AS last_fraud_on",
        )
        .filter("prior_frauds > 0")
    )
    return skew_aware_join(
        payments_df, fraud_history_df, ["token_customer", "day"], "inner"
    ).selectExpr(
        "payment_id",
        "token_customer",
        "day AS paid_on",
        "currency_code",
        "amount",
        "prior_frauds",
        "last_fraud_on",
    )
