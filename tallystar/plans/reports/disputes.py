"""Chargeback reports: rates, delays, backlog and revenue impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    DEFAULT_DATE,
    is_valid_date,
    month_number,
    to_actual_day,
    to_day,
    to_month,
)
from tallystar.functions.money import as_doubles, is_valid_amount, total
from tallystar.model import CHARGEBACKS, CURRENCIES, PAYMENTS
from tallystar.operators.distinct import distinct_ids
from tallystar.operators.matching import with_dispute_flags
from tallystar.operators.quantiles import discrete_percentiles
from tallystar.operators.validation import filter_loadable, with_default_dates
from tallystar.sources.dataset import Dataset, last_load_day
from tallystar.sources.frames import union_all

_DAILY_WINDOW = "OVER (PARTITION BY currency_code ORDER BY fecha)"


def _year_month_exprs(date_column: str) -> list[str]:
    return [f"{date_column} DIV 10000 AS anio", f"{date_column} DIV 100 % 100 AS mes"]


def chargebacks_by_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chargebacks and fraud by month and currency for each date role: payment, notification and debit.

    Chargebacks that are not yet debited are grouped under January 1900. Missing dates produce a null month.
    """
    dataset = Dataset(spark, data_dir)
    stack_args = ", ".join(
        f"'{field.name.removesuffix('_date')}', {field.name}"
        for field in CHARGEBACKS.dates
    )
    return (
        with_default_dates(
            filter_loadable(dataset.chargebacks, CHARGEBACKS), CHARGEBACKS
        )
        .selectExpr(
            "*", f"stack({len(CHARGEBACKS.dates)}, {stack_args}) AS (date_role, number)"
        )
        .groupBy(
            "date_role",
            *map(F.expr, _year_month_exprs("number")),
            dataset.codes.text(CURRENCIES),
        )
        .agg(
            F.expr("count(*) AS chargebacks"),
            total().alias("amount"),
            F.expr("count_if(is_fraud = 't') AS frauds"),
            total(where="is_fraud = 't'").alias("fraud_amount"),
        )
        .withColumns(as_doubles("amount", "fraud_amount"))
    )


def chargeback_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment and chargeback totals per payment month and currency, with rates by count and amount."""
    dataset = Dataset(spark, data_dir)
    combined_df = union_all(
        filter_loadable(staged_df, feed).selectExpr(
            *_year_month_exprs("payment_date"),
            "currency_code",
            "amount",
            f"{feed is PAYMENTS} AS is_payment",
        )
        for feed, staged_df in dataset.staging.items()
    )
    return (
        combined_df.groupBy("anio", "mes", dataset.codes.text(CURRENCIES))
        .agg(
            F.expr("count_if(is_payment) AS payments"),
            total(where="is_payment").alias("paid_amount"),
            F.expr("count_if(NOT is_payment) AS chargebacks"),
            total(where="NOT is_payment").alias("disputed_amount"),
        )
        .withColumns(as_doubles("paid_amount", "disputed_amount"))
        .selectExpr(
            "*",
            "IF(payments > 0, chargebacks / payments, NULL) AS count_rate",
            "IF(paid_amount > 0, disputed_amount / paid_amount, NULL) AS amount_rate",
        )
    )


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount paid, chargebacks debited, net revenue and running balance per listed currency and day."""
    dataset = Dataset(spark, data_dir)
    debited_df = dataset.chargebacks.filter(f"debit_date NOT IN (0, {DEFAULT_DATE})")
    cash_flows = [
        (PAYMENTS, dataset.payments, "payment_date", "paid"),
        (CHARGEBACKS, debited_df, "debit_date", "debited"),
    ]
    daily_df = union_all(
        filter_loadable(df.filter(dataset.codes.is_listed(CURRENCIES)), feed)
        .groupBy("currency_code", F.expr(f"{date_column} AS number"))
        .agg(total().alias(amount_alias))
        for feed, df, date_column, amount_alias in cash_flows
    )
    return (
        daily_df.groupBy("currency_code", to_day("number").alias("fecha"))
        .agg(
            F.expr("coalesce(sum(paid), 0) AS paid"),
            F.expr("coalesce(sum(debited), 0) AS debited"),
        )
        .selectExpr(
            "*",
            "paid - debited AS net",
            f"sum(paid - debited) {_DAILY_WINDOW} AS balance",
        )
        .withColumns(as_doubles("paid", "debited", "net", "balance"))
    )


def gateway_dispute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dispute and fraud rates for positive payments, grouped by raw gateway code and payment method.

    Chargebacks have neither column, so payments are matched to them on token, day, currency and amount.
    """
    dataset = Dataset(spark, data_dir)
    return (
        with_dispute_flags(dataset.payments, dataset.chargebacks)
        .groupBy("gateway_code", "payment_method")
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("count_if(disputed) AS disputed"),
            F.expr("count_if(fraud) AS frauds"),
        )
        .selectExpr(
            "*",
            "disputed / payments AS dispute_rate",
            "frauds / payments AS fraud_rate",
        )
    )


def chargeback_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chargeback delays in days by stage, currency and fraud flag.

    The stages are ``notify`` (payment to notification) and ``debit`` (notification to debit). Percentiles
    are exact. Intervals with a missing date or a negative duration are excluded.
    """
    parsed_dates = {
        field.name: to_actual_day(field.name) for field in CHARGEBACKS.dates
    }
    stack_args = "'notify', datediff(notification_date, payment_date), 'debit', datediff(debit_date, notification_date)"
    delays_df = (
        Dataset(spark, data_dir)
        .chargebacks.withColumns(parsed_dates)
        .selectExpr(
            "currency_code", "is_fraud", f"stack(2, {stack_args}) AS (stage, days)"
        )
        .filter("days >= 0")
    )
    group_keys = ["stage", "currency_code", "is_fraud"]
    percentiles = {"p50_days": 50, "p90_days": 90, "max_days": 100}
    stats_df = discrete_percentiles(
        delays_df,
        group_keys,
        "days",
        percentiles,
        extra=["sum(days * copies) / rows AS mean_days"],
    )
    return stats_df.selectExpr(
        *group_keys, "rows AS chargebacks", "mean_days", *percentiles
    )


def build_dispute_cases(chargebacks_df: DataFrame) -> DataFrame:
    """Aggregate chargebacks, including resent records, into one case per chargeback id and currency.

    Each case has the earliest ``notified_on`` and ``debited_on`` and the maximum valid ``amount``. The
    ``awaited_debit`` and ``is_fraud`` flags are true if they apply to any of its records.
    """
    return (
        chargebacks_df.filter("chargebacks_id IS NOT NULL")
        .groupBy("chargebacks_id", "currency_code")
        .agg(
            F.min(to_day("notification_date")).alias("notified_on"),
            F.min(to_actual_day("debit_date")).alias("debited_on"),
            F.max(F.when(is_valid_amount(), F.col("amount"))).alias("amount"),
            F.expr(f"count_if(debit_date IN (0, {DEFAULT_DATE})) > 0 AS awaited_debit"),
            F.expr("count_if(is_fraud = 't') > 0 AS is_fraud"),
        )
    )


def open_chargebacks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of cases notified but not yet debited, for each day a case opens or closes.

    A case debited before its notification date is treated as closing on the day it opens.
    """
    closed_on_expr = "IF(debited_on < notified_on, notified_on, debited_on)"
    events_expr = f"stack(2, notified_on, true, amount, {closed_on_expr}, false, -amount) AS (fecha, opens, change)"
    return (
        build_dispute_cases(Dataset(spark, data_dir).chargebacks)
        .filter("notified_on IS NOT NULL")
        .selectExpr("currency_code", events_expr)
        .filter("fecha IS NOT NULL")
        .groupBy("currency_code", "fecha")
        .agg(
            F.expr("count_if(opens) AS opened"),
            F.expr("count_if(NOT opens) AS closed"),
            total("change").alias("change"),
        )
        .selectExpr(
            "* EXCEPT (change)",
            f"sum(opened - closed) {_DAILY_WINDOW} AS open_cases",
            f"double(sum(change) {_DAILY_WINDOW}) AS open_amount",
        )
    )


def pending_chargeback_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cases awaiting debit by currency and age band (days from notification to the last load)."""
    chargebacks_df = Dataset(spark, data_dir).chargebacks
    age_band_expr = """CASE
        WHEN age > 90 THEN '91+'
        WHEN age > 60 THEN '61-90'
        WHEN age > 30 THEN '31-60'
        WHEN age >= 0 THEN '0-30'
        ELSE 'unknown'
    END"""
    return (
        build_dispute_cases(chargebacks_df)
        .filter("awaited_debit AND debited_on IS NULL")
        .withColumn("age", F.datediff(last_load_day(chargebacks_df), "notified_on"))
        .groupBy("currency_code", F.expr(f"{age_band_expr} AS age_band"))
        .agg(
            F.expr("count(*) AS cases"),
            F.expr("count_if(is_fraud) AS frauds"),
            total().alias("amount"),
        )
        .withColumns(as_doubles("amount"))
    )


def chargeback_vintages(
    spark: SparkSession, data_dir: str, months: int = 6
) -> DataFrame:
    """Compute the cumulative chargeback rate per payment month and currency over the following ``months``.

    Recent vintages have had less time to accumulate disputes, so vintages are comparable only at the same
    age. Ages beyond the last load are excluded. Duplicate ids are counted once.
    """
    dataset = Dataset(spark, data_dir)
    vintage_keys = ["payment_month", "currency_code"]
    payments_df, chargebacks_df = (
        staged_df.filter(f"{feed.key} IS NOT NULL AND currency_code IS NOT NULL")
        .filter(is_valid_date("payment_date"))
        .withColumn("payment_month", to_month("payment_date"))
        for feed, staged_df in dataset.staging.items()
    )
    cumulative_counts_sql = ", ".join(
        f"count_if(age <= {age})" for age in range(months + 1)
    )
    disputes_df = (
        chargebacks_df.filter(is_valid_date("notification_date"))
        .withColumn(
            "age", month_number("notification_date") - month_number("payment_date")
        )
        .filter(f"age BETWEEN 0 AND {months}")
        .groupBy(*vintage_keys, "chargebacks_id")
        .agg(F.expr("min(age) AS age"))
        .groupBy(vintage_keys)
        .agg(F.expr(f"array({cumulative_counts_sql}) AS disputed_by_age"))
    )
    return (
        distinct_ids(payments_df, vintage_keys, "payment_id", "payments")
        .join(disputes_df, vintage_keys, "left")
        .selectExpr("*", f"explode(sequence(0, {months})) AS months_after")
        .filter(
            F.add_months("payment_month", "months_after")
            <= last_load_day(dataset.payments)
        )
        .selectExpr(
            *vintage_keys,
            "months_after",
            "payments",
            "coalesce(disputed_by_age[months_after], 0) AS chargebacks",
        )
        .selectExpr("*", "chargebacks / payments AS rate")
    )
