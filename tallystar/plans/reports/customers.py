"""Customer value, retention, velocity and identity resolution. Customers are identified only by token."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import is_valid_date, month_number
from tallystar.functions.money import as_doubles, total
from tallystar.model import PAYMENTS
from tallystar.operators.components import connected_components
from tallystar.operators.distinct import maybe_repeated
from tallystar.operators.joins import skew_aware_join
from tallystar.operators.quantiles import discrete_percentiles, number_percentiles
from tallystar.operators.validation import with_valid_date
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.scratch import materialize


def filter_attributable(df: DataFrame) -> DataFrame:
    """Keep staged rows with a token, a currency and a valid payment date, and add that date as ``paid_on``."""
    return with_valid_date(
        df.filter("token_customer IS NOT NULL AND currency_code IS NOT NULL"), "paid_on"
    )


def top_customers(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Return the top customers per year and currency by amount paid net of chargebacks, breaking ties by token."""
    transactions = union_all(
        filter_attributable(staged).selectExpr(
            "*", "payment_date DIV 10000 AS anio", f"{feed is PAYMENTS} AS is_payment"
        )
        for feed, staged in Dataset(spark, data_dir).staging.items()
    )
    customers = (
        transactions.groupBy("anio", "currency_code", "token_customer")
        .agg(
            F.expr("count_if(is_payment) AS payments"),
            total(where="is_payment").alias("paid"),
            total(where="NOT is_payment").alias("disputed"),
        )
        .filter("payments > 0")
        .selectExpr("*", "paid - disputed AS net")
    )
    # Spark optimizes a row_number filter into a per-task top-k before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("anio", "currency_code").orderBy(
            F.desc("net"), "token_customer"
        )
    )
    return (
        customers.withColumn("place", rank)
        .filter(f"place <= {places}")
        .select(
            "anio",
            "currency_code",
            "place",
            "token_customer",
            "payments",
            "paid",
            "disputed",
            "net",
        )
        .withColumns(as_doubles("paid", "disputed", "net"))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first payment month."""
    valid_payments = (
        Dataset(spark, data_dir)
        .payments.filter("token_customer IS NOT NULL")
        .filter(is_valid_date("payment_date"))
    )
    active_counts = (
        valid_payments.select(
            "token_customer", month_number("payment_date").cast("int").alias("month")
        )
        .distinct()
        .selectExpr(
            "month", "min(month) OVER (PARTITION BY token_customer) AS first_month"
        )
        .groupBy("first_month", "month")
        .agg(F.expr("count(*) AS active"))
    )
    cohorts = active_counts.selectExpr(
        "add_months(DATE '0001-01-01', first_month) AS cohort_month",
        "month - first_month AS months_after",
        # Every customer is active in their first month, so the maximum is the cohort size.
        "max(active) OVER (PARTITION BY first_month) AS cohort_size",
        "active",
    )
    return cohorts.selectExpr("*", "active / cohort_size AS retention")


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk metrics per customer, currency and payment day: rolling 7- and 30-day counts and amounts."""
    daily = (
        filter_attributable(Dataset(spark, data_dir).payments)
        .groupBy("token_customer", "currency_code", "paid_on")
        .agg(
            F.expr("count(*) AS payments"),
            total().alias("amount"),
            F.expr("unix_date(paid_on) AS day"),
        )
    )
    window_spec = "PARTITION BY token_customer, currency_code ORDER BY day"
    rolling_metrics = []
    for days in (7, 30):
        frame = (
            f"OVER ({window_spec} RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
        )
        rolling_metrics += [
            f"sum(payments) {frame} AS payments_{days}d",
            f"double(sum(amount) {frame}) AS amount_{days}d",
        ]
    days_since_previous = f"day - lag(day) OVER ({window_spec}) AS days_since_previous"
    return daily.selectExpr(
        "* EXCEPT (amount, day)", *rolling_metrics, days_since_previous
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend (RFM) within each currency.

    A score is 1 plus the number of the currency's exact quintile thresholds that the value exceeds, so
    equal values get equal scores and customers need not be ranked.
    """
    currency_key = ["currency_code"]
    customers = materialize(
        filter_attributable(Dataset(spark, data_dir).payments)
        .groupBy("currency_code", "token_customer")
        .agg(
            F.expr("max(paid_on) AS last_paid"),
            F.expr("count(*) AS payments"),
            total().alias("amount"),
        ),
        "customers",
    )
    # Dates and counts have low cardinality, while amounts can be distinct for every customer.
    measures = {
        "recency_score": ("last_paid", discrete_percentiles),
        "frequency_score": ("payments", discrete_percentiles),
        "spend_score": ("amount", number_percentiles),
    }
    quintiles, scores = [], []
    for name, (column, percentile_fn) in measures.items():
        thresholds = {f"{column}_p{percent}": percent for percent in (20, 40, 60, 80)}
        quintiles.append(
            percentile_fn(customers, currency_key, column, thresholds).drop("rows")
        )
        scores.append(
            f"1 + {' + '.join(f'int({column} > {threshold})' for threshold in thresholds)} AS {name}"
        )
    currency_quintiles = materialize(
        reduce(lambda left, right: left.join(right, currency_key), quintiles),
        "quintiles",
    )
    scored = skew_aware_join(customers, currency_quintiles, currency_key).selectExpr(
        *customers.columns, *scores
    )
    return scored.withColumns(as_doubles("amount"))


def customer_token_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tokens that belong to one customer, preserving dispute history across token changes.

    When a token is replaced, a payment is resent under the new one. Tokens linked by a shared payment id,
    directly or transitively, form a connected component identified by its lowest token.
    """
    dataset = Dataset(spark, data_dir)
    payment_tokens = dataset.payments.select("payment_id", "token_customer").dropna()
    payment_tokens = materialize(
        maybe_repeated(payment_tokens, ["payment_id"]).distinct(), "resent-payments"
    )
    # Linking each token to its payment's lowest token yields the same components as linking all pairs.
    token_bounds = payment_tokens.groupBy("payment_id").agg(
        F.expr("min(token_customer) AS a"), F.expr("max(token_customer) AS b")
    )
    edges = skew_aware_join(
        payment_tokens, token_bounds.filter("a <> b").drop("b"), ["payment_id"], "inner"
    )
    members = connected_components(edges.selectExpr("a", "token_customer AS b"))
    members = materialize(
        members.withColumnRenamed("node", "token_customer"), "token-groups"
    )

    disputes = skew_aware_join(
        dataset.chargebacks, members, ["token_customer"], "inner"
    ).select("component", "chargebacks_id")
    groups = (
        union_all([members, disputes.distinct()])
        .groupBy("component")
        .agg(
            F.expr("min(token_customer) AS group_token"),
            F.expr("count(token_customer) AS group_size"),
            F.expr("count(chargebacks_id) AS group_chargebacks"),
        )
    )
    return skew_aware_join(members, groups, ["component"]).drop("component")
