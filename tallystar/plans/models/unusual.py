"""Anomaly scores for payments, relative to each customer's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import to_day
from tallystar.functions.money import log_size
from tallystar.operators.joins import skew_aware_join
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import computed_once
from tallystar.sources.scratch import materialize

_CUSTOMER_KEY = ["token_customer", "currency_code"]
#: Payments that share this key can differ only in their amount score.
_CELL_KEY = [*_CUSTOMER_KEY, "paid_on", "payment_method", "gateway_code"]
_CATEGORICAL_COLUMNS = ("payment_method", "gateway_code", "weekday")
#: Additive aggregates: the payment count, and the count, sum and sum of squares of the log amounts.
_MOMENTS = {
    "payments": "count(*)",
    "sized": "count(size)",
    "sizes": "sum(size)",
    "squares": "sum(size * size)",
}
_SIGNALS = ("amount", "method", "gateway", "timing")

#: Weight of the currency-wide prior, as a pseudo-count of payments added to each customer's history.
_PRIOR = 3


def score_payments(payments: DataFrame) -> DataFrame:
    """Add four surprisal scores in nats, their sum as ``score``, and the top signal as ``main_reason``.

    Each payment is compared with the customer's other payments in that currency, smoothed toward the
    currency-wide baseline so that a short history does not inflate the scores. Payments without a token use
    only the baseline. Every method and gateway is a separate category, listed or not.

    Statistics are computed from aggregates per customer, day and category, so even the highest-volume
    customer has few rows. The individual payments are joined only once.
    """
    rows = computed_once(
        payments.withColumns({"paid_on": to_day("payment_date"), "size": log_size()})
    )
    daily_stats = rows.groupBy(_CELL_KEY).agg(
        *(F.expr(f"{moment} AS {name}") for name, moment in _MOMENTS.items())
    )
    daily_stats = materialize(
        daily_stats.withColumn("weekday", F.weekday("paid_on")), "habits"
    )
    daily_scores = computed_once(
        _with_currency_stats(_with_customer_stats(daily_stats), daily_stats)
    ).selectExpr(
        *_CELL_KEY,
        f"{_categorical_surprisal_sql('payment_method')} AS method_score",
        f"{_categorical_surprisal_sql('gateway_code')} AS gateway_score",
        f"{_categorical_surprisal_sql('weekday')} + {_burst_surprisal_sql()} AS timing_score",
        *(f"own_{name}" for name in ("sized", "sizes", "squares")),
        *(
            f"try_divide(usual_{name}, usual_sized) AS mean_{name}"
            for name in ("sizes", "squares")
        ),
    )
    score_columns = [f"{signal}_score" for signal in _SIGNALS]
    signal_structs = ", ".join(
        f"({signal}_score AS score, '{signal}' AS signal)" for signal in _SIGNALS
    )
    return (
        skew_aware_join(rows, daily_scores, _CELL_KEY, nulls_match=True)
        .transform(_with_amount_score)
        .select(*payments.columns, "paid_on", *score_columns)
        .selectExpr(
            "*",
            f"{' + '.join(score_columns)} AS score",
            f"greatest({signal_structs}).signal AS main_reason",
        )
    )


def _with_customer_stats(daily_stats: DataFrame) -> DataFrame:
    """Add customer-level aggregates (``own_...``): overall, and for each row's categories and day."""

    def customer_window_sql(aggregate: str, *extra_keys: str) -> str:
        over = f"OVER (PARTITION BY {', '.join([*_CUSTOMER_KEY, *extra_keys])})"
        return f"IF(token_customer IS NULL OR currency_code IS NULL, NULL, {aggregate} {over})"

    return daily_stats.repartition(*_CUSTOMER_KEY).selectExpr(
        *_CELL_KEY,
        "weekday",
        *(f"{customer_window_sql(f'sum({name})')} AS own_{name}" for name in _MOMENTS),
        *(
            f"{customer_window_sql('sum(payments)', column)} AS own_{column}"
            for column in _CATEGORICAL_COLUMNS
        ),
        f"IF(paid_on IS NULL, NULL, {customer_window_sql('sum(payments)', 'paid_on')} - 1) AS others_that_day",
        f"datediff({customer_window_sql('max(paid_on)')}, {customer_window_sql('min(paid_on)')}) AS own_span",
    )


def _with_currency_stats(rows: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Add currency-level aggregates (``usual_...``) across all customers: overall and per category."""
    category_totals = daily_stats.groupBy("currency_code", *_CATEGORICAL_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _MOMENTS)
    )
    currency_stats = category_totals.selectExpr(
        "currency_code",
        *_CATEGORICAL_COLUMNS,
        *(
            f"sum({name}) OVER (PARTITION BY currency_code) AS usual_{name}"
            for name in _MOMENTS
        ),
        *(
            f"sum(payments) OVER (PARTITION BY currency_code, {column}) AS usual_{column}"
            for column in _CATEGORICAL_COLUMNS
        ),
    )
    return skew_aware_join(
        rows,
        materialize(currency_stats, "usual-habits"),
        ["currency_code", *_CATEGORICAL_COLUMNS],
        nulls_match=True,
        like=daily_stats,
    )


def _with_amount_score(rows: DataFrame) -> DataFrame:
    """Add the log amount's surprisal under a Student's t with four degrees of freedom, which is robust to outliers."""

    def smoothed_moment_sql(moment: str, current_value: str) -> str:
        leave_one_out_sum = f"coalesce(own_{moment} - {current_value}, 0)"
        return f"({leave_one_out_sum} + {_PRIOR} * mean_{moment}) / (coalesce(own_sized - 1, 0) + {_PRIOR})"

    moments = [
        f"{smoothed_moment_sql('sizes', 'size')} AS mean",
        f"{smoothed_moment_sql('squares', 'size * size')} AS square",
    ]
    squared_z_score = "pow(size - mean, 2) / greatest(square - mean * mean, 0.01)"
    return rows.selectExpr("*", *moments).selectExpr(
        "*", f"coalesce(2.5 * log1p({squared_z_score} / 4), 0) AS amount_score"
    )


def _categorical_surprisal_sql(column: str) -> str:
    """Return SQL for the customer's leave-one-out negative log probability of the value in ``column``."""
    smoothed_count = (
        f"coalesce(own_{column} - 1, 0) + {_PRIOR} * usual_{column} / usual_payments"
    )
    return f"greatest(ln((coalesce(own_payments - 1, 0) + {_PRIOR}) / ({smoothed_count})), 0D)"


def _burst_surprisal_sql() -> str:
    """Return SQL for the Poisson surprisal of a customer's other same-day payments, or 0 unless above their daily rate."""
    daily_rate = "((own_payments - others_that_day) / (own_span + 30))"
    surprisal = f"others_that_day * ln(others_that_day / {daily_rate}) - others_that_day + {daily_rate}"
    return f"IF(others_that_day > {daily_rate}, {surprisal}, 0)"


def unusual_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staged payment with :func:`score_payments`. The highest scores feed a review queue."""
    scored = score_payments(Dataset(spark, data_dir).payments)
    return scored.drop("payment_date", "is_credit", "is_debit", "loaded_at")
