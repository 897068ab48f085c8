"""A monthly summary table that is refreshed incrementally with each load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.codes import ListedCodes
from tallystar.functions.dates import timestamp_ntz_literal, to_month
from tallystar.functions.money import as_doubles, total
from tallystar.model import CURRENCIES, GATEWAYS, PAYMENTS
from tallystar.operators.updates import replace_keys
from tallystar.operators.validation import filter_loadable
from tallystar.sources.dataset import Dataset
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Store

MONTHLY_SUMMARY = "monthly_summary"

#: Maximum number of months to expand into an IN filter of dates. Above this, a semi join is used instead.
MAX_LISTED_MONTHS = 120


def _with_payment_month(payments_df: DataFrame) -> DataFrame:
    return filter_loadable(payments_df, PAYMENTS).withColumn(
        "payment_month", to_month("payment_date")
    )


def _build_summary(payments_df: DataFrame, label: str, codes: ListedCodes) -> DataFrame:
    summary_df = payments_df.groupBy(
        "payment_month", codes.text(CURRENCIES), codes.text(GATEWAYS)
    ).agg(
        F.expr("count(*) AS payments"),
        F.expr("count(DISTINCT token_customer) AS customers"),
        total().alias("amount"),
        F.lit(label).alias("refreshed_by"),
    )
    return summary_df.hint("rebalance", "payment_month")


def write_summary(
    store: Store, payments_df: DataFrame, label: str, codes: ListedCodes
) -> None:
    """Fully rebuild the summary from staged payments, with separate files per month and rows tagged ``label``."""
    with store.transaction() as transaction:
        transaction.truncate(MONTHLY_SUMMARY)
        transaction.append(
            MONTHLY_SUMMARY,
            _build_summary(_with_payment_month(payments_df), label, codes),
            F.col("payment_month"),
        )


def refresh_months(
    store: Store,
    payments_df: DataFrame,
    batch_df: DataFrame,
    label: str,
    codes: ListedCodes,
) -> None:
    """Recompute the summary for months that have a payment in ``batch_df``, and tag them with ``label``.

    ``payments_df`` must contain all staged payments, including the new batch, because distinct customer
    counts cannot be updated from new rows alone. Files for other months are not rewritten. The refresh is
    idempotent.
    """
    keys = ["payment_month"]
    months_df = materialize(
        _with_payment_month(batch_df).select(keys).distinct(), "months"
    )
    summary_df = _build_summary(_filter_to_months(payments_df, months_df), label, codes)
    with store.transaction() as transaction:
        replace_keys(
            transaction,
            MONTHLY_SUMMARY,
            summary_df,
            keys,
            months_df,
            F.col("payment_month"),
        )


def _filter_to_months(payments_df: DataFrame, months_df: DataFrame) -> DataFrame:
    """Apply :func:`_with_payment_month` to the given months only, using predicate pushdown if there are few.

    Dates are enumerated in an IN filter so that Parquet can use dictionary filtering. A range filter would
    rely on row group min/max statistics, which a single mistyped date makes ineffective.
    """
    month_rows = months_df.take(MAX_LISTED_MONTHS + 1)
    if not 0 < len(month_rows) <= MAX_LISTED_MONTHS:
        return _with_payment_month(payments_df).join(
            months_df, "payment_month", "left_semi"
        )
    date_literals = ", ".join(
        f"{month:%Y%m}{day:02d}" for (month,) in month_rows for day in range(1, 32)
    )
    return _with_payment_month(payments_df.filter(f"payment_date IN ({date_literals})"))


def summary_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    new_from: datetime = datetime(2022, 9, 1),
) -> DataFrame:
    """Refresh the monthly summary by currency and gateway with payments staged at or after ``new_from``.

    If ``out`` has no summary yet, it is first built from the earlier payments. ``refreshed`` flags the months
    rewritten by the new batch, including closed months restated by late-arriving payments.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, out)
    is_new = F.col("loaded_at") >= timestamp_ntz_literal(new_from)
    label = f"from {new_from}"
    if MONTHLY_SUMMARY not in store.snapshot().tables:
        write_summary(
            store, dataset.payments.filter(~is_new), f"before {new_from}", dataset.codes
        )
    refresh_months(
        store, dataset.payments, dataset.payments.filter(is_new), label, dataset.codes
    )
    output_columns = {
        **as_doubles("amount"),
        "refreshed": F.col("refreshed_by") == label,
    }
    return store.read(MONTHLY_SUMMARY).withColumns(output_columns).drop("refreshed_by")
