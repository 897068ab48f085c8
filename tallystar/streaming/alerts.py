"""Streaming watch list of customers with bursts of chargebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.model import CHARGEBACKS
from tallystar.operators.joins import skew_aware_join
from tallystar.operators.matching import customer_cases
from tallystar.operators.updates import replace_keys
from tallystar.sources.dataset import Dataset
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Snapshot, Store, Transaction
from tallystar.streaming.batches import start_transactional_query
from tallystar.streaming.inbox import backfill

#: Case history: one row when a case is first seen, and another whenever its notification date moves earlier.
CASES = "customer_cases"
#: Per-batch deltas to each customer's daily case count.
DAILY_CASES = "daily_cases"
WATCH_LIST = "watch_list"

_CASE_KEY = ["token_customer", "chargebacks_id"]


def watch_list(daily_cases: DataFrame, min_cases: int, days: int) -> DataFrame:
    """Return customers with at least ``min_cases`` cases notified in any rolling window of ``days`` days."""
    window_clause = f"OVER (PARTITION BY token_customer ORDER BY unix_date(day) RANGE {days - 1} PRECEDING)"
    return (
        daily_cases.groupBy("token_customer", "day")
        .agg(F.expr("sum(cases) AS cases"))
        .selectExpr("*", f"sum(cases) {window_clause} AS recent")
        .groupBy("token_customer")
        .agg(
            F.expr(f"min(day) FILTER (WHERE recent >= {min_cases}) AS first_alert_on"),
            F.expr("max(recent) AS peak_cases"),
            F.expr("sum(cases) AS total_cases"),
        )
        .filter("first_alert_on IS NOT NULL")
    )


def _find_changed_cases(snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
    """Return incoming cases that are new or were notified before their stored date, ``known_on``."""
    # IDs mostly increase over time, so a lower bound lets Spark skip the files of older cases.
    min_id = incoming.agg(F.min("chargebacks_id")).first()[0]
    matched = (
        snapshot.read(CASES)
        .filter(F.col("chargebacks_id") >= F.lit(min_id))
        .join(incoming, _CASE_KEY, "left_semi")
    )
    known_dates = matched.groupBy(_CASE_KEY).agg(F.expr("min(notified_on) AS known_on"))
    return incoming.join(known_dates, _CASE_KEY, "left").filter(
        "known_on IS NULL OR notified_on < known_on"
    )


def start_alerts(
    chargebacks: DataFrame,
    store: Store,
    every: str | None = None,
    min_cases: int = 3,
    days: int = 30,
) -> StreamingQuery:
    """Maintain the :func:`watch_list` incrementally, recomputing it for the customers affected by each micro-batch.

    Recomputation reads only daily counts, however many cases a guest token has. Each case counts on its earliest
    notification date. Late-arriving rows can move that date earlier, so a customer can also drop off the list.
    """
    with store.transaction() as transaction:
        transaction.create(
            CASES, "token_customer string, chargebacks_id bigint, notified_on date"
        )
        transaction.create(DAILY_CASES, "token_customer string, day date, cases bigint")
        transaction.create(
            WATCH_LIST,
            "token_customer string, first_alert_on date, peak_cases bigint, total_cases bigint",
        )

    def update_watch_list(transaction: Transaction, batch_df: DataFrame) -> None:
        key_cols = ["token_customer"]
        incoming = materialize(customer_cases(batch_df), "cases", store.spark)
        changed_cases = materialize(
            _find_changed_cases(transaction, incoming), "changed-cases"
        )
        deltas = changed_cases.selectExpr(
            *key_cols, "stack(2, notified_on, 1, known_on, -1) AS (day, cases)"
        ).dropna()
        transaction.append(CASES, changed_cases.drop("known_on"))
        appended = transaction.append(
            DAILY_CASES,
            deltas.groupBy(*key_cols, "day").agg(F.expr("sum(cases) AS cases")),
        )
        affected_customers = appended.select(key_cols).distinct()
        daily_cases = skew_aware_join(
            transaction.read(DAILY_CASES), affected_customers, key_cols, "left_semi"
        )
        replace_keys(
            transaction,
            WATCH_LIST,
            watch_list(daily_cases, min_cases, days),
            key_cols,
            affected_customers,
        )

    return start_transactional_query(
        chargebacks, store, WATCH_LIST, update_watch_list, every
    )


def stream_customer_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None, waves: int = 3
) -> DataFrame:
    """Backfill :func:`start_alerts` from staging and return customers with 3+ chargebacks notified within 30 days."""
    store = Store.new(spark, out)
    chargebacks = Dataset(spark, data_dir).chargebacks
    backfill(
        {CHARGEBACKS: chargebacks},
        lambda streams: start_alerts(streams[CHARGEBACKS], store),
        waves,
    )
    return store.read(WATCH_LIST)
