"""Streaming aggregation and deduplication of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.money import as_doubles, total
from tallystar.model import PAYMENTS
from tallystar.operators.joins import skew_aware_join
from tallystar.operators.sieve import KeyFilter
from tallystar.operators.updates import find_files_with_keys, replace_keys
from tallystar.operators.validation import with_valid_date
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Snapshot, Store, Transaction
from tallystar.streaming.batches import start_transactional_query
from tallystar.streaming.inbox import backfill

DAILY_TOTALS = "daily_totals"
UNIQUE_PAYMENTS = "unique_payments"


def start_daily_totals(
    payments: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain payment counts and amounts per day, currency and gateway. Late rows count toward their payment date."""
    key_cols = ["fecha", "currency_code", "gateway_code"]
    totals = (
        with_valid_date(payments, "fecha")
        .groupBy(key_cols)
        .agg(
            F.expr("count(*) AS payments"),
            total().alias("amount"),
            F.expr("max(loaded_at) AS last_loaded_at"),
        )
        .withColumns(as_doubles("amount"))
    )
    with store.transaction() as transaction:
        transaction.create(DAILY_TOTALS, totals.schema.toNullable().toDDL())

    def upsert_totals(transaction: Transaction, updated_totals: DataFrame) -> None:
        replace_keys(
            transaction,
            DAILY_TOTALS,
            materialize(updated_totals, "totals", store.spark),
            key_cols,
        )

    return start_transactional_query(
        totals, store, DAILY_TOTALS, upsert_totals, every, "update"
    )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, out: str | None = None, waves: int = 3
) -> DataFrame:
    """Backfill :func:`start_daily_totals` from staging, and return the stored totals."""
    store = Store.new(spark, out)
    payments = Dataset(spark, data_dir).payments
    backfill(
        {PAYMENTS: payments},
        lambda streams: start_daily_totals(streams[PAYMENTS], store),
        waves,
    )
    return store.read(DAILY_TOTALS)


def start_deduplication(
    payments: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Deduplicate payments on all feed columns, keeping the time each was first loaded.

    The query is stateless and deduplicates against the target table. Duplicates can arrive arbitrarily far apart,
    so a state store could never evict rows, and would need per-row lookups in partitions that cannot be split.
    """
    payments = payments.selectExpr(*PAYMENTS.columns, "loaded_at AS first_loaded_at")
    with store.transaction() as transaction:
        transaction.create(UNIQUE_PAYMENTS, payments.schema.toNullable().toDDL())

    def append_new_payments(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(UNIQUE_PAYMENTS, _deduplicate_batch(batch_df, transaction))

    return start_transactional_query(
        payments, store, "deduplication", append_new_payments, every
    )


def _deduplicate_batch(batch_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the earliest occurrence of each payment in the batch, excluding payments already stored.

    Duplicates share an ID, so only IDs are shuffled to find those already stored or repeated within the batch.
    Full-row comparison is limited to rows with those IDs.
    """
    key = PAYMENTS.key
    id_counts = materialize(batch_df.groupBy(key).count(), "ids", snapshot.spark)
    existing_df = snapshot.read(
        UNIQUE_PAYMENTS,
        find_files_with_keys(snapshot, UNIQUE_PAYMENTS, id_counts.select(key)),
    )
    existing_ids = skew_aware_join(
        existing_df.select(key),
        id_counts.select(key),
        [key],
        "left_semi",
        nulls_match=True,
    )
    duplicate_filter = KeyFilter(
        materialize(
            id_counts.filter("count > 1").select(key).union(existing_ids).distinct(),
            "repeated",
        )
    )
    (candidates, unique_df), (existing_candidates, _) = duplicate_filter.split(
        batch_df
    ), duplicate_filter.split(existing_df)
    deduplicated_df = (
        union_all(
            [candidates, existing_candidates.withColumn("is_stored", F.lit(True))]
        )
        .withColumn("sent", F.col("amount"))
        .groupBy(PAYMENTS.columns)
        .agg(
            F.expr("min(first_loaded_at) AS first_loaded_at"),
            F.expr("count(is_stored) = 0 AS is_new"),
            # Preserve the original amount: Spark normalizes -0.0 to 0.0 in grouping keys.
            F.expr("min_by(sent, first_loaded_at) AS sent"),
        )
        .withColumn("amount", F.coalesce("sent", "amount"))
    )
    return unique_df.unionByName(
        deduplicated_df.filter("is_new").select(batch_df.columns)
    )


def stream_deduplicate_payments(
    spark: SparkSession, data_dir: str, out: str | None = None, waves: int = 3
) -> DataFrame:
    """Backfill :func:`start_deduplication` from staging, and return the deduplicated payments."""
    store = Store.new(spark, out)
    payments = Dataset(spark, data_dir).payments
    backfill(
        {PAYMENTS: payments},
        lambda streams: start_deduplication(streams[PAYMENTS], store),
        waves,
    )
    return store.read(UNIQUE_PAYMENTS)
