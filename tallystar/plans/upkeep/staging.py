"""Updates, deduplication and version history for the staging tables, which are never truncated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import zero_to_default
from tallystar.model import CHARGEBACKS, FEEDS, Feed
from tallystar.operators.joins import join_on_hash
from tallystar.operators.updates import update_where
from tallystar.operators.versions import deduplicate_rows, build_version_history
from tallystar.session import run_concurrently
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.store import Store, Transaction


def set_default_debit_dates(store: Store) -> None:
    """Replace debit dates of 0 with the default date in the chargeback staging and backlog tables.

    Readers see the old rows until the update commits. Nothing is written if no rows match.
    """
    with store.transaction() as transaction:
        assignments = {"debit_date": zero_to_default("debit_date")}
        for table in (CHARGEBACKS.staging_table, CHARGEBACKS.backlog_table):
            update_where(transaction, table, F.expr("debit_date = 0"), assignments)


def staging_debit_default(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run :func:`set_default_debit_dates` on ``out``, first copying the staging table there if it is missing."""
    store = Store(spark, out)
    table = CHARGEBACKS.staging_table
    if table not in store.snapshot().tables:
        store.write(table, Dataset(spark, data_dir).chargebacks)
    set_default_debit_dates(store)
    return store.read(table)


def staging_deduplicate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write both staging tables deduplicated, and return kept and removed row counts per feed and load day.

    The earliest copy of each row is kept. Rows that share an id but differ in other columns are corrections,
    so all are kept. In a warehouse, existing facts are unchanged, but duplicates not yet loaded into the star
    schema are dropped from the backlog.
    """
    dataset = Dataset(spark, data_dir)
    staging = {
        feed: dataset.table(feed.staging_table, all_columns=True) for feed in FEEDS
    }
    with Store(spark, out).transaction() as transaction:
        tasks = [
            partial(_overwrite_deduplicated, transaction, feed, df)
            for feed, df in staging.items()
        ]
        deduplicated = dict(zip(staging, run_concurrently(spark, tasks), strict=True))
    combined_df = union_all(
        df.selectExpr(
            f"'{feed.name}' AS feed",
            "date(loaded_at) AS load_day",
            f"{is_kept} AS is_kept",
        )
        for is_kept, tables in ((False, staging), (True, deduplicated))
        for feed, df in tables.items()
    )
    counts_df = combined_df.groupBy("feed", "load_day").agg(
        F.expr("count_if(NOT is_kept) AS rows_before"),
        F.expr("count_if(is_kept) AS rows_kept"),
    )
    return counts_df.selectExpr("*", "rows_before - rows_kept AS rows_removed")


def _overwrite_deduplicated(
    transaction: Transaction, feed: Feed, rows: DataFrame
) -> DataFrame:
    if transaction.has_files(feed.backlog_table):
        backlog_df = transaction.read(feed.backlog_table)
        staged_df = transaction.read(feed.staging_table)
        signed_df = staged_df.selectExpr("*", "1 AS sign").union(
            backlog_df.selectExpr("*", "-1 AS sign")
        )
        processed_df = (
            signed_df.groupBy(feed.columns)
            .agg(F.expr("sum(sign) AS copies"))
            .filter("copies > 0")
        )
        pending_df = join_on_hash(
            deduplicate_rows(backlog_df, feed),
            processed_df,
            feed.columns,
            "left_anti",
            nulls_match=True,
        )
        transaction.replace(feed.backlog_table, pending_df)
    return transaction.replace(feed.staging_table, deduplicate_rows(rows, feed))


def chargeback_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the version history of each chargeback, with a validity period per version (SCD Type 2)."""
    history_df = build_version_history(
        Dataset(spark, data_dir).chargebacks, CHARGEBACKS
    )
    return Store(spark, out).write("chargeback_history", history_df)
