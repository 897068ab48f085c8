"""Roll back files that were loaded by mistake."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.checksums import row_hash
from tallystar.functions.dates import timestamp_ntz_literal, utc_now
from tallystar.functions.money import total
from tallystar.model import FEEDS, Feed
from tallystar.operators.updates import delete_where
from tallystar.plans.loading.star import LoadOptions, OnViolation, Star
from tallystar.plans.loading.warehouse import load_warehouse
from tallystar.session import run_concurrently
from tallystar.sources.archive import Replay, feed_files
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import empty_frame, union_all
from tallystar.sources.store import Store

#: Audit table with one row per withdrawal and file, holding the deleted row count for each kind of table.
WITHDRAWN_FILES = "withdrawn_files"

_TABLE_KINDS = ("staged", "facts", "rejects", "malformed", "unbuilt")
_SCHEMA = f"feed string, file_name string, {', '.join(f'{kind} bigint' for kind in _TABLE_KINDS)}, withdrawn_at timestamp_ntz"


def withdraw_files(
    spark: SparkSession,
    warehouse: object,
    files: Collection[tuple[str, str]],
    loaded_on: date | None = None,
) -> DataFrame:
    """Delete the staged rows, facts, rejects and malformed lines loaded from ``(feed name, file name)`` pairs.

    If a file name was reused, ``loaded_on`` limits the delete to one load date. Only data files with matching
    rows are rewritten, and all tables are updated in one transaction. Dimensions and other facts are unchanged,
    and deleted IDs are never reused. A withdrawn file stays marked as processed; a corrected file loads as new.

    Returns the rows appended to :data:`WITHDRAWN_FILES`. This is a no-op if no rows match.
    """
    if unknown_feeds := {feed for feed, _ in files}.difference(
        feed.name for feed in FEEDS
    ):
        raise ValueError(f"there is no feed named {', '.join(sorted(unknown_feeds))}")
    load_date_filter = (
        F.to_date("loaded_at") == F.lit(loaded_on) if loaded_on else F.lit(True)
    )
    with Store(spark, warehouse).transaction() as transaction:

        def delete_file_rows(feed: Feed, kind: str, table: str) -> DataFrame | None:
            file_filter = F.col("file_name").isin(
                [name for feed_name, name in files if feed_name == feed.name]
            )
            deleted_df = delete_where(
                transaction, table, file_filter & load_date_filter
            )
            return (
                None
                if deleted_df is None
                else deleted_df.selectExpr(
                    f"'{feed.name}' AS feed", "file_name", f"'{kind}' AS kind"
                )
            )

        actions = [
            partial(delete_file_rows, feed, *target)
            for feed in FEEDS
            for target in zip(_TABLE_KINDS, _get_feed_tables(feed), strict=True)
        ]
        deleted_dfs = [df for df in run_concurrently(spark, actions) if df is not None]
        if not deleted_dfs:
            return empty_frame(spark, _SCHEMA)
        count_exprs = [
            F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in _TABLE_KINDS
        ]
        audit_df = (
            union_all(deleted_dfs)
            .groupBy("feed", "file_name")
            .agg(*count_exprs, timestamp_ntz_literal(utc_now()).alias("withdrawn_at"))
        )
        return transaction.append(WITHDRAWN_FILES, audit_df)


def _get_feed_tables(feed: Feed) -> tuple[str, ...]:
    return (
        feed.staging_table,
        feed.fact_table,
        feed.rejects_table,
        feed.malformed_table,
        feed.backlog_table,
    )


def warehouse_withdraw_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_run_time: datetime = datetime(2022, 12, 1),
    first_day: date = date(2022, 11, 28),
    last_day: date = date(2022, 12, 6),
) -> DataFrame:
    """Simulate a rollback: load the archive in two runs, then withdraw files landed from ``first_day`` to ``last_day``.

    Returns, per feed and payment date, the fact counts before and after, the number of remaining facts whose ID
    and values are unchanged, and a checksum of the remaining amounts.
    """
    dataset = Dataset(spark, data_dir)
    store = Store.new(spark, out)
    replay = Replay(dataset)
    options = LoadOptions(OnViolation.QUARANTINE, dataset.codes)
    for run_time in (first_run_time, None):
        load_warehouse(
            spark,
            replay.deliver(run_time),
            store.root,
            options,
            arrivals=replay.arrivals,
        )
    star_before = Star(store.snapshot())
    files_to_withdraw_df = feed_files(dataset.table("landed_files")).filter(
        F.to_date("landed_at").between(first_day, last_day)
    )
    withdraw_files(
        spark, store.root, files_to_withdraw_df.select("feed", "file_name").collect()
    )
    star_after = Star(store.snapshot())

    def compare_facts(feed: Feed) -> DataFrame:
        hash_sql = row_hash(star_before.facts(feed).columns)
        before_df = star_before.facts(feed, day="payment_date.fecha").selectExpr(
            feed.key, "day", f"{hash_sql} AS was"
        )
        after_df = star_after.facts(feed).selectExpr(
            feed.key, "amount", f"{hash_sql} AS now"
        )
        return before_df.join(after_df, feed.key, "full").withColumn(
            "feed", F.lit(feed.name)
        )

    return (
        union_all(map(compare_facts, FEEDS))
        .groupBy("feed", F.expr("day AS payment_date"))
        .agg(
            F.expr("count(was) AS facts_before"),
            F.expr("count(now) AS facts_after"),
            F.expr("count_if(was = now) AS kept_ids"),
            total().cast("double").alias("amount"),
        )
    )
