"""Upserts into the ``payments`` and ``chargebacks`` tables, which hold the latest valid row per source id."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.model import CHARGEBACKS, PAYMENTS, Feed
from tallystar.operators.sieve import KeyFilter
from tallystar.operators.updates import find_files_with_keys, replace_keys
from tallystar.operators.validation import (
    build_source_contract_rules,
    split_valid_invalid,
)
from tallystar.operators.versions import get_latest_versions, build_version_struct
from tallystar.plans.loading.intake import Intake
from tallystar.session import run_concurrently
from tallystar.sources.archive import Replay
from tallystar.sources.dataset import Dataset
from tallystar.sources.landing import Arrivals
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Snapshot, Store, Transaction, stored_path


def merge_rows(transaction: Transaction, feed: Feed, rows: DataFrame) -> DataFrame:
    """Upsert staged rows into the feed's keyed table. The latest row per id overwrites all columns, even with nulls.

    Returns the ids that were written, each with its ``outcome``: ``inserted``, ``updated``, or
    ``unchanged`` if only ``loaded_at`` changed. Merging the same rows again upserts nothing. Rows that violate
    the source contract are appended to ``unmerged_<feed>`` with their rejection reasons.
    """
    transaction.create(feed.name, feed.staging_schema)
    valid_df, invalid_df = split_valid_invalid(rows, build_source_contract_rules(feed))
    outcomes_df, _ = run_concurrently(
        transaction.spark,
        [
            partial(
                _upsert_newer_rows,
                transaction,
                feed,
                get_latest_versions(valid_df, feed),
            ),
            partial(transaction.append, f"unmerged_{feed.name}", invalid_df),
        ],
    )
    return outcomes_df


def _upsert_newer_rows(
    transaction: Transaction, feed: Feed, offered: DataFrame
) -> DataFrame:
    # Most corrections affect recent rows, so splitting files by load quarter avoids rewriting older data.
    load_quarter = F.expr("trunc(date(loaded_at), 'quarter')")
    if not transaction.has_files(feed.name):
        stored_df = transaction.append(
            feed.name, offered.select(feed.key, "version.*"), apart_by=load_quarter
        )
        return stored_df.selectExpr(feed.key, "'inserted' AS outcome")

    offered = materialize(offered, "offered")
    # Read full rows only from files that contain an incoming id, regardless of how much history the table holds.
    affected_files = find_files_with_keys(
        transaction, feed.name, offered.select(feed.key)
    )
    target_df = transaction.read(feed.name, affected_files)
    # Only rows whose id appears in both the source and the target need to be joined.
    key_filter = KeyFilter(
        materialize(
            target_df.select(feed.key).join(
                offered.select(feed.key), feed.key, "left_semi"
            ),
            "shared",
        )
    )
    (matched_df, new_df), (stored_df, _) = key_filter.split(offered), key_filter.split(
        target_df
    )
    is_unchanged = " AND ".join(
        f"version.{column} <=> stored.{column}" for column in feed.columns[1:]
    )
    outcome_expr = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    upserts_df = materialize(
        matched_df.join(
            stored_df.select(feed.key, build_version_struct(feed).alias("stored")),
            feed.key,
            "left",
        )
        .unionByName(new_df, allowMissingColumns=True)
        .filter("stored IS NULL OR version > stored")
        .selectExpr(feed.key, "version.*", f"{outcome_expr} AS outcome"),
        "newer",
    )
    if not upserts_df.isEmpty():
        replaced_keys_df = materialize(
            upserts_df.filter("outcome <> 'inserted'").select(feed.key), "replaced"
        )
        replace_keys(
            transaction,
            feed.name,
            upserts_df.drop("outcome"),
            [feed.key],
            replaced_keys_df,
            load_quarter,
            affected_files,
        )
    return upserts_df.select(feed.key, "outcome")


def merge_files(
    store: Store, landing: object, feed: Feed, arrivals: Arrivals | None = None
) -> DataFrame:
    """Stage the feed's new files and upsert their rows in one transaction. Returns the full table with outcomes.

    A store ingests each file only once, so keep this table in a separate store from the star schema.
    """
    with store.transaction() as transaction:
        files_before = _files(transaction, feed.name)
        intake = Intake(transaction, landing, [feed], arrivals)
        staged = intake.stage()
        source_df = (
            staged[feed].rows
            if staged
            else transaction.read(feed.staging_table, only=[])
        )
        outcomes_df, _ = run_concurrently(
            store.spark,
            [partial(merge_rows, transaction, feed, source_df), intake.record],
        )
    # Ids with an outcome appear only in files written by this merge, so the other files can skip the join.
    files_after = _files(transaction, feed.name)
    written_df, untouched_df = (
        transaction.read(feed.name, sorted(files))
        for files in (files_after - files_before, files_after & files_before)
    )
    merged_df = written_df.join(outcomes_df, feed.key, "left").unionByName(
        untouched_df, allowMissingColumns=True
    )
    return merged_df.fillna({"outcome": "unchanged"})


def _files(snapshot: Snapshot, table: str) -> set[str]:
    return (
        set(map(stored_path, snapshot.read(table).inputFiles()))
        if snapshot.has_files(table)
        else set()
    )


def _bootstrap_and_merge(dataset: Dataset, feed: Feed, out: str | None) -> DataFrame:
    store = Store(dataset.spark, out)

    def bootstrap_table() -> None:
        with store.transaction() as transaction:
            if feed.name not in transaction.tables:
                staged_df = dataset.table(feed.staging_table).selectExpr(
                    "*", "string(NULL) AS file_name"
                )
                merge_rows(transaction, feed, staged_df)

    replay, _ = run_concurrently(
        dataset.spark, [partial(Replay, dataset, feed.name), bootstrap_table]
    )
    return merge_files(store, replay.deliver(), feed, replay.arrivals)


def payments_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Bootstrap the keyed payments table from staging, then upsert new and corrected payments from landing files."""
    return _bootstrap_and_merge(Dataset(spark, data_dir), PAYMENTS, out)


def chargebacks_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Bootstrap the keyed chargebacks table from staging, then upsert disputes and debit dates from landing files."""
    return _bootstrap_and_merge(Dataset(spark, data_dir), CHARGEBACKS, out)
