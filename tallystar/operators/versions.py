"""Deduplication, latest-version selection and version history for records delivered more than once."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.model import Feed
from tallystar.operators.running import Ordering, scan_groups
from tallystar.operators.sieve import KeyFilter
from tallystar.sources.scratch import materialize


def deduplicate_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate on the feed's columns, keeping the row with the earliest ``loaded_at``."""
    lineage_columns = [
        column for column in df.columns if column not in (*feed.columns, "loaded_at")
    ]
    if not lineage_columns:
        # A scalar min avoids a sort-based aggregation.
        return df.groupBy(*feed.columns).agg(F.expr("min(loaded_at) AS loaded_at"))
    earliest_load = F.min(F.struct("loaded_at", *lineage_columns)).alias("first")
    return df.groupBy(*feed.columns).agg(earliest_load).select(*feed.columns, "first.*")


def _content_columns(feed: Feed) -> list[str]:
    """Return the feed's non-key columns in the order used to break ties between versions."""
    return list(dict.fromkeys([*feed.newer_if_greater, *feed.columns[1:]]))


def build_version_struct(feed: Feed) -> Column:
    """Build a struct of ``loaded_at`` and the non-key columns that sorts higher for newer versions.

    Ties on ``loaded_at`` are broken by the column values, with null lowest and NaN highest. The rule
    is arbitrary, but it makes the result deterministic regardless of read order.
    """
    return F.struct("loaded_at", *_content_columns(feed))


def get_latest_versions(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest ``version`` per key. ``df`` is scanned more than once, so it should be materialized.

    Only the key column is shuffled to find duplicates, and rows with unique keys skip the shuffle. Unlike a
    window, an aggregation reduces a hot key map-side in every task.
    """
    duplicate_keys_df = materialize(
        df.groupBy(feed.key).count().filter("count > 1").select(feed.key), "repeated"
    )
    duplicates_df, unique_df = KeyFilter(duplicate_keys_df).split(
        df.select(feed.key, build_version_struct(feed).alias("version"))
    )
    return unique_df.union(
        duplicates_df.groupBy(feed.key).agg(F.max("version").alias("version"))
    )


def build_version_history(df: DataFrame, feed: Feed) -> DataFrame:
    """Build an SCD Type 2 history per key, with ``version``, ``valid_from`` and ``valid_to`` columns.

    Only the latest row per key and run is used, and an unchanged row does not create a new version. A key's
    validity intervals are contiguous and non-overlapping; the current version has a null ``valid_to``.
    """
    latest_per_run_df = (
        df.filter(f"{feed.key} IS NOT NULL")
        .groupBy(feed.key, "loaded_at")
        .agg(F.max(F.struct(*_content_columns(feed))).alias("content"))
    )

    def assign_versions(runs_df: DataFrame, ordering: Ordering) -> DataFrame:
        runs_df = ordering.running(
            runs_df, "previous", "max", F.struct("loaded_at", "content"), before=True
        )
        changes_df = runs_df.filter(
            "previous IS NULL OR previous.content <> content"
        ).drop("previous")
        changes_df = ordering.running(changes_df, "version", "sum", F.lit(1))
        reverse_ordering = replace(ordering, descending=True)
        return reverse_ordering.running(
            changes_df, "valid_to", "min", F.col("loaded_at"), before=True
        )

    history_df = scan_groups(
        latest_per_run_df,
        Ordering([feed.key], ["loaded_at"], ["date(loaded_at)"]),
        assign_versions,
    )
    content_fields = [f"content.{column}" for column in feed.columns[1:]]
    return history_df.selectExpr(
        feed.key,
        "int(version) AS version",
        *content_fields,
        "loaded_at AS valid_from",
        "valid_to",
    )
