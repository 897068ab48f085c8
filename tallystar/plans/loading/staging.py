"""Staging tables and the backlog of staged rows not yet loaded into the star schema.

A backlog table references its staging table's directories, so no data is copied. It is created with the star
tables and starts with all rows staged so far. Every staging write appends to it, and every load truncates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import timestamp_ntz_literal, utc_now
from tallystar.model import Feed
from tallystar.operators.parsing import (
    PARSE_ERROR_COLUMNS,
    cast_to_feed_schema,
    parse_lines,
)
from tallystar.sources.store import Transaction


@dataclass(frozen=True)
class StagingResult:
    """The staged rows and quarantined malformed lines that one run wrote for a feed, read back from storage."""

    rows: DataFrame
    malformed: DataFrame


def create_staging_tables(transaction: Transaction, feed: Feed) -> None:
    """Create the feed's staging and malformed-lines tables if they do not exist."""
    malformed_schema = "file_name string, line_text string, reason string, column_name string, loaded_at timestamp_ntz"
    transaction.create(feed.staging_table, f"{feed.staging_schema}, file_name string")
    transaction.create(feed.malformed_table, malformed_schema)


def create_backlog(transaction: Transaction, feed: Feed) -> None:
    """Create the feed's backlog table if it does not exist, initialized with all rows staged so far."""
    create_staging_tables(transaction, feed)
    if feed.backlog_table not in transaction.tables:
        transaction.create(
            feed.backlog_table, transaction.manifest.schemas[feed.staging_table]
        )
        transaction.manifest.paths[feed.backlog_table] += transaction.manifest.paths[
            feed.staging_table
        ]


@contextmanager
def adding_to_backlog(transaction: Transaction, *feeds: Feed) -> Iterator[None]:
    """Add rows staged inside the ``with`` block to each feed's backlog, if it has one."""
    for feed in feeds:
        create_staging_tables(transaction, feed)
    paths = transaction.manifest.paths
    path_offsets = {
        feed: len(paths[feed.staging_table])
        for feed in feeds
        if feed.backlog_table in paths
    }
    yield
    for feed, offset in path_offsets.items():
        paths[feed.backlog_table] += paths[feed.staging_table][offset:]


def stage_rows(transaction: Transaction, feed: Feed, rows: DataFrame) -> None:
    """Append rows that already match the staging schema, including ``loaded_at``, such as another system's history."""
    with adding_to_backlog(transaction, feed):
        transaction.append(feed.staging_table, rows)


def stage_lines(
    transaction: Transaction, feed: Feed, lines_df: DataFrame
) -> StagingResult:
    """Parse raw lines into the feed's staging and malformed-lines tables in a single pass.

    ``lines_df`` must have ``file_name``, ``line_text`` and ``loaded_at`` columns.
    """
    return _stage_parsed(transaction, feed, parse_lines(lines_df, feed))


def stage_table(
    transaction: Transaction, feed: Feed, rows: DataFrame, source_name: str
) -> StagingResult:
    """Stage a table with an inferred schema, like :func:`stage_lines`. ``source_name`` is stored as the file name."""
    lineage_columns = {
        "file_name": F.lit(source_name),
        "loaded_at": timestamp_ntz_literal(utc_now()),
    }
    return _stage_parsed(
        transaction, feed, cast_to_feed_schema(rows, feed).withColumns(lineage_columns)
    )


def _stage_parsed(
    transaction: Transaction, feed: Feed, parsed_df: DataFrame
) -> StagingResult:
    with adding_to_backlog(transaction, feed):
        written_dfs = transaction.append_split(
            parsed_df,
            F.expr(
                f"IF(reason IS NULL, '{feed.staging_table}', '{feed.malformed_table}')"
            ),
            {
                feed.staging_table: [*feed.columns, "loaded_at", "file_name"],
                feed.malformed_table: ["file_name", *PARSE_ERROR_COLUMNS, "loaded_at"],
            },
        )
    return StagingResult(
        written_dfs[feed.staging_table], written_dfs[feed.malformed_table]
    )
