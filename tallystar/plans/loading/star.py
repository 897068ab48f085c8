"""Load batches of staged rows into the star schema, and read its tables."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.checksums import row_hash
from tallystar.functions.codes import STANDARD_CODES, ListedCodes
from tallystar.functions.dates import DEFAULT_DATE
from tallystar.model import (
    DATES,
    DIMENSIONS,
    FEEDS,
    STAR_KEYS,
    CodeDimension,
    Dimension,
    Feed,
    foreign_keys,
)
from tallystar.operators import facts
from tallystar.operators.constraints import (
    find_orphan_keys,
    find_primary_key_violations,
)
from tallystar.operators.dimensions import profile_batch, build_seed_members
from tallystar.operators.keys import (
    Groups,
    NumberedRows,
    Slices,
    number_rows,
    choose_slice_bits,
    row_slice_id,
)
from tallystar.operators.validation import is_loadable, filter_loadable, rejects
from tallystar.plans.loading.staging import create_backlog
from tallystar.session import run_concurrently
from tallystar.sources.database import Database
from tallystar.sources.dataset import CODES_METADATA_KEY
from tallystar.sources.frames import union_all
from tallystar.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)

#: Lineage and partition columns of a fact. ``source_currency`` preserves the currency code even if it has no
#: dimension key, ``row_hash`` is the :func:`staged_row_hash`, and files are partitioned by ``payment_month`` (YYYYMM).
LINEAGE_COLUMNS = {
    "source_currency": "string",
    "file_name": "string",
    "loaded_at": "timestamp_ntz",
    "row_hash": "bigint",
    "payment_month": "bigint",
}


class OnViolation(StrEnum):
    """Policy for handling malformed lines and invalid rows during a load.

    An otherwise valid row with no payment date is not a violation: it always goes to the rejects table.
    """

    #: Abort the load without committing.
    FAIL = "fail"
    #: Quarantine the line or row with its failure reason, and load the rest.
    QUARANTINE = "quarantine"
    #: Leave the entire file in the landing directory for repair, and load the other files.
    REFUSE_FILE = "refuse_file"


class ViolationError(ValueError):
    """Raised when a load finds invalid input that its violation policy does not allow. Nothing is committed."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for handling invalid input and mapping codes to keys during a load."""

    on_violation: OnViolation = OnViolation.FAIL
    codes: ListedCodes = STANDARD_CODES
    #: Look up the dimension key for unlisted codes instead of leaving it null.
    look_up_codes: bool = False
    #: Hook called with each star table's name before it is written. It may raise to abort the load.
    before_write: Callable[[str], None] = partial(log.info, "writing %s")


def fact_schema(feed: Feed) -> str:
    """Return the fact DDL schema: surrogate key, source id, feed columns (dates and codes as keys) and lineage."""
    fk_columns = foreign_keys(feed)
    columns = {
        field.name: "bigint" if field.name in fk_columns else field.type
        for field in feed.fields[1:]
    }
    columns = {feed.key: "bigint", "source_id": "bigint"} | columns | LINEAGE_COLUMNS
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())


def staged_row_hash(feed: Feed) -> Column:
    """Return the ``row_hash`` that matches a staged row to its fact, whether or not default dates were applied."""
    values = [
        f"IF({f.name} = 0, {DEFAULT_DATE}, {f.name})" if f.zero_is_default else f.name
        for f in feed.fields
    ]
    return F.expr(f"{row_hash([*values, 'loaded_at'])} AS row_hash")


def create_star_tables(transaction: Transaction) -> None:
    """Create the four dimension tables, two fact tables and their supporting tables if they do not exist."""
    for dimension in DIMENSIONS:
        transaction.create(dimension.table, dimension.schema)
    for feed in FEEDS:
        transaction.create(feed.fact_table, fact_schema(feed), layout="payment_month")
        transaction.create(
            feed.rejects_table,
            f"{feed.staging_schema}, file_name string, reasons string",
        )
        create_backlog(transaction, feed)


def catch_up(transaction: Transaction, options: LoadOptions) -> Counter[str]:
    """Load and clear the staging backlog with :func:`extend_star`, reading only the backlog's files."""
    backlog = {}
    for feed in FEEDS:
        if transaction.has_files(feed.backlog_table):
            backlog[feed] = transaction.read(feed.backlog_table)
            transaction.truncate(feed.backlog_table)
    return extend_star(transaction, backlog, options) if backlog else Counter()


def extend_star(
    transaction: Transaction,
    staged_dfs: Mapping[Feed, DataFrame],
    options: LoadOptions,
    tables: Collection[str] = tuple(STAR_KEYS),
) -> Counter[str]:
    """Load a batch of staged rows into the given star ``tables``. Return the number of rows added per table.

    Rows are validated first. New dimension members are then inserted from all staged rows, including rejects,
    and each loadable row becomes one fact. Existing rows and keys never change, and existing facts are not
    read, so the cost scales with the batch rather than the warehouse. Each of ``staged_dfs`` is scanned three
    times (for rejects, for members and key ranges, and for facts), so it should be materialized.
    """
    create_star_tables(transaction)
    if (
        transaction.notes.setdefault(CODES_METADATA_KEY, options.codes.by_kind)
        != options.codes.by_kind
    ):
        raise ValueError(
            "the code list differs from the one that this warehouse's keys were given by"
        )
    feeds = [feed for feed in staged_dfs if feed.fact_table in tables]
    dimensions = [dimension for dimension in DIMENSIONS if dimension.table in tables]
    loader = _StarBatchLoader(transaction, staged_dfs, options)

    # The first phase writes no dimensions or facts, so a violation aborts the load before they are modified.
    for tasks in (
        [
            partial(loader.number_members, dimensions, feeds),
            *(partial(loader.set_rejects_aside, f) for f in feeds),
        ],
        [
            *(partial(loader.write_members, dim) for dim in dimensions),
            *(partial(loader.number_facts, f) for f in feeds),
        ],
        [partial(loader.write_facts, feed) for feed in feeds],
    ):
        run_concurrently(transaction.spark, tasks)
    return loader.gained


def rows_taken(snapshot: Snapshot, feed: Feed) -> int:
    """Return the cumulative count of a feed's rows loaded as facts or rejected. Reads metadata only."""
    return snapshot.notes.get(f"rows_taken.{feed.name}", 0)


def _get_last_surrogate_key(snapshot: Snapshot, table: str) -> int:
    return snapshot.notes.get(f"last_key.{table}", 0)


class _StarBatchLoader:
    """Implements the steps of :func:`extend_star` for one batch."""

    def __init__(
        self,
        transaction: Transaction,
        staged_dfs: Mapping[Feed, DataFrame],
        options: LoadOptions,
    ):
        self._star = transaction
        self._staged = staged_dfs
        self._dated = {
            f: df.selectExpr("*", "payment_date DIV 100 AS payment_month")
            for f, df in staged_dfs.items()
        }
        self._options = options
        self._months: dict[Feed, dict[int, int]] = {}
        self._slices: dict[Feed, Slices] = {}
        #: Rows to insert into each star table, with surrogate keys assigned.
        self.new: dict[str, NumberedRows] = {}
        #: Number of rows written per table.
        self.gained: Counter[str] = Counter()

    def set_rejects_aside(self, feed: Feed) -> None:
        rejects_df = self._star.append(
            feed.rejects_table, rejects(self._staged[feed], feed)
        )
        if self._options.on_violation != OnViolation.QUARANTINE:
            violations = (
                rejects_df.filter("reasons <> 'no_payment_date'")
                .groupBy("reasons")
                .count()
                .collect()
            )
            if violations:
                raise ViolationError(
                    f"{feed.name} has rows that are not sound: {dict(violations)}; repair or quarantine"
                )

    def number_members(
        self, dimensions: Sequence[Dimension], feeds: Sequence[Feed]
    ) -> None:
        """Assign surrogate keys to new dimension members, first seeding empty code dimensions with all listed codes.

        The same pass counts the loadable rows of ``feeds`` per slice to determine the key ranges of their facts.
        """
        transaction = self._star
        codes = self._options.codes
        empty_dims = [
            dim
            for dim in dimensions
            if isinstance(dim, CodeDimension) and not transaction.has_files(dim.table)
        ]
        seed_dfs = {
            dim: build_seed_members(transaction.spark, dim, codes) for dim in empty_dims
        }
        existing_dfs = {
            dim: seed_dfs[dim] if dim in seed_dfs else transaction.read(dim.table)
            for dim in dimensions
        }
        last_keys = {
            dim: _get_last_surrogate_key(transaction, dim.table) for dim in dimensions
        }
        last_keys |= {dim: max([0, *codes.of(dim).values()]) for dim in seed_dfs}
        slice_bits = {feed: choose_slice_bits(self._staged[feed]) for feed in feeds}
        slice_ids = {
            feed: F.when(
                is_loadable(feed), row_slice_id(self._dated[feed], slice_bits[feed])
            )
            for feed in feeds
        }
        new_members, self._months, slice_counts = profile_batch(
            self._dated, existing_dfs, last_keys, slice_ids
        )
        self._slices = {
            feed: Slices(slice_bits[feed], slice_counts[feed]) for feed in feeds
        }
        for dim, (members_df, count) in new_members.items():
            self._reserve_keys(dim.table, last_keys[dim] + count)
            if dim in seed_dfs:
                members_df = seed_dfs[dim].unionByName(members_df)
                count = len(codes.of(dim)) + count
            self.new[dim.table] = NumberedRows(members_df, count)

    def number_facts(self, feed: Feed) -> None:
        last_key = _get_last_surrogate_key(self._star, feed.fact_table)
        month_counts = self._months[feed]
        loadable_df = filter_loadable(self._dated[feed], feed)
        group_sizes = Groups("payment_month", month_counts)
        new_facts = number_rows(
            loadable_df,
            "fact_id",
            last_key,
            groups=group_sizes,
            slices=self._slices[feed],
        )
        self.new[feed.fact_table] = new_facts
        self._reserve_keys(feed.fact_table, last_key + new_facts.count)
        self._star.notes[f"rows_taken.{feed.name}"] = rows_taken(
            self._star, feed
        ) + sum(month_counts.values())
        self.gained[feed.rejects_table] = sum(month_counts.values()) - new_facts.count

    def write_members(self, dimension: Dimension) -> None:
        self._write(dimension.table, self.new[dimension.table].rows)

    def write_facts(self, feed: Feed) -> None:
        """Write the feed's facts. Dimensions must be written first, since their keys replace dates and codes."""
        df = self.new[feed.fact_table].rows.select(
            "*", staged_row_hash(feed), F.expr("currency_code AS source_currency")
        )
        df = df.withColumnRenamed(feed.key, "source_id").withColumnRenamed(
            "fact_id", feed.key
        )
        df = facts.with_date_keys(df, feed, self._star.read(DATES.table))
        if self._options.look_up_codes:
            df = facts.with_member_code_keys(df, feed, Star(self._star).dimensions)
        else:
            df = facts.with_fixed_code_keys(df, feed, self._options.codes)
        self._write(feed.fact_table, df)

    def _reserve_keys(self, table: str, last_key: int) -> None:
        self._star.notes[f"last_key.{table}"] = last_key

    def _write(self, table: str, df: DataFrame) -> None:
        self._options.before_write(table)
        if self.new[table].count:
            self._star.append(table, df)
            self.gained[table] = self.new[table].count


class Star:
    """Read-only view of the six star schema tables in a snapshot or a database export."""

    def __init__(
        self, tables: Snapshot | Database, months: tuple[int, int] | None = None
    ):
        self.tables = tables
        self._months = months

    @classmethod
    def open(
        cls, spark: SparkSession, warehouse: object, version: int | None = None
    ) -> Star:
        """Open the latest committed snapshot, or an earlier ``version``. Later loads do not affect it."""
        return cls(Store(spark, warehouse).snapshot(version))

    def in_months(self, start_month: int, end_month: int | None = None) -> Star:
        """Restrict a warehouse's facts to a range of payment months (YYYYMM), pruning all other fact files."""
        return Star(self.tables, (start_month, end_month or start_month))

    @cached_property
    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {
            dimension: self.tables.read(dimension.table) for dimension in DIMENSIONS
        }

    def facts(self, feed: Feed, **attributes: str) -> DataFrame:
        """Read a feed's fact table, joining optional dimension attributes such as ``paid_on="payment_date.fecha"``."""
        if self._months is None:
            facts_df = self.tables.read(feed.fact_table)
        else:
            facts_df = self.tables.read_between(
                feed.fact_table, "payment_month", *self._months
            )
        return (
            facts.with_attributes(facts_df, feed, self.dimensions, attributes)
            if attributes
            else facts_df
        )

    def decoded(self, feed: Feed) -> DataFrame:
        """Return a feed's facts with foreign keys resolved to dates and codes."""
        return facts.decode(self.facts(feed), feed, self.dimensions)

    def summarize(
        self, feed: Feed, group_by: Sequence[str], totals: str | None = None
    ) -> DataFrame:
        """Count and sum a feed's facts; see :func:`tallystar.operators.facts.summarize`."""
        return facts.summarize(
            self.facts(feed), feed, self.dimensions, group_by, totals
        )

    def key_violations(self) -> DataFrame:
        """Return all values that violate the six primary key or eight foreign key constraints; empty if all hold."""

        def label_violations(
            df: DataFrame, table: str, column: str, constraint: str
        ) -> DataFrame:
            labels = {
                "table_name": table,
                "column_name": column,
                "constraint": constraint,
            }
            return df.selectExpr(
                *(f"'{value}' AS {name}" for name, value in labels.items()), "*"
            )

        violation_dfs = [
            label_violations(
                find_primary_key_violations(self.tables.read(table), key),
                table,
                key,
                "primary_key",
            )
            for table, key in STAR_KEYS.items()
        ]
        for feed in FEEDS:
            facts_df = self.facts(feed)
            for column, dimension in foreign_keys(feed).items():
                orphans_df = find_orphan_keys(
                    facts_df, column, self.dimensions[dimension].select(dimension.key)
                )
                violation_dfs.append(
                    label_violations(orphans_df, feed.fact_table, column, "foreign_key")
                )
        return union_all(violation_dfs)
