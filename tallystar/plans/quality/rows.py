"""Validation of the staging tables against their declared constraints, which staging does not enforce."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    DEFAULT_DATE,
    is_invalid_date,
    to_actual_day,
    to_day,
)
from tallystar.functions.fields import is_too_long, stored_length
from tallystar.model import CODE_DIMENSIONS, DATES, FEEDS, Feed, Field, foreign_keys
from tallystar.operators.constraints import column_value_counts
from tallystar.operators.distinct import maybe_repeated
from tallystar.operators.facts import build_date_lookup
from tallystar.operators.validation import concat_failed_rules, build_reject_rules
from tallystar.session import run_concurrently
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.store import Store, Transaction


def _row_identifier_columns(feed: Feed) -> list[str]:
    """Return the SQL expressions that identify a staged row in a report."""
    return [f"'{feed.name}' AS feed", f"{feed.key} AS source_id"]


def _fields(dataset: Dataset) -> Iterator[tuple[Feed, Field, DataFrame]]:
    """Yield every field of both feeds with its staging table. Per-column checks benefit from column pruning."""
    for feed, rows in dataset.staging.items():
        for field in feed.fields:
            yield feed, field, rows


def quarantine_staged_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split each staging table into loadable rows and rejects in one pass, and return the rejects.

    ``reasons`` lists every failed rule among ``missing_flag``, ``too_long``, ``bad_date`` and ``no_payment_date``.
    """
    staging = Dataset(spark, data_dir).staging
    with Store(spark, out).transaction() as transaction:
        run_concurrently(
            spark,
            [
                partial(_write_accepted_and_rejected, transaction, feed, rows)
                for feed, rows in staging.items()
            ],
        )
    output_columns = ["token_customer", "amount", "loaded_at", "reasons"]
    return union_all(
        transaction.read(feed.rejects_table).selectExpr(
            *_row_identifier_columns(feed), *output_columns
        )
        for feed in FEEDS
    )


def _write_accepted_and_rejected(
    transaction: Transaction, feed: Feed, rows: DataFrame
) -> None:
    accepted_table = f"loadable_{feed.name}"
    rejected_table = feed.rejects_table
    transaction.truncate(accepted_table)
    transaction.truncate(rejected_table)
    transaction.append_split(
        rows.withColumn("reasons", concat_failed_rules(build_reject_rules(feed))),
        F.expr(f"IF(reasons = '', '{accepted_table}', '{rejected_table}')"),
        {accepted_table: rows.columns, rejected_table: [*rows.columns, "reasons"]},
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate source ids.

    ``versions`` is 1 for exact duplicates, and higher when the source sent conflicting records.
    """
    rows = union_all(
        staged.selectExpr(*_row_identifier_columns(feed), f"* EXCEPT ({feed.key})")
        for feed, staged in Dataset(spark, data_dir).staging.items()
    )
    duplicate_candidates = maybe_repeated(
        rows.filter("source_id IS NOT NULL"), ["feed", "source_id"]
    )
    per_version = (
        duplicate_candidates.unionByName(rows.filter("source_id IS NULL"))
        .groupBy(rows.drop("loaded_at").columns)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(loaded_at) AS first"),
            F.expr("max(loaded_at) AS last"),
        )
    )
    per_id = per_version.groupBy("feed", "source_id").agg(
        F.expr("sum(copies) AS occurrences"),
        F.expr("count(*) AS versions"),
        F.expr("min(first) AS first_loaded_at"),
        F.expr("max(last) AS last_loaded_at"),
    )
    return per_id.filter("occurrences > 1 OR source_id IS NULL")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each null in a required column. ``blocks_load`` is false if only the source requires the column."""
    return union_all(
        rows.filter(f"{field.name} IS NULL").selectExpr(
            *_row_identifier_columns(feed),
            "loaded_at",
            f"'{field.name}' AS column_name",
            f"{field.required} AS blocks_load",
        )
        for feed, field, rows in _fields(Dataset(spark, data_dir))
        if field.required or field.required_at_source
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings that exceed their column's maximum length, in code points excluding trailing spaces."""
    return union_all(
        rows.filter(is_too_long(field.name, field.max_length))
        .withColumn("actual_length", stored_length(field.name))
        .selectExpr(
            *_row_identifier_columns(feed),
            f"'{field.name}' AS column_name",
            f"{field.name} AS value_text",
            "actual_length",
            f"{field.max_length} AS max_length",
        )
        for feed, field, rows in _fields(Dataset(spark, data_dir))
        if field.max_length
    )


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates that are ``invalid``, later than their load date (``future``) or ``out_of_order``.

    A chargeback's payment, notification and debit dates must be in that order. Null dates and the
    placeholder for pending dates are neither reported nor compared.
    """
    return union_all(
        _find_date_issues(rows, feed)
        for feed, rows in Dataset(spark, data_dir).staging.items()
    )


def _find_date_issues(rows: DataFrame, feed: Feed) -> DataFrame:
    columns, findings = {}, []
    for index, field in enumerate(feed.dates):
        columns[f"day_{index}"] = (to_actual_day if field.zero_is_default else to_day)(
            field.name
        )
        columns[f"bad_{index}"] = is_invalid_date(field.name, field.zero_is_default)
        is_out_of_order = (
            " OR ".join(
                f"day_{index} < day_{earlier_index}" for earlier_index in range(index)
            )
            or "false"
        )
        finding = f"""CASE
            WHEN bad_{index} THEN 'invalid'
            WHEN day_{index} > date(loaded_at) THEN 'future'
            WHEN {is_out_of_order} THEN 'out_of_order'
        END"""
        findings.append(
            f"('{field.name}' AS column_name, {field.name} AS date_number, {finding} AS finding)"
        )
    checked_dates = rows.withColumns(columns).selectExpr(
        *_row_identifier_columns(feed), f"inline(array({', '.join(findings)}))"
    )
    return checked_dates.filter("finding IS NOT NULL")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unlisted staged codes and dates missing from the date dimension, with counts, before a fact load."""
    dataset = Dataset(spark, data_dir)
    date_lookup = build_date_lookup(dataset.table("stored_dates"))
    codes = dataset.table("listed_codes")
    members = union_all(
        [
            date_lookup.selectExpr(
                f"'{DATES.table}' AS dimension", "string(day_number) AS member"
            ),
            *(
                codes.filter(f"kind = '{dim.kind}'").selectExpr(
                    f"'{dim.table}' AS dimension", "code AS member"
                )
                for dim in CODE_DIMENSIONS
            ),
        ]
    )
    references = union_all(
        _extract_dimension_references(rows, feed)
        for feed, rows in dataset.staging.items()
    )
    return references.join(members, ["dimension", "member"], "left_anti").drop(
        "dimension", "member"
    )


def _extract_dimension_references(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return each foreign key column's distinct values with the ``dimension`` and ``member`` they reference."""
    keys = foreign_keys(feed)
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{dimension.table}'" for name, dimension in keys.items()
    )
    references = column_value_counts(rows, keys).selectExpr(
        f"'{feed.name}' AS feed",
        "column_name",
        "coalesce(string_value, string(bigint_value)) AS value_text",
        "row_count",
        f"CASE column_name {when_clauses} END AS dimension",
    )
    has_default = F.col("column_name").isin(
        [field.name for field in feed.dates if field.zero_is_default]
    )
    member = F.when(
        has_default & (F.col("value_text") == "0"), str(DEFAULT_DATE)
    ).otherwise(F.col("value_text"))
    return references.filter("value_text IS NOT NULL").withColumn("member", member)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column per load month: null count, distinct count, top value frequency and max length."""

    def count_monthly_values(feed: Feed, rows: DataFrame) -> DataFrame:
        monthly = rows.withColumn(
            "load_month", F.expr("trunc(date(loaded_at), 'month')")
        )
        return column_value_counts(monthly, feed.columns, "load_month").withColumn(
            "feed", F.lit(feed.name)
        )

    value_counts = union_all(
        count_monthly_values(feed, rows)
        for feed, rows in Dataset(spark, data_dir).staging.items()
    )
    is_null = "(string_value IS NULL AND bigint_value IS NULL AND double_value IS NULL)"
    return value_counts.groupBy("feed", "load_month", "column_name").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr(f"sum(IF({is_null}, row_count, 0)) AS null_count"),
        F.expr(f"count_if(NOT {is_null}) AS distinct_count"),
        F.expr(f"max(IF({is_null}, 0, row_count)) AS top_count"),
        F.expr("max(char_length(string_value)) AS max_length"),
    )
