"""Test star schema tables against their definitions. Surrogate key order is arbitrary, so check key invariants."""

from __future__ import annotations

import pytest

from tallystar import CHARGEBACKS, PAYMENTS, STANDARD_CODES, Store
from tallystar.model import CODE_DIMENSIONS, CURRENCIES, FEEDS, GATEWAYS, METHODS
from tallystar.operators import keys
from tallystar.operators.dimensions import find_new_date_members
from tallystar.plans.loading import replays, tables
from tallystar.sources.dataset import Dataset
from tests.comparing import (
    run_query,
    assert_matches_definition,
    assert_one_to_one,
    assert_same_rows,
    assert_consecutive_keys,
    fetch_expected_rows,
)


def assert_rejects_stored(spark, output_dir, data_dir, feed):
    stored = (
        Store(spark, output_dir)
        .read(feed.rejects_table)
        .select(feed.key, "reasons")
        .collect()
    )
    expected = fetch_expected_rows(data_dir, "quarantine_staged_rows")
    assert_same_rows(
        stored, [(row[1], row[-1]) for row in expected if row[0] == feed.name]
    )


def test_date_dimension(spark, awkward_dir):
    dates_df = tables.dim_date(spark, awkward_dir)
    assert_matches_definition(dates_df.drop("id_tiempo"), awkward_dir, "date_members")
    assert_consecutive_keys(row.id_tiempo for row in dates_df.collect())


@pytest.mark.parametrize(
    ("job", "dimension"),
    [
        (tables.dim_currency, CURRENCIES),
        (tables.dim_gateway, GATEWAYS),
        (tables.dim_method, METHODS),
    ],
)
def test_code_dimension(spark, awkward_dir, job, dimension):
    members = job(spark, awkward_dir).collect()
    expected = [
        row[1:]
        for row in fetch_expected_rows(awkward_dir, "code_members")
        if row[0] == dimension.table
    ]
    assert_same_rows([member[1:] for member in members], expected)
    assert {
        code: key for key, code, is_listed in members if is_listed
    } == STANDARD_CODES.of(dimension)
    assert_consecutive_keys(key for key, *_ in members)


def test_extending_date_dimension_preserves_existing_rows_and_keys(spark, awkward_dir):
    extended_df = tables.dim_date_extend(spark, awkward_dir)
    assert_matches_definition(
        extended_df.drop("id_tiempo"), awkward_dir, "extended_date_members"
    )
    stored = run_query(awkward_dir, "FROM stored_dates")
    rows = extended_df.collect()
    assert_same_rows([row[:2] for row in rows if not row.is_new], stored)
    assert_consecutive_keys(
        [row.id_tiempo for row in rows if row.is_new],
        after=max(key for key, _ in stored),
    )
    assert (
        find_new_date_members(
            Dataset(spark, awkward_dir).staging, extended_df, after=0
        ).count
        == 0
    )


def test_customer_dimension(spark, awkward_dir):
    customers_df = tables.dim_customer(spark, awkward_dir)
    assert_matches_definition(
        customers_df.drop("id_customer"), awkward_dir, "customer_members"
    )
    assert_consecutive_keys(row.id_customer for row in customers_df.collect())


def test_payment_fact(spark, awkward_dir, tmp_path):
    facts_df = tables.fact_payments(spark, awkward_dir, tmp_path)
    assert_matches_definition(
        facts_df.drop("payment_id", "payment_date"), awkward_dir, "payment_facts"
    )
    rows = facts_df.collect()
    assert_consecutive_keys(row.payment_id for row in rows)
    assert_one_to_one((row.payment_date, row.fecha) for row in rows)
    assert_same_rows(tables.fact_payments(spark, awkward_dir).collect(), rows)
    assert_rejects_stored(spark, tmp_path, awkward_dir, PAYMENTS)


def test_chargeback_fact(spark, awkward_dir, tmp_path):
    facts_df = tables.fact_chargebacks(spark, awkward_dir, tmp_path)
    date_columns = {
        "payment_date": "paid_on",
        "notification_date": "notified_on",
        "debit_date": "debited_on",
    }
    assert_matches_definition(
        facts_df.drop("chargebacks_id", *date_columns), awkward_dir, "chargeback_facts"
    )
    rows = facts_df.collect()
    assert_consecutive_keys(row.chargebacks_id for row in rows)
    assert_one_to_one(
        (row[key_col], row[date_col])
        for row in rows
        for key_col, date_col in date_columns.items()
    )
    assert_rejects_stored(spark, tmp_path, awkward_dir, CHARGEBACKS)


def test_payment_fact_with_dimension_lookups(spark, awkward_dir):
    facts_df = tables.fact_payments_lookup(spark, awkward_dir)
    assert_matches_definition(
        facts_df.drop(*(dim.key for dim in CODE_DIMENSIONS)),
        awkward_dir,
        "looked_up_payment_facts",
    )
    rows = facts_df.collect()
    for dimension in CODE_DIMENSIONS:
        standard_keys = STANDARD_CODES.of(dimension)
        pairs = {(row[dimension.key], row[dimension.column]) for row in rows}
        assert_one_to_one(pairs)
        for key, code in pairs - {(None, None)}:
            assert (
                key == standard_keys[code]
                if code in standard_keys
                else key > max(standard_keys.values())
            )


def test_end_to_end_load_from_files(spark, awkward_dir, tmp_path):
    facts_df = replays.warehouse_load(spark, awkward_dir, tmp_path)
    assert_matches_definition(facts_df.drop("fact_id"), awkward_dir, "landed_facts")
    line_counts = dict(
        run_query(awkward_dir, "SELECT feed, count(*) FROM feed_lines GROUP BY feed")
    )
    snapshot = Store(spark, tmp_path).snapshot()
    for feed in FEEDS:
        assert_consecutive_keys(
            row.fact_id for row in facts_df.collect() if row.feed == feed.name
        )
        output_tables = (feed.fact_table, feed.rejects_table, feed.malformed_table)
        assert (
            sum(snapshot.read(table).count() for table in output_tables)
            == line_counts[feed.name]
        )


def test_staging_with_inferred_schema_accounts_for_every_line(
    spark, small_dir, tmp_path
):
    report = replays.ingest_inferred_schema(spark, small_dir, tmp_path).collect()
    stable_types = {
        (row[0], row[2], row[4])
        for row in fetch_expected_rows(small_dir, "infer_file_types")
        if not row[5]
    }
    assert {row[:3] for row in report} == stable_types
    line_counts = dict(
        run_query(small_dir, "SELECT feed, count(*) FROM feed_lines GROUP BY feed")
    )
    for feed in FEEDS:
        columns = [row for row in report if row.feed == feed.name]
        malformed_count = (
            Store(spark, tmp_path)
            .read(feed.malformed_table)
            .filter("reason <> 'bad_number'")
            .count()
        )
        assert (
            columns[0].staged_rows
            + sum(row.misfit_lines for row in columns)
            + malformed_count
            == line_counts[feed.name]
        )


@pytest.mark.parametrize("job", [tables.fact_payments, tables.fact_chargebacks])
def test_edge_case_facts_are_independent_of_bucket_count(
    spark, awkward_dir, monkeypatch, job
):
    expected = job(spark, awkward_dir).collect()
    monkeypatch.setattr(keys, "BUCKET_ROWS", 10)
    monkeypatch.setattr(keys, "SLICE_BYTES", 100)
    assert_same_rows(job(spark, awkward_dir).collect(), expected)
