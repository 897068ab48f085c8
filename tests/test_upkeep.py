"""Tests for the side effects of maintenance jobs on stored tables. All data is synthetic."""

from __future__ import annotations

from datetime import datetime

from tallystar import PAYMENTS, Store
from tallystar.operators.versions import get_latest_versions
from tallystar.plans.upkeep.staging import staging_debit_default, staging_deduplicate
from tallystar.plans.upkeep.summaries import summary_refresh
from tallystar.plans.upkeep.upserts import merge_rows, payments_upsert
from tallystar.session import settings
from tallystar.sources.frames import local_frame
from tallystar.sources.scratch import materialize
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.datasets import payment, write_dataset


def test_debit_update_is_idempotent_and_retains_old_version(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        assert (
            staging_debit_default(spark, awkward_dir, tmp_path)
            .filter("debit_date = 0")
            .isEmpty()
        )
    store = Store(spark, tmp_path)
    assert store.versions() == [1, 2]
    assert (
        not store.snapshot(version=1)
        .read("stg_chargebacks")
        .filter("debit_date = 0")
        .isEmpty()
    )


def test_deduplication_is_idempotent(spark, awkward_dir, tmp_path):
    assert any(
        row.rows_removed
        for row in staging_deduplicate(spark, awkward_dir, tmp_path).collect()
    )
    assert not any(
        row.rows_removed for row in staging_deduplicate(spark, str(tmp_path)).collect()
    )


def test_merge_writes_only_newer_rows_and_quarantines_rejected_rows(spark, tmp_path):
    def merge(*rows: dict) -> dict[int, str]:
        staged_df = local_frame(
            spark, [row.values() for row in rows], PAYMENTS.staging_schema
        )
        with store.transaction() as transaction:
            return dict(merge_rows(transaction, PAYMENTS, staged_df).collect())

    store = Store(spark, tmp_path)
    earlier = datetime(2021, 1, 1)
    later = datetime(2023, 1, 1)
    merge(
        payment(1),
        payment(2),
        payment(3),
        payment(None),
        payment(9, currency_code=None, is_debit="no"),
    )
    changes = [payment(1, loaded_at=later), payment(2, loaded_at=later, amount=None)]
    changes += [payment(3, loaded_at=earlier, amount=1.0), payment(4)]
    assert merge(*changes) == {1: "unchanged", 2: "updated", 4: "inserted"}
    files = store.read("payments").inputFiles()
    assert merge(*changes) == {}
    assert store.read("payments").inputFiles() == files
    assert dict(store.read("payments").select("payment_id", "amount").collect()) == {
        1: 10,
        2: None,
        3: 10,
        4: 10,
    }
    rejected_df = store.read("unmerged_payments").select("payment_id", "reasons")
    assert dict(rejected_df.collect()) == {
        None: "no_payment_id",
        9: "too_long,no_currency_code",
    }


def test_merge_reads_full_rows_only_from_affected_files(spark, tmp_path, monkeypatch):
    def merge(rows: list[dict]) -> None:
        with Store(spark, tmp_path).transaction() as transaction:
            merge_rows(
                transaction,
                PAYMENTS,
                local_frame(spark, map(dict.values, rows), PAYMENTS.staging_schema),
            )

    def materialize_spy(df, label):
        input_files.update(file for file in df.inputFiles() if "/payments/" in file)
        return materialize(df, label)

    input_files = set()
    merge([payment(i, loaded_at=datetime(2012 + i // 10, 1, 1)) for i in range(100)])
    monkeypatch.setattr("tallystar.plans.upkeep.upserts.materialize", materialize_spy)
    merge([payment(99, amount=1.0), payment(100)])
    assert ["2021-01-01" in file for file in input_files] == [True]
    assert Store(spark, tmp_path).read("payments").selectExpr(
        "count(*)", "sum(amount)"
    ).first() == (101, 1001)


def test_rows_with_unique_ids_are_not_shuffled(spark):
    payload_df = local_frame(
        spark, [payment(0).values()], PAYMENTS.staging_schema
    ).drop("payment_id", "amount")
    ids_df = spark.range(0, 400, numPartitions=4).selectExpr(
        "least(id, 390) AS payment_id", "double(id) AS amount"
    )
    latest_df = get_latest_versions(
        ids_df.crossJoin(payload_df.hint("broadcast")), PAYMENTS
    )
    rows = sorted(
        latest_df.selectExpr(
            "payment_id", "version.amount", "spark_partition_id() AS task"
        ).collect()
    )
    assert [row.amount for row in rows] == [*range(390), 399]
    assert [row.task for row in rows[:390]] == [i // 100 for i in range(390)]


def test_merge_gives_same_result_without_broadcast(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_definition(
            payments_upsert(spark, awkward_dir), awkward_dir, "payments_upsert"
        )


def test_refresh_skips_unaffected_months_and_is_idempotent(spark, tmp_path):
    late_payment = payment(3, payment_date=20220201, loaded_at=datetime(2022, 9, 1))
    data_dir = write_dataset(
        tmp_path,
        stg_payments=[payment(1), payment(2, payment_date=20220205), late_payment],
    )
    store = Store(spark, tmp_path / "summary")
    first_run = summary_refresh(spark, data_dir, store.root).collect()
    assert [
        (row.payments, row.customers, row.refreshed) for row in sorted(first_run)
    ] == [(1, 1, False), (2, 1, True)]
    assert_same_rows(summary_refresh(spark, data_dir, store.root).collect(), first_run)
    old_files, new_files = (
        set(store.snapshot(version).read("monthly_summary").inputFiles())
        for version in (1, 3)
    )
    (unchanged_file,) = old_files & new_files
    assert "2022-01-01" in unchanged_file


def test_refresh_gives_same_result_above_max_listed_months(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("tallystar.plans.upkeep.summaries.MAX_LISTED_MONTHS", 1)
    assert_matches_definition(
        summary_refresh(spark, awkward_dir), awkward_dir, "summary_refresh"
    )
