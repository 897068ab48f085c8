"""Tests for stores and table updates, plus scratch, catalog and database tables."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallystar import PAYMENTS, Star, Store
from tallystar.operators.updates import replace_keys, update_where
from tallystar.session import run_concurrently
from tallystar.sources import scratch
from tallystar.sources.catalog import create_table, insert_by_name
from tallystar.sources.database import Database, in_process_database
from tallystar.sources.frames import local_frame
from tallystar.sources.store import ConflictError
from tallystar.streaming.batches import batch_transaction
from tests.comparing import assert_same_rows, scanned_files


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "odd [name] 100%")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_transaction_changes_are_visible_only_after_commit(spark, store):
    with store.transaction() as transaction:
        transaction.append("one", spark.range(2))
        transaction.append("two", transaction.read("one"))
        assert store.snapshot().tables == []
    assert ids(store.read("one")) == ids(store.read("two")) == [0, 1]


def test_interrupted_transaction_preserves_existing_rows(spark, store):
    store.write("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.replace("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert ids(store.read("numbers")) == [0, 1]
    assert len(store.unused_folders()) == 1


def test_overwriting_table_from_itself_retains_old_versions(spark, store):
    store.write("numbers", spark.range(2))
    store.write("numbers", store.read("numbers").selectExpr("id + 10 AS id"))
    assert ids(store.read("numbers")) == [10, 11]
    assert ids(store.snapshot(version=1).read("numbers")) == [0, 1]
    assert store.unused_folders(keep_versions=2) == []


def test_noop_transaction_creates_no_version(spark, store):
    store.write("numbers", spark.range(2))
    with store.transaction() as transaction:
        transaction.create("numbers", "other string")
    assert store.versions() == [1]
    with pytest.raises(FileExistsError):
        Store.new(spark, store.root)


def test_concurrent_writers_conflict_only_on_same_table(spark, store):
    with store.transaction() as transaction:
        transaction.append("mine", spark.range(1))
        store.write("theirs", spark.range(2))
    assert store.snapshot().tables == ["mine", "theirs"]
    with pytest.raises(ConflictError), store.transaction() as transaction:
        transaction.append("theirs", spark.range(1))
        store.write("theirs", spark.range(3))
    assert ids(store.read("theirs")) == [0, 1, 2]


def test_store_reads_versions_committed_by_another_instance(spark, store):
    store.write("numbers", spark.range(1))
    assert ids(store.read("numbers")) == [0]
    for end in (2, 3):
        Store(spark, store.root).write("numbers", spark.range(end))
    assert ids(store.read("numbers")) == [0, 1, 2]


def test_append_matches_columns_by_name(spark, store):
    with store.transaction() as transaction:
        transaction.create("things", "id bigint, name string, size double")
        transaction.append("things", spark.sql("SELECT 2 AS size, 1 AS id"))
        with pytest.raises(ValueError, match="colour"):
            transaction.append("things", spark.sql("SELECT 'red' AS colour"))
    assert store.read("things").collect() == [(1, None, 2.0)]


def test_compaction_preserves_rows_and_reduces_file_count(spark, store):
    store.write("numbers", spark.range(0, 8, numPartitions=4))
    store.compact("numbers")
    assert ids(store.read("numbers")) == list(range(8))
    assert len(store.read("numbers").inputFiles()) == 1


def test_updates_rewrite_only_affected_files(spark, store):
    original_files = set(
        store.write(
            "numbers", spark.range(0, 8, numPartitions=4).selectExpr("id", "0 AS n")
        ).inputFiles()
    )
    with store.transaction() as transaction:
        update_where(transaction, "numbers", F.expr("id = 0"), {"n": F.lit(1)})
        replace_keys(
            transaction,
            "numbers",
            local_frame(spark, [(7, 2), (None, 3)], "id bigint, n int"),
            ["id"],
        )
        replace_keys(
            transaction,
            "numbers",
            local_frame(spark, [(None, 4)], "id bigint, n int"),
            ["id"],
        )
    updated_df = store.read("numbers")
    assert_same_rows(
        updated_df.collect(),
        [(0, 1), *((id, 0) for id in range(1, 7)), (7, 2), (None, 4)],
    )
    assert len(original_files & set(updated_df.inputFiles())) == 2


def test_tables_from_split_append_are_updated_independently(spark, store):
    with store.transaction() as transaction:
        target = F.expr("IF(id % 2 = 0, 'even', 'odd')")
        transaction.append_split(
            spark.range(0, 8, numPartitions=2), target, {"even": ["id"], "odd": ["id"]}
        )
        update_where(transaction, "odd", F.expr("id = 1"), {"id": F.lit(9)})
        transaction.replace("even", spark.range(1))
    assert (ids(store.read("even")), ids(store.read("odd"))) == ([0], [3, 5, 7, 9])
    assert store.unused_folders() == []


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1), "rows").inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_batch_cleans_up_only_its_own_scratch_tables(spark, store):
    def write_scratch_files() -> list[str]:
        return scratch.materialize(spark.range(1, numPartitions=1), "rows").inputFiles()

    unrelated_files = write_scratch_files()
    with batch_transaction(store):
        (batch_files,) = run_concurrently(spark, [write_scratch_files])
    assert [
        Path(file.removeprefix("file://")).exists()
        for file in unrelated_files + batch_files
    ] == [True, False]


def test_auto_compaction_limits_folder_count_and_skips_large_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tallystar.operators.updates.MAX_FOLDERS", 4)
    large_files = set(store.write("numbers", spark.range(12, 50_000)).inputFiles())
    for batch_id in range(12):
        with batch_transaction(store) as transaction:
            transaction.append(
                "numbers", spark.range(batch_id, batch_id + 1, numPartitions=1)
            )
        assert len(store.snapshot().manifest.paths["numbers"]) <= 4
    assert ids(store.read("numbers")) == list(range(50_000))
    assert large_files < set(store.read("numbers").inputFiles())


def test_updates_and_compaction_preserve_partitioning(spark, store):
    with store.transaction() as transaction:
        transaction.create("numbers", "id bigint, tens bigint", layout="tens")
        transaction.append(
            "numbers",
            spark.range(0, 30, numPartitions=2).selectExpr("id", "id DIV 10 AS tens"),
        )
        update_where(transaction, "numbers", F.expr("id = 10"), {"id": F.lit(-1)})
    store.compact("numbers")
    for snapshot in map(store.snapshot, store.versions()):
        partition_df = snapshot.read_between("numbers", "tens", 1, 1)
        assert ids(partition_df) == [-1, *range(11, 20)]
        assert {Path(file).parent.name for file in scanned_files(partition_df)} == {
            "part=1"
        }


@pytest.mark.parametrize("layout", ["payment_month", None])
def test_month_filter_applies_across_all_committed_writes(spark, store, layout):
    schema = "id bigint, payment_month bigint"
    months = [99912, 202112, 202201, 202202, None]
    for start in (0, 10):
        with store.transaction() as transaction:
            transaction.create(PAYMENTS.fact_table, schema, layout)
            transaction.append(PAYMENTS.fact_table, local_frame(spark, [], schema))
            assert Star(transaction).in_months(202301).facts(PAYMENTS).isEmpty()
            transaction.append(
                PAYMENTS.fact_table,
                local_frame(spark, enumerate(months, start), schema),
            )
    with pytest.raises(InterruptedError), store.transaction() as transaction:
        transaction.append(
            PAYMENTS.fact_table, local_frame(spark, [(99, 202201)], schema)
        )
        raise InterruptedError

    filtered_df = Star(store.snapshot()).in_months(202112, 202201).facts(PAYMENTS)
    assert_same_rows(
        filtered_df.collect(), [(1, 202112), (2, 202201), (11, 202112), (12, 202201)]
    )
    assert ids(Star(store.snapshot()).in_months(99901, 202112).facts(PAYMENTS)) == [
        0,
        1,
        10,
        11,
    ]


def test_cluster_without_shared_storage_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_root(spark)
    with pytest.raises(ValueError, match="in-memory"):
        in_process_database(spark)


def test_catalog_create_is_idempotent_and_insert_matches_by_name(spark):
    spark.sql("CREATE DATABASE shop")
    for _ in range(2):
        create_table(spark, "shop.things", "id bigint, name string, size double")
        insert_by_name(spark.sql("SELECT 2 AS size, 1 AS id"), "shop.things")
    assert spark.table("shop.things").collect() == [(1, None, 2.0)] * 2


def test_database_round_trips_edge_values_and_nulls_non_finite_floats(spark):
    database = in_process_database(spark)
    rows = [
        (2**63 - 1, "ñ💳  ", 5e-324),
        (None, None, None),
        (None, None, None),
        (-(2**63), "x" * 40_000, 0.1),
    ]
    for batch in (rows, [(1, "", math.nan), (2, "", -math.inf)]):
        database.append(
            "things", local_frame(spark, batch, "id bigint, name string, size double")
        )
    assert_same_rows(
        database.read("things").collect(), [*rows, (1, "", None), (2, "", None)]
    )


@pytest.mark.parametrize("fails", [False, True])
def test_database_append_avoids_duplicates_when_committed_task_is_retried(
    spark, monkeypatch, fails
):
    database = in_process_database(spark)
    original_write = Database._write
    retried_tables = []
    database.append("numbers", spark.range(2))

    def write_with_simulated_retry(self, table, df, options):
        original_write(self, table, df, options)
        if not retried_tables and not df.isEmpty():
            retried_tables.append(table)
            original_write(self, table, df.limit(1), options)
            if fails:
                raise ConnectionError

    monkeypatch.setattr(Database, "_write", write_with_simulated_retry)
    if fails:
        with pytest.raises(ConnectionError):
            database.append("numbers", spark.range(2, 5))
    database.append("numbers", spark.range(2, 5))
    assert ids(database.read("numbers")) == [0, 1, 2, 3, 4]


def test_database_catch_up_backfills_missing_rows_after_partial_write(spark):
    database = in_process_database(spark)
    database.append("numbers", spark.range(1, 7).filter("id NOT IN (2, 3)"))
    assert [
        database.catch_up("numbers", spark.range(1, end), "id") for end in (9, 9, 10)
    ] == [4, 0, 1]
    assert ids(database.read("numbers")) == list(range(1, 10))
