"""Test physical plan properties that cannot be verified from results on small datasets."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallystar import CHARGEBACKS
from tallystar.jobs import discover_jobs
from tallystar.model import DIMENSIONS, FEEDS
from tallystar.operators.dimensions import observed_members
from tallystar.operators.facts import with_date_keys
from tallystar.operators.joins import skew_aware_join
from tallystar.operators.keys import number_rows, row_slice_id
from tallystar.operators.nearby import find_partners_in_window
from tallystar.operators.parsing import parse_lines, filter_well_formed
from tallystar.operators.validation import is_loadable, filter_loadable, rejects
from tallystar.session import settings
from tallystar.sources.dataset import Dataset
from tallystar.sources.scratch import materialize
from tests.datasets import chargeback, payment, write_dataset

JOBS = discover_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if not {"out", "database"} & set(inspect.signature(job).parameters)
]
#: One representative job for each table write pattern.
WRITE_JOBS = """
    warehouse_withdraw_files warehouse_load_strict star_build_from_staging fact_payments_lookup dim_customer
    dim_date_extend landing_inventory payments_upsert staging_deduplicate chargeback_history summary_refresh
    stream_chargeback_match stream_customer_alerts
""".split()

#: Disable auto-broadcast to simulate large tables, and AQE so plans can be inspected before execution.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def max_method_code_size(code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)), default=0)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_read_only_job_is_parallel_and_within_jit_limit(
    spark, small_dir, explain, name
):
    with settings(spark, LARGE_TABLE_CONF):
        result_df = JOBS[name](spark, small_dir)
        plan = explain(result_df)
        code = explain(result_df, "codegen")
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    # The JVM does not JIT-compile methods larger than 8,000 bytes, so they run interpreted.
    assert max_method_code_size(code) <= 8000


@pytest.fixture
def written(monkeypatch) -> list:
    """Record every DataFrame written during the test."""
    dfs, original_init = [], DataFrameWriter.__init__

    def record_write(writer, df) -> None:
        dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    return dfs


@pytest.fixture
def computed(spark, monkeypatch, written) -> list:
    """Record every DataFrame written or collected during the test."""
    df_class = type(spark.range(0))
    original_collect = df_class.collect

    def record_collect(df) -> list:
        written.append(df)
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", record_collect)
    return written


def count_scans(path_fragment: str, dfs: list) -> int:
    return sum(any(path_fragment in file for file in df.inputFiles()) for df in dfs)


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_write_job_is_parallel_and_runs_in_jvm(
    spark, small_dir, explain, written, name
):
    with settings(spark, LARGE_TABLE_CONF):
        result_df = JOBS[name](spark, small_dir)
        plans = "".join(map(explain, [result_df, *written]))
    assert written and not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas", plans
    )
    assert not re.search(
        r"Exchange rangepartitioning|Sort .*\n.*Exchange SinglePartition, ENSURE", plans
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("payments_after_fraud", 1),
        ("unusual_payment_scores", 2),
        ("staging_profile", 1),
        ("check_foreign_keys", 1),
    ],
)
def test_job_avoids_redundant_payment_scans(
    spark, small_dir, explain, written, name, scans
):
    with settings(spark, LARGE_TABLE_CONF):
        result_df = JOBS[name](spark, small_dir)
        plans = "".join(explain(df, "formatted") for df in [result_df, *written])
    assert plans.count("stg_payments.parquet") == scans


def test_load_scans_staged_rows_three_times(spark, tmp_path, computed):
    # Synthetic rows, including one duplicate and one invalid row.
    data_dir = write_dataset(
        tmp_path, stg_payments=[payment(1), payment(1), payment(2, is_credit=None)]
    )
    counts_df = JOBS["warehouse_catch_up"](spark, data_dir)
    assert count_scans("/stg_payments/", computed) == 3
    assert counts_df.collect() == [("payments", 20220103, 3, 2, 2, 1)]


def test_streamed_facts_are_aggregated_in_one_scan(spark, tmp_path, computed):
    # A synthetic payment delivered twice.
    totals_df = JOBS["stream_star_load"](
        spark, write_dataset(tmp_path, stg_payments=[payment(1), payment(1)])
    )
    assert totals_df.select("facts", "distinct_keys", "amount").collect() == [
        (2, 2, 20)
    ]
    assert count_scans("/fact_payments/", computed) == 1


def test_chargeback_match_scans_payments_once_for_keys_and_once_to_match(
    spark, tmp_path, computed
):
    # The synthetic rows share a load timestamp so that they arrive in the same batch.
    dispute = chargeback(7, loaded_at=payment(1)["loaded_at"])
    data_dir = write_dataset(
        tmp_path, stg_payments=[payment(1)], stg_chargebacks=[dispute]
    )
    with settings(spark, LARGE_TABLE_CONF):
        matched_df = JOBS["stream_chargeback_match"](spark, data_dir)
    assert matched_df.select("chargebacks_id", "payment_id").collect() == [(7, 1)]
    assert count_scans("table=waiting_payments", computed) == 2


def test_timeline_avoids_redundant_scans_and_shuffles(spark, explain, written):
    df = materialize(
        spark.range(9).selectExpr(
            "double(id % 3) AS k", "id < 4 AS asks", "id", "id AS at"
        ),
        "rows",
    )
    with settings(spark, LARGE_TABLE_CONF):
        find_partners_in_window(df, ["k"], 4)
        _, spans_df, timeline_df, *_ = written
        assert explain(spans_df).count("Exchange") == 2
        assert explain(timeline_df).count("FileScan") == 2
        assert 0 < max_method_code_size(explain(timeline_df, "codegen")) <= 8000


@pytest.mark.parametrize(
    "name", ["star_summary", "unusual_payment_scores", "ticket_size_by_method"]
)
def test_broadcast_joins_stay_within_jit_limit(spark, small_dir, explain, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_method_code_size(explain(JOBS[name](spark, small_dir), "codegen"))
            <= 8000
        )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_load_scans_stay_within_jit_limit(spark, small_dir, explain, feed):
    staged_df = Dataset(spark, small_dir).staging[feed]
    with settings(spark, LARGE_TABLE_CONF):
        numbered_df = number_rows(filter_loadable(staged_df, feed), "key").rows
        slice_exprs = {feed: F.when(is_loadable(feed), row_slice_id(staged_df, 8))}
        sliced_df = observed_members({feed: staged_df}, DIMENSIONS, slice_exprs)
        for df in (
            rejects(staged_df, feed),
            observed_members({feed: staged_df}, DIMENSIONS),
            sliced_df,
            numbered_df,
        ):
            assert max_method_code_size(explain(df, "codegen")) <= 8000


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_lines_are_split_once_despite_downstream_filters(
    spark, small_dir, explain, feed
):
    with settings(spark, LARGE_TABLE_CONF):
        df = filter_well_formed(
            parse_lines(Dataset(spark, small_dir).table("landed_lines"), feed)
        ).where("amount > 0")
        assert explain(df).count("split(") == 1
        assert 0 < max_method_code_size(explain(df, "codegen")) <= 8000


def test_skew_aware_join_splits_skewed_partition_between_aggregations(spark, explain):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    df = spark.range(0, 90_000, numPartitions=8)
    df = df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS note")
    with settings(spark, skew_conf):
        joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"])
        result_df = joined_df.distinct().selectExpr("count(*)", "max(count)")
        assert result_df.collect() == [(90_000, 30_000)]
        assert "skew=true" in explain(result_df)


def test_fact_build_shuffles_once_and_broadcasts_only_date_dimension(
    spark, small_dir, explain
):
    dataset = Dataset(spark, small_dir)
    with settings(spark, LARGE_TABLE_CONF):
        numbered_df = number_rows(dataset.chargebacks, "key").rows
        assert re.findall(r"Exchange (\w+)", explain(numbered_df)) == [
            "hashpartitioning"
        ]
        plan = explain(
            with_date_keys(numbered_df, CHARGEBACKS, dataset.table("stored_dates"))
        )
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 3


@pytest.mark.parametrize("name", ["top_customers", "audit_sample"])
def test_top_k_limit_is_applied_before_shuffle(spark, small_dir, explain, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", explain(JOBS[name](spark, small_dir))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, explain):
    plan = explain(JOBS["daily_volume_forecast"](spark, small_dir), "formatted")
    assert "In(currency_code, [ARS,BRL,UYP])" in plan
    assert "ReadSchema: struct<currency_code:string,payment_date:bigint>" in plan
