"""Test key-based row filtering and the deduplication built on it. All rows are synthetic."""

from __future__ import annotations

import pytest

from tallystar.operators import sieve
from tallystar.session import settings
from tallystar.streaming.payments import stream_deduplicate_payments
from tests.comparing import assert_matches_definition, assert_same_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    ("limit", "blocks", "most"), [("10m", 1, 300), ("-1", 1000, 310), ("-1", 1, 3000)]
)
def test_key_filter_preserves_rows_even_when_bloom_filter_is_saturated(
    spark, monkeypatch, limit, blocks, most
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)
    df = spark.range(3000).selectExpr("nullif(id, 0) AS key", "id AS block")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        key_filter = sieve.KeyFilter(df.filter("block % 10 = 0").select("key"))
        candidates, unmatched = (
            split_df.collect() for split_df in key_filter.split(df)
        )
        assert_same_rows(
            key_filter.without(df).collect(), df.filter("block % 10 <> 0").collect()
        )
    assert_same_rows(candidates + unmatched, df.collect())
    assert all(row.block % 10 for row in unmatched) and len(candidates) <= most


def test_stream_deduplication_uses_no_state_store(spark, awkward_dir, tmp_path):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        deduplicated_df = stream_deduplicate_payments(spark, awkward_dir, tmp_path)
    assert_matches_definition(
        deduplicated_df, awkward_dir, "stream_deduplicate_payments"
    )
    (checkpoint,) = (tmp_path / "_checkpoints").iterdir()
    assert not (checkpoint / "state").exists()
