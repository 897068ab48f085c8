"""Test apportionment against a sequential reference allocation, and source mixes against their targets."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    plan_mix,
    allocate_sainte_lague,
    sample_mix,
)
from tallystar.llm.queries import TRAINING_MIX, source_mix
from tallystar.llm.words import word_count
from tallystar.sources.frames import local_frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, words_of

SCHEMA = "doc_id long, source string, tokens long"


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 60),
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 30)), max_size=6),
)
def test_sainte_lague_allocates_by_highest_quotient(seats, parties):
    expected = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            i
            for i, (votes, limit) in enumerate(parties)
            if votes and expected[i] < limit
        ]:
            expected[
                max(
                    eligible, key=lambda i: Fraction(parties[i][0], 2 * expected[i] + 1)
                )
            ] += 1
    assert (
        allocate_sainte_lague(seats, *np.array(parties).reshape(-1, 2).T).tolist()
        == expected
    )


def test_capped_shares_redistribute_excess():
    weights = np.array([3.0, 1, 2, 0])
    limits = np.array([10, 1000, 50, 1000])
    assert allocate_capped_shares(120, weights, limits).tolist() == [10, 60, 50, 0]
    assert allocate_capped_shares(5000, weights, limits).tolist() == [10, 1000, 50, 0]


def test_source_weights_follow_code_point_order_with_nulls_last(spark, tmp_path):
    sizes = {"Z": 100, "a": 300, "￮": 10, "\U0001f600": 290, None: 300}
    rows = [
        (None, source, "w " * 10)
        for source, size in sizes.items()
        for _ in range(size // 10)
    ]
    rows += [(1, "Z", text) for text in EDGE_CASE_TEXTS if not words_of(text)]
    local_frame(spark, rows, "doc_id long, source string, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mix_df = source_mix(spark, str(tmp_path))
    assert mix_df.columns == ["doc_id", "size", "source_size", "target", "taken"]
    # Sources 1, 3 and 4 are capped at twice their size. The other two split the rest of the 1,500-word budget evenly.
    totals = mix_df.groupBy("source_size", "target").sum("taken").collect()
    assert sorted(totals) == [
        (10, 20, 20),
        (100, 200, 200),
        (290, 580, 580),
        (300, 350, 700),
    ]


def test_sharded_skewed_source_meets_target_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs = [
        (i, rng.choice(["hot", "hot", "b", "c", "unwanted"]), rng.randrange(900))
        for i in range(3000)
    ]
    docs = with_conflicting_columns(
        local_frame(
            spark, [*docs, (1, "b", None), (2, "b", -5), (3, "c", 90_000)], SCHEMA
        )
    )
    config = MixConfig(
        {"hot": 1, "b": 2, "c": 5}, share=1.2, block_tokens=64, shard_tokens=30_000
    )
    plan_rows = plan_mix(docs, config, F.col("tokens")).collect()
    assert (
        all(0 <= row.taken <= 2 * row.size for row in plan_rows)
        and len(plan_rows) == 3003
    )
    assert sum(bool(row.size and row.taken % row.size) for row in plan_rows) < 100
    for source, target in {(row.source, row.target) for row in plan_rows}:
        assert sum(
            row.taken for row in plan_rows if row.source == source
        ) == pytest.approx(target, rel=0.002)
    assert_same_rows(
        plan_mix(docs.repartition(5), config, F.col("tokens")).collect(), plan_rows
    )


def test_sampling_depends_on_seed_and_repeats_upsampled_documents(spark):
    docs_df = local_frame(spark, [(i, "ab"[i % 2], 10) for i in range(400)], SCHEMA)
    first, second = (
        sample_mix(
            docs_df, MixConfig({"a": 1, "b": 3}, seed=seed), F.col("tokens")
        ).collect()
        for seed in (1, 2)
    )
    assert Counter(row.source for row in first) == {"a": 100, "b": 300}
    assert set(Counter(row.doc_id for row in first if row.source == "b").values()) == {
        1,
        2,
    }
    assert {row.doc_id for row in first} != {row.doc_id for row in second}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_plan_mix_handles_empty_and_null_input(spark, rows):
    docs_df = local_frame(spark, rows, "doc_id long, source string, text string")
    assert plan_mix(docs_df, TRAINING_MIX, word_count("text")).collect() == [
        (*row, 0, 0, 0, 0) for row in rows
    ]
