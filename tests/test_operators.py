"""Test the core operators against brute-force reference results."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallystar import PAYMENTS
from tallystar.operators import keys
from tallystar.operators.bloom import BloomTable
from tallystar.operators.components import connected_components
from tallystar.operators.constraints import (
    find_orphan_keys,
    find_primary_key_violations,
)
from tallystar.operators.joins import skew_aware_join
from tallystar.operators.nearby import find_partners_in_window
from tallystar.operators.parsing import parse_lines
from tallystar.operators.quantiles import discrete_percentiles, number_percentiles
from tallystar.operators.running import Ordering, integer_blocks, number_blocks
from tallystar.session import MAX_GROUP_ROWS, settings
from tallystar.sources.frames import local_frame
from tests.comparing import assert_same_rows, assert_consecutive_keys


@pytest.fixture
def rows_with_copies(spark, monkeypatch):
    """Return 3,000 rows spanning many buckets. A third are duplicates of one row, and some are entirely null."""
    monkeypatch.setattr(keys, "BUCKET_ROWS", 100)
    name_expr = "CASE WHEN id % 3 = 0 THEN 'copy' WHEN id % 100 <> 1 THEN string(id % 900) END AS name"
    return (
        spark.range(3000)
        .selectExpr(name_expr)
        .selectExpr("name", "IF(name < '5', double('nan'), NULL) AS amount")
    )


def test_keys_are_consecutive_and_all_rows_are_preserved(rows_with_copies):
    numbered_df, count = keys.number_rows(rows_with_copies, "key", after=2**40)
    assert count == 3000
    assert_consecutive_keys([row.key for row in numbered_df.collect()], after=2**40)
    assert_same_rows(numbered_df.drop("key").collect(), rows_with_copies.collect())


def test_keys_are_independent_of_row_order_and_partitioning(rows_with_copies):
    shuffled_df = rows_with_copies.orderBy(F.desc("name")).repartition(7)
    expected = keys.number_rows(rows_with_copies, "key").rows.collect()
    assert_same_rows(keys.number_rows(shuffled_df, "key").rows.collect(), expected)


def test_spreading_duplicates_across_partitions_preserves_keys(rows_with_copies):
    numbered_df = keys.number_rows(rows_with_copies, "key", max_copies=30).rows
    assert_same_rows(
        numbered_df.collect(), keys.number_rows(rows_with_copies, "key").rows.collect()
    )
    counts = Counter(
        pid
        for name, pid in numbered_df.select("name", F.spark_partition_id()).collect()
        if name == "copy"
    )
    assert max(counts.values()) < 500


def test_keys_are_independent_of_bucket_count(rows_with_copies, monkeypatch):
    multi_bucket_rows = keys.number_rows(rows_with_copies, "key").rows.collect()
    monkeypatch.setattr(keys, "BUCKET_ROWS", 10_000)
    assert_same_rows(
        keys.number_rows(rows_with_copies, "key").rows.collect(), multi_bucket_rows
    )


def test_keys_follow_group_order_despite_inaccurate_size_estimates(rows_with_copies):
    df = rows_with_copies.selectExpr("*", "coalesce(length(name), 0) AS width")
    groups = keys.Groups("width", {4: 5, 3: 900, 2: 0, 1: 300, 0: 20, 9: 100})
    numbered_rows = sorted(
        keys.number_rows(df, "key", groups=groups).rows.select("key", "width").collect()
    )
    assert_consecutive_keys(row.key for row in numbered_rows)
    assert [row.width for row in numbered_rows] == sorted(
        row.width for row in df.collect()
    )


@pytest.mark.parametrize("bits", [1, 7, 12])
def test_precomputed_slice_counts_preserve_keys_at_any_granularity(
    rows_with_copies, bits
):
    df = rows_with_copies.selectExpr("*", "coalesce(length(name), 0) AS width")
    groups = keys.Groups("width", dict(df.groupBy("width").count().collect()))
    slices = keys.Slices(
        bits, df.groupBy("width", keys.row_slice_id(df, bits).alias("slice")).count()
    )
    numbered_df, count = keys.number_rows(
        df, "key", groups=groups, slices=slices, max_copies=30
    )
    assert count == 3000
    assert_same_rows(
        numbered_df.collect(), keys.number_rows(df, "key", groups=groups).rows.collect()
    )


def test_numbering_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(keys, "BUCKET_ROWS", 100)
    df = spark.range(12_000).selectExpr("id", "id % 2 AS month")
    numbered_df = keys.number_rows(
        df, "key", groups=keys.Groups("month", {0: 6000, 1: 6000})
    ).rows
    key_partitions = numbered_df.select("key", F.spark_partition_id()).collect()
    assert_consecutive_keys(key for key, _ in key_partitions)
    assert max(Counter(pid for _, pid in key_partitions).values()) < 1500


def test_skew_aware_join_matches_nulls_only_when_enabled(spark):
    df = local_frame(
        spark, [(0.0,), (-0.0,), (None,), (float("nan"),), (5.0,)], "key double"
    )
    lookup_df = local_frame(
        spark,
        [(0.0, "zero"), (None, "null"), (float("nan"), "nan")],
        "key double, name string",
    )
    assert Counter(
        row.name for row in skew_aware_join(df, lookup_df, ["key"]).collect()
    ) == {"zero": 2, "nan": 1, None: 2}
    matched = skew_aware_join(
        df, lookup_df, ["key"], "inner", nulls_match=True
    ).collect()
    assert Counter(row.name for row in matched) == {"zero": 2, "nan": 1, "null": 1}


@pytest.mark.parametrize(
    ("how", "expected"), [("left_semi", [("a", None)]), ("left_anti", [(None, "a")])]
)
def test_skew_aware_join_handles_hash_collisions(spark, how, expected):
    df = local_frame(spark, [("a", None), (None, "a")], "x string, y string")
    assert df.select(F.xxhash64("x", "y")).distinct().count() == 1
    assert (
        skew_aware_join(
            df, df.filter("x = 'a'"), ["x", "y"], how, nulls_match=True
        ).collect()
        == expected
    )


SALTING_CONF = {
    MAX_GROUP_ROWS: "500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_salts_hot_keys_and_matches_plain_join(spark, how):
    df = spark.range(0, 6000, numPartitions=16)
    df = df.selectExpr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key")
    lookup_df = local_frame(
        spark,
        [(0, "hot"), (0, "twice"), (2, "rare"), (None, "none")],
        "key bigint, name string",
    )
    with settings(spark, SALTING_CONF):
        joined = (
            skew_aware_join(df, lookup_df, ["key"], how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [row[:-1] for row in joined], df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row.task for row in joined).values()) < len(joined) / 3


def test_skew_aware_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_aware_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


ORDERING_CASES = {
    "bigint": (
        [-(2**63), -(2**42), -1, 0, 1, 2**21 - 1, 2**21, 2**42 + 5, 2**63 - 1],
        integer_blocks,
    ),
    "double": (
        [-1e300, -2.5, -1e-300, 0.0, 5e-324, 1.0, 1 + 1e-15, 1.000001, 1.01, 1e300],
        number_blocks,
    ),
}


@pytest.mark.parametrize(
    ("order_type", "fold", "before", "descending"),
    [
        ("bigint", sum, False, False),
        ("bigint", max, True, True),
        ("double", sum, True, False),
        ("double", min, False, True),
    ],
)
def test_blockwise_running_aggregate_matches_sequential_loop(
    spark, order_type, fold, before, descending
):
    positions, blocks = ORDERING_CASES[order_type]
    random_choice = random.Random(1).choice
    rows = [
        (group, position, random_choice([None, *range(-3, 4)]))
        for group in ("a", None)
        for position in positions
    ]
    expected = []
    for group in ("a", None):
        sorted_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda row: row[1],
            reverse=descending,
        )
        for index, row in enumerate(sorted_rows):
            window_values = [
                value
                for *_, value in sorted_rows[: index + (not before)]
                if value is not None
            ]
            expected.append((*row, fold(window_values) if window_values else None))

    ordering = Ordering(["team"], ["position"], blocks("position"), descending)
    df = local_frame(spark, rows, f"team string, position {order_type}, value bigint")
    assert_same_rows(
        ordering.running(df, "so_far", fold.__name__, F.col("value"), before).collect(),
        expected,
    )


@pytest.mark.parametrize("max_group_rows", ["1000000", "5"])
def test_percentiles_match_nearest_rank_values(spark, max_group_rows):
    rng = random.Random(1)
    groups = {
        "spread": [
            rng.choice([-1, 0, 1]) * rng.lognormvariate(0, 20) for _ in range(500)
        ],
        "one band": [1 + rng.random() / 1000 for _ in range(300)],
        "copies": [7.0] * 200 + [6.999, 7.001],
        None: [2.5],
    }
    percents = {f"p{percent}": percent for percent in (0, 1, 33, 50, 99, 100)}
    expected = [
        (
            team,
            len(values),
            *(
                sorted(values)[max(-(-len(values) * p // 100), 1) - 1]
                for p in percents.values()
            ),
        )
        for team, values in groups.items()
    ]
    df = local_frame(
        spark,
        [(team, value) for team in groups for value in groups[team]],
        "team string, value double",
    )
    with settings(spark, {MAX_GROUP_ROWS: max_group_rows}):
        for compute_percentiles in (number_percentiles, discrete_percentiles):
            assert_same_rows(
                compute_percentiles(df, ["team"], "value", percents).collect(), expected
            )


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1300))]
    edges += [(2000, 2001), (2001, 2000), (2000, 2001), (3000, 3000), (None, 4000)]
    members: dict[int, list[int]] = {}
    for node, component in connected_components(
        local_frame(spark, edges, "a int, b int")
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(200)),
        list(range(1000, 1300)),
        [2000, 2001],
    ]


@pytest.mark.parametrize("value", ["id", "xxhash64(id)", "shiftleft(id, 32)"])
def test_bloom_table_has_no_false_negatives_and_is_compact(spark, value):
    df = spark.range(100_000).selectExpr(f"{value} AS value", "id < 50000 AS known")
    bloom = BloomTable.of(df.filter("known"), "value")
    positive_counts = dict(
        bloom.screen(df, "value", "maybe")
        .groupBy("known")
        .agg(F.count_if("maybe"))
        .collect()
    )
    assert positive_counts[True] == 50_000
    assert positive_counts[False] < 50
    assert bloom.blocks * 32 < 50_000 * 4


def test_key_checks_return_primary_and_foreign_key_violations(spark):
    df = local_frame(spark, [(1,), (2,), (2,), (3,), (None,)], "key bigint")
    assert_same_rows(
        find_primary_key_violations(df, "key").collect(), [(2, 2), (None, 1)]
    )
    dimension_df = local_frame(spark, [(1,), (1,), (None,)], "id bigint")
    assert_same_rows(
        find_orphan_keys(df, "key", dimension_df).collect(), [(2, 2), (3, 1)]
    )


def test_header_line_is_malformed_unless_feed_has_header(spark):
    lines_df = local_frame(
        spark,
        [(";".join(PAYMENTS.columns),), ("1;BRL;;;20220103;tok_a;t;f;5",)],
        "line_text string",
    )
    errors = parse_lines(lines_df, PAYMENTS).select("reason", "column_name").collect()
    assert errors == [("bad_number", "payment_id"), (None, None)]
    assert [
        row.payment_id
        for row in parse_lines(lines_df, replace(PAYMENTS, has_header=True)).collect()
    ] == [1]


@pytest.mark.parametrize("max_group_rows", ["50000", "20"])
def test_find_partners_in_window_matches_brute_force(spark, max_group_rows):
    rng, step = random.Random(5), 40_000
    rows = [
        tuple(map(rng.choice, ("aab", (True, False), range(60), range(-30, 30))))
        for _ in range(260)
    ]
    matches = {}
    for key, is_probe, probe_id, probe_ts in rows:
        in_window = [
            row
            for row in rows
            if is_probe and row[:2] == (key, False) and abs(row[3] - probe_ts) <= 4
        ]
        matches.setdefault(probe_id, []).extend(
            (partner, max(probe_ts, ts) * step) for _, _, partner, ts in in_window
        )
    expected = [
        (
            probe_id,
            min(partners)[0],
            len(dict(partners)),
            min(matched_at for _, matched_at in partners),
        )
        for probe_id, partners in matches.items()
        if partners
    ]
    df = local_frame(
        spark,
        [(*row[:3], row[3] * step) for row in rows],
        "k string, asks boolean, id long, at long",
    )
    with settings(spark, {MAX_GROUP_ROWS: max_group_rows}):
        assert_same_rows(
            find_partners_in_window(df, ["k"], 4 * step).collect(), expected
        )
