"""Test near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallystar.llm.components import find_connected_components
from tallystar.llm.forest import MAX_DEPTH, LshForestConfig, parities, minhash_signature
from tallystar.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    shingle_sets,
)
from tallystar.llm.queries import near_duplicate_groups
from tallystar.llm.tables import filter_by_ids, read_table
from tallystar.sources.frames import local_frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)


def brute_force_clusters(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in reference_connected_components(shingles, edges).items()
    ]


def test_sample_corpus_clusters_match_brute_force(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        near_duplicate_groups(spark, medium_dir).collect(),
        brute_force_clusters(texts, 2),
    )


def test_dense_cluster_transitive_chain_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    base_words = generate_words(rng, 100)
    chain_words = [f"w{i}" for i in range(400)]
    variants = [
        [word if rng.random() > 0.05 else f"x{rng.random()}" for word in base_words]
        for _ in range(250)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    boundary_texts = ["a b c d e", "A B c d e f", "p q r s", "p q r s t"]
    texts = [
        *map(" ".join, variants + chain),
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é 💳 é\x00",
    ]
    clusters_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, texts)),
        2,
        forest=LshForestConfig(region_size=16),
    )
    assert_same_rows(
        clusters_df.collect(), brute_force_clusters(dict(enumerate(texts)), 2)
    )


def test_deduplication_handles_duplicate_and_null_ids(spark):
    docs = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "A b"),
        (3, "c d"),
        (3, "e f"),
        (4, "e f"),
        (None, "a b"),
    ]
    docs = local_frame(
        spark, [*docs, (None, "a b"), (5, None), (6, None)], "doc_id long, text string"
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert deduplicated_df.columns == with_conflicting_columns(docs).columns
    expected = [
        (1, "a b"),
        (3, "c d"),
        (None, "a b"),
        (None, "a b"),
        (5, None),
        (6, None),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_signatures_approximate_jaccard_similarity():
    words = [f"w{i}" for i in range(3000)]
    multipliers = LshForestConfig().multipliers()
    doc_shingles = shingle_sets(
        pa.array([" ".join(words[:2700]), " ".join(words[300:])]), 1
    )
    first, second = (
        np.frombuffer(minhash_signature(shingles, multipliers), np.uint8)
        for shingles in doc_shingles
    )
    assert (first == second).mean() == pytest.approx(0.8, abs=0.07)


def test_only_oversized_regions_are_split(spark):
    paths = [
        b"aaaaaaa",
        b"aaaaazz",
        b"bbbbbaa",
        b"bbbbbab",
        b"bbbbbca",
        b"bbbbbcb",
        b"bbbbbda",
        b"cccccca",
    ]
    assert {len(path) for path in paths} == {MAX_DEPTH}
    signatures_df = local_frame(spark, enumerate(paths), "node long, signature binary")
    regions = LshForestConfig(trees=1, region_size=2).regions(signatures_df).collect()
    members = {
        frozenset(row.node for row in regions if row.region == other.region)
        for other in regions
    }
    assert members == {frozenset({0, 1}), frozenset({2, 3}), frozenset({4, 5})}


def test_connected_components_match_reference_across_multiple_tasks(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300, 600)) for _ in range(330)]
    components_df = find_connected_components(
        local_frame(spark, edges, "a long, b long"), links_per_task=100
    )
    assert dict(components_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("limit", [0, 10])
def test_filter_by_ids_returns_same_rows_with_and_without_broadcast(spark, limit):
    assert sorted(
        filter_by_ids(spark.range(4), spark.range(2), "left_anti", limit).collect()
    ) == [(2,), (3,)]


def test_parity_distance_is_lower_bound_on_symmetric_difference():
    shingles = np.random.default_rng(1).integers(2**64, size=3000, dtype=np.uint64)
    first, second = (
        np.frombuffer(parities(subset), np.uint8)
        for subset in (shingles[:2700], shingles[300:])
    )
    assert 550 < np.bitwise_count(first ^ second).sum() <= 600
