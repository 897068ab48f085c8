"""Test nearest-neighbour search and vector clustering against brute-force cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallystar.llm.cluster_tree import ClusterTree
from tallystar.llm.link_audit import sample_ground_truth
from tallystar.llm.multi_index import (
    SearchConfig,
    cells_by_distance,
    find_nearest_neighbours,
)
from tallystar.llm.queries import nearest_vectors, similar_vector_groups
from tallystar.llm.shard_graph import robust_prune
from tallystar.llm.similar_vectors import GraphConfig, group_similar_vectors
from tallystar.llm.tables import read_table
from tallystar.llm.vectors import as_vectors
from tallystar.sources.frames import local_frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    cosine_similarity_matrix,
    embeddings,
    reference_connected_components,
    with_conflicting_columns,
)

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def compute_recall(rows: list, similarities: np.ndarray, query_ids: range) -> float:
    assert sorted((row.query_id, row.rank) for row in rows) == [
        (i, rank) for i in query_ids for rank in range(1, 6)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [similarities[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    return np.mean(
        [row.vec_id in np.argsort(-similarities[row.query_id])[:5] for row in rows]
    )


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    adjacency = cosine_similarity_matrix(vectors) >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def load_sample_vectors(spark, data_dir: str) -> np.ndarray:
    return np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, data_dir, "embeddings").collect())
        ]
    )


def test_cells_are_ordered_by_summed_distance():
    first_dists = np.random.default_rng(1).random(7)
    second_dists = np.random.default_rng(2).random(5)
    assert (
        list(cells_by_distance(first_dists, second_dists))
        == np.argsort(np.add.outer(first_dists, second_dists).ravel()).tolist()
    )


def test_nearest_neighbour_recall_on_sample_embeddings(spark, small_dir):
    similarities = cosine_similarity_matrix(load_sample_vectors(spark, small_dir))
    assert (
        compute_recall(
            nearest_vectors(spark, small_dir).collect(),
            similarities,
            range(0, len(similarities), 50),
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_candidates_even_for_unaudited_queries(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(60, 15))[rng.integers(60, size=3000)]
        + rng.normal(size=(3000, 15)) * 0.2
    )
    df = with_conflicting_columns(embeddings(spark, vectors))
    result = find_nearest_neighbours(
        df,
        df.filter("vec_id % 5 = 0"),
        search=SearchConfig(audit_queries=80, shard_rows=64),
    )
    assert (
        compute_recall(
            result.rows.collect(), cosine_similarity_matrix(vectors), range(0, 3000, 5)
        )
        >= 0.9
    )
    assert result.entries < 300 and result.recall >= 0.98


def test_search_handles_ties_edge_case_vectors_and_few_candidates(spark):
    df = embeddings(
        spark,
        [[1.0, 0.0], [3e200, 0.0], [1e-200], [1.0, 0.0], [0.0, 1.0], *INVALID_VECTORS],
    )
    neighbours_df = find_nearest_neighbours(
        df.union(df), df.filter("vec_id = 3 OR vec_id > 4")
    ).rows
    assert sorted(neighbours_df.collect()) == [
        (3, 1, 0, 1.0),
        (3, 2, 1, 1.0),
        (3, 3, 2, 1.0),
        (3, 4, 4, 0.0),
    ]


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[1.0]]])
def test_handles_fewer_than_two_valid_vectors(spark, vectors):
    df = embeddings(spark, vectors)
    assert find_nearest_neighbours(df, df).rows.collect() == []
    assert sorted(group_similar_vectors(df).rows.collect()) == [
        (i, 0, i, True) for i in range(len(vectors))
    ]


def test_pruning_keeps_one_edge_per_direction():
    angles = np.array([0, 0.1, 0.2, 0.3, -0.15, -0.25])
    sources, targets = robust_prune(
        np.column_stack([np.cos(angles), np.sin(angles)]), degree=4, alpha=1.2, seed=0
    )
    assert targets[sources == 0].tolist() == [1, 4]


def test_sample_embedding_groups_match_brute_force(spark, small_dir):
    expected = brute_force_clusters(load_sample_vectors(spark, small_dir))
    assert_same_rows(similar_vector_groups(spark, small_dir).collect(), expected)


def generate_clustered_vectors() -> np.ndarray:
    """Generate noise, pairs above and below the threshold, a partly connected cluster, duplicates and a chain."""
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(1200, 32))
    angles = np.arange(12)[:, None] * 0.25
    pairs = noise[:300] + rng.normal(size=(300, 32)) * 0.32
    cluster = noise[300] + rng.normal(size=(700, 32)) * 0.22
    return np.vstack(
        [
            noise,
            pairs,
            cluster,
            cluster[:50],
            noise[301] * np.cos(angles) + noise[302] * np.sin(angles),
        ]
    )


def test_finds_known_links_across_many_shards(spark):
    vectors = generate_clustered_vectors()
    result = group_similar_vectors(
        with_conflicting_columns(embeddings(spark, vectors)),
        graph=GraphConfig(shard_rows=150),
    )
    assert_same_rows(result.rows.collect(), brute_force_clusters(vectors))
    assert result.recall == 1


def test_multilevel_tree_bounds_cluster_size(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 32))
    tree = ClusterTree(
        as_vectors(embeddings(spark, vectors)),
        32,
        cluster_rows=60,
        branches=12,
        sample_rows=500,
    )
    narrow_routes, wide_routes = (
        sorted(tree.route(0.3, reach).select("id", "clusters").collect())
        for reach in (1, 3)
    )
    primary_clusters = [row.clusters[:2] for row in narrow_routes]
    sizes = np.unique(primary_clusters, return_counts=True)[1]
    assert (
        tree.levels == 2
        and sizes.sum() == 6000
        and len(sizes) >= 100
        and sizes.max() <= 120
    )
    assert np.mean([len(row.clusters) for row in narrow_routes]) < len(sizes) / 10
    assert [row.clusters[:2] for row in wide_routes] == primary_clusters
    assert all(
        set(narrow.clusters) <= set(wide.clusters)
        for narrow, wide in zip(narrow_routes, wide_routes, strict=True)
    )


def test_failed_recall_audit_widens_search(spark):
    vectors = generate_clustered_vectors()[:1500]
    narrow_config = GraphConfig(
        degree=2,
        beam=1,
        reach=0,
        shard_rows=40,
        max_clusters=8,
        audit_rows=1500,
        recall=1,
    )
    result = group_similar_vectors(embeddings(spark, vectors), graph=narrow_config)
    assert_same_rows(result.rows.collect(), brute_force_clusters(vectors))


def generate_near_threshold_pairs(
    rng: np.random.Generator, num_pairs: int
) -> np.ndarray:
    """Generate isolated vector pairs with a cosine similarity of 0.951."""
    base, orthogonal = np.linalg.qr(rng.normal(size=(num_pairs, 32, 2)))[0].transpose(
        2, 0, 1
    )
    return np.vstack([base, 0.951 * base + math.sqrt(1 - 0.951**2) * orthogonal])


def test_audit_detects_missed_pairs_despite_dense_cluster(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [generate_near_threshold_pairs(rng, 600), 1 + rng.normal(size=(400, 32)) * 1e-9]
    )
    result = group_similar_vectors(
        embeddings(spark, vectors), graph=GraphConfig(reach=0, shard_rows=40)
    )
    assert_same_rows(result.rows.collect(), brute_force_clusters(vectors))


def test_audit_keeps_sampling_to_find_rare_links(spark):
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [generate_near_threshold_pairs(rng, 10), rng.normal(size=(2000, 32))]
    )
    nodes_df = as_vectors(embeddings(spark, vectors)).selectExpr("*", "1L AS copies")
    assert sorted(
        sample_ground_truth(nodes_df, 32, 0.95, wanted=50, seed=1).collect()
    ) == [(i, 1, False) for i in range(20)]


def test_link_counts_are_symmetric(spark):
    vectors = generate_near_threshold_pairs(np.random.default_rng(6), 600)
    result = group_similar_vectors(
        embeddings(spark, vectors), graph=GraphConfig(reach=1, shard_rows=20, recall=0)
    )
    link_counts = [row.n_links for row in sorted(result.rows.collect())]
    assert link_counts[:600] == link_counts[600:] and max(link_counts) == 1


def test_links_duplicate_rows_but_not_null_ids(spark):
    rows = [
        (7, [1.0, 0.0]),
        (7, [1.0, 0.0]),
        (5, [2.0]),
        (None, [1.0, 0.0]),
        (6, [0.0, 0.0]),
        (4, [0.0, 0.0]),
    ]
    grouped_df = group_similar_vectors(
        local_frame(spark, rows, "vec_id long, embedding array<float>")
    ).rows
    expected = [(7, 2, 5, False)] * 2 + [
        (5, 2, 5, True),
        (None, 0, None, True),
        (6, 0, 6, True),
        (4, 0, 4, True),
    ]
    assert_same_rows(grouped_df.collect(), expected)
