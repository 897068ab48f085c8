"""Group near-duplicate embeddings by cosine similarity using a robust-pruned proximity graph."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import to_list_array
from tallystar.llm.cluster_tree import OVERLAP, ClusterTree
from tallystar.llm.components import local_components, find_connected_components
from tallystar.llm.link_audit import (
    ROUNDING_TOLERANCE,
    compute_recall,
    sample_ground_truth,
    verify_candidate_pairs,
)
from tallystar.llm.shard_graph import ShardGraph, robust_prune
from tallystar.llm.vectors import (
    as_vectors,
    get_count_and_dimension,
    is_valid_vector,
    to_matrix,
    to_unit_vectors,
    query_shards,
)
from tallystar.operators.joins import skew_aware_join
from tallystar.sources.scratch import materialize

#: Multiplier on the squared search radius, because near misses often lead to further links.
_SEARCH_GROWTH_FACTOR = 1.5
_QUERY_BATCH_SIZE = 64
_COMPARISON_BATCH_SIZE = 512
_SHARD_COLUMNS = (
    "id",
    "vector",
    "copies",
    "clusters",
    "cluster",
    "shiftleft(part, 40) + cluster AS shard",
)
_HOME_PARTITION_SQL = "pmod(xxhash64(id, cluster), parts)"
_LINK_COUNTS_SCHEMA = "id long, links long, root long"


@dataclass(frozen=True)
class GraphConfig:
    """Settings for graph construction, search and the recall audit. They bound all collected or broadcast data."""

    #: Maximum out-degree of a node within one shard.
    degree: int = 16
    #: Relaxation factor for robust pruning. Values above 1 retain more long-range edges.
    alpha: float = 1.2
    #: Beam width: the number of out-of-range nodes a search keeps exploring from.
    beam: int = 16
    #: A vector also probes clusters whose centroid is within this many link distances, or whose boundary is within
    #: this many standard deviations of a link's projection onto one direction.
    reach: float = 1.5
    #: Target cluster size. Clusters more than twice this size are split across multiple shards.
    shard_rows: int = 1_500
    #: Maximum clusters per level. Clusters are subdivided if more are needed, so this does not limit the total.
    max_clusters: int = 1_024
    #: Maximum sample size for fitting the top-level clusters. Every vector is still indexed and used as a query.
    sample_rows: int = 50_000
    #: Number of linked vectors outside dense regions to audit by brute force. If fewer exist, all are audited.
    audit_rows: int = 500
    #: Target mean link recall per audited vector. The search is widened until it is met.
    recall: float = 1.0
    seed: int = 0


class VectorGroups(NamedTuple):
    """Group assignments and the mean link recall per audited vector."""

    rows: DataFrame
    recall: float


def group_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.95, graph: GraphConfig = GraphConfig()
) -> VectorGroups:
    """Group similar embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if the search finds them to have a double-precision cosine similarity of at least
    ``threshold``. ``n_links`` counts the other rows linked to a row. ``component_id`` is the smallest id in the
    connected component, and ``kept`` flags that id.

    Identical vectors are deduplicated first. Each vector is assigned to its two nearest clusters (its home
    clusters), a robust-pruned graph is built per shard, and the vector's edges from both are merged. Each vector
    then searches the graphs of its home shards and is compared by brute force with other nearby shards. A link
    counts for both endpoints, whichever found it. Tasks verify and count links locally and return only a spanning
    forest, so large groups of near-duplicates are never materialized as a table of pairs.

    Recall is audited against brute force, separately for dense regions and for other linked vectors. While it is
    below target, shards are compared exhaustively with a growing probe radius, up to the full link distance, where
    the search is exact. Below that radius, a link between two vectors outside the audit sample may be missed.

    Null vectors, zero vectors and vectors with null or non-finite elements have no links. Rows with a null id have
    no links or component and are kept. Shorter vectors are zero-padded. Duplicate rows link to each other, and
    distinct vectors sharing an id have their links combined. Other columns are ignored. Empty input yields no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is above 0 and at most 1")
    vectors = as_vectors(embeddings).withColumn(
        "digest", F.when(is_valid_vector(), F.expr("unhex(md5(to_json(vector)))"))
    )
    by_vector = vectors.filter("digest IS NOT NULL").groupBy("digest", "vector")
    nodes = materialize(
        by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies")), "nodes"
    )
    num_nodes, dimension = get_count_and_dimension(nodes)
    node_groups = nodes.selectExpr("digest", "0L AS n_links", "id AS component")
    recall = 1.0
    if num_nodes:
        link_counts, recall = _search_with_recall_audit(
            nodes.drop("digest"), dimension, threshold, graph
        )
        components = find_connected_components(
            link_counts.selectExpr("id AS a", "root AS b")
        ).toDF("id", "component")
        node_groups = (
            nodes.join(
                link_counts.groupBy("id").agg(F.sum("links").alias("links")),
                "id",
                "left",
            )
            .join(components, "id", "left")
            .selectExpr(
                "digest",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(component, id) AS component",
            )
        )
    grouped = skew_aware_join(
        vectors.select("id", "digest"), node_groups, ["digest"]
    ).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
    )
    return VectorGroups(
        grouped.withColumn("kept", F.expr("vec_id <=> component_id")), recall
    )


def _search_with_recall_audit(
    nodes: DataFrame, dimension: int, threshold: float, graph: GraphConfig
) -> tuple[DataFrame, float]:
    """Return rows of ``id``, partial ``links`` count and connected ``root``, along with the audited recall."""
    tree = ClusterTree(
        nodes,
        dimension,
        graph.shard_rows,
        graph.max_clusters,
        graph.sample_rows,
        graph.seed,
    )
    max_distance = (2 - 2 * (threshold - ROUNDING_TOLERANCE)) ** 0.5
    reach = graph.reach
    routed = tree.route(max_distance, reach)
    num_shards = F.expr(f"ceil(count(*) / {2 * graph.shard_rows}) AS parts")
    shard_counts = materialize(
        _explode_clusters(routed).filter("at_home").groupBy("cluster").agg(num_shards),
        "clusters",
    )
    members, probes = _assign_shards(routed, shard_counts)
    members, beam = _build_graph(members, dimension, graph), graph.beam
    ground_truth = sample_ground_truth(
        nodes, dimension, threshold, graph.audit_rows, graph.seed + 1
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, dimension=dimension, threshold=threshold, beam=beam)

    compare = partial(_count_links, dimension=dimension, threshold=threshold)
    while True:
        intra_shard = members.groupBy("shard").applyInArrow(search, _LINK_COUNTS_SCHEMA)
        cross_shard = query_shards(
            members.drop("edges"),
            probes,
            compare,
            _LINK_COUNTS_SCHEMA,
            4 * graph.shard_rows,
        )
        link_counts = materialize(intra_shard.union(cross_shard), "found")
        recall = compute_recall(link_counts, ground_truth)
        is_exact = beam is None and reach >= dimension**0.5
        if recall >= graph.recall or is_exact:
            return link_counts, recall
        beam, reach = None, max(1.5 * reach, 1.5)
        members, probes = _assign_shards(tree.route(max_distance, reach), shard_counts)


def _explode_clusters(routed: DataFrame) -> DataFrame:
    """Explode to one row per node and probed ``cluster``, flagging home clusters with ``at_home``."""
    exploded = routed.selectExpr("*", "posexplode(clusters) AS (place, cluster)")
    return exploded.withColumn("at_home", F.col("place") < OVERLAP)


def _assign_shards(
    routed: DataFrame, shard_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members and non-member probes of each ``shard``, given the shard count (``parts``) per ``cluster``."""
    node_clusters = skew_aware_join(
        _explode_clusters(routed), shard_counts, ["cluster"], "inner"
    )
    members = node_clusters.filter("at_home").withColumn(
        "part", F.expr(_HOME_PARTITION_SQL)
    )
    probes = node_clusters.withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
    return members.selectExpr(*_SHARD_COLUMNS), probes.filter(
        f"NOT at_home OR part <> {_HOME_PARTITION_SQL}"
    ).selectExpr(*_SHARD_COLUMNS)


def _build_graph(members: DataFrame, dimension: int, graph: GraphConfig) -> DataFrame:
    """Build a graph per ``shard`` and add each member's ``edges``, merged across all of its shards."""

    def prune_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        unit_vectors = to_unit_vectors(to_matrix(shard["vector"], dimension))
        sources, targets = robust_prune(
            unit_vectors, graph.degree, graph.alpha, graph.seed
        )
        return pa.table(
            {
                "id": ids,
                "edges": to_list_array(
                    ids[targets], np.bincount(sources, minlength=len(ids))
                ),
            }
        )

    shard_edges = (
        members.select("shard", "id", "vector")
        .groupBy("shard")
        .applyInArrow(prune_shard, "id long, edges array<long>")
    )
    merged_edges = shard_edges.groupBy("id").agg(
        F.expr("array_distinct(flatten(collect_list(edges))) AS edges")
    )
    return materialize(members.join(merged_edges, "id"), "graph")


def _search_shard(
    members: pa.Table, *, dimension: int, threshold: float, beam: int | None
) -> pa.Table:
    """Count intra-shard links found by graph search from either endpoint, or by brute force if ``beam`` is None."""
    members, found = members.sort_by("id"), None
    if beam is not None:
        unit_vectors = to_unit_vectors(to_matrix(members["vector"], dimension))
        graph = _extract_shard_graph(members, unit_vectors)
        min_cosine = 1 - _SEARCH_GROWTH_FACTOR * (1 - threshold) - ROUNDING_TOLERANCE
        batches = np.array_split(
            np.arange(len(unit_vectors)), len(unit_vectors) // _QUERY_BATCH_SIZE + 1
        )
        found = np.vstack(
            [
                graph.within(unit_vectors[batch], batch, min_cosine, beam)
                for batch in batches
            ]
        )
        found = found | found.T
    return _count_links(
        members, members, dimension=dimension, threshold=threshold, found=found
    )


def _count_links(
    members: pa.Table,
    askers: pa.Table,
    *,
    dimension: int,
    threshold: float,
    found: np.ndarray | None = None,
) -> pa.Table:
    """Verify all query-member pairs, or only those in the ``found`` mask, and count each link for both endpoints."""
    ids = members["id"].to_numpy()
    query_ids = askers["id"].to_numpy()
    link_counts = np.zeros_like(ids)
    query_link_counts = np.zeros_like(query_ids)
    nodes = roots = np.empty(0, np.int64)
    if len(members) and len(askers):
        members, matrix = members.drop_columns("vector").combine_chunks(), to_matrix(
            members["vector"], dimension
        )
        unit_vectors = to_unit_vectors(matrix)
        for start in range(0, len(askers), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            queries = to_matrix(askers["vector"][batch], dimension)
            candidates = (
                to_unit_vectors(queries) @ unit_vectors.T
                >= threshold - ROUNDING_TOLERANCE
                if found is None
                else found[batch]
            )
            rows, columns, is_linked = verify_candidate_pairs(
                queries, matrix, candidates, threshold
            )
            if is_linked.any():
                left = askers[batch].take(rows)
                right = members.take(columns)
                is_linked &= _pair_ownership_mask(left, right)
                query_link_counts[start + rows] = is_linked @ right["copies"].to_numpy()
                link_counts[columns] += left["copies"].to_numpy() @ is_linked
                src, dst = np.nonzero(is_linked)
                src = query_ids[start + rows[src]]
                dst = ids[columns[dst]]
                nodes, roots = local_components(
                    np.append(nodes, src), np.append(roots, dst)
                )
    ids = np.append(ids, query_ids)
    link_counts = np.append(link_counts, query_link_counts)
    linked_ids = ids[link_counts > 0]
    return pa.table(
        {
            "id": np.append(linked_ids, nodes),
            "links": np.append(link_counts[link_counts > 0], np.zeros_like(nodes)),
            "root": np.append(linked_ids, roots),
        }
    )


def _pair_ownership_mask(askers: pa.Table, members: pa.Table) -> np.ndarray:
    """Return a mask of the query-member pairs owned by this cluster, so that each pair is counted once.

    A pair compared in several clusters belongs to the one with the lowest id. If that is a home cluster of both
    nodes, the node with the smaller id acts as the query.
    """
    cluster = members["cluster"][0].as_py()
    ids = members["id"].to_numpy()
    query_ids = askers["id"].to_numpy()[:, None]
    is_home_cluster = (_get_home_clusters(askers) == cluster).any(axis=1, keepdims=True)
    owned_elsewhere = (
        _probes_lower_cluster(cluster, askers, members)
        | _probes_lower_cluster(cluster, members, askers).T
    )
    return (
        np.where(is_home_cluster, query_ids < ids, query_ids != ids) & ~owned_elsewhere
    )


def _probes_lower_cluster(
    cluster: int, queries: pa.Table, targets: pa.Table
) -> np.ndarray:
    """Return whether each query probes a home cluster of each target with an id lower than ``cluster``."""
    home_clusters, home_indices = np.unique(
        _get_home_clusters(targets), return_inverse=True
    )
    probe_lists = queries["clusters"].combine_chunks()
    query_rows = pc.list_parent_indices(probe_lists).to_numpy()
    probed_clusters = probe_lists.flatten().to_numpy()
    is_lower = (probed_clusters < cluster) & np.isin(probed_clusters, home_clusters)
    probe_mask = np.zeros((len(queries), len(home_clusters)), bool)
    probe_mask[
        query_rows[is_lower], np.searchsorted(home_clusters, probed_clusters[is_lower])
    ] = True
    return probe_mask[:, home_indices.reshape(len(targets), -1).T].any(axis=1)


def _get_home_clusters(nodes: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(pc.list_slice(nodes["clusters"], 0, OVERLAP))
        .to_numpy()
        .reshape(len(nodes), -1)
    )


def _find_member_indices(ids: pa.ChunkedArray, members: pa.Table) -> np.ndarray:
    """Return the row index of each id in ``members``, or -1 if it is absent."""
    return (
        pc.index_in(ids, members["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _extract_shard_graph(members: pa.Table, unit_vectors: np.ndarray) -> ShardGraph:
    """Return the subgraph of the merged graph induced by one shard's members."""
    sources = np.repeat(
        np.arange(len(members)), pc.list_value_length(members["edges"]).to_numpy()
    )
    targets = _find_member_indices(pc.list_flatten(members["edges"]), members)
    return ShardGraph(unit_vectors, sources[targets >= 0], targets[targets >= 0])
