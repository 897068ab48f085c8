"""Hierarchical k-means with overlapping clusters, using as many levels as needed to keep clusters small.

Top-level centroids are fitted on a single sample and sent to every task. At lower levels, a task splits each cluster
using a sample of its members, and the centroids stay in a DataFrame. The number of clusters therefore scales with
the number of vectors, while each vector is compared with a bounded number of centroids at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import to_list_array, pieces, with_computed_columns
from tallystar.llm.tables import with_group_sizes
from tallystar.llm.vectors import (
    VECTOR_CHUNK_SIZE,
    collect_sample,
    k_means,
    squared_distances,
    to_matrix,
    to_unit_vectors,
    query_shards,
)
from tallystar.sources.scratch import materialize

#: Number of clusters each vector is assigned to.
OVERLAP = 2
#: Approximate number of members sampled per fitted centroid below the top level.
_SAMPLES_PER_CENTROID = 48
_QUERIES_PER_TASK = 8_192
#: Radius of a vector's dense region, in maximum edge lengths. For centroids beyond it, only boundary distance counts.
_DENSE_REGION_RADIUS = 2


class ClusterTree:
    """A tree of clusters with about ``cluster_rows`` members per leaf, built over materialized ``nodes``.

    ``nodes`` must have ``id`` and ``vector`` columns. Each cluster has at most ``branches`` children. The top level
    is fitted on at most ``sample_rows`` vectors.
    """

    def __init__(
        self,
        nodes: DataFrame,
        dimension: int,
        cluster_rows: int,
        branches: int,
        sample_rows: int,
        seed: int = 0,
    ):
        if branches < 2:
            raise ValueError("a level has at least 2 clusters")
        self._nodes = nodes
        self._dimension = dimension
        self._seed = seed
        self._cluster_rows = cluster_rows
        self._branches = branches
        num_leaves = ceil(OVERLAP * nodes.count() / cluster_rows)
        self.levels = next(
            levels for levels in itertools.count(1) if branches**levels >= num_leaves
        )
        sample = to_unit_vectors(
            to_matrix(collect_sample(nodes, sample_rows, seed)["vector"], dimension)
        )
        self._top = k_means(
            sample, min(ceil(num_leaves ** (1 / self.levels)), branches), seed
        ).astype(float)
        self._lower: dict[int, DataFrame] = {}

    def route(self, longest: float, reach: float) -> DataFrame:
        """Return the nodes with a ``clusters`` column: assigned clusters first, then others to probe for neighbours.

        ``longest`` is the maximum edge length between unit vectors. Increasing ``reach`` probes more clusters without
        changing assignments. Once ``reach >= sqrt(dimension)``, a node's clusters include the first cluster of every
        node it shares an edge with.
        """
        find_candidates = partial(
            _find_candidate_clusters, longest=longest, reach=reach
        )
        top_centroids = self._top

        def route_top(vectors: pa.Array) -> list[pa.Array]:
            return [
                find_candidates(vectors, top_centroids, np.arange(len(top_centroids)))
            ]

        routed = with_computed_columns(
            self._nodes,
            F.col("vector"),
            "clusters array<long>",
            route_top,
            VECTOR_CHUNK_SIZE,
        )
        for level in range(1, self.levels):
            probes = materialize(routed, "routes").selectExpr(
                "* EXCEPT (clusters)", "posexplode(clusters) AS (place, shard)"
            )
            if level not in self._lower:
                self._lower[level] = self._divide(
                    probes.filter(f"place < {OVERLAP}"), self.levels - level
                )
            routed = _route_to_child_clusters(
                probes, self._lower[level], find_candidates
            )
        return materialize(routed, "routes")

    def _divide(self, members: DataFrame, remaining_levels: int) -> DataFrame:
        """Split each parent cluster (``shard``), returning each child's ID (``cluster``) and centroid (``centre``)."""
        dimension = self._dimension
        branches = self._branches
        seed = self._seed

        def fit_centroids(sample: pa.Table) -> pa.Table:
            parent_id = sample["shard"][0].as_py()
            sample = sample.sort_by("draw")
            centres = k_means(
                to_unit_vectors(to_matrix(sample["vector"], dimension)),
                sample["parts"][0].as_py(),
                seed,
            )
            return pa.table(
                {
                    "shard": np.full(len(centres), parent_id),
                    "cluster": parent_id * branches + np.arange(len(centres)),
                    "centre": list(centres.astype(float)),
                }
            )

        members_with_sizes = with_group_sizes(members, "shard", "members").withColumns(
            {
                "parts": F.expr(
                    f"least(ceil(pow(members / {self._cluster_rows}, 1 / {remaining_levels})), {branches})"
                ),
                "draw": F.xxhash64("vector", "shard", F.lit(seed)),
            }
        )
        samples = members_with_sizes.filter(
            f"pmod(draw, members) < {_SAMPLES_PER_CENTROID} * parts"
        ).groupBy("shard")
        return materialize(
            samples.applyInArrow(
                fit_centroids, "shard long, cluster long, centre array<double>"
            ),
            "centres",
        )


def _route_to_child_clusters(
    probes: DataFrame, centres: DataFrame, find_candidates: Callable[..., pa.Array]
) -> DataFrame:
    """Replace each of a node's clusters with its candidate children, assigning members to the nearest child."""
    nodes = probes.drop("place", "shard")
    columns = nodes.columns

    def route_shard(children: pa.Table, queries: pa.Table) -> pa.Table:
        # An empty cluster has no children and nothing to search, so drop its queries.
        queries = queries.select([*columns, "place"]).slice(
            0, None if len(children) else 0
        )
        candidates = []
        if len(queries):
            children = children.sort_by("cluster")
            vectors = queries["vector"].combine_chunks()
            centroids = np.stack(children["centre"].to_numpy())
            ids = children["cluster"].to_numpy()
            candidates = [
                find_candidates(vectors[chunk], centroids, ids)
                for chunk in pieces(vectors, VECTOR_CHUNK_SIZE)
            ]
        return queries.append_column(
            "clusters", pa.chunked_array(candidates, pa.list_(pa.int64()))
        )

    schema = f"{nodes.schema.toNullable().toDDL()}, place int, clusters array<long>"
    child_routes = query_shards(centres, probes, route_shard, schema, _QUERIES_PER_TASK)
    grouped = child_routes.groupBy(columns).agg(
        F.expr("array_sort(collect_list((place, clusters))).clusters AS lists")
    )
    assigned_clusters_sql = (
        f"transform(slice(lists, 1, {OVERLAP}), clusters -> clusters[0])"
    )
    return grouped.selectExpr(
        *columns, f"array_union({assigned_clusters_sql}, flatten(lists)) AS clusters"
    )


def _find_candidate_clusters(
    vectors: pa.Array,
    centres: np.ndarray,
    numbers: np.ndarray,
    longest: float,
    reach: float,
) -> pa.Array:
    """Return the IDs of each vector's nearest clusters and of any others that may contain its neighbours.

    ``numbers`` holds the cluster ID for each row of ``centres``. Results are sorted by centroid distance.
    """
    # An edge's projection onto any one direction is roughly its length divided by sqrt(dimension).
    margin = longest * min(reach / sqrt(centres.shape[1]), 1)
    sq_distances = squared_distances(
        to_unit_vectors(to_matrix(vectors, centres.shape[1])), centres
    )
    order = np.argsort(sq_distances, axis=1, kind="stable")
    inter_centroid_distances = np.sqrt(
        np.maximum(squared_distances(centres[order[:, 0]], centres), 0)
    )
    is_near_boundary = (
        sq_distances - sq_distances.min(axis=1, keepdims=True)
        <= 2 * margin * inter_centroid_distances
    )
    # When a dense region spans several clusters, edges can cross their boundaries at any angle.
    is_near = is_near_boundary | (
        sq_distances <= (min(reach, _DENSE_REGION_RADIUS) * longest) ** 2
    )
    candidate_mask = np.take_along_axis(is_near, order, axis=1) | (
        np.arange(len(centres)) < OVERLAP
    )
    return to_list_array(numbers[order[candidate_mask]], candidate_mask.sum(axis=1))
