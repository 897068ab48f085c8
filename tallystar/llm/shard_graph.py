"""Per-shard proximity graph with robust pruning (Subramanya et al., NeurIPS 2019) and range search."""

from __future__ import annotations

from math import isqrt

import numpy as np

from tallystar.llm.batches import lengths_to_offsets, concat_ranges
from tallystar.llm.components import local_components
from tallystar.llm.vectors import k_means, squared_distances

_NODE_BATCH_SIZE = 256


def robust_prune(
    unit_vectors: np.ndarray, degree: int, alpha: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a proximity graph over unit vectors and return its edges as ``(sources, targets)``, sorted by source.

    Each node selects up to ``degree`` edges, nearest first, from its nearest neighbours and some random candidates.
    A candidate is pruned if it is at least ``alpha`` times closer to an already selected neighbour than to the node.
    """
    num_nodes = len(unit_vectors)
    rng = np.random.default_rng(seed)
    num_nearest = min(2 * degree, num_nodes - 1)
    sources, targets = [], []
    for nodes in np.array_split(
        np.arange(num_nodes), num_nodes // _NODE_BATCH_SIZE + 1
    ):
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distances = 1 - unit_vectors[nodes] @ unit_vectors.T
        nearest = np.argpartition(distances, num_nearest, axis=1)[:, : num_nearest + 1]
        candidates = np.hstack(
            [nearest, rng.integers(num_nodes, size=(len(nodes), degree))]
        )
        order = np.argsort(
            np.take_along_axis(distances, candidates, axis=1), axis=1, kind="stable"
        )
        candidates = np.take_along_axis(candidates, order, axis=1)
        candidate_distances = np.take_along_axis(distances, candidates, axis=1)
        points = unit_vectors[candidates]
        occludes = (
            alpha**2 * (1 - points @ points.transpose(0, 2, 1))
            <= candidate_distances[:, None, :]
        )

        eligible = candidates != nodes[:, None]
        selected = np.zeros(candidates.shape, bool)
        capacity = np.full(len(nodes), degree)
        for rank in range(candidates.shape[1]):
            selected[:, rank] = eligible[:, rank] & (capacity > 0)
            capacity -= selected[:, rank]
            eligible &= ~(occludes[:, rank] & selected[:, rank, None])
        sources.append(nodes[np.nonzero(selected)[0]])
        targets.append(candidates[selected])
    return np.concatenate(sources), np.concatenate(targets)


class ShardGraph:
    """Undirected proximity graph over unit vectors."""

    def __init__(
        self, unit_vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ):
        num_nodes = len(unit_vectors)
        edges = np.unique(
            np.concatenate(
                [sources * num_nodes + targets, targets * num_nodes + sources]
            )
        )
        self.units = unit_vectors
        self.neighbours = edges % num_nodes
        self.degrees = np.bincount(edges // num_nodes, minlength=num_nodes)
        self.offsets = lengths_to_offsets(self.degrees)

        # Entry points are the medoids of the k-means clusters, plus one node per connected component without a medoid.
        medoids = squared_distances(
            k_means(unit_vectors, isqrt(num_nodes), passes=3), unit_vectors
        ).argmin(axis=1)
        _, components = local_components(
            np.append(sources, np.arange(num_nodes)),
            np.append(targets, np.arange(num_nodes)),
        )
        self.entries = np.union1d(
            medoids, np.setdiff1d(components, components[medoids])
        )

    def within(
        self,
        queries: np.ndarray,
        query_nodes: np.ndarray,
        min_cosine: float,
        beam_width: int,
    ) -> np.ndarray:
        """Run a range search for unit-length queries and return a query-by-node mask of hits at or above ``min_cosine``.

        The greedy search always expands the nearest frontier node, and stops when that node is further than the
        ``beam_width`` nearest expanded nodes. In-range nodes are all expanded and do not count against the beam,
        so every hit widens it. ``query_nodes`` holds each query's own node index, used as an extra entry point,
        or -1 if the query is not in the graph.
        """
        rows = np.arange(len(queries))
        shape = (len(queries), len(self.units))
        reached, visited, found = np.zeros((3, *shape), bool)
        frontier = np.full(shape, -np.inf, np.float32)
        expanded = np.full((len(rows), beam_width), -np.inf, np.float32)
        reached[:, self.entries] = True
        reached[rows[query_nodes >= 0], query_nodes[query_nodes >= 0]] = True
        while True:
            query_rows, nodes = np.divmod(np.flatnonzero(reached & ~visited), shape[1])
            visited |= reached
            similarity = np.einsum("id,id->i", queries[query_rows], self.units[nodes])
            in_range = similarity >= min_cosine
            found[query_rows, nodes], frontier[query_rows, nodes] = in_range, np.where(
                in_range, -np.inf, similarity
            )

            nearest = frontier.argmax(axis=1)
            furthest = expanded.argmin(axis=1)
            active_rows = rows[frontier[rows, nearest] > expanded[rows, furthest]]
            expanded[active_rows, furthest[active_rows]] = frontier[
                active_rows, nearest[active_rows]
            ]
            frontier[active_rows, nearest[active_rows]] = -np.inf

            query_rows = np.append(query_rows[in_range], active_rows)
            nodes = np.append(nodes[in_range], nearest[active_rows])
            if not len(nodes):
                return found
            degrees = self.degrees[nodes]
            reached[
                np.repeat(query_rows, degrees),
                self.neighbours[concat_ranges(self.offsets[nodes], degrees)],
            ] = True
