"""Connected components, each labelled with its minimum node id."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.components import connected_components
from tallystar.operators.joins import skew_aware_join
from tallystar.sources.scratch import materialize

#: Maximum number of edges held by one task (16 MB of ids).
EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the materialized edges (``a``, ``b``) with the minimum id in its ``component``.

    Edges are repartitioned evenly across as many tasks as needed, and each task contracts its partition to star
    graphs. Randomised contraction then merges the stars across partitions.
    """
    edges = edges.filter("a <> b").select("a", "b")
    num_partitions = max(ceil(edges.count() / links_per_task), 1)
    stars = materialize(
        edges.repartition(num_partitions).mapInArrow(
            _contract_to_stars, "node long, component long"
        ),
        "stars",
    )
    if num_partitions == 1:
        return stars
    components = materialize(connected_components(stars.toDF("a", "b")), "joined-stars")
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled_df = skew_aware_join(components, min_nodes, ["component"]).selectExpr(
        "node", "smallest AS component"
    )
    return materialize(labelled_df, "components")


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids of an edge list and the minimum id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return nodes, nodes[parent]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        nodes, component_ids = local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": component_ids})
