"""Shared helpers for embedding operators: vector validation, cosine similarity, k-means and sharded queries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.tables import bounded_sample
from tallystar.operators.joins import skew_aware_join
from tallystar.sources.scratch import materialize

#: Number of vector components processed per chunk.
VECTOR_CHUNK_SIZE = 1 << 16


def as_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` as a bigint ``id`` and ``embedding`` as a ``vector`` of doubles."""
    return embeddings.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )


def is_valid_vector() -> Column:
    """Return a predicate for :func:`as_vectors` rows with a non-null id and a finite, non-zero vector."""
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return F.expr(
        f"id IS NOT NULL AND vector IS NOT NULL AND {all_finite} AND exists(vector, x -> x <> 0)"
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the dimension to zero-pad to (the maximum vector length, at least 2)."""
    return tuple(
        vectors.selectExpr("count(*)", "greatest(max(size(vector)), 2)").first()
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    matrix = np.zeros((len(vectors), dimension))
    value_mask = (
        np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def to_unit_vectors(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise rows as float32, which is precise enough for candidate search but not for final scoring."""
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of ``left`` and ``right``.

    Unlike with a matrix product, the rounding for a pair does not depend on its position in the inputs.
    """
    left_norms, right_norms = (
        np.sqrt(np.einsum("id,id->i", matrix, matrix)) for matrix in (left, right)
    )
    return np.einsum("id,jd->ij", left, right) / np.outer(left_norms, right_norms)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance from each point to each centroid."""
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def k_means(
    points: np.ndarray, num_clusters: int, seed: int = 0, passes: int = 12
) -> np.ndarray:
    """Fit up to ``num_clusters`` distinct centroids using Lloyd's algorithm with random initialisation."""
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[
        np.random.default_rng(seed).permutation(len(unique_points))[:num_clusters]
    ]
    blocks = np.array_split(points, len(points) * len(centroids) // (1 << 22) + 1)
    for _ in range(passes):
        labels = np.concatenate(
            [squared_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def collect_sample(vectors: DataFrame, limit: int, seed: int) -> pa.Table:
    """Collect a sample of at most ``limit`` rows to the driver, sorted by id."""
    return bounded_sample(vectors, limit, "id", seed).toArrow().sort_by("id")


def query_shards(
    shards: DataFrame,
    queries: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Apply ``func`` to the rows of each ``shard`` and about ``batch_size`` of its queries at a time.

    A shard with many queries is salted and replicated across as many tasks as needed.
    """
    queries = materialize(queries, "visitors")
    salt_counts = materialize(
        queries.groupBy("shard").agg(F.expr(f"ceil(count(*) / {batch_size}) AS lanes")),
        "lanes",
    )
    replicas = (
        shards.join(salt_counts, "shard")
        .withColumn("lane", F.expr("explode(sequence(0, lanes - 1))"))
        .drop("lanes")
    )
    salted = skew_aware_join(queries, salt_counts, ["shard"], "inner").withColumn(
        "lane", F.expr("pmod(xxhash64(id), lanes)")
    )
    cogrouped = replicas.groupBy("shard", "lane").cogroup(
        salted.drop("lanes").groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(func, schema)
