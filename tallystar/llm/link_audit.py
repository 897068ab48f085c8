"""Estimate similarity search recall against brute-force ground truth for a sample of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import pieces
from tallystar.llm.vectors import (
    VECTOR_CHUNK_SIZE,
    cosine_similarities,
    to_matrix,
    to_unit_vectors,
)
from tallystar.sources.scratch import materialize

#: Error margin for single-precision cosine similarity. Search lowers its threshold by this much; verification does not.
ROUNDING_TOLERANCE = 1e-4
#: A vector with more distinct neighbours than this is in a dense region.
_DENSE_REGION_THRESHOLD = 16
#: Maximum number of sampled vector components collected and sent to the tasks per pass (16 MB).
_COMPONENTS_PER_PASS = 1 << 21
_AUDIT_BATCH_SIZE = 1_024


def verify_candidate_pairs(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Verify the candidate pairs in ``mask`` in double precision.

    Return the indices of the ``left`` and ``right`` rows in any candidate pair, and a mask of their confirmed links.
    """
    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask[rows].any(axis=0))
    return (
        rows,
        columns,
        mask[np.ix_(rows, columns)]
        & (cosine_similarities(left[rows], right[columns]) >= threshold),
    )


def sample_ground_truth(
    nodes: DataFrame, dimension: int, threshold: float, wanted: int, seed: int
) -> DataFrame:
    """Return the ``expected`` link count and dense-region flag (``in_crowd``) for each sampled ``id`` with links.

    The sample grows until it contains ``wanted`` linked vectors outside dense regions, or covers every vector.
    The rarer those vectors are, the more comparisons are needed. An empty result proves that there are no links.
    """
    num_nodes = nodes.count()
    ground_truth = None
    start = 0
    sample_size = wanted
    hash_bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(num_nodes))
    while True:
        sample_size = max(min(4 * sample_size, _COMPONENTS_PER_PASS // dimension), 1)
        sample = (
            nodes.filter(hash_bucket.between(start, start + sample_size - 1))
            .select("id", "vector")
            .toArrow()
        )
        count_links = partial(
            _count_links_brute_force,
            audited=sample,
            dimension=dimension,
            threshold=threshold,
        )
        by_id = nodes.mapInArrow(
            count_links, "id long, links long, partners long"
        ).groupBy("id")
        counts = by_id.agg(
            F.expr("sum(links) AS expected"),
            F.expr(f"sum(partners) > {_DENSE_REGION_THRESHOLD} AS in_crowd"),
        )
        ground_truth = materialize(
            counts if ground_truth is None else ground_truth.union(counts), "audited"
        )
        start = start + sample_size
        if start >= num_nodes or ground_truth.filter("NOT in_crowd").count() >= wanted:
            return ground_truth


def compute_recall(results: DataFrame, known: DataFrame) -> float:
    """Compute mean per-vector recall against ``known`` inside and outside dense regions, and return the lower."""
    counts = (
        known.join(results, "id", "left")
        .groupBy(known.columns)
        .agg(F.expr("coalesce(sum(links), 0) AS links"))
    )
    recall_by_density = counts.groupBy("in_crowd").agg(
        F.expr("avg(least(links / expected, 1)) AS recall")
    )
    return min((row.recall for row in recall_by_density.collect()), default=1.0)


def _count_links_brute_force(
    batches: Iterator[pa.RecordBatch],
    *,
    audited: pa.Table,
    dimension: int,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    query_ids = audited["id"].to_numpy()
    queries = to_matrix(audited["vector"], dimension)
    unit_queries, (link_counts, neighbour_counts) = to_unit_vectors(queries), np.zeros(
        (2, len(query_ids)), np.int64
    )
    for chunk in (
        batch[span]
        for batch in batches
        for span in pieces(batch["vector"], VECTOR_CHUNK_SIZE)
    ):
        vectors = to_matrix(chunk["vector"], dimension)
        vector_ids = chunk["id"].to_numpy()
        copies = chunk["copies"].to_numpy()
        unit_vectors = to_unit_vectors(vectors)
        for start in range(0, len(query_ids), _AUDIT_BATCH_SIZE):
            query_slice = slice(start, start + _AUDIT_BATCH_SIZE)
            candidate_mask = (
                unit_queries[query_slice] @ unit_vectors.T
                >= threshold - ROUNDING_TOLERANCE
            )
            rows, columns, is_linked = verify_candidate_pairs(
                queries[query_slice], vectors, candidate_mask, threshold
            )
            is_linked &= query_ids[start + rows, None] != vector_ids[columns]
            link_counts[start + rows] += is_linked @ copies[columns]
            neighbour_counts[start + rows] += is_linked.sum(axis=1)
    yield pa.record_batch(
        {"id": query_ids, "links": link_counts, "partners": neighbour_counts}
    ).filter(pa.array(link_counts > 0))
