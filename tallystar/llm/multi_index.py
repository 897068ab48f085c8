"""Approximate nearest neighbour search by cosine with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids identifies its cell. A query
probes cells in order of summed distance until it has enough candidates, which are reranked on the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.batches import (
    lengths_to_offsets,
    pieces,
    concat_ranges,
    with_computed_columns,
)
from tallystar.llm.vectors import (
    VECTOR_CHUNK_SIZE,
    as_vectors,
    cosine_similarities,
    get_count_and_dimension,
    collect_sample,
    is_valid_vector,
    k_means,
    squared_distances,
    to_matrix,
    to_unit_vectors,
    query_shards,
)
from tallystar.sources.frames import empty_frame, local_frame
from tallystar.sources.scratch import materialize

_SCORED_SCHEMA = "query_id long, vec_id long, score double, cell int"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Index build and search settings. They bound all data collected to the driver or sent to every task."""

    #: Target recall: the fraction of the audit queries' true neighbours that the search must find.
    recall: float = 0.98
    #: Maximum number of queries also answered by brute force to calibrate the per-query scan limit.
    audit_queries: int = 256
    #: Maximum number of vectors sampled to fit the centroids. Every vector is still indexed.
    sample_rows: int = 20_000
    #: Maximum number of centroids per half. Below this cap, twice the fourth root of the vector count is used.
    max_centroids: int = 512
    #: Approximate number of index entries, and of queries, compared by one task.
    shard_rows: int = 2_048
    seed: int = 0


class SearchResult(NamedTuple):
    """The neighbours found, the per-query scan limit in index entries, and the recall on the audit queries."""

    rows: DataFrame
    entries: int
    recall: float


@dataclass(frozen=True)
class Codebooks:
    """The centroids for the first and second halves of the unit vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of each normalised vector to that half's centroids."""
        first, second = np.hsplit(
            to_unit_vectors(to_matrix(vectors, self.dimension)), [self.first.shape[1]]
        )
        return squared_distances(first.astype(float), self.first), squared_distances(
            second.astype(float), self.second
        )

    def cells(self, vectors: pa.Array) -> list[np.ndarray]:
        first_dists, second_dists = self.distances(vectors)
        return [
            first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(axis=1)
        ]


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: SearchConfig = SearchConfig(),
) -> SearchResult:
    """Find the approximate ``k`` nearest embeddings per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the cosine similarity of
    the original vectors in double precision, and ties go to the smaller id. A query never matches its own id, and
    returns all candidates if there are fewer than ``k``.

    The scan limit is calibrated so that a sample of the queries reaches ``search.recall`` against brute-force
    results. Expect to scan a small fraction of clustered data, but most of uniformly random data.

    Rows with a null id are skipped, as are vectors that are null, zero or have a null or non-finite component.
    Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping the best score. If either
    input is empty, the result is empty.
    """
    vectors = as_vectors(embeddings).filter(is_valid_vector())
    query_vectors = materialize(
        as_vectors(queries).filter(is_valid_vector()).distinct(), "queries"
    )
    (num_vectors, dimension), (num_queries, query_dimension) = get_count_and_dimension(
        vectors
    ), get_count_and_dimension(query_vectors)
    if not num_vectors or not num_queries:
        return SearchResult(
            _select_top_k(empty_frame(embeddings.sparkSession, _SCORED_SCHEMA), k).drop(
                "cell"
            ),
            0,
            1.0,
        )

    codebooks = _fit_codebooks(
        vectors, num_vectors, max(dimension, query_dimension), search
    )
    index = materialize(
        with_computed_columns(
            vectors, F.col("vector"), "cell int", codebooks.cells, VECTOR_CHUNK_SIZE
        ),
        "index",
    )
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_counts = index.groupBy("cell").count().toArrow()
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    scan_limit, recall = _calibrate_scan_limit(
        index, query_vectors, codebooks, sizes, k, search
    )
    route = partial(
        _route_queries,
        codebooks=codebooks,
        sizes=sizes,
        entries=scan_limit,
        shard_rows=search.shard_rows,
    )
    route_schema = "stops array<struct<shard: long, cells: array<int>>>"
    routed = with_computed_columns(
        query_vectors, F.col("vector"), route_schema, route, VECTOR_CHUNK_SIZE // 8
    )
    scored = query_shards(
        _assign_shards(index, sizes, search.shard_rows),
        routed.selectExpr("id", "vector", "inline(stops)"),
        partial(_rerank, dimension=codebooks.dimension, k=k),
        _SCORED_SCHEMA,
        search.shard_rows,
    )
    return SearchResult(_select_top_k(scored, k).drop("cell"), scan_limit, recall)


def cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Lazily yield all cells in order of a query's summed centroid distances (the multi-sequence algorithm)."""
    rows = np.argsort(first_dists, kind="stable").tolist()
    columns = np.argsort(second_dists, kind="stable").tolist()
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _fit_codebooks(
    vectors: DataFrame, num_vectors: int, dimension: int, search: SearchConfig
) -> Codebooks:
    sample = to_unit_vectors(
        to_matrix(
            collect_sample(vectors, search.sample_rows, search.seed)["vector"],
            dimension,
        )
    )
    num_centroids = min(ceil(2 * num_vectors**0.25), search.max_centroids)
    return Codebooks(
        *(
            k_means(half, num_centroids, search.seed)
            for half in np.hsplit(sample, [dimension // 2])
        )
    )


def _assign_shards(index: DataFrame, sizes: np.ndarray, shard_rows: int) -> DataFrame:
    """Pack consecutive cells into equal-sized shards, so small cells share a shard and a hot cell spans several."""
    non_empty = np.flatnonzero(sizes)
    cell_ranges = zip(
        non_empty.tolist(),
        lengths_to_offsets(sizes)[non_empty].tolist(),
        sizes[non_empty].tolist(),
    )
    cells = local_frame(
        index.sparkSession, cell_ranges, "cell int, start long, size long"
    )
    shard_expr = f"(start + pmod(xxhash64(id), size)) DIV {shard_rows} AS shard"
    return index.join(F.broadcast(cells), "cell").selectExpr(
        "id", "vector", "cell", shard_expr
    )


def _calibrate_scan_limit(
    index: DataFrame,
    query_vectors: DataFrame,
    codebooks: Codebooks,
    sizes: np.ndarray,
    k: int,
    search: SearchConfig,
) -> tuple[int, float]:
    """Return the number of entries each query must scan, and the audit queries' recall at that limit."""
    audit_sample = collect_sample(query_vectors, search.audit_queries, search.seed)
    query_ids = audit_sample["id"].to_numpy()
    query_matrix = to_matrix(audit_sample["vector"], codebooks.dimension)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["vector"], 8 * VECTOR_CHUNK_SIZE):
                entries = pa.Table.from_batches([batch[chunk]]).sort_by("id")
                scores = cosine_similarities(
                    query_matrix, to_matrix(entries["vector"], codebooks.dimension)
                )
                yield from _top(scores, query_ids, entries, k).to_batches()

    ground_truth = _select_top_k(
        index.mapInArrow(brute_force_search, _SCORED_SCHEMA), k
    ).toArrow()
    scan_depths = []
    for query_id, first_dists, second_dists in zip(
        query_ids, *codebooks.distances(audit_sample["vector"])
    ):
        cell_dists = np.add.outer(first_dists, second_dists).ravel()
        cells = ground_truth["cell"].to_numpy()[
            ground_truth["query_id"].to_numpy() == query_id
        ]
        scan_depths += [
            sizes[cell_dists <= cell_dists[cell]].sum() - sizes[cell] for cell in cells
        ]
    scan_limit = max(
        int(np.quantile(scan_depths or [0], search.recall, method="higher")) + 1, 16 * k
    )
    return scan_limit, float(np.mean(np.array(scan_depths or [0]) < scan_limit))


def _route_queries(
    vectors: pa.Array,
    codebooks: Codebooks,
    sizes: np.ndarray,
    entries: int,
    shard_rows: int,
) -> list[list]:
    """Return the shards each query is routed to, with the cells to probe in each shard."""
    offsets = lengths_to_offsets(sizes)
    cell_sizes = sizes.tolist()
    routes = []
    for first_dists, second_dists in zip(*codebooks.distances(vectors)):
        probed_cells, remaining = [], entries
        for cell in cells_by_distance(first_dists, second_dists):
            if cell_sizes[cell]:
                probed_cells.append(cell)
                if (remaining := remaining - cell_sizes[cell]) <= 0:
                    break
        cells = np.sort(probed_cells)
        first_shards = offsets[cells] // shard_rows
        shard_counts = (offsets[cells + 1] - 1) // shard_rows - first_shards + 1
        shards, starts = np.unique(
            concat_ranges(first_shards, shard_counts), return_index=True
        )
        routes.append(
            list(
                zip(
                    shards.tolist(),
                    np.split(
                        np.repeat(cells, shard_counts).astype(np.int32), starts[1:]
                    ),
                )
            )
        )
    return [routes]


def _rerank(
    entries: pa.Table, visitors: pa.Table, *, dimension: int, k: int
) -> pa.Table:
    """Return one shard's top ``k`` entries for each query in ``visitors``, scoring only the cells it probes."""
    entries = entries.sort_by("id")
    entry_matrix = to_matrix(entries["vector"], dimension)
    cells = entries["cell"].to_numpy()
    results = []
    for start in range(0, max(len(visitors), 1), _QUERY_BATCH_SIZE):
        queries = visitors.slice(start, _QUERY_BATCH_SIZE)
        query_matrix = to_matrix(queries["vector"], dimension)
        probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
        query_indices = np.repeat(
            np.arange(len(queries)), pc.list_value_length(queries["cells"]).to_numpy()
        )
        scores = np.full((len(queries), len(entries)), -np.inf)
        for cell in np.intersect1d(cells, probed_cells):
            rows = query_indices[probed_cells == cell]
            columns = np.flatnonzero(cells == cell)
            scores[np.ix_(rows, columns)] = cosine_similarities(
                query_matrix[rows], entry_matrix[columns]
            )
        results.append(_top(scores, queries["id"].to_numpy(), entries, k))
    return pa.concat_tables(results)


def _top(
    scores: np.ndarray, query_ids: np.ndarray, entries: pa.Table, k: int
) -> pa.Table:
    """Return the top ``k`` distinct ids in each row of ``scores``, whose columns are ``entries`` sorted by id."""
    entry_ids = entries["id"].to_numpy()
    rows = np.arange(len(scores))
    columns = np.zeros((k, len(rows)), np.int64)
    top_scores = np.full((k, len(rows)), -np.inf)
    excluded_ids = query_ids
    for rank in range(min(k, len(entry_ids))):
        scores[excluded_ids[:, None] == entry_ids] = -np.inf
        columns[rank] = scores.argmax(axis=1)
        top_scores[rank], excluded_ids = (
            scores[rows, columns[rank]],
            entry_ids[columns[rank]],
        )
    has_match = top_scores > -np.inf
    return pa.table(
        {
            "query_id": np.broadcast_to(query_ids, has_match.shape)[has_match],
            "vec_id": entry_ids[columns[has_match]],
            "score": top_scores[has_match],
            "cell": entries["cell"].to_numpy()[columns[has_match]],
        }
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    deduplicated = scored.repartition("query_id").groupBy("query_id", "vec_id")
    deduplicated = deduplicated.agg(
        F.max("score").alias("score"), F.max_by("cell", "score").alias("cell")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).filter(F.col("rank") <= k)
