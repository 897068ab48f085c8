"""LSH Forest index over MinHash signatures (Bawa, Condie and Ganesan, WWW 2005), stored as a DataFrame.

Each tree sorts the signatures by its own slice of one-byte labels, called a path. Signatures with a common prefix
are adjacent in that order and form a region (an LSH bucket). Oversized regions are split using longer prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.tables import with_group_sizes
from tallystar.operators.joins import skew_aware_join
from tallystar.sources.scratch import materialize

#: Number of labels per path. Prefixed with the tree index, a path fills one 64-bit sort key.
MAX_DEPTH = 7


@dataclass(frozen=True)
class LshForestConfig:
    """LSH Forest parameters.

    Two sets of similarity ``s`` share no region with probability ``(1 - s**depth) ** trees``. With the defaults
    and ``s`` = 0.8, that is 1e-7 for regions at ``min_depth`` and 8e-5 for regions at the maximum depth.
    """

    trees: int = 40
    min_depth: int = 5
    #: Regions larger than this are split. Those still too large at the maximum depth are processed in tiles.
    region_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.trees < 128
            and 0 < self.min_depth < MAX_DEPTH
            and self.region_size > 1
        ):
            raise ValueError(
                f"a forest has 1 to 127 trees, a least depth under {MAX_DEPTH} and regions of 2 or more"
            )

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per label, each of which defines a permutation of the 32-bit hashes."""
        values = np.random.default_rng(self.seed).integers(
            1 << 32, size=self.trees * MAX_DEPTH, dtype=np.uint32
        )
        return values | np.uint32(1)

    def regions(self, signatures: DataFrame) -> DataFrame:
        """Return the ``path``, ``region`` and region size (``members``) for each ``node`` and tree.

        The region is the shortest prefix with at most ``region_size`` members, or the full path if there is none.
        Singleton regions are dropped.
        """
        labels_sql = f"conv(hex(substring(signature, 1 + tree * {MAX_DEPTH}, {MAX_DEPTH})), 16, 10)"
        paths = signatures.selectExpr(
            "node", "signature", f"explode(sequence(0L, {self.trees - 1})) AS tree"
        )
        paths = paths.selectExpr(
            "node", f"shiftleft(tree, {8 * MAX_DEPTH}) + bigint({labels_sql}) AS path"
        )
        roots = paths.selectExpr(
            "*", f"{_prefix_hash_sql(str(self.min_depth))} AS region"
        )
        roots = materialize(
            with_group_sizes(roots, "region", "members", at_least=2), "forest"
        )

        oversized = roots.filter(f"members > {self.region_size}")
        if oversized.isEmpty():
            return roots
        exploded = oversized.selectExpr(
            "node",
            "path",
            f"explode(sequence({self.min_depth + 1}, {MAX_DEPTH})) AS depth",
        )
        subregions = (
            with_group_sizes(
                exploded.selectExpr("*", f"{_prefix_hash_sql('depth')} AS region"),
                "region",
                "members",
            )
            .filter(f"members <= {self.region_size} OR depth = {MAX_DEPTH}")
            .groupBy("node", "path")
            .agg(
                F.expr("min_by(region, depth) AS region"),
                F.expr("max(members) AS members"),
            )
            .filter("members > 1")
        )
        return roots.filter(f"members <= {self.region_size}").unionByName(
            materialize(subregions, "divided-regions")
        )

    def neighbours(self, regions: DataFrame) -> DataFrame:
        """Pair each node ``a`` with the immediate predecessor ``b``, in any tree, that shares the longest prefix."""
        tile = F.expr(
            f"pmod(xxhash64(node, region), ceil(members / {self.region_size}))"
        )
        window = Window.partitionBy("region", tile).orderBy("path", "node")
        # The longer the common prefix of two paths, the smaller their XOR.
        xor_distance = (
            F.col("path").bitwiseXOR(F.lag("path").over(window)).alias("difference")
        )
        adjacent_pairs = regions.select(
            F.expr("node AS a"), F.lag("node").over(window).alias("b"), xor_distance
        )
        return (
            adjacent_pairs.filter("a <> b")
            .groupBy("a")
            .agg(F.expr("min((difference, b)).b AS b"))
        )

    def open_pairs(
        self,
        regions: DataFrame,
        sketches: DataFrame,
        components: DataFrame,
        threshold: float,
        top_k: int | None,
    ) -> DataFrame:
        """Return candidate pairs ``a``-``b`` that share a region but not a component and may meet ``threshold``.

        ``sketches`` holds each node's ``size`` and :func:`parities`, which prune most pairs with no false negatives.

        With ``top_k``, the cost is linear: each ``a`` selects one candidate from its own tile of each region and
        keeps the nearest ``top_k``. Otherwise, all candidate pairs are returned. Members of a region's largest
        component are never compared with each other, so a large near-duplicate cluster is cheap once connected.
        """
        labeled = skew_aware_join(
            regions.select("node", "region"), components, ["node"]
        )
        labeled = labeled.selectExpr(
            "node", "region", "coalesce(component, node) AS component"
        )
        region_grids = (
            labeled.groupBy("region", "component")
            .count()
            .groupBy("region")
            .agg(
                F.expr("max((count, component)).component AS largest"),
                F.expr(
                    f"ceil((sum(count) - max(count)) / {self.region_size}) AS tile_rows"
                ),
                F.expr(f"ceil(sum(count) / {self.region_size}) AS tile_columns"),
            )
            .filter("tile_rows > 0")
        )
        members = skew_aware_join(
            labeled, region_grids, ["region"], "inner", like=regions
        ).join(sketches, "node")
        by_tile = _assign_tiles(members, whole_grid=top_k is None).groupBy(
            "region", "tile_row", "tile_column"
        )
        tiles = by_tile.agg(
            F.expr(
                "collect_list((node, component, size, parities, asks, answers)) AS members"
            )
        )
        compare = partial(
            _compare_tiles, threshold=threshold, nearest_only=top_k is not None
        )
        pairs = tiles.select("members").mapInArrow(
            compare, "a long, b long, distance double"
        )
        if top_k is None:
            return pairs.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        distance_window = Window.partitionBy("a").orderBy("distance", "b")
        ranked = pairs.distinct().withColumn(
            "place", F.row_number().over(distance_window)
        )
        return ranked.filter(f"place <= {top_k}").select("a", "b")


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature of shingle hashes, keeping the low byte of each permutation's minimum."""
    hashes = shingles.astype(np.uint32)[:, None]
    chunk_minima = [
        (hashes[start : start + 512] * multipliers).min(axis=0)
        for start in range(0, len(hashes), 512)
    ]
    return np.minimum.reduce(chunk_minima).astype(np.uint8).tobytes()


def parities(shingles: np.ndarray) -> bytes:
    """Compute a parity sketch with at least four bins per shingle, setting a bit for each bin with an odd count.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    bins = max(4 << len(shingles).bit_length(), 64)
    return np.packbits(
        np.bincount((shingles % np.uint64(bins)).astype(np.int64), minlength=bins) & 1
    ).tobytes()


def _prefix_hash_sql(depth: str) -> str:
    return f"xxhash64(shiftright(path, 8 * ({MAX_DEPTH} - {depth})), {depth})"


def _assign_tiles(members: DataFrame, whole_grid: bool) -> DataFrame:
    """Assign each region's members to tiles for pairwise comparison.

    Nodes outside the largest component are queries (``asks``), and all nodes are candidates (``answers``). With
    ``whole_grid``, queries are replicated across a tile row and candidates down a tile column to cover every pair.
    """
    bucketed = members.selectExpr(
        "*",
        "IF(component = largest, NULL, pmod(xxhash64(node), tile_rows)) AS own_row",
        "pmod(xxhash64(node, region), tile_columns) AS own_column",
    )
    if not whole_grid:
        tile_exprs = {
            "tile_row": "0",
            "tile_column": "own_column",
            "asks": "own_row IS NOT NULL",
            "answers": "true",
        }
        return bucketed.withColumns(
            {name: F.expr(expr) for name, expr in tile_exprs.items()}
        )
    column_tiles = "transform(sequence(0, tile_rows - 1), place -> (place AS tile_row, own_column AS tile_column))"
    row_tiles = "transform(sequence(0, tile_columns - 1), place -> (own_row AS tile_row, place AS tile_column))"
    query_only_tiles = f"IF(own_row IS NULL, array(), filter({row_tiles}, seat -> seat.tile_column <> own_column))"
    replicated = bucketed.selectExpr(
        "*", f"inline(concat({column_tiles}, {query_only_tiles}))"
    )
    return replicated.selectExpr(
        "*", "tile_row <=> own_row AS asks", "tile_column = own_column AS answers"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float, nearest_only: bool
) -> Iterator[pa.RecordBatch]:
    # Convert the Jaccard threshold to a maximum Dice distance, with a tolerance for rounding error.
    max_distance = (1 - threshold) / (1 + threshold) + 1e-9
    for batch in batches:
        fields = batch["members"].flatten().flatten()
        node, component, size, bits, is_query, is_candidate = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        for tile in np.split(
            np.arange(len(node)),
            np.cumsum(batch["members"].value_lengths().to_numpy())[:-1],
        ):
            folded, pairs = _fold_to_min_width(bits[tile]), []
            for query in tile[is_query[tile]]:
                hamming_distance = np.bitwise_count(
                    folded ^ folded[query - tile[0]]
                ).sum(axis=1)
                distance = hamming_distance / (size[tile] + size[query])
                matches = np.flatnonzero(
                    (distance <= max_distance)
                    & is_candidate[tile]
                    & (component[tile] != component[query])
                )
                if nearest_only:
                    matches = matches[
                        np.lexsort((node[tile[matches]], distance[matches]))[:1]
                    ]
                pairs.append(
                    (
                        np.full(len(matches), node[query]),
                        node[tile[matches]],
                        distance[matches],
                    )
                )
            if any(len(query_ids) for query_ids, _, _ in pairs):
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*pairs))), ["a", "b", "distance"]
                )


def _fold_to_min_width(sketches: np.ndarray) -> np.ndarray:
    """Stack parity sketches as matrix rows, XOR-folding longer ones to the width of the shortest."""
    width = min(map(len, sketches)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width))
            for sketch in sketches
        ]
    )
