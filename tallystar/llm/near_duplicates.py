"""Near-duplicate document detection by Jaccard similarity of word shingle sets."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sanitize_text,
    with_computed_columns,
)
from tallystar.llm.components import find_connected_components
from tallystar.llm.forest import LshForestConfig, parities, minhash_signature
from tallystar.llm.tables import filter_by_ids
from tallystar.llm.words import Words, extend_hashes
from tallystar.operators.joins import skew_aware_join
from tallystar.sources.scratch import materialize

#: Maximum candidates per document in each sweep after the first pass. The last sweep checks all remaining pairs.
_SWEEPS = (3, None)


def group_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A document's shingles are its distinct sequences of ``width`` words after ASCII lower-casing; a shorter document
    has a single shingle of all its words. Two documents share an edge if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component; that document is ``kept``.

    Identical sets are first collapsed into one node. Each node is then compared with its longest-common-prefix
    neighbour in an LSH forest, which connects most of each group. Sweeps over the forest's regions check all pairs
    that are still in different components. Every edge is verified on the full sets of 64-bit shingle hashes.

    Text that is null or has no words has no shingles and no edges. Rows that share a ``doc_id`` are one document
    with the edges of all its texts. A row with a null ``doc_id`` is not compared: it has a null component and
    is kept. Other columns are ignored, and an empty input gives an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles have at least one word, and the threshold is above 0 and at most 1"
        )
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sketch_fn = partial(
        _compute_sketches, width=width, multipliers=forest.multipliers()
    )
    sketches = with_computed_columns(
        texts,
        F.col("text"),
        "size long, fingerprint binary, signature binary",
        sketch_fn,
    )
    sketches = materialize(sketches.drop("text"), "signatures")
    by_fingerprint = sketches.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
        "fingerprint", "size", "signature"
    )
    nodes = materialize(by_fingerprint.agg(F.min("doc_id").alias("node")), "nodes")

    components = _connect(texts, nodes, width, threshold, forest)
    component_lookup = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS component"
    )
    grouped = skew_aware_join(
        sketches.drop("signature"), component_lookup, ["fingerprint"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(doc_id IS NULL, NULL, coalesce(component, doc_id)) AS component_id",
    )
    return grouped.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Deduplicate ``documents`` to one row per :func:`group_near_duplicates` group, preserving all columns.

    If several rows share the kept ``doc_id``, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = group_near_duplicates(documents, width, threshold, forest).filter(
        "doc_id IS NOT NULL"
    )
    id_summary = groups.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    duplicate_ids = materialize(
        id_summary.filter("NOT kept OR copies > 1"), "duplicate-ids"
    )
    unaffected_rows = filter_by_ids(
        documents, duplicate_ids.select("doc_id"), "left_anti"
    )
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unaffected_rows
    first_rows = (
        filter_by_ids(documents, repeated_ids)
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), sanitize_text("text")).alias("row"))
    )
    return unaffected_rows.union(first_rows.select("row.*"))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    offsets = lengths_to_offsets(words.counts)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
    )
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = np.repeat(offsets[1:], shingle_counts)
    shingles = hashes[starts]
    for step in range(1, width):
        extended = extend_hashes(shingles, hashes.take(starts + step, mode="clip"))
        shingles = np.where(starts + step < ends, extended, shingles)
    return [
        _deduplicate(text_shingles)
        for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1])
    ]


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_sketches(
    texts: pa.Array, width: int, multipliers: np.ndarray
) -> tuple[list, list, list]:
    sets = shingle_sets(texts, width)
    signatures = [
        minhash_signature(shingles, multipliers) if len(shingles) else None
        for shingles in sets
    ]
    return list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), signatures


def _compute_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, list]:
    sets = shingle_sets(texts, width)
    sizes = np.array(list(map(len, sets)))
    return (
        to_list_array(np.concatenate(sets).view(np.int64), sizes),
        sizes,
        list(map(parities, sets)),
    )


def _connect(
    texts: DataFrame,
    signatures: DataFrame,
    width: int,
    threshold: float,
    forest: LshForestConfig,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    regions = forest.regions(signatures)
    candidate_texts = filter_by_ids(
        texts, materialize(regions.selectExpr("node AS doc_id").distinct(), "compared")
    ).distinct()
    schema = "shingles array<long>, size long, parities binary"
    shingled = with_computed_columns(
        candidate_texts,
        F.col("text"),
        schema,
        partial(_compute_shingle_sets, width=width),
    )
    shingled = materialize(
        shingled.drop("text").withColumnRenamed("doc_id", "node"), "shingle-sets"
    )
    sets = shingled.select("node", "shingles")
    sketches = shingled.drop("shingles")

    edges = _verify_candidate_pairs(
        materialize(forest.neighbours(regions), "neighbours"), sets, threshold
    )
    components = find_connected_components(edges)
    for max_candidates in _SWEEPS:
        pairs = materialize(
            forest.open_pairs(regions, sketches, components, threshold, max_candidates),
            "open-pairs",
        )
        if not pairs.isEmpty():
            components = find_connected_components(
                components.toDF("a", "b").union(
                    _verify_candidate_pairs(pairs, sets, threshold)
                )
            )
    return components


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold, using integer arithmetic."""
    joined = pairs
    for join_key in "ba":
        endpoint_sets = filter_by_ids(
            sets.toDF(join_key, f"set_{join_key}"), pairs.select(join_key)
        )
        joined = skew_aware_join(joined, endpoint_sets, [join_key], "inner", like=pairs)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    scaled_intersection = (
        f"{ratio.denominator + ratio.numerator}L * size(array_intersect(set_a, set_b))"
    )
    verified = joined.filter(
        f"{scaled_intersection} >= {ratio.numerator}L * (size(set_a) + size(set_b))"
    )
    return materialize(verified.select("a", "b"), "links")
