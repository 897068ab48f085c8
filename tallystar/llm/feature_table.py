"""A materialized table of document features, with aggregations that are independent of its partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.sources.scratch import materialize

#: Approximate number of documents stored and processed as one matrix.
_BLOCK_ROWS = 2_048
#: Fixed-point resolution for block sums, which makes results independent of the order blocks are processed in.
_UNIT = 2.0**-42
#: Bits resolved per radix-select pass when computing medians. A float32 in [0, 1] has 30 bits that vary.
_BITS = 10


class FeatureTable:
    """Holds ``width`` ``features`` in [0, 1] for each of ``count`` documents, deduplicated by ``doc_id``."""

    def __init__(self, features_df: DataFrame, width: int, about: int):
        """``about`` is the estimated row count, used only to size the blocks."""

        def pack_block(block: pa.Table) -> pa.Table:
            values = pc.list_flatten(block.sort_by("doc_id")["features"]).to_numpy()
            return pa.table({"documents": [len(block)], "matrix": [values.tobytes()]})

        deduplicated_df = features_df.groupBy("doc_id").agg(
            F.min("features").alias("features")
        )
        bucketed_df = deduplicated_df.withColumn(
            "block",
            F.pmod(F.xxhash64("doc_id"), F.lit(max(ceil(about / _BLOCK_ROWS), 1))),
        )
        blocks = bucketed_df.groupBy("block").applyInArrow(
            pack_block, "documents long, matrix binary"
        )
        self._blocks = materialize(blocks, "features")
        self.width = width
        self.count = self._blocks.agg(F.sum("documents")).first()[0] or 0

    def means(
        self, sum_fn: Callable[[np.ndarray], np.ndarray], length: int
    ) -> np.ndarray:
        """Average ``length`` terms over all documents. ``sum_fn`` returns their sums for one feature matrix."""
        scale = _UNIT * self.count
        return (
            self.totals(
                lambda features: np.rint(sum_fn(features) / scale).astype(np.int64),
                length,
            )
            * _UNIT
        )

    def totals(
        self, count_fn: Callable[[np.ndarray], np.ndarray], length: int
    ) -> np.ndarray:
        """Sum ``length`` integers over all documents. ``count_fn`` returns them for one feature matrix."""
        width = self.width

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(length, np.int64)
            for matrix in (matrix for batch in batches for matrix in batch["matrix"]):
                total += count_fn(
                    np.frombuffer(matrix.as_py(), np.float32).reshape(-1, width)
                )
            yield pa.record_batch(
                {"place": np.flatnonzero(total), "total": total[total != 0]}
            )

        partial_sums = self._blocks.select("matrix").mapInArrow(
            sum_partition, "place long, total long"
        )
        sparse_totals = partial_sums.groupBy("place").sum("total").toArrow()
        totals = np.zeros(length, np.int64)
        totals[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
        return totals

    def medians(self) -> np.ndarray:
        """Return the exact median of each feature, using the lower middle value when the count is even."""
        prefix_bits = np.zeros(self.width, np.int32)
        for shift in (2 * _BITS, _BITS, 0):
            counts = self.totals(
                partial(_radix_histogram, known=prefix_bits, shift=shift),
                self.width << _BITS,
            )
            digits = (
                2 * counts.reshape(self.width, -1).cumsum(axis=1) < self.count
            ).sum(axis=1)
            prefix_bits = prefix_bits + (digits << shift).astype(np.int32)
        return prefix_bits.view(np.float32)

    def spreads(self) -> np.ndarray:
        """Return the standard deviation of each feature."""

        def sum_moments(features: np.ndarray) -> np.ndarray:
            return np.hstack([features, features.astype(float) ** 2]).sum(axis=0)

        mean, mean_square = self.means(sum_moments, 2 * self.width).reshape(2, -1)
        return np.sqrt(np.maximum(mean_square - mean**2, 0)).astype(np.float32)


def _radix_histogram(features: np.ndarray, known: np.ndarray, shift: int) -> np.ndarray:
    """Build a per-feature histogram of the bits after the ``known`` prefix, clipping out-of-range values."""
    digits = np.clip((features.view(np.int32) - known) >> shift, 0, (1 << _BITS) - 1)
    width = len(known)
    return np.bincount(
        (digits + (np.arange(width) << _BITS)).ravel(), minlength=width << _BITS
    )
