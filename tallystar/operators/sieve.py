"""Separate the few rows that match a set of keys from the rest, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.bloom import BloomTable
from tallystar.operators.joins import skew_aware_join
from tallystar.session import fits_broadcast
from tallystar.sources.scratch import materialize

#: Caps the broadcast Bloom filter's bit array at 16 MB. Above five million keys, the false positive rate rises.
MAX_BLOCKS = 1 << 19


class KeyFilter:
    """A membership filter that broadcasts a materialized ``keys`` table if it is small, or else its Bloom filter.

    Key comparison is null-safe. Filtered rows must have key columns with the same names and types. Passing an
    approximate ``count`` of the keys skips the pass that sizes the Bloom filter.
    """

    def __init__(self, keys: DataFrame, count: int | None = None):
        self._keys = keys
        self._hash = F.xxhash64(*keys.columns).alias("hash")
        self._filter = None
        if not fits_broadcast(keys):
            bloom = BloomTable.of(
                keys.select(self._hash), "hash", max_blocks=MAX_BLOCKS, count=count
            )
            self._filter = BloomTable(
                F.broadcast(materialize(bloom.table, "sieve")), bloom.blocks
            )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into candidate matches, which may include false positives, and definite non-matches."""
        if self._filter is None:
            return self._join(rows, "left_semi"), self._join(rows, "left_anti")
        flagged_df = self._filter.screen(
            rows.select(F.struct("*").alias("row"), self._hash), "hash", "maybe"
        )
        return flagged_df.filter("maybe").select("row.*"), flagged_df.filter(
            "NOT maybe"
        ).select("row.*")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the exact anti join of ``rows`` with the keys. At most the candidate matches are shuffled."""
        candidates, unmatched_df = self.split(rows)
        return (
            unmatched_df
            if self._filter is None
            else unmatched_df.union(self._join(candidates, "left_anti"))
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return skew_aware_join(
            rows, self._keys, self._keys.columns, how, nulls_match=True
        )
