"""A distributed Bloom filter, stored as a DataFrame so that it need not fit on a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for a value are in one row of four
64-bit words. Building it takes an aggregation, and probing it takes a single join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter table and the number of ``blocks`` its values are hashed into."""

    #: The ``block`` index and its word columns. Blocks with no bits set are omitted.
    table: DataFrame
    blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column: str,
        bits_per_value: int = 24,
        max_blocks: int | None = None,
        count: int | None = None,
    ) -> BloomTable:
        """Build a Bloom filter from the column's non-null values.

        At 24 bits per value, the false positive rate is about 1 in 5,000. If ``max_blocks`` leaves fewer bits
        per value, the rate increases, but there are still no false negatives. ``count`` is the approximate
        number of distinct values; if omitted, it is estimated with an extra scan.
        """
        values = df.select(column).dropna()
        cardinality = (
            values.agg(F.approx_count_distinct(column)).first()[0]
            if count is None
            else count
        )
        num_blocks = max(
            math.ceil(cardinality * bits_per_value / (64 * len(_WORD_COLUMNS))), 1
        )
        num_blocks = min(num_blocks, max_blocks or num_blocks)
        word_aggs = [
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in _bit_masks(column).items()
        ]
        return cls(
            values.groupBy(_block_index(column, num_blocks).alias("block")).agg(
                *word_aggs
            ),
            num_blocks,
        )

    def screen(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if the row's value is definitely not in the filter.

        ``column`` must have the same type as the column the filter was built from.
        """
        all_bits_set = " AND ".join(
            f"(~{word} & {mask}) = 0" for word, mask in _bit_masks(column).items()
        )
        probed = df.withColumn("block", _block_index(column, self.blocks)).join(
            self.table, "block", "left"
        )
        return probed.selectExpr(
            *df.columns, f"coalesce({all_bits_set}, false) AS {output_col}"
        )


def _block_index(column: str, num_blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64({column}), {num_blocks})")


def _bit_masks(column: str) -> dict[str, str]:
    """Return a SQL bitmask expression per word, with two bits chosen by six-bit slices of a second hash."""

    def bit_expr(slice_index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64({column}, 1), {6 * slice_index}) & 63))"

    return {
        word: f"({bit_expr(2 * index)} | {bit_expr(2 * index + 1)})"
        for index, word in enumerate(_WORD_COLUMNS)
    }
