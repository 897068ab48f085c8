"""Checksums for testing whether two datasets match without a row-by-row comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> str:
    """Build SQL that hashes the given columns. Spark's hash skips nulls, so a null bitmask is hashed as well."""
    null_mask = " | ".join(
        f"IF({column} IS NULL, {1 << index}, 0)" for index, column in enumerate(columns)
    )
    return f"xxhash64({', '.join(columns)}, {null_mask})"


def checksum(hash_column: str) -> Column:
    """Aggregate non-null hashes into an order-independent checksum string that accounts for duplicates."""
    return F.expr(
        f"concat_ws(':', count({hash_column}), bit_xor({hash_column}), sum({hash_column} % 1048573))"
    )
