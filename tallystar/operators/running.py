"""Running aggregates over ordered groups that may be too large for one task.

A window function processes each group in a single task. This module uses a parallel prefix scan instead: a large
group is split into blocks of consecutive rows, each block is scanned independently, and a recursive scan of the
block totals supplies the aggregate of all preceding blocks.
Ranks, lags, as-of joins and exact quantiles can all be expressed as such scans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.joins import join_on_hash, skew_aware_join
from tallystar.session import max_group_rows
from tallystar.sources.scratch import materialize

# SQL templates that merge two partial results of each aggregate. Either input may be null.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class Ordering:
    """A window specification: the grouping columns and the sort order within each group.

    ``blocks`` are SQL expressions, from coarse to fine, that are non-decreasing in the sort columns. Rows with the
    same values for all of them are processed by one task. Without blocks, one task processes the whole group.
    """

    group: Sequence[str]
    order: Sequence[str]
    blocks: Sequence[str] = ()
    descending: bool = False

    def running(
        self,
        df: DataFrame,
        output_col: str,
        agg_func: str,
        value: Column,
        before: bool = False,
    ) -> DataFrame:
        """Add ``output_col``, the running ``sum``, ``min`` or ``max`` of ``value`` up to and including each row.

        With ``before``, the current row is excluded, so the first row of each group gets null.
        """
        block_exprs = {
            f"_block_{depth}": F.expr(block) for depth, block in enumerate(self.blocks)
        }
        df = df.withColumns({**block_exprs, output_col: value})
        return self._scan(
            df, list(block_exprs), self.order, output_col, agg_func, before
        ).drop(*block_exprs)

    def overall(
        self, df: DataFrame, output_col: str, agg_expr: Column, source_df: DataFrame
    ) -> DataFrame:
        """Add ``output_col``, an aggregate over each row's entire group.

        ``source_df`` holds the same rows without any running aggregate columns, so it is cheaper to recompute.
        """
        if not self.blocks:
            return df.withColumn(
                output_col, agg_expr.over(Window.partitionBy(*self.group))
            )
        group_totals = source_df.groupBy(*self.group).agg(agg_expr.alias(output_col))
        return skew_aware_join(
            df, group_totals, self.group, nulls_match=True, like=source_df
        )

    def _scan(
        self,
        df: DataFrame,
        block_cols: list[str],
        order: Sequence[str],
        output_col: str,
        agg_func: str,
        before: bool,
    ) -> DataFrame:
        partition_cols = [*self.group, *block_cols]
        agg_expr = F.expr(f"{agg_func}({output_col})")
        window = Window.partitionBy(*partition_cols).orderBy(
            *(map(F.desc, order) if self.descending else order)
        )
        window = window.rowsBetween(Window.unboundedPreceding, -1 if before else 0)
        running_df = df.withColumn(output_col, agg_expr.over(window))
        if not block_cols:
            return running_df
        block_totals = df.groupBy(*partition_cols).agg(agg_expr.alias(output_col))
        prefix_df = self._scan(
            block_totals,
            block_cols[:-1],
            block_cols[-1:],
            output_col,
            agg_func,
            before=True,
        )
        return (
            join_on_hash(
                running_df,
                prefix_df.withColumnRenamed(output_col, "_carried"),
                partition_cols,
                nulls_match=True,
            )
            .withColumn(
                output_col,
                F.expr(_MERGE_TEMPLATES[agg_func].format("_carried", output_col)),
            )
            .drop("_carried")
        )


def integer_blocks(column: str) -> list[str]:
    """Return block expressions for a ``bigint`` sort column, with at most 65,536 distinct values per block."""
    return [f"shiftright({column}, {bits})" for bits in (48, 32, 16)]


def log_scale_sql(column: str) -> str:
    """Build SQL that maps a finite number to a signed, order-preserving log2 scale."""
    # log2 of the smallest double is -1074, so adding 1075 keeps the logarithm positive and preserves the sign.
    return f"IF({column} = 0, 0, signum({column}) * (log2(abs({column})) + 1075))"


def number_blocks(column: str) -> list[str]:
    """Return block expressions for finite numbers of any magnitude, with at most a few million values per block."""
    return [f"floor({log_scale_sql(column)} * {2**bits})" for bits in (10, 31)]


def scan_groups(
    df: DataFrame,
    ordering: Ordering,
    scan_func: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply ``scan_func`` to every group, incurring the cost of blocks only for the few skewed groups."""
    skew_threshold = max_group_rows(df.sparkSession)
    df = materialize(df, "groups")
    ordering_without_blocks = replace(ordering, blocks=())
    # Count by hash to keep the shuffled rows small. A collision only sends a small group down the slower path.
    hashed_df = df.withColumn("_group", F.xxhash64(*ordering.group))
    skewed_hashes = (
        hashed_df.groupBy("_group")
        .count()
        .filter(f"count > {skew_threshold}")
        .select("_group")
    )
    if skewed_hashes.isEmpty():
        return scan_func(df, ordering_without_blocks)
    skewed_hashes = materialize(skewed_hashes, "huge-groups")
    unskewed_df = skew_aware_join(
        hashed_df, skewed_hashes, ["_group"], "left_anti"
    ).drop("_group")
    skewed_df = skew_aware_join(hashed_df, skewed_hashes, ["_group"], "left_semi").drop(
        "_group"
    )
    return scan_func(unskewed_df, ordering_without_blocks).unionByName(
        scan_func(skewed_df, ordering)
    )
