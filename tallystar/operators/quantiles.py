"""Exact percentiles computed without collecting all of a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import skew_aware_join
from tallystar.operators.running import (
    Ordering,
    log_scale_sql,
    number_blocks,
    scan_groups,
)
from tallystar.sources.scratch import materialize

#: Each log-scale bucket is about 2 percent wide. The full range of doubles spans about 134,000 buckets.
_BUCKETS_PER_DOUBLING = 32


def discrete_percentiles(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    extra: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's row count (``rows``) and the named percentiles of a low-cardinality column, such as days.

    Uses the nearest-rank method: percentile p of n values is the value at rank ``ceil(p * n / 100)``, without
    interpolation, and percentile 0 is the minimum. ``extra`` lists additional SQL aggregates over the distinct
    values and their counts (``copies``).
    """
    return (
        _build_cumulative_histogram(rows, group, value)
        .groupBy(*group, "rows")
        .agg(*map(F.expr, [*_percentile_exprs(value, percents), *extra]))
    )


def number_percentiles(
    rows: DataFrame, group: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles like :func:`discrete_percentiles`, for high-cardinality finite numbers such as amounts.

    The first pass builds a histogram of narrow buckets to locate the bucket that contains each percentile. The
    second pass filters to those buckets, so only their rows are shuffled and sorted.
    """
    bucket_keys = [*group, "band"]
    bucketed_df = rows.selectExpr(
        *group,
        value,
        f"floor({log_scale_sql(value)} * {_BUCKETS_PER_DOUBLING}) AS band",
    )
    has_percentile = " OR ".join(
        f"{_percentile_rank_sql(p)} BETWEEN position - copies + 1 AND position"
        for p in percents.values()
    )
    target_buckets = _build_cumulative_histogram(bucketed_df, group, "band").filter(
        has_percentile
    )
    target_buckets = materialize(
        target_buckets.selectExpr(
            *bucket_keys, "rows", "position - copies AS rows_below"
        ),
        "bands",
    )

    def add_cumulative_count(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.running(df, "in_band", "sum", F.col("copies"))

    values_df = skew_aware_join(
        bucketed_df, target_buckets, bucket_keys, "inner", nulls_match=True
    )
    values_df = values_df.groupBy(values_df.columns).agg(F.expr("count(*) AS copies"))
    return (
        scan_groups(
            values_df,
            Ordering(bucket_keys, [value], number_blocks(value)),
            add_cumulative_count,
        )
        .withColumn("position", F.expr("rows_below + in_band"))
        .groupBy(*group, "rows")
        .agg(*map(F.expr, _percentile_exprs(value, percents)))
    )


def _build_cumulative_histogram(
    rows: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Return each distinct value's count (``copies``), cumulative count (``position``) and group total (``rows``)."""
    partition_sql = f"PARTITION BY {', '.join(group)}"
    counts = rows.groupBy(*group, value).agg(F.expr("count(*) AS copies"))
    return counts.selectExpr(
        "*",
        f"sum(copies) OVER ({partition_sql} ORDER BY {value}) AS position",
        f"sum(copies) OVER ({partition_sql}) AS rows",
    )


def _percentile_rank_sql(percent: int) -> str:
    return f"greatest((rows * {percent} + 99) DIV 100, 1)"


def _percentile_exprs(value: str, percents: Mapping[str, int]) -> list[str]:
    return [
        f"min({value}) FILTER (WHERE position >= {_percentile_rank_sql(p)}) AS {name}"
        for name, p in percents.items()
    ]
