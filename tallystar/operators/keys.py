"""Sequential surrogate key generation without a database sequence, a global sort or any reliance on partitioning."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from itertools import accumulate
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.session import estimate_size_bytes, shuffle_partitions

#: Limits the only data collected to the driver: one row count per bucket, plus one per group.
MAX_BUCKETS = 1 << 16
#: Target rows per bucket, until MAX_BUCKETS is reached. Affects parallelism only, not the generated keys.
BUCKET_ROWS = 50_000
#: Upper bound on the average number of buckets sorted per task. More tasks are added to stay within it.
BUCKETS_PER_TASK = 4
#: Maximum number of duplicates of one row that a single task numbers.
MAX_COPIES = 100_000
#: Target stored size of a hash slice, assuming a single group, until a group has 2 ** MAX_SLICE_BITS slices.
SLICE_BYTES = 256 << 10
#: Limits the number of slice counts that a task holds per group.
MAX_SLICE_BITS = 12
#: Slice counts are used only if this many slices fit in a bucket. Coarser slices would skew the bucket sizes.
SLICES_PER_BUCKET = 4


class NumberedRows(NamedTuple):
    """A DataFrame with sequential keys, and its row count."""

    rows: DataFrame
    count: int


class Groups(NamedTuple):
    """An integer grouping column, such as a month, and the approximate row count for each of its values."""

    column: str
    rows: Mapping[int, int]


class Slices(NamedTuple):
    """Exact row counts for the ``2 ** bits`` equal-width slices of each group's hash range."""

    bits: int
    #: A materialized table with the grouping column, the :func:`row_slice_id` as ``slice``, and its ``count``.
    counts: DataFrame


def choose_slice_bits(rows: DataFrame) -> int:
    """Choose the number of slice bits from the estimated data size, before the groups are known."""
    return min(
        max(estimate_size_bytes(rows) // SLICE_BYTES, 1).bit_length(), MAX_SLICE_BITS
    )


def row_slice_id(rows: DataFrame, bits: int) -> Column:
    """Return each row's hash slice id. ``rows`` must have exactly the columns later passed to :func:`number_rows`."""
    return _hash_slice_id(F.xxhash64(*rows.columns), bits)


def number_rows(
    rows: DataFrame,
    key: str,
    after: int = 0,
    *,
    count: int | None = None,
    groups: Groups | None = None,
    slices: Slices | None = None,
    max_copies: int = MAX_COPIES,
) -> NumberedRows:
    """Prepend a ``key`` column of unique, consecutive integers starting at ``after + 1``.

    Regardless of data size, keys are ordered by the ``groups`` column, if given, and then by row hash. That
    ordering is range-partitioned into buckets. One pass counts the rows per bucket to get its key offset, and one
    shuffle numbers the rows within each bucket. Buckets never span groups, so the result is ready to be written
    by group. Keys depend only on the row values, so they are deterministic across task retries, reruns and clusters.

    ``rows`` is evaluated more than once and must be deterministic. Passing ``count`` or ``groups`` skips the pass
    that sizes the buckets. Also passing ``slices`` skips the pass that counts the rows per bucket, unless a group
    is too large for that number of slices.

    Only duplicate rows can skew a bucket. Skewed buckets are aggregated to counts before the shuffle,
    and the duplicates are then expanded again across many tasks.
    """
    columns = rows.columns
    if groups is None:
        count = rows.count() if count is None else count
        groups = Groups("0L", {0: count})
    if (
        slices
        and (max(groups.rows.values(), default=0) >> slices.bits) * SLICES_PER_BUCKET
        > BUCKET_ROWS
    ):
        slices = None
    bits = slices.bits if slices else 32
    bucket_col, num_buckets, rows_per_bucket = _plan_buckets(groups, bits)
    hashed_df = rows.withColumn("_hash", F.xxhash64(*columns))
    bucketed_df = hashed_df.withColumn(
        "_slice", _hash_slice_id(F.col("_hash"), bits)
    ).withColumn("_bucket", bucket_col)
    if num_buckets == 1 and count is not None:
        bucket_sizes = [count]
    elif slices:
        slice_counts_df = slices.counts.withColumnRenamed("slice", "_slice").withColumn(
            "_bucket", bucket_col
        )
        bucket_sizes = _bucket_sizes(slice_counts_df, num_buckets, F.sum("count"))
    else:
        bucket_sizes = _bucket_sizes(bucketed_df, num_buckets, F.count("*"))

    key_offset = F.get(
        _bigint_array_literal(accumulate(bucket_sizes, initial=after)), "_bucket"
    )
    bucket_window = Window.partitionBy("_bucket").orderBy("_hash", *columns)
    skew_threshold = (
        median(bucket_sizes) if len(groups.rows) == 1 else rows_per_bucket
    ) + max_copies
    skewed_buckets = ", ".join(
        str(bucket_id)
        for bucket_id, size in enumerate(bucket_sizes)
        if size > skew_threshold
    )

    unskewed_df = (
        bucketed_df.filter(f"_bucket NOT IN ({skewed_buckets})")
        if skewed_buckets
        else bucketed_df
    )
    num_partitions = shuffle_partitions(rows.sparkSession)
    num_tasks = max(
        min(num_buckets, num_partitions), math.ceil(num_buckets / BUCKETS_PER_TASK)
    )
    if len(groups.rows) > 1 or num_tasks > num_partitions:
        # Each group becomes a file, which has a fixed cost however small it is, so avoid coalescing partitions by size.
        unskewed_df = unskewed_df.repartition(num_tasks, "_bucket")
    numbered_df = unskewed_df.select(
        (key_offset + F.row_number().over(bucket_window)).alias(key), *columns
    )
    if skewed_buckets:
        duplicate_counts_df = (
            bucketed_df.filter(f"_bucket IN ({skewed_buckets})")
            .groupBy("_bucket", "_hash", *columns)
            .agg(F.expr("count(*) AS _copies"))
            .withColumn(
                "_before",
                key_offset + F.sum("_copies").over(bucket_window) - F.col("_copies"),
            )
        )
        expanded_df = repeat_rows(duplicate_counts_df, "_copies", "_copy", max_copies)
        numbered_df = numbered_df.union(
            expanded_df.selectExpr(f"_before + _copy AS {key}", *columns)
        )
    return NumberedRows(numbered_df, sum(bucket_sizes))


def repeat_rows(
    rows: DataFrame, count_col: str, name: str, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1 in column ``name``. Large counts are split across tasks."""
    return (
        rows.withColumn(
            name, F.expr(f"explode(sequence(1L, {count_col}, {max_copies}))")
        )
        .repartition(shuffle_partitions(rows.sparkSession), *rows.columns, name)
        .withColumn(
            name,
            F.expr(
                f"explode(sequence({name}, least({name} + {max_copies - 1}, {count_col})))"
            ),
        )
    )


def get_max_key(table: DataFrame, key: str) -> int:
    """Return the table's highest key, after which new rows are numbered, or 0 if the table is empty."""
    return table.agg(F.max(key)).first()[0] or 0


def _hash_slice_id(hash_col: Column, bits: int) -> Column:
    """Map a hash to a slice id from 0 to ``2 ** bits - 1``, preserving hash order."""
    return F.shiftright(hash_col, 64 - bits) + 2 ** (bits - 1)


def _plan_buckets(groups: Groups, bits: int) -> tuple[Column, int, int]:
    """Return the bucket id column, the bucket count and the target rows per bucket.

    Each group's slices are distributed evenly across its buckets, in order.
    """
    rows_per_bucket = max(BUCKET_ROWS, sum(groups.rows.values()) // MAX_BUCKETS + 1)
    # Leave headroom, since rounding can give a bucket one extra slice.
    bucket_counts = {
        group: 1 + n // (rows_per_bucket - (n >> bits))
        for group, n in sorted(groups.rows.items())
    }
    offsets = dict(zip(bucket_counts, accumulate(bucket_counts.values(), initial=0)))
    # The group lookup is a linear search, so put the largest groups first.
    by_size = sorted(bucket_counts, key=groups.rows.get, reverse=True)
    index = (
        F.array_position(_bigint_array_literal(by_size), F.expr(groups.column)) - 1
    ).cast("int")
    offset, bucket_count = (
        F.get(_bigint_array_literal(map(lookup.get, by_size)), index)
        for lookup in (offsets, bucket_counts)
    )
    bucket_in_group = F.shiftright(F.col("_slice") * bucket_count, bits)
    return (
        (offset + bucket_in_group).cast("int"),
        max(sum(bucket_counts.values()), 1),
        rows_per_bucket,
    )


def _bigint_array_literal(values: Iterable[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def _bucket_sizes(bucketed_df: DataFrame, num_buckets: int, size: Column) -> list[int]:
    size_by_bucket = dict(bucketed_df.groupBy("_bucket").agg(size).collect())
    return [size_by_bucket.get(bucket_id, 0) for bucket_id in range(num_buckets)]
