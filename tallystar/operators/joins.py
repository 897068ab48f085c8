"""Joins between a large DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.session import fits_broadcast, max_group_rows, shuffle_partitions

#: Maximum salted keys per join task. Any key beyond this cap has under a quarter of a task's share of the rows.
HOT_KEYS_PER_TASK = 4
#: Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise, hot keys are salted: their lookup rows are
    replicated to every task, and ``df`` is spread across the replicas. Adaptive query execution (AQE) alone is
    not enough, because it measures skew in compressed bytes, and identical rows compress to almost nothing.

    Hot keys are detected by sampling ``df``, which affects performance but never the result. If ``df`` is
    expensive to compute, pass a cheaper DataFrame with the same keys as ``like``. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    like = df if like is None else like
    hot_key_hashes = (
        []
        if fits_broadcast(lookup) or fits_broadcast(like)
        else _find_hot_key_hashes(like, on)
    )
    if not hot_key_hashes:
        return join_on_hash(df, lookup, on, how, nulls_match)
    is_hot = F.xxhash64(*on).isin(hot_key_hashes)
    num_salts = shuffle_partitions(df.sparkSession)
    # Unlike a random salt, the partition id is stable across task retries.
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicas = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return join_on_hash(salted, replicas, [*on, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def join_on_hash(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on a hash of the join keys, then compare the keys themselves to rule out collisions.

    A single integer is much faster to sort and probe than several strings. No other step is partitioned by the
    hash, so AQE can always split a skewed partition, even next to an aggregation on the same keys.

    Key columns must have the same types on both sides, since equal values of different types hash differently.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup.dtypes)
    mismatched = [column for column in on if left_types[column] != right_types[column]]
    if mismatched:
        raise TypeError(f"the two sides differ in the type of {mismatched}")
    key_aliases = {column: f"_{column}_there" for column in on}
    equality_op = "<=>" if nulls_match else "="
    same_hash = (
        f"xxhash64({', '.join(on)}) = xxhash64({', '.join(key_aliases.values())})"
    )
    same_keys = " AND ".join(
        f"{left_key} {equality_op} {right_key}"
        for left_key, right_key in key_aliases.items()
    )
    # Wrap the equalities in a function so Spark keeps them as a residual condition rather than extra join keys.
    condition = F.expr(f"{same_hash} AND greatest({same_keys}, false)")
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _find_hot_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys whose estimated row count exceeds the per-task limit."""
    max_rows = max_group_rows(df.sparkSession)
    fraction = min(_SAMPLES_PER_HOT_KEY / max_rows, 1.0)
    counts = df.select(*on).sample(fraction, seed=1).groupBy(F.xxhash64(*on)).count()
    hot_keys = counts.filter(f"count > {max_rows * fraction}").orderBy(F.desc("count"))
    return [
        key_hash
        for key_hash, _ in hot_keys.take(
            HOT_KEYS_PER_TASK * shuffle_partitions(df.sparkSession)
        )
    ]
