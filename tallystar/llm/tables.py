"""Helpers for reading, filtering and sampling corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.joins import skew_aware_join

#: Maximum number of ids to broadcast (32 MB of longs). Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 4_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def filter_by_ids(
    df: DataFrame,
    ids: DataFrame,
    how: str = "left_semi",
    broadcast_limit: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return the rows whose id is (``left_semi``) or is not (``left_anti``) in the single-column DataFrame ``ids``.

    ``ids`` is counted first, so it should be cheap to compute. If it has at most ``broadcast_limit`` rows, it is
    broadcast to avoid shuffling large text columns.
    """
    (id_col,) = ids.columns
    ids = ids.select(F.col(id_col).cast(df.schema[id_col].dataType))
    if ids.count() <= broadcast_limit:
        ids = F.broadcast(ids)
    return df.alias("rows").join(
        ids.alias("ids"), F.col(f"rows.{id_col}") == F.col(f"ids.{id_col}"), how
    )


def bounded_sample(
    df: DataFrame, limit: int, key_col: str, seed: int = 0, about: int | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key_col``, so the result is independent of partitioning.

    If ``df`` is an aggregation on ``key_col``, pass its estimated row count as ``about`` so that only the sample
    is shuffled.
    """
    key_hash = F.xxhash64(key_col, F.lit(seed))
    # Prefilter so that the final top-k does not receive ``limit`` rows from every partition.
    prefiltered = df.filter(
        F.pmod(key_hash, F.lit(max(df.count() if about is None else about, 1)))
        < 2 * limit + 64
    )
    return prefiltered.orderBy(key_hash).limit(limit)


def with_group_sizes(
    df: DataFrame, key_col: str, size_col: str, at_least: int = 1
) -> DataFrame:
    """Add the row count per ``key_col`` as ``size_col``, and drop groups smaller than ``at_least``.

    Unlike a window function, this never shuffles an entire group into a single task.
    """
    group_sizes = (
        df.groupBy(key_col)
        .agg(F.count("*").alias(size_col))
        .filter(F.col(size_col) >= at_least)
    )
    return skew_aware_join(df, group_sizes, [key_col], "inner")
