"""Checks for key constraints, which Parquet does not enforce. Each check returns its violations."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate primary key ``value`` with its ``row_count``."""
    return _value_counts(df, key).filter("value IS NULL OR row_count > 1")


def find_orphan_keys(df: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return each non-null ``value`` of ``column`` missing from ``parent_keys``, with its ``row_count``.

    ``parent_keys`` must have a single column. Values are aggregated first, so frequent keys cannot skew the join.
    """
    counts = _value_counts(df, column).filter("value IS NOT NULL")
    return counts.join(parent_keys.toDF("value"), "value", "left_anti")


def column_value_counts(
    df: DataFrame, columns: Collection[str], *group_by: str
) -> DataFrame:
    """Compute each value's ``row_count`` per ``group_by`` and ``column_name``, in one scan and one shuffle.

    Types are preserved: each value goes in the column for its type, such as ``string_value`` or ``bigint_value``,
    and the other value columns are null.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name in columns}
    value_cols = {f"{dtype}_value": dtype for dtype in dtypes.values()}
    exprs = [
        ", ".join(
            [
                str(i),
                *(
                    name if col_type == dtype else f"CAST(NULL AS {dtype})"
                    for dtype in value_cols.values()
                ),
            ]
        )
        for i, (name, col_type) in enumerate(dtypes.items())
    ]
    unpivoted = df.selectExpr(
        *group_by,
        f"stack({len(exprs)}, {', '.join(exprs)}) AS (place, {', '.join(value_cols)})",
    )
    counts = unpivoted.groupBy(unpivoted.columns).agg(F.expr("count(*) AS row_count"))
    return counts.select(
        *group_by,
        F.get(F.lit(list(dtypes)), "place").alias("column_name"),
        *value_cols,
        "row_count",
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.expr(f"{column} AS value")).agg(F.expr("count(*) AS row_count"))
