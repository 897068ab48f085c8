"""Helpers for creating small DataFrames and aligning schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema. The optimizer prunes joins and unions with it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) LIMIT 0"
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from Python tuples as a local relation, so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by name, cast them to its types and fill missing columns with null."""
    unknown_columns = sorted(set(rows.columns).difference(schema.names))
    if unknown_columns:
        raise ValueError(f"the table has no columns {unknown_columns}")
    if rows.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return rows
    return rows.to(schema.toNullable())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def computed_once(rows: DataFrame) -> DataFrame:
    """Add an optimization barrier using a generator that emits each row once.

    Predicate pushdown inlines projected expressions into the filter, which would recompute a column for
    every reference to it. Filters cannot be pushed through the generator. Codegen also emits a separate
    method for each side of the barrier, keeping both small enough for the JVM to JIT-compile.
    """
    return rows.selectExpr("inline(array(struct(*)))")
