"""Helpers for exposing tables to SQL clients through the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.frames import align_to_schema
from tallystar.sources.store import Snapshot


def register_views(snapshot: Snapshot, prefix: str = "") -> list[str]:
    """Register each table in a snapshot as a session-scoped temporary view and return the view names."""
    for table in snapshot.tables:
        snapshot.read(table).createOrReplaceTempView(prefix + table)
    return [prefix + table for table in snapshot.tables]


def create_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create a Parquet table from a DDL schema if it does not exist. The name may be database-qualified."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}) USING parquet",
        {"name": table},
    )


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append rows to a table, matching columns by name and casting to its types. Missing columns are null."""
    align_to_schema(df, df.sparkSession.table(table).schema).write.insertInto(table)
