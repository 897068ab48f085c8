"""Parse text lines into typed rows, keeping malformed lines along with their error reason."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions import fields
from tallystar.model import Feed
from tallystar.sources.frames import computed_once

#: Columns that describe a malformed line. All three are null for a well-formed line.
PARSE_ERROR_COLUMNS = ("line_text", "reason", "column_name")


def split_line_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Split ``line_text`` into one string column per feed column, and add ``field_count``."""
    raw_fields = {
        column: F.expr(f"get(_fields, {index})")
        for index, column in enumerate(feed.columns)
    }
    return (
        lines.withColumn("_fields", fields.split_fields("line_text"))
        .withColumns({"field_count": F.size("_fields"), **raw_fields})
        .drop("_fields")
        .withColumns({column: fields.unquote_field(column) for column in feed.columns})
        .transform(computed_once)
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each non-blank ``line_text`` using the feed's schema. Other columns of ``lines`` are passed through.

    A malformed line keeps its text and gets a ``reason``: ``too_few_fields``, ``too_many_fields``, or
    ``bad_number``, in which case ``column_name`` is the first column that fails to parse as its numeric type.
    """
    if feed.has_header:
        lines = lines.filter(
            F.translate("line_text", '"', "") != ";".join(feed.columns)
        )
    passthrough_cols = [column for column in lines.columns if column != "line_text"]
    numeric_types = {
        field.name: field.type for field in feed.fields if field.type != "string"
    }
    num_fields = len(feed.fields)
    reason_sql = f"""CASE
        WHEN field_count < {num_fields} THEN 'too_few_fields'
        WHEN field_count > {num_fields} THEN 'too_many_fields'
        WHEN column_name IS NOT NULL THEN 'bad_number'
    END"""
    return (
        split_line_fields(lines.filter(~fields.is_blank("line_text")), feed)
        .withColumns(
            {
                f"_{name}": fields.parse_as_type(name, type_name)
                for name, type_name in numeric_types.items()
            }
        )
        .transform(computed_once)
        .withColumn(
            "column_name",
            F.expr(
                f"IF(field_count = {num_fields}, {_first_failed_cast_sql(numeric_types)}, NULL)"
            ),
        )
        .withColumn("reason", F.expr(reason_sql))
        .selectExpr(
            *passthrough_cols,
            *(
                f"_{column} AS {column}" if column in numeric_types else column
                for column in feed.columns
            ),
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            "reason",
            "column_name",
        )
    )


def cast_to_feed_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast a table with externally inferred types to the feed's schema, reporting errors like :func:`parse_lines`.

    Only lossless casts succeed, such as the double 20221003.0 to ``bigint``; numeric strings are parsed as they are
    in text files. A row with a failed cast is marked ``bad_number``, with its values as JSON in ``line_text``.
    """
    source_types = dict(df.dtypes)
    casts = {
        field.name: field.type
        for field in feed.fields
        if source_types[field.name] != field.type
    }
    string_cols = [name for name in casts if source_types[name] == "string"]
    return (
        df.withColumns(
            {
                name: F.when(~F.col(name).isin(*fields.NULL_MARKERS), F.col(name))
                for name in string_cols
            }
        )
        .withColumns(
            {
                f"_{name}": fields.cast_lossless(name, source_types[name], dtype)
                for name, dtype in casts.items()
            }
        )
        .transform(computed_once)
        .withColumn("column_name", F.expr(_first_failed_cast_sql(casts)))
        .selectExpr(
            *(
                f"_{column} AS {column}" if column in casts else column
                for column in feed.columns
            ),
            f"IF(column_name IS NULL, NULL, to_json(struct({', '.join(feed.columns)}))) AS line_text",
            "IF(column_name IS NULL, NULL, 'bad_number') AS reason",
            "column_name",
        )
    )


def _first_failed_cast_sql(columns: Iterable[str]) -> str:
    """Build SQL for the name of the first non-null column whose cast result ``_<name>`` is null."""
    failure_exprs = [
        f"IF({name} IS NOT NULL AND _{name} IS NULL, '{name}', NULL)"
        for name in columns
    ]
    return f"coalesce({', '.join([*failure_exprs, 'string(NULL)'])})"


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Keep the rows from :func:`parse_lines` that parsed successfully, and drop the error columns."""
    return parsed_df.filter("reason IS NULL").drop(*PARSE_ERROR_COLUMNS)


def infer_types(lines: DataFrame, feed: Feed, group_cols: list[str]) -> DataFrame:
    """Return the ``null_count`` and narrowest ``inferred_type`` for each group and ``column_name``.

    Only lines with the expected number of fields are profiled. The feed's declared types are ignored.
    """
    profiles = [
        F.struct(
            F.expr(f"'{column}' AS column_name"),
            F.expr(f"count_if({column} IS NULL) AS null_count"),
            F.max(fields.infer_type_rank(column)).alias("width"),
        )
        for column in feed.columns
    ]
    types_sql = ", ".join(f"'{name}'" for name in fields.TYPES)
    return (
        split_line_fields(lines, feed)
        .filter(f"field_count = {len(feed.fields)}")
        .groupBy(*group_cols)
        .agg(F.array(*profiles).alias("profiles"))
        .selectExpr(*group_cols, "inline(profiles)")
        .selectExpr(
            *group_cols,
            "column_name",
            "null_count",
            f"array({types_sql})[width] AS inferred_type",
        )
    )
