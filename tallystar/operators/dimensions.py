"""Extract dimension members from staged rows and assign surrogate keys to new members.

Members are represented as strings (dates as YYYYMMDD), so a single pass covers any number of dimensions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.codes import ListedCodes
from tallystar.functions.dates import calendar_parts, is_valid_date, to_date_number
from tallystar.functions.fields import is_too_long
from tallystar.model import DATES, CodeDimension, Dimension, Feed
from tallystar.operators.keys import NumberedRows, number_rows
from tallystar.operators.validation import with_default_dates
from tallystar.sources.frames import computed_once, local_frame, union_all
from tallystar.sources.scratch import materialize


def build_seed_members(
    spark: SparkSession, dimension: CodeDimension, codes: ListedCodes
) -> DataFrame:
    """Build the seed rows of a code dimension from the listed codes and their fixed keys."""
    members = [(key, code, True) for code, key in codes.of(dimension).items()]
    return local_frame(spark, members, dimension.schema)


class BatchProfile(NamedTuple):
    """New dimension members and row counts from a single pass over a staged batch."""

    #: New members of each dimension, with surrogate keys assigned.
    members: dict[Dimension, NumberedRows]
    #: Row counts per feed and payment month (YYYYMM). Rows without a valid payment date are counted under 0.
    months: dict[Feed, dict[int, int]]
    #: Row ``count`` per feed, ``payment_month`` and ``slice``, excluding rows without a slice.
    slices: dict[Feed, DataFrame]


def observed_members(
    staged: Mapping[Feed, DataFrame],
    dimensions: Collection[Dimension],
    slice_exprs: Mapping[Feed, Column] | None = None,
) -> DataFrame:
    """Count the occurrences (``mentions``) of each ``member`` in the staged rows, per ``dimension`` table name.

    A valid date in any date column is a member. A code is a member if it is within the maximum length and its row
    matches one of the dimension's sources. Payment months are counted in the same pass, under their feed's name.
    Rows assigned a slice by ``slice_exprs`` are counted separately from their month, as ``<month>/<slice>``.
    """
    member_dfs = []
    for feed, df in staged.items():
        month = F.when(
            is_valid_date("payment_date"), F.expr("string(payment_date DIV 100)")
        ).otherwise("0")
        if slice_exprs and feed in slice_exprs:
            df = df.withColumn("_slice", slice_exprs[feed])
            month = F.concat_ws("/", month, "_slice")
        members = [(feed.name, month)]
        members += [
            (dimension.table, expr)
            for dimension in dimensions
            for expr in _member_columns(feed, dimension)
        ]
        structs = [
            F.struct(F.lit(name).alias("dimension"), expr.alias("member"))
            for name, expr in members
        ]
        member_dfs.append(
            with_default_dates(df, feed).select(F.inline(F.array(*structs)))
        )
    return (
        union_all(member_dfs)
        .dropna()
        .groupBy("dimension", "member")
        .agg(F.expr("count(*) AS mentions"))
    )


def profile_batch(
    staged: Mapping[Feed, DataFrame],
    stored: Mapping[Dimension, DataFrame],
    after: Mapping[Dimension, int],
    slice_exprs: Mapping[Feed, Column] | None = None,
) -> BatchProfile:
    """Find the members missing from each ``stored`` dimension and assign surrogate keys starting at ``after + 1``.

    The result also includes each feed's row counts by payment month and slice.
    """
    known = union_all(_as_members(df, dimension) for dimension, df in stored.items())
    missing = materialize(
        observed_members(staged, stored, slice_exprs).join(
            known, known.columns, "left_anti"
        ),
        "members",
    )
    month = F.when(
        F.col("dimension").isin([feed.name for feed in staged]),
        F.expr("int(split_part(member, '/', 1))"),
    )
    stats = (
        missing.groupBy("dimension", month)
        .agg(F.count("*"), F.sum("mentions"))
        .collect()
    )
    counts = {name: count for name, _, count, _ in stats}
    members = {}
    for dimension in stored:
        new_members = missing.filter(f"dimension = '{dimension.table}'").select(
            "member"
        )
        df, count = number_rows(
            new_members,
            dimension.key,
            after[dimension],
            count=counts.get(dimension.table, 0),
        )
        members[dimension] = NumberedRows(_to_dimension_rows(df, dimension), count)
    months = {
        feed: {
            month: row_count for name, month, _, row_count in stats if name == feed.name
        }
        for feed in staged
    }
    return BatchProfile(
        members, months, {feed: _slice_counts(missing, feed) for feed in staged}
    )


def find_new_date_members(
    staged: Mapping[Feed, DataFrame], stored: DataFrame, after: int
) -> NumberedRows:
    """Run :func:`profile_batch` for the date dimension only and return its new members."""
    return profile_batch(staged, {DATES: stored}, {DATES: after}).members[DATES]


def _slice_counts(member_counts: DataFrame, feed: Feed) -> DataFrame:
    return member_counts.filter(
        f"dimension = '{feed.name}' AND contains(member, '/')"
    ).selectExpr(
        "bigint(split_part(member, '/', 1)) AS payment_month",
        "bigint(split_part(member, '/', 2)) AS slice",
        "mentions AS count",
    )


def _member_columns(feed: Feed, dimension: Dimension) -> list[Column]:
    if not isinstance(dimension, CodeDimension):
        return [
            F.when(is_valid_date(field.name), F.expr(f"string({field.name})"))
            for field in feed.dates
        ]
    code = F.when(
        ~is_too_long(dimension.column, dimension.max_length), F.col(dimension.column)
    )
    return [
        F.when(F.expr(condition), code)
        for source, condition in dimension.sources
        if source == feed
    ]


def _as_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    member = (
        F.col(dimension.column)
        if isinstance(dimension, CodeDimension)
        else to_date_number(dimension.column)
    )
    return df.select(
        F.lit(dimension.table).alias("dimension"), member.cast("string").alias("member")
    )


def _to_dimension_rows(members: DataFrame, dimension: Dimension) -> DataFrame:
    if isinstance(dimension, CodeDimension):
        return members.selectExpr(
            dimension.key, f"member AS {dimension.column}", "false AS listed"
        )
    date_expr = "make_date(int(substr(member, 1, 4)), int(substr(member, 5, 2)), int(substr(member, 7)))"
    dates = computed_once(
        members.selectExpr(dimension.key, f"{date_expr} AS {dimension.column}")
    )
    return dates.withColumns(calendar_parts(dimension.column))
