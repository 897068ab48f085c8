"""Validation rules that determine which staged rows are loaded into the fact tables.

A row passes the *base rules* if its required fields are non-null, no string exceeds its maximum length, and each
date is missing or valid. It is *loadable* if it passes the base rules and has a payment date.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    is_invalid_date,
    is_valid_date,
    to_day,
    zero_to_default,
)
from tallystar.functions.fields import is_too_long
from tallystar.model import Feed
from tallystar.sources.frames import computed_once


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def violations(feed: Feed) -> dict[str, Column]:
    """Return the failure condition of each base rule, keyed by rule name. No condition evaluates to null."""
    return {
        "missing_flag": _any(
            F.isnull(field.name) for field in feed.fields if field.required
        ),
        "too_long": _any(
            is_too_long(f.name, f.max_length) for f in feed.fields if f.max_length
        ),
        "bad_date": _any(
            is_invalid_date(field.name, field.zero_is_default) for field in feed.dates
        ),
    }


def build_reject_rules(feed: Feed) -> dict[str, Column]:
    """Return the conditions that prevent a row from being loaded, keyed by rule name."""
    return violations(feed) | {"no_payment_date": F.isnull("payment_date")}


def build_source_contract_rules(feed: Feed) -> dict[str, Column]:
    """Return the source's data contract rules: the base rules plus null checks on its key and required columns."""
    required_cols = [
        feed.key,
        *(field.name for field in feed.fields if field.required_at_source),
    ]
    return violations(feed) | {
        f"no_{column}": F.isnull(column) for column in required_cols
    }


def concat_failed_rules(rules: dict[str, Column]) -> Column:
    """Return the comma-separated names of the failed rules, or an empty string if none failed."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in rules.items())
    )


def split_valid_invalid(
    df: DataFrame, rules: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, listing each invalid row's failed rules in ``reasons``.

    Invalid rows are usually few and spread across many partitions, so they are rebalanced to avoid tiny partitions.
    """
    is_invalid = _any(rules.values())
    invalid_df = computed_once(df.filter(is_invalid)).withColumn(
        "reasons", concat_failed_rules(rules)
    )
    return df.filter(~is_invalid), invalid_df.hint("rebalance")


def is_loadable(feed: Feed) -> Column:
    """Return a condition that is true for rows that can be loaded into the fact table."""
    return ~_any(build_reject_rules(feed).values())


def filter_loadable(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep the rows that can be loaded into the fact table."""
    return df.filter(is_loadable(feed))


def rejects(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected rows, each with all its failed rules in ``reasons``."""
    return split_valid_invalid(df, build_reject_rules(feed))[1]


def with_valid_date(
    df: DataFrame, output_col: str, date_col: str = "payment_date"
) -> DataFrame:
    """Keep the rows where ``date_col`` is valid, and add the parsed date as ``output_col``."""
    return df.filter(is_valid_date(date_col)).withColumn(output_col, to_day(date_col))


def with_default_dates(df: DataFrame, feed: Feed) -> DataFrame:
    """Replace 0 with the default date in columns where the feed uses it as a placeholder for "not yet"."""
    return df.withColumns(
        {f.name: zero_to_default(f.name) for f in feed.dates if f.zero_is_default}
    )
