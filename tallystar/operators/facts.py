"""Replace dates and codes with dimension surrogate keys, and resolve those keys back to values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.codes import ListedCodes
from tallystar.functions.dates import to_date_number
from tallystar.functions.money import as_doubles, total
from tallystar.model import CODE_DIMENSIONS, DATES, Dimension, Feed, foreign_keys
from tallystar.operators.joins import skew_aware_join
from tallystar.operators.validation import with_default_dates

Dimensions = Mapping[Dimension, DataFrame]


def build_date_lookup(date_dim: DataFrame) -> DataFrame:
    """Build a ``day_number`` (YYYYMMDD) to ``day_key`` lookup from the date dimension.

    Duplicate dates keep their lowest key to prevent join fan-out. With at most one row per day from
    year 1000 to 9999, the lookup is bounded at 3.3 million pairs of numbers regardless of the input.
    """
    return (
        date_dim.filter(f"year({DATES.column}) BETWEEN 1000 AND 9999")
        .groupBy(to_date_number(DATES.column).alias("day_number"))
        .agg(F.min(DATES.key).alias("day_key"))
    )


def with_date_keys(df: DataFrame, feed: Feed, date_dim: DataFrame) -> DataFrame:
    """Replace each date with its surrogate key, or null if the date is not in the dimension."""
    date_lookup = F.broadcast(build_date_lookup(date_dim))
    df = with_default_dates(df, feed)
    for field in feed.dates:
        df = (
            df.join(date_lookup, F.expr(f"{field.name} = day_number"), "left")
            .withColumn(field.name, F.expr("day_key"))
            .drop("day_number", "day_key")
        )
    return df


def with_fixed_code_keys(df: DataFrame, feed: Feed, codes: ListedCodes) -> DataFrame:
    """Replace each code with its fixed key, or null if it is not listed. No join is required."""
    return df.withColumns(
        {
            dim.column: codes.key(dim)
            for dim in CODE_DIMENSIONS
            if dim.column in feed.columns
        }
    )


def with_member_code_keys(
    df: DataFrame, feed: Feed, dimensions: Dimensions
) -> DataFrame:
    """Replace each code, listed or not, with its surrogate key, or null if it is not in the dimension.

    Code dimensions are unbounded, so Spark decides whether to broadcast each one based on its stored size.
    """
    keyed = df
    for dim in CODE_DIMENSIONS:
        if dim.column in feed.columns:
            keyed = skew_aware_join(
                keyed,
                dimensions[dim].select(dim.column, dim.key),
                [dim.column],
                like=df,
            )
            keyed = keyed.withColumn(dim.column, F.col(dim.key)).drop(dim.key)
    return keyed


def with_attributes(
    facts: DataFrame, feed: Feed, dimensions: Dimensions, attributes: Mapping[str, str]
) -> DataFrame:
    """Join dimension attributes to facts, e.g. ``{"paid_on": "payment_date.fecha"}`` adds a ``paid_on`` column.

    A null key yields null attributes. An attribute aliased to the name of a key column replaces that column.
    """
    attributes_by_key: dict[str, dict[str, str]] = {}
    for name, path in attributes.items():
        key_column, _, attribute = path.partition(".")
        attributes_by_key.setdefault(key_column, {})[name] = attribute
    joined = facts
    for key_column, dim_attributes in attributes_by_key.items():
        dim = foreign_keys(feed)[key_column]
        lookup = dimensions[dim].selectExpr(
            f"{dim.key} AS {key_column}",
            *(f"{attribute} AS _{name}" for name, attribute in dim_attributes.items()),
        )
        joined = skew_aware_join(joined, lookup, [key_column], like=facts)
    temp_cols = {name: f"_{name}" for name in attributes}
    return joined.withColumns(
        {name: F.expr(column) for name, column in temp_cols.items()}
    ).drop(*temp_cols.values())


def decode(facts: DataFrame, feed: Feed, dimensions: Dimensions) -> DataFrame:
    """Replace every foreign key with the date or code it references."""
    attributes = {
        column: f"{column}.{dim.column}" for column, dim in foreign_keys(feed).items()
    }
    return with_attributes(facts, feed, dimensions, attributes)


def summarize(
    facts: DataFrame,
    feed: Feed,
    dimensions: Dimensions,
    group_by: Sequence[str],
    totals: str | None = None,
) -> DataFrame:
    """Aggregate facts into a row count, in a column named after the feed, and a total ``amount``.

    Each item of ``group_by`` is a fact column, such as ``is_fraud``, or a dimension attribute referenced through
    a foreign key, such as ``payment_date.anio``. If ``totals`` is ``rollup`` or ``cube``, the result includes a
    ``totalled`` bitmask (the grouping id) that distinguishes subtotals from null values. Facts are
    pre-aggregated by key to keep the dimension joins small.
    """
    if totals not in (None, "rollup", "cube"):
        raise ValueError(f"totals must be 'rollup' or 'cube', not {totals!r}")
    suffixes = [path.rpartition(".")[2] for path in group_by]
    names = [
        name if suffixes.count(name) == 1 else path.replace(".", "_")
        for name, path in zip(suffixes, group_by)
    ]
    keys = dict.fromkeys(path.partition(".")[0] for path in group_by)
    pre_agg = facts.groupBy(*keys).agg(
        F.expr("count(*) AS facts"), total().alias("amount")
    )
    enriched = with_attributes(
        pre_agg,
        feed,
        dimensions,
        {n: path for n, path in zip(names, group_by) if "." in path},
    )
    measures = [F.sum("facts").alias(feed.name), F.sum("amount").alias("amount")]
    if totals:
        grouped = (
            enriched.rollup(*names) if totals == "rollup" else enriched.cube(*names)
        )
        summary = grouped.agg(F.expr("int(grouping_id()) AS totalled"), *measures)
    else:
        summary = enriched.groupBy(*names).agg(*measures)
    return summary.withColumns(as_doubles("amount"))
