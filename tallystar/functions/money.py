"""Monetary aggregations that are exact to the cent regardless of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_valid_amount_sql(amount: str) -> str:
    # Spark orders NaN above every number, so the upper bound rules it out.
    return f"{amount} > -1e15 AND {amount} < 1e15"


def _to_cents_sql(amount: str) -> str:
    # A double-to-decimal cast goes through a string and costs ten times as much as the rest of the sum. Use it
    # only where floating-point error could matter: for very large amounts and near half-cent boundaries.
    scaled = f"{amount} * 100"
    return f"""CASE
        WHEN abs({amount}) < 1e9 AND abs({scaled} - rint({scaled})) < 0.499D THEN bigint(rint({scaled}))
        WHEN {_is_valid_amount_sql(amount)} THEN bigint(CAST({amount} AS DECIMAL(18, 2)) * 100)
    END"""


def is_valid_amount(column: str = "amount") -> Column:
    """Check whether an amount can be summed: not null, not NaN and under 1e15 in magnitude."""
    return F.expr(_is_valid_amount_sql(column))


def log_size(column: str = "amount") -> Column:
    """Return the natural logarithm of the absolute amount, or null for zero and invalid amounts."""
    return F.expr(
        f"IF({_is_valid_amount_sql(column)} AND {column} <> 0, ln(abs({column})), NULL)"
    )


def total(column: str = "amount", where: str | None = None) -> Column:
    """Sum valid amounts as a decimal, rounding each to cents (half away from zero).

    ``where`` is a SQL predicate that filters the rows. An empty sum is 0. Cents are split at one million into
    high and low parts that are summed separately, so the aggregation uses primitive types without overflowing.
    """
    cents = _to_cents_sql(column)
    filter_clause = f"FILTER (WHERE {where})" if where else ""
    high_sum = f"CAST(coalesce(sum(double({cents} DIV 1000000)) {filter_clause}, 0) AS DECIMAL(26, 0))"
    low_sum = f"coalesce(sum({cents} % 1000000) {filter_clause}, 0)"
    return F.expr(f"{high_sum} * 10000 + {low_sum} * 0.01")


def as_doubles(*columns: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that casts decimal sums to doubles. Apply it after all arithmetic is done."""
    return {column: F.expr(f"double({column})") for column in columns}
