"""Validation and conversion of the YYYYMMDD integer dates used in the feeds."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sentinel date for events that have not happened yet, so that the fact still references a dimension row.
DEFAULT_DATE = 19000101

# Indexed by month number. The invalid months 0 and 13 have length 0.
_MONTH_LENGTHS = (0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31, 0)


def _date_parts_sql(column: str) -> tuple[str, str, str]:
    return f"({column} DIV 10000)", f"({column} DIV 100 % 100)", f"({column} % 100)"


def _is_valid_date_sql(column: str) -> str:
    # Arithmetic is several times faster than date parsing and independent of the session's parser policy. Keep the
    # expression short: the optimizer may inline it repeatedly, and the JVM does not JIT-compile large methods.
    month_length = f"get(array{_MONTH_LENGTHS}, int(least({column} DIV 100 % 100, 13)))"
    is_day_in_range = f"{column} % 100 >= 1 AND {column} % 100 <= {month_length}"
    # February 29 is valid every fourth year, except in century years not divisible by 400.
    is_leap_day = f"{column} % 40000 = 229 AND {column} % 4000000 NOT IN (1000229, 2000229, 3000229)"
    return f"{column} >= 10000101 AND {column} <= 99991231 AND ({is_day_in_range} OR {is_leap_day})"


def is_valid_date(column: str) -> Column:
    """Check whether the value is a valid eight-digit Gregorian date. Null input returns null."""
    return F.expr(_is_valid_date_sql(column))


def is_invalid_date(column: str, zero_allowed: bool = False) -> Column:
    """Check whether the value is present but not a valid date. Null input returns false."""
    is_present = (
        f"{column} IS NOT NULL AND {column} <> 0"
        if zero_allowed
        else f"{column} IS NOT NULL"
    )
    return F.expr(f"{is_present} AND NOT ({_is_valid_date_sql(column)})")


def to_day(column: str) -> Column:
    """Convert a YYYYMMDD integer to a date, or null if it is invalid."""
    return F.expr(
        f"IF({_is_valid_date_sql(column)}, make_date({', '.join(_date_parts_sql(column))}), NULL)"
    )


def to_month(column: str) -> Column:
    """Convert like :func:`to_day`, truncating to the first day of the month."""
    year, month, _ = _date_parts_sql(column)
    return F.expr(
        f"IF({_is_valid_date_sql(column)}, make_date({year}, {month}, 1), NULL)"
    )


def to_actual_day(column: str) -> Column:
    """Convert like :func:`to_day`, also mapping the :data:`DEFAULT_DATE` sentinel to null."""
    return to_day(f"IF({column} = {DEFAULT_DATE}, NULL, {column})")


def to_date_number(column: str) -> Column:
    """Convert a date to a YYYYMMDD integer."""
    return F.expr(f"year({column}) * 10000L + month({column}) * 100 + day({column})")


def zero_to_default(column: str) -> Column:
    """Replace 0 with :data:`DEFAULT_DATE`, leaving nulls and other values unchanged."""
    return F.expr(f"IF({column} = 0, {DEFAULT_DATE}, {column})")


def calendar_parts(column: str) -> dict[str, Column]:
    """Return a date's year, month, day of month and English weekday name, keyed by dimension column name."""
    return {
        "anio": F.expr(f"bigint(year({column}))"),
        "mes": F.expr(f"bigint(month({column}))"),
        "dia": F.expr(f"bigint(day({column}))"),
        "dia_semana": F.date_format(column, "EEEE"),
    }


def month_number(column: str) -> Column:
    """Convert a YYYYMMDD integer to months since January of year 1, for computing month differences."""
    year, month, _ = _date_parts_sql(column)
    return F.expr(f"{year} * 12 + {month} - 13")


def timestamp_ntz_literal(value: str | date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp a run's rows."""
    return datetime.now(UTC).replace(tzinfo=None)
