"""Parsing for the feeds' text format: ``;`` delimiters, optional double quotes, null markers and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Strings that represent null in exports from spreadsheets, databases and scripts.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

#: Supported field types, from narrowest to widest.
TYPES = ("bigint", "double", "string")

# Possessive quantifiers prevent catastrophic backtracking on any input.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^;]*+);'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_WHOLE_NUMBER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.0*+)? *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_blank(line: str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.expr(f"rtrim({line}) = ''")


def split_fields(line: str) -> Column:
    """Split a line into an array of fields, preserving quotes. A quoted ``;`` is not treated as a delimiter."""
    quote_aware_split = (
        f"regexp_extract_all(concat({line}, ';'), r'{_FIELD_PATTERN}', 1)"
    )
    return F.expr(
        f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ';', -1))"""
    )


def unquote_field(field: str) -> Column:
    """Unquote a field and convert null markers to null. Whitespace is not trimmed."""
    null_literals = ", ".join(
        f"""'{marker}', '"{marker}"'""" for marker in NULL_MARKERS
    )
    return F.expr(f"""CASE
        WHEN {field} IN ({null_literals}) THEN NULL
        WHEN {field} LIKE '"%"' THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END""")


def _has_digit_bounds_sql(text: str) -> str:
    # Fast path that avoids a regex: a castable string that starts with 1-9 and ends in a digit is a valid number.
    return f"contains('123456789', substr({text}, 1, 1)) AND contains('0123456789', substr({text}, -1))"


def to_double(text: str) -> Column:
    """Parse a double, or return null. Stricter than a cast, which also accepts ``1d``, ``0x1p3`` and ``inf``."""
    return F.expr(
        f"IF({_has_digit_bounds_sql(text)} OR {text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
    )


def to_bigint(text: str) -> Column:
    """Parse a whole number that fits in 64 bits, such as ``7``, ``7.0`` or ``0.7e1``. Return null otherwise."""
    is_plain_integer = " AND ".join(
        [
            _has_digit_bounds_sql(text),
            *(f"NOT contains({text}, '{char}')" for char in ".eE"),
        ]
    )
    significant_digits = f"btrim(regexp_replace({text}, '[eE].*|[^0-9]', ''), '0')"
    # Avoid casting magnitudes below 1 to decimal: with a huge negative exponent, the cast would take minutes.
    rounded = f"try_cast(IF(abs(try_cast({text} AS DOUBLE)) < 1, '0', {text}) AS DECIMAL(20, 0))"
    # A number is whole if rounding it to an integer preserves its significant digits.
    return F.expr(f"""CASE
        WHEN {is_plain_integer} OR {text} RLIKE r'{_WHOLE_NUMBER_PATTERN}' THEN try_cast(substring_index({text}, '.', 1) AS BIGINT)
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND {significant_digits} = btrim(string({rounded}), '-0')
            THEN try_cast({rounded} AS BIGINT)
    END""")


def parse_as_type(text: str, type_name: str) -> Column:
    """Parse a field as ``bigint``, ``double`` or ``string``, returning null if parsing fails."""
    parsers = {"bigint": to_bigint, "double": to_double, "string": F.expr}
    return parsers[type_name](text)


def cast_lossless(column: str, source_type: str, target_type: str) -> Column:
    """Cast a column from ``source_type`` to ``target_type``, returning null where the cast would be lossy.

    Dates and flags inferred as floating point upstream must be whole numbers, so ``1.0`` becomes the string ``1``.
    """
    if source_type not in ("float", "double") or target_type == "double":
        return parse_as_type(f"string({column})", target_type)
    is_whole = f"{column} = rint({column}) AND {column} >= -power(2, 63) AND {column} < power(2, 63)"
    return F.expr(
        f"CAST(IF({is_whole}, try_cast({column} AS BIGINT), NULL) AS {target_type})"
    )


def infer_type_rank(text: str) -> Column:
    """Return the index in :data:`TYPES` of the narrowest type that can represent the field as written.

    Nulls are inferred as ``double``. Take the ``max`` rank over a column's values to infer the column type.
    """
    return F.expr(f"""CASE
        WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN IF(try_cast({text} AS BIGINT) IS NULL, 1, 0)
        WHEN {text} IS NULL OR {text} RLIKE r'{_NUMBER_PATTERN}' THEN 1
        ELSE 2
    END""")


def stored_length(column: str) -> Column:
    """Return the length that counts against a ``varchar`` limit: code points, excluding trailing spaces."""
    return F.expr(f"char_length(rtrim({column}))")


def is_too_long(column: str, max_length: int) -> Column:
    """Check whether :func:`stored_length` exceeds ``max_length``. Null input returns false."""
    # Check the byte length first: it is already known and is an upper bound on the number of code points.
    exceeds_limit = f"octet_length({column}) > {max_length} AND char_length(rtrim({column})) > {max_length}"
    return F.expr(f"{column} IS NOT NULL AND {exceeds_limit}")
