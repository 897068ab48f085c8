"""Test column expressions against pure Python reference implementations."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar import STANDARD_CODES, ListedCodes, session
from tallystar.functions import dates, fields, money
from tallystar.model import CURRENCIES, GATEWAYS, METHODS
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import local_frame

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, values, type_name, expression) -> list:
    df = local_frame(spark, [(value,) for value in values], f"value {type_name}")
    return [result for (result,) in df.select(expression).collect()]


def reference_parse_date(number: int | None) -> date | None:
    try:
        return (
            date(number // 10000, number // 100 % 100, number % 100)
            if len(str(number)) == 8
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_day_parses_only_valid_calendar_dates(spark, ansi):
    years = [
        999,
        1000,
        1582,
        1900,
        2000,
        2023,
        2024,
        2100,
        2200,
        2300,
        2400,
        9999,
        10000,
    ]
    numbers = [
        year * 10000 + month_day for year in years for month_day in [*range(1450), 9999]
    ]
    numbers += [None, 0, -20220103, 2**63 - 1, -(2**63)]
    with session.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, numbers, "bigint", dates.to_day("value")) == [
            reference_parse_date(n) for n in numbers
        ]


def test_valid_date_numbers_cover_years_1000_to_9999(spark):
    valid_df = spark.range(10**8).filter(dates.is_valid_date("id"))
    num_days = (date(9999, 12, 31) - date(1000, 1, 1)).days + 1
    assert (
        valid_df.withColumn("day", dates.to_day("id"))
        .filter(dates.to_date_number("day") == F.col("id"))
        .count()
        == num_days
    )
    assert valid_df.count() == num_days


def test_zero_is_sentinel_for_pending_date(spark):
    numbers = [0, None, 19000101, 20220103, 7]
    assert evaluate(spark, numbers, "bigint", dates.zero_to_default("value")) == [
        19000101,
        *numbers[1:],
    ]
    assert evaluate(spark, numbers, "bigint", dates.to_actual_day("value")) == [
        None
    ] * 3 + [date(2022, 1, 3), None]
    assert evaluate(spark, numbers, "bigint", dates.is_invalid_date("value")) == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert evaluate(
        spark, numbers, "bigint", dates.is_invalid_date("value", zero_allowed=True)
    ) == [False] * 4 + [True]


def python_cents(amount: float | None) -> Decimal:
    is_valid = amount is not None and abs(amount) < 1e15
    return (
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if is_valid
        else Decimal(0)
    )


@few_examples
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.integers(-(10**13), 10**13).map(lambda n: n / 1000),
        min_size=50,
    )
)
def test_amounts_round_half_up_from_decimal_representation(spark, amounts):
    amounts = [
        *amounts,
        0.125,
        -0.125,
        1.005,
        2.675,
        0.00499999,
        1e-300,
        1e15,
        math.nan,
        -math.inf,
        None,
    ]
    df = local_frame(spark, enumerate(amounts), "place int, amount double")
    assert dict(df.groupBy("place").agg(money.total()).collect()) == dict(
        enumerate(map(python_cents, amounts))
    )


def test_total_is_exact_when_cents_exceed_64_bits(spark):
    df = spark.range(1000).selectExpr("IF(id = 0, 0.01D, 999999999999999D) AS amount")
    assert df.agg(money.total(), money.total(where="amount < 0")).first() == (
        Decimal("998999999999999001.01"),
        0,
    )


@few_examples
@given(
    st.lists(
        st.lists(
            st.text('a ;"ñ💳\\,') | st.sampled_from(fields.NULL_MARKERS),
            min_size=3,
            max_size=3,
        )
    )
)
def test_csv_fields_round_trip(spark, records):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", quoting=quoting).writerows(records)
        lines_df = local_frame(
            spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
        )
        split_df = lines_df.select(fields.split_fields("line").alias("fields"))
        parsed_df = split_df.select(
            F.size("fields"), *(fields.unquote_field(f"fields[{i}]") for i in range(3))
        )
        assert parsed_df.collect() == [
            (3, *(None if f in fields.NULL_MARKERS else f for f in row))
            for row in records
        ]


def test_long_quoted_field_is_parsed_intact(spark):
    line = '1;"' + 'a"";' * 200_000 + '";2'
    (parsed_fields,) = evaluate(spark, [line], "string", fields.split_fields("value"))
    assert [len(field) for field in parsed_fields] == [1, 800_002, 1]


NUMERIC_STRINGS = [
    "7",
    " +7 ",
    "-0",
    "007",
    "7.",
    "7.000",
    ".7e1",
    "70E-1",
    "7.5",
    "0e99",
    "0.0e-999999999",
    "1e-999999999",
]
NUMERIC_STRINGS += [
    "1e18",
    "1e19",
    "1e999999999",
    "1." + "0" * 50 + "1",
    "0." + "9" * 30,
    "1" + "0" * 50 + "e-49",
    "-.5e1",
]
NUMERIC_STRINGS += [
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
    "9.223372036854775807e18",
    "9007199254740993.0",
    " 1.5e1 ",
]
NUMERIC_STRINGS += [
    " ",
    ".",
    "-",
    "e5",
    "1e",
    "1,5",
    "1 5",
    "0x10",
    "1d",
    "1f",
    "inf",
    "Infinity",
    "١٢",
    "\t1",
    "1 ",
]
NUMERIC_STRINGS += [
    "1x1",
    "1-1",
    "1_0",
    "1.2.3",
    "1e1e1",
    "1E+2",
    "0x1p3",
    "1\x7f",
    "\x7f1",
    "2022-10-03",
]


def test_numeric_strings_are_parsed_exactly(spark):
    def parse_decimal(text: str) -> Decimal | None:
        is_number = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return Decimal(text) if is_number else None

    decimals = [parse_decimal(text) for text in NUMERIC_STRINGS]
    expected_bigints = [
        int(n) if n is not None and -(2**63) <= n < 2**63 and n == int(n) else None
        for n in decimals
    ]
    assert (
        evaluate(spark, NUMERIC_STRINGS, "string", fields.to_bigint("value"))
        == expected_bigints
    )
    expected_doubles = [None if n is None else float(n) for n in decimals]
    assert (
        evaluate(spark, NUMERIC_STRINGS, "string", fields.to_double("value"))
        == expected_doubles
    )


def test_length_counts_code_points_and_ignores_trailing_spaces(spark):
    texts = [None, "abc   ", "💳💳💳", " abc", "abc\t", "abé"]
    assert (
        evaluate(spark, texts, "string", fields.is_too_long("value", 3))
        == [False] * 3 + [True] * 3
    )


@pytest.mark.parametrize(
    ("dimension", "code", "key"),
    [(CURRENCIES, "UYP", 2), (GATEWAYS, "GOD-PAY", 7), (METHODS, "ANNULMENT", 12)],
)
def test_code_lookup_requires_exact_match(spark, dimension, code, key):
    df = local_frame(
        spark,
        [(code,), (code.lower(),), (f"{code} ",), (None,)],
        f"{dimension.column} string",
    )
    actual = df.select(
        STANDARD_CODES.key(dimension), STANDARD_CODES.text(dimension)
    ).collect()
    assert actual == [(key, code), *[(None, None)] * 3]


def test_standard_codes_match_sample_data(spark, small_dir):
    assert Dataset(spark, small_dir).codes == STANDARD_CODES


def test_large_code_list_is_not_truncated(spark):
    codes_df = spark.range(40_000).selectExpr(
        "'method' AS kind", "string(id) AS code", "id AS code_id"
    )
    key = ListedCodes.from_table(codes_df).key(METHODS)
    assert spark.sql("SELECT '39999' AS payment_method").select(
        key.alias("key")
    ).collect() == [(39_999,)]
