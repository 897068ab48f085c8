"""Test loads to and from externally created tables in an in-process database. All rows are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tallystar import Database, Store
from tallystar.cli import main
from tallystar.sources.database import in_process_database
from tests.comparing import assert_same_rows
from tests.datasets import write_landing_file

EXISTING_TABLE_DDL = """CREATE TABLE stg_payments (
    payment_id BIGINT, currency_code VARCHAR(3), gateway_code VARCHAR(20), payment_method VARCHAR(20),
    payment_date BIGINT, token_customer VARCHAR(50), is_credit VARCHAR(1), is_debit VARCHAR(1), amount DOUBLE
)"""


@pytest.fixture
def database(spark) -> Database:
    database = in_process_database(spark)
    database.execute(
        EXISTING_TABLE_DDL, "INSERT INTO stg_payments (payment_id) VALUES (1)"
    )
    return database


def test_forward_appends_idempotently_to_table_with_only_feed_columns(
    database, tmp_path
):
    write_landing_file(
        tmp_path, "payments/a.csv", "2;BRL;;CASH;20220103;tok_a ;t;f;1e999", "cut;off"
    )
    command = ["forward", str(tmp_path), database.url, str(tmp_path / "record")]
    assert main(command) == main(command) == 0
    appended_row = (2, "BRL", None, "CASH", 20220103, "tok_a ", "t", "f", None)
    assert_same_rows(
        database.read("stg_payments").collect(), [(1, *[None] * 8), appended_row]
    )
    assert (
        Store(database.spark, tmp_path / "record").read("malformed_payments").count()
        == 1
    )
    assert (
        database.execute("SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'")
        == 1
    )
