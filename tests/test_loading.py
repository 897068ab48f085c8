"""Tests for loading hand-written landing files. All rows and their data quality errors are synthetic."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallystar import (
    CHARGEBACKS,
    PAYMENTS,
    LoadOptions,
    OnViolation,
    Star,
    Store,
)
from tallystar.cli import main
from tallystar.model import foreign_keys
from tallystar.plans.loading.inference import stage_with_inferred_types
from tallystar.plans.quality.files import load_audit
from tallystar.session import settings
from tallystar.sources.archive import archive_landing
from tallystar.sources.database import in_process_database
from tests.comparing import assert_consecutive_keys
from tests.datasets import write_landing_file

QUARANTINE = LoadOptions(OnViolation.QUARANTINE)

FIRST_PAYMENTS = [
    "101;BRL;ADYEN;CREDIT_CARD;20220103;tok_a;t;f;100.50",
    "102;ARS;WOMPI;CASH;20220104;tok_b;f;f;20.00",
    "103;UYP;;TRANSFER;20220103;tok_c;f;t;35.25",
    "104;USD;NEWPAY;CRYPTO;20220228;tok_a;t;f;10.00",
    "105;CLP;;;20220228;;f;f;-5.00",
    "106;BRL;ADYEN;REFUND;;tok_d;t;f;7.75",
]
FIRST_CHARGEBACKS = [
    "901;20220103;20220110;20220115;BRL;tok_a;100.50;t",
    "902;20220103;20220112;0;UYP;tok_c;35.25;f",
    "903;20220228;;;;tok_a;10.00;f",
    "904;;20220301;20220305;ARS;tok_b;20.00;t",
]
SECOND_PAYMENTS = [
    "107;BRL;KALA;BONO;20220103;tok_e;f;t;1.00",
    "108;ARS;WALLET;LENDING;20211231;tok_b;t;f;2.00",
]

# Source ID, currency key, gateway key, method key, and the date referenced by the date key.
FIRST_PAYMENT_KEYS = [
    (101, 1, 5, 9, "2022-01-03"),
    (102, 3, 4, 6, "2022-01-04"),
    (103, 2, None, 2, "2022-01-03"),
    (104, None, None, None, "2022-02-28"),
    (105, None, None, None, "2022-02-28"),
]
# Source ID, currency key, and the dates referenced by the payment, notification and debit date keys.
FIRST_CHARGEBACK_KEYS = [
    (901, 1, "2022-01-03", "2022-01-10", "2022-01-15"),
    (902, 2, "2022-01-03", "2022-01-12", "1900-01-01"),
    (903, None, "2022-02-28", None, None),
]


def land_first_files(root: Path) -> Path:
    write_landing_file(root, "payments/p1.csv", *FIRST_PAYMENTS)
    write_landing_file(root, "chargebacks/c1.csv", *FIRST_CHARGEBACKS)
    return root


def fact_keys(star: Star, feed) -> list[tuple]:
    facts = star.facts(
        feed, **{field.name: f"{field.name}.string(fecha)" for field in feed.dates}
    ).collect()
    assert_consecutive_keys(fact[feed.key] for fact in facts)
    return sorted(
        tuple(fact[column] for column in ("source_id", *foreign_keys(feed)))
        for fact in facts
    )


def staged_ids(store: Store) -> list[int]:
    return sorted(row.payment_id for row in store.read("stg_payments").collect())


def test_cli_stages_builds_exports_and_publishes_star_schema(spark, tmp_path):
    landing = land_first_files(tmp_path)
    warehouse = str(tmp_path / "warehouse")
    database = in_process_database(spark)
    spark.sql("CREATE DATABASE handed_on")
    assert main(["check", warehouse]) == 1
    assert (
        main(["stage", str(landing), warehouse])
        == main(["build", warehouse, warehouse])
        == 0
    )
    assert main(["compact", warehouse, "fact_payments"]) == 0
    assert (
        main(["export", warehouse, database.url])
        == main(["publish", warehouse, "handed_on"])
        == 0
    )
    assert fact_keys(Star(database), PAYMENTS) == FIRST_PAYMENT_KEYS
    assert spark.table("handed_on.fact_chargebacks").count() == len(
        FIRST_CHARGEBACK_KEYS
    )


def test_load_fails_on_header_row_without_skip_headers(spark, tmp_path):
    write_landing_file(
        tmp_path, "payments/p2.csv", ";".join(PAYMENTS.columns), *SECOND_PAYMENTS
    )
    command = ["load", str(tmp_path), str(tmp_path / "warehouse")]
    assert [main(command), main([*command, "--skip-headers"])] == [1, 0]
    assert [
        key[0] for key in fact_keys(Star.open(spark, tmp_path / "warehouse"), PAYMENTS)
    ] == [107, 108]


def test_schema_is_inferred_from_first_file_and_enforced_on_later_files(
    spark, tmp_path
):
    os.utime(write_landing_file(tmp_path, "payments/z_empty.csv"), (1, 1))
    os.utime(
        write_landing_file(
            tmp_path, "payments/y_first.csv", "A1;986;;CASH;20220103;tok_a;1;0;10"
        ),
        (2, 2),
    )
    write_landing_file(
        tmp_path,
        "payments/a_later.csv",
        "7;32.0;4.5;;20220104;;;0;2e1",
        "8;BRL;;CASH;20220104;tok_a;1;0;10",
    )
    stage_with_inferred_types(
        spark, tmp_path, tmp_path / "staging", (PAYMENTS, CHARGEBACKS)
    )
    os.utime(
        write_landing_file(
            tmp_path, "payments/old.csv", "9;986;;CASH;20220103;tok_a;1;0;10.5"
        ),
        (0, 0),
    )
    (inferred_feed,) = stage_with_inferred_types(
        spark, tmp_path, tmp_path / "staging", (PAYMENTS, CHARGEBACKS)
    )

    assert [
        f.type for f in inferred_feed.fields
    ] == "string bigint double string bigint string bigint bigint bigint".split()
    store = Store(spark, tmp_path / "staging")
    assert sorted(store.read("stg_payments").select(PAYMENTS.columns).collect()) == [
        ("7", 32, 4.5, None, 20220104, None, None, 0, 20),
        ("A1", 986, None, "CASH", 20220103, "tok_a", 1, 0, 10),
    ]
    assert sorted(
        row.column_name for row in store.read("malformed_payments").collect()
    ) == ["amount", "currency_code"]


def test_archives_and_audits_landing_directory(spark, tmp_path):
    lines = [
        f"{payment_id};BRL;;;20220103;tok_a;t;f;1" for payment_id in range(500)
    ] + ["", "cut;off"]
    write_landing_file(tmp_path / "in", "payments/big one+.csv", *lines)
    write_landing_file(tmp_path / "in", "manual/2022/_notes.txt", "call the bank")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        archive = archive_landing(spark, tmp_path / "in")
    archived_df = archive.read("landed_lines").filter("line_text <> 'call the bank'")
    assert [row.line_text for row in sorted(archived_df.collect())] == lines
    assert sorted(load_audit(spark, str(archive.root)).collect()) == [
        ("manual/2022", "_notes.txt", "other_folder", 1, 0, 0, 0),
        ("payments", "big one+.csv", "loaded", 502, 500, 1, 1),
    ]
