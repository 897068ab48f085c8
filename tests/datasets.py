"""Small test datasets. All tokens, amounts and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallystar import CHARGEBACKS, PAYMENTS, STANDARD_CODES
from tallystar.model import Feed
from tallystar.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LISTED_CODES = [
    {"code": code, "kind": kind, "code_id": code_id}
    for kind, codes in STANDARD_CODES.by_kind.items()
    for code, code_id in codes.items()
]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset and return its path. Omitted tables are empty; listed_codes defaults to the standard codes."""
    tables.setdefault("listed_codes", LISTED_CODES)
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def payment(payment_id: int | None, **changes) -> dict:
    """Build a valid staged payment row, with optional column overrides."""
    values = [payment_id, "BRL", "ADYEN", "CASH", 20220103, "tok_a", "t", "f", 10.0]
    return (
        dict(zip(PAYMENTS.columns, values, strict=True), loaded_at=datetime(2022, 1, 4))
        | changes
    )


def chargeback(chargebacks_id: int | None, **changes) -> dict:
    """Build a valid staged chargeback row that matches the default payment, with optional column overrides."""
    values = [chargebacks_id, 20220103, 20220110, 0, "BRL", "tok_a", 10.0, "f"]
    return (
        dict(
            zip(CHARGEBACKS.columns, values, strict=True),
            loaded_at=datetime(2022, 1, 17),
        )
        | changes
    )


def write_landing_file(root: Path, path: str, *lines: str) -> Path:
    """Write a file under a landing root."""
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return file


_EDGE_CASE_IDS = [None, 0, -1, 2**63 - 1, -(2**63), 2**21, 2**42, 2**53 + 1]
_EDGE_CASE_DATES = [
    None,
    0,
    -20220103,
    2022011,
    220103,
    99999999,
    20220230,
    20211301,
    20220400,
    21000229,
]
_EDGE_CASE_DATES += [
    20000229,
    19000101,
    10000101,
    15821010,
    99991231,
    20320105,
    2**63 - 1,
]
_EDGE_CASE_FLAGS = [None, "", " ", "T", "1", "true", "t ", " t"]
_EDGE_CASE_VALUES = {
    "payment_id": _EDGE_CASE_IDS,
    "chargebacks_id": _EDGE_CASE_IDS,
    "currency_code": [None, "", "brl", "BRL ", " ARS", "EURO", "R$", "CLP"],
    "gateway_code": [
        None,
        "",
        "adyen",
        "ADYEN ",
        "NEWPAY",
        "Ñ" * 20,
        "X" * 21,
        "O'PAY\\",
    ],
    "payment_method": [
        None,
        "",
        "refund",
        "CRÉDITO",
        "CRÉDITO",
        "CASH" + " " * 30,
        "Y" * 21,
    ],
    "payment_date": _EDGE_CASE_DATES,
    "notification_date": _EDGE_CASE_DATES,
    "debit_date": _EDGE_CASE_DATES,
    # The last two values sort differently by code point than by UTF-16 code unit.
    "token_customer": [
        None,
        "",
        " ",
        "guest ",
        "x;y",
        'a"b',
        "z" * 51,
        "💳" * 50,
        "￮",
        "\U0001f600",
    ],
    "is_credit": _EDGE_CASE_FLAGS,
    "is_debit": _EDGE_CASE_FLAGS,
    "is_fraud": _EDGE_CASE_FLAGS,
    "amount": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1e15,
        9.9e14,
        1e-300,
        0.125,
        -0.125,
        1.005,
    ],
}


class _RowGenerator:
    """Generate rows from low-cardinality values so that duplicates, ties and join matches are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.runs = [
            datetime(2021, 6, 1, 3) + timedelta(days=30 * step) for step in range(17)
        ]
        # Add load timestamps right at the jobs' cutoff boundaries.
        self.runs += [datetime(2022, 1, 1), datetime(2022, 9, 1)]
        self.runs += [datetime(2022, 2, 6), datetime(2022, 2, 5, 23, 59, 59)]

    def day(self) -> date:
        start = self.random.choice(
            [
                date(2021, 8, 28),
                date(2021, 12, 27),
                date(2022, 2, 25),
                date(2022, 8, 28),
            ]
        )
        return start + timedelta(
            days=self.random.choice([0, 0, 0, 1, 2, 3, 4, 7, 7, 14, 29, 30, 90, 91])
        )

    def ordinary(self, feed: Feed) -> dict:
        choice = self.random.choice
        paid_on = self.day()
        common_fields = {
            "payment_date": int(f"{paid_on:%Y%m%d}"),
            "currency_code": choice(["BRL", "BRL", "BRL", "ARS", "USD"]),
            "token_customer": choice(["guest", f"tok_{self.random.randrange(200)}"]),
            "amount": choice([10.0, 10.0, 10.0, 19.99, 250.5, 7 / 3]),
            "loaded_at": choice(self.runs),
        }
        if feed is PAYMENTS:
            method = choice(
                ["CASH", "CASH", "CREDIT_CARD", "TRANSFER", "REFUND", "ANNULMENT"]
            )
            common_fields["amount"] *= choice([1, -1]) if method == "REFUND" else 1
            gateway = choice(["ADYEN", "ADYEN", "KALA", None])
            return payment(
                self.random.randrange(5000),
                gateway_code=gateway,
                payment_method=method,
                **common_fields,
            )
        notified_on = paid_on + timedelta(days=choice([-1, 0, 5, 31, 70, 200]))
        debited_on = notified_on + timedelta(days=choice([-2, 0, 9, 40]))
        debit_date = choice([0, 19000101, int(f"{debited_on:%Y%m%d}")])
        date_fields = {
            "notification_date": int(f"{notified_on:%Y%m%d}"),
            "debit_date": debit_date,
        }
        return chargeback(
            self.random.randrange(500),
            is_fraud=choice("tf"),
            **date_fields,
            **common_fields,
        )

    def rows(
        self, feed: Feed, count: int, existing_rows: list[dict] = ()
    ) -> list[dict]:
        rows = []
        for _ in range(count):
            row, seen_rows = self.ordinary(feed), [*existing_rows, *rows]
            if seen_rows and self.random.random() < 0.3:
                changed_columns = self.random.sample(
                    list(row), self.random.randrange(3)
                )
                changed_columns += self.random.choice([[], ["loaded_at"]])
                row = self.random.choice(seen_rows) | {
                    column: row[column] for column in changed_columns
                }
            for column in feed.columns:
                if self.random.random() < 0.06:
                    row[column] = self.random.choice(_EDGE_CASE_VALUES[column])
            rows.append(row)
        return rows

    def line(self, feed: Feed, row: dict) -> str:
        return ";".join(self._field(row[column]) for column in feed.columns)

    def _field(self, value: object) -> str:
        choice = self.random.choice
        if value is None:
            return choice(["", "", "NULL", "#N/A", '""', '"None"'])
        if isinstance(value, str):
            needs_quotes = ";" in value or '"' in value or self.random.random() < 0.2
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value
        if isinstance(value, int):
            return choice(
                [f"{value}"] * 6
                + [
                    f"{value}.0",
                    f" {value} ",
                    f'"{value}"',
                    f"{value}0e-1",
                    f"{value}.",
                ]
            )
        return choice([repr(value), repr(value), f"{value:.9e}", f"{value:12.2f}"])

    def broken_line(self, feed: Feed) -> str:
        line = self.line(feed, self.ordinary(feed))
        rest = line.partition(";")[2]
        bad_id = self.random.choice(
            [
                "1.5",
                "9223372036854775808",
                "0x10",
                "1d",
                "١٢",
                "1 2",
                " ",
                "-",
                "1e",
                "\t1",
            ]
        )
        bad_lines = [
            "",
            "   ",
            "\t",
            rest,
            f"{line};",
            f"{line};{line}",
            ";".join(feed.columns),
            f"{bad_id};{rest}",
        ]
        return self.random.choice(
            [
                *bad_lines,
                line.replace(".", ","),
                line.replace('"', "").replace(";", ","),
            ]
        )


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write a dataset with key skew, duplicates, ties, nulls, extreme values, malformed lines and odd file names."""
    generator = _RowGenerator(seed)
    staged = {
        PAYMENTS: generator.rows(PAYMENTS, 1500),
        CHARGEBACKS: generator.rows(CHARGEBACKS, 500),
    }

    def make_clean_lines(feed: Feed) -> list[str]:
        rows = [
            *(generator.ordinary(feed) for _ in range(9)),
            generator.ordinary(feed) | {"payment_date": None},
        ]
        return [generator.line(feed, row) for row in rows]

    def make_dirty_lines(feed: Feed) -> list[str]:
        lines = [
            generator.line(feed, row) for row in generator.rows(feed, 80, staged[feed])
        ]
        return lines + [generator.broken_line(feed) for _ in range(25)]

    base_lines = make_clean_lines(PAYMENTS)
    files = [
        ("payments", "empty.csv", 0, []),
        ("payments", "first.csv", 1, base_lines),
        ("chargebacks", "first.csv", 1, make_dirty_lines(CHARGEBACKS)),
        ("payments", "with space [1] 100%+{a,b}.csv", 5, make_dirty_lines(PAYMENTS)),
        ("payments", "UPPER.CSV", 6, base_lines),
        ("payments", "notes.txt", 7, ["call the bank"]),
        ("payments/day=1", "first.csv", 8, base_lines),
        ("payments/folder.csv", "inner.csv", 9, base_lines),
        ("../elsewhere", "first.csv", 10, base_lines),
        ("payments", "_hidden 01:00 año.csv", 31, make_dirty_lines(PAYMENTS)),
        ("payments", "again.csv", 40, ["", *reversed(base_lines)]),
        ("payments", "again_and_one.csv", 40, [*base_lines, base_lines[0]]),
        ("chargebacks", "wrong_feed.csv", 45, base_lines),
        ("chargebacks", "blank.csv", 50, ["", "  "]),
        ("chargebacks", "clean.csv", 61, make_clean_lines(CHARGEBACKS)),
        ("chargebacks", "late.csv", 70, make_dirty_lines(CHARGEBACKS)),
        ("payments", "late.csv", 80, make_dirty_lines(PAYMENTS)),
        ("payments", "_under [1] 100%+.csv", 62, make_clean_lines(PAYMENTS)),
        ("chargebacks", ".dotted.csv", 20, make_clean_lines(CHARGEBACKS)),
    ]
    landed_files = []
    landed_lines = [{"line_id": 0, "file_id": 999, "line_text": base_lines[0]}]
    for file_id, (path, name, day_offset, lines) in enumerate(files):
        landed_at = datetime(2022, 10, 1) + timedelta(days=day_offset)
        timestamps = {
            "landed_at": landed_at,
            "modified_at": datetime(2019, 1, 1) if name == "late.csv" else landed_at,
        }
        landed_files.append(
            {"file_id": file_id, "folder": path, "file_name": name, **timestamps}
        )
        for line in lines:
            landed_lines.append(
                {"line_id": len(landed_lines), "file_id": file_id, "line_text": line}
            )
    dates = [
        None,
        None,
        date(1900, 1, 1),
        date(202, 2, 11),
        *(generator.day() for _ in range(40)),
    ]
    return write_dataset(
        folder,
        stg_payments=staged[PAYMENTS],
        stg_chargebacks=staged[CHARGEBACKS],
        landed_files=landed_files,
        landed_lines=landed_lines,
        stored_dates=[
            {"id_tiempo": 500 - 3 * i, "fecha": day} for i, day in enumerate(dates)
        ],
    )
