"""Edge-case tests for jobs, using small inputs and hand-calculated expected results. All data is synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from tallystar.jobs import discover_jobs
from tests.comparing import assert_same_rows
from tests.datasets import chargeback, payment, write_dataset

JOBS = discover_jobs()
P, C = "payments", "chargebacks"
#: Date and month of the default payment, and load timestamps of the default payment and chargeback.
PAID, JANUARY = date(2022, 1, 3), date(2022, 1, 1)
LOADED = payment(1)["loaded_at"]
DISPUTE_LOADED = chargeback(1)["loaded_at"]
LATER = datetime(2022, 6, 1)


def paid(day: int, payment_id: int | None = 1, **changes) -> dict:
    return payment(payment_id, payment_date=day, **changes)


def line(payment_id: object, amount: object = 10) -> str:
    """Return the default payment as a CSV line with the given ID and amount."""
    return f"{payment_id};BRL;ADYEN;CASH;20220103;tok_a;t;f;{amount}"


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes staged rows and landed files (one per day) and returns a job assertion helper."""

    def create_dataset(
        payments=(), chargebacks=(), files: dict[str, list[str]] | None = None, **tables
    ):
        file_rows, line_rows = [], []
        for file_id, (path, lines) in enumerate((files or {}).items(), start=1):
            (folder, _, name), time = path.rpartition("/"), datetime(2022, 10, file_id)
            file_rows.append(
                dict(
                    file_id=file_id,
                    folder=folder,
                    file_name=name,
                    landed_at=time,
                    modified_at=time,
                )
            )
            line_rows += [
                dict(line_id=100 * file_id + i, file_id=file_id, line_text=t)
                for i, t in enumerate(lines)
            ]
        staging_tables = {
            "stg_payments": list(payments),
            "stg_chargebacks": list(chargebacks),
        }
        data_dir = write_dataset(
            tmp_path,
            landed_files=file_rows,
            landed_lines=line_rows,
            **staging_tables,
            **tables,
        )

        def expect(
            job: str, rows: list[tuple], columns: str = "*", where: str = "true"
        ) -> None:
            assert_same_rows(
                JOBS[job](spark, data_dir)
                .filter(where)
                .select(columns.split())
                .collect(),
                rows,
            )

        return expect

    return create_dataset


def test_duplicate_ids_and_rows(given):
    duplicates = [
        payment(1, amount=math.nan),
        payment(1, amount=math.nan, loaded_at=LATER),
    ]
    expect = given(
        [*duplicates, payment(2), payment(2, token_customer="tok_a "), payment(3)],
        [chargeback(None)],
    )
    violations = [(P, 1, 2, 1, LOADED, LATER), (P, 2, 2, 2, LOADED, LOADED)]
    expect(
        "check_primary_keys",
        [*violations, (C, None, 1, 1, DISPUTE_LOADED, DISPUTE_LOADED)],
    )
    expect(
        "staging_deduplicate",
        [(P, LOADED.date(), 4, 4, 0), (P, LATER.date(), 1, 0, 1)],
        where="feed = 'payments'",
    )
    expect(
        "stream_deduplicate_payments",
        [(id, LOADED) for id in (1, 2, 2, 3)],
        "payment_id first_loaded_at",
    )


def test_null_and_length_violations(given):
    rows = [
        payment(1, currency_code=None, is_debit=None),
        payment(2, is_credit="", currency_code="BRL  "),
    ]
    rows += [
        paid(0, 3, currency_code=" BRL", token_customer="💳" * 50),
        paid(None, 4, is_credit="true"),
    ]
    expect = given(rows, [chargeback(None, is_fraud=None), chargeback(5)])
    null_violations = [
        (P, 1, "currency_code", False),
        (P, 1, "is_debit", True),
        (C, None, "is_fraud", True),
    ]
    expect("check_not_null", null_violations, "feed source_id column_name blocks_load")
    expect(
        "check_lengths",
        [(P, 3, "currency_code", " BRL", 4, 3), (P, 4, "is_credit", "true", 4, 1)],
    )
    reasons = [
        (1, "missing_flag"),
        (3, "too_long,bad_date"),
        (4, "too_long,no_payment_date"),
        (None, "missing_flag"),
    ]
    expect("quarantine_staged_rows", reasons, "source_id reasons")
    expect(
        "load_reconciliation",
        [(C, date(2022, 1, 17), "BRL", 2, 1, 1, 20.0, 10.0, 10.0)],
        where=f"feed = '{C}'",
    )


def test_invalid_future_and_out_of_order_dates(given):
    disputes = [
        chargeback(1, notification_date=20220103, debit_date=19000101),
        chargeback(2, debit_date=20220109),
    ]
    disputes += [
        chargeback(3, payment_date=20220119, notification_date=20220118),
        chargeback(4, notification_date=0),
    ]
    violations = [
        (P, 2, "payment_date", 20220105, "future"),
        (P, 3, "payment_date", 20210229, "invalid"),
    ]
    violations += [
        (C, 2, "debit_date", 20220109, "out_of_order"),
        (C, 4, "notification_date", 0, "invalid"),
    ]
    violations += [
        (C, 3, "payment_date", 20220119, "future"),
        (C, 3, "notification_date", 20220118, "future"),
    ]
    expect = given(
        [
            paid(20220104),
            paid(20220105, 2),
            paid(20210229, 3),
            paid(20200229, 4),
            paid(None),
        ],
        disputes,
    )
    expect("check_dates", violations)
    debits = [
        (20220103, 19000101),
        (20220110, 20220109),
        (20220118, 19000101),
        (0, 19000101),
    ]
    expect("staging_debit_default", debits, "notification_date debit_date")


def test_date_dimension_with_duplicate_and_missing_dates(given):
    days = [
        {"id_tiempo": key, "fecha": day}
        for key, day in [(7, PAID), (4, PAID), (2, None), (9, date(1900, 1, 1))]
    ]
    rows = [
        payment(1, gateway_code=None),
        *[paid(20220104, 2, currency_code="brl")] * 2,
        paid(None, 3),
    ]
    expect = given(rows, [chargeback(1)], stored_dates=days)
    orphans = [(P, "currency_code", "brl", 2), (P, "payment_date", "20220104", 2)]
    expect("check_foreign_keys", [*orphans, (C, "notification_date", "20220110", 1)])
    expect(
        "resolve_stored_date_keys",
        [(P, 1, 4, None, None, 10.0), (C, 1, 4, None, 9, 10.0)],
    )


def test_staging_column_profile(given):
    amounts = [0.0, -0.0, 0.0, math.nan, math.nan, None]
    expect = given(
        payment(1, amount=amount, gateway_code=None, is_debit="f  ")
        for amount in amounts
    )
    profiles = [
        ("amount", 6, 1, 2, 3, None),
        ("gateway_code", 6, 6, 0, 0, None),
        ("is_debit", 6, 0, 1, 6, 3),
    ]
    predicate = f"column_name IN {tuple(profile[0] for profile in profiles)}"
    expect(
        "staging_profile",
        [(P, JANUARY, *profile) for profile in profiles],
        where=predicate,
    )


def test_landed_file_audits(given):
    valid = [line(1), line(1), line(2, 11), line(3)]
    faulty = [line("NULL", "1e1"), line(4) + ";", line(5.5, "x"), " "]
    files = {
        "payments/a.csv": valid,
        "payments/b.csv": ["", *reversed(valid)],
        "payments/c.csv": valid[1:],
    }
    files |= {
        "payments/d.csv": faulty,
        "payments/e.CSV": valid,
        "payments/old/a.csv": valid,
        "chargebacks/a.csv": [],
    }
    expect = given([payment(1), payment(2)], files=files)
    faulty_file_filter = "file_name = 'd.csv'"
    audit = [
        ("loaded", 4, 4, 0, 0),
        ("loaded", 5, 4, 0, 1),
        ("loaded", 3, 3, 0, 0),
        ("loaded", 4, 1, 2, 1),
    ]
    audit += [
        ("other_suffix", 4, 0, 0, 0),
        ("other_folder", 4, 0, 0, 0),
        ("loaded", 0, 0, 0, 0),
    ]
    expect("load_audit", audit, "status line_count staged malformed blank")
    expect("repeated_files", [(P, "b.csv", "a.csv", 4)])
    changes = [
        (P, "a.csv", 0, 1, 2, 1),
        (P, "b.csv", 0, 1, 2, 1),
        (P, "c.csv", 0, 1, 1, 1),
        (P, "d.csv", 1, 0, 0, 0),
    ]
    expect("landed_change_report", [*changes, (C, "a.csv", 0, 0, 0, 0)])
    schema_drift = [
        (P, "d.csv", "payment_id", 1, "double", True),
        (P, "d.csv", "amount", 0, "string", True),
    ]
    expect("infer_file_types", schema_drift, where="drifts")
    malformed = [
        (faulty[1], "too_many_fields", None),
        (faulty[2], "bad_number", "payment_id"),
    ]
    expect("quarantine_malformed_lines", malformed, "line_text reason column_name")
    expect(
        "landing_inventory",
        [(P, "d.csv", 4, sum(map(len, faulty)))],
        where=faulty_file_filter,
    )


def test_landed_file_ingestion_and_upserts(given):
    files = {
        "payments/a.csv": [line(1, 1.005), line("2.0", '"-0.125"')],
        "payments/b.csv": [line(1, 7), "cut;off"],
    }
    files["chargebacks/a.csv"] = [
        '1;20220103;20220110;20220120;BRL;"a;""b";10;f',
        "2;;;0;N/A;tok_a;10;f",
    ]
    expect = given([payment(1)], [chargeback(1), chargeback(3)], files)
    expect(
        "ingest_payment_files", [(1, 1.005), (2, -0.125), (1, 7.0)], "payment_id amount"
    )
    expect(
        "ingest_chargeback_files",
        [("BRL", 'a;"b'), (None, "tok_a")],
        "currency_code token_customer",
    )
    expect(
        "stream_ingest_once",
        [(P, "a.csv", 2, 2, 0.88), (P, "b.csv", 1, 1, 7.0), (C, "a.csv", 2, 2, 20.0)],
    )
    daily_totals = [
        (LOADED.date(), 10.0),
        (date(2022, 10, 1), 0.88),
        (date(2022, 10, 2), 7.0),
    ]
    expect("staging_append", daily_totals, "load_day amount", "feed = 'payments'")
    strict_results = [
        (P, "a.csv", 2, 0, True, 2, 0),
        (P, "b.csv", 2, 1, False, 0, 0),
        (C, "a.csv", 2, 0, True, 1, 1),
    ]
    expect("warehouse_load_strict", strict_results)
    expect(
        "payments_upsert",
        [(1, 7.0, "updated"), (2, -0.125, "inserted")],
        "payment_id amount outcome",
    )
    merged = [(1, 20220120, "updated"), (2, 0, "inserted"), (3, 0, "unchanged")]
    expect("chargebacks_upsert", merged, "chargebacks_id debit_date outcome")


def test_exact_matches_use_each_payment_once(given):
    rows = [
        payment(20),
        payment(20),
        payment(10),
        payment(None),
        payment(30, amount=10.01, gateway_code=None),
    ]
    disputes = [
        chargeback(3),
        chargeback(1),
        chargeback(2, is_fraud="t"),
        chargeback(4, token_customer="tok_b"),
    ]
    expect = given(rows, disputes)
    matches = [(1, 10, 2), (2, 20, 2), (3, None, 2), (4, None, 0)]
    expect("chargeback_payment_match", matches, "chargebacks_id payment_id candidates")
    expect("double_charges", [("tok_a", PAID, "BRL", 10.0, 2, 10, 20, True)])
    expect(
        "gateway_dispute_rates",
        [("ADYEN", "CASH", 4, 4, 4, 1.0, 1.0), (None, "CASH", 1, 0, 0, 0.0, 0.0)],
    )


def test_nearest_payment_matches_within_three_days(given):
    cases = {
        "edge": [
            (20220106, 1, 12.0),
            (20220107, 2, 10.0),
            (20211230, 3, 10.0),
            (20220103, 4, 9.99),
        ],
        "smallest": [(20220103, 5, 11.0), (20211231, 6, 10.5)],
        "tie": [(20220104, 7, 10.0), (20220102, 9, 10.0), (20220102, 8, 10.0)],
        "exact": [(20220103, 10, 10.0)],
        "none": [],
    }
    rows = [
        paid(day, id, amount=amount, token_customer=token)
        for token in cases
        for day, id, amount in cases[token]
    ]
    expect = given(rows, [chargeback(1, token_customer=token) for token in cases])
    matches = [
        ("edge", 1, 12.0, 3),
        ("smallest", 6, 10.5, -3),
        ("tie", 8, 10.0, -1),
        ("none", None, None, None),
    ]
    expect(
        "chargeback_nearest_payment",
        matches,
        "token_customer payment_id payment_amount day_gap",
    )


def test_refund_match_uses_ninety_day_lookback(given):
    refunds = [
        paid(day, id, payment_method="REFUND", amount=-10.0)
        for id, day in [(7, 20220403), (8, 20220404)]
    ]
    annulments = [
        paid(day, id, payment_method="ANNULMENT")
        for id, day in [(5, 20220102), (6, 20220101)]
    ]
    charges = [payment(1), payment(2, payment_method=None), paid(20220102, 3)]
    expect = given([*charges, *refunds, *annulments], [chargeback(1)])
    matches = [
        (7, 2, PAID, True),
        (8, None, None, False),
        (5, 3, date(2022, 1, 2), False),
        (6, None, None, False),
    ]
    expect("refund_match", matches, "refund_id payment_id paid_on also_disputed")


def test_counts_only_fraud_notified_before_payment(given):
    frauds = [
        chargeback(id, is_fraud="t", notification_date=20220110 + lag)
        for id, lag in [(1, 0), (1, 1), (2, 2)]
    ]
    expect = given(
        [paid(20220110 + id, id) for id in (0, 2, 3)],
        [*frauds, chargeback(3, is_fraud="T")],
    )
    flagged_payments = [(2, 1, date(2022, 1, 10)), (3, 2, date(2022, 1, 12))]
    expect(
        "payments_after_fraud",
        flagged_payments,
        "payment_id prior_frauds last_fraud_on",
    )


def test_chargeback_history_records_reverted_change_as_new_version(given):
    times = [datetime(2022, month, 1) for month in (2, 3, 4, 4, 5)]
    expect = given(
        [],
        [
            chargeback(1, loaded_at=ts, debit_date=day)
            for ts, day in zip(times, (0, 0, 0, 20220301, 0))
        ],
    )
    versions = [
        (1, 0, times[0], times[2]),
        (2, 20220301, times[2], times[4]),
        (3, 0, times[4], None),
    ]
    expect("chargeback_history", versions, "version debit_date valid_from valid_to")


def test_month_closes_after_fifth_day_of_next_month(given):
    times = [
        datetime(2022, 2, 5, 23, 59, 59),
        datetime(2022, 2, 6, 0, 0, 1),
        datetime(2022, 9, 1),
    ]
    expect = given(
        [
            *(payment(1, loaded_at=time) for time in times),
            paid(20220201),
            paid(20220230),
        ]
    )
    restatements = [
        (JANUARY, "BRL", 1, 10.0, 2, 20.0, 241),
        (date(2022, 2, 1), "BRL", 1, 10.0, 0, 0.0, None),
    ]
    expect("late_payment_restatements", restatements)
    expect(
        "summary_refresh",
        [(3, 1, 30.0, True), (1, 1, 10.0, False)],
        "payments customers amount refreshed",
    )
    expect(
        "stream_daily_totals",
        [(PAID, 3, times[2]), (date(2022, 2, 1), 1, LOADED)],
        "fecha payments last_loaded_at",
    )


def test_payment_volumes_by_date_and_code_dimensions(given):
    rows = [
        payment(1),
        paid(20220110, amount=1.005),
        paid(20210103, gateway_code="NEWPAY", token_customer=None),
    ]
    rows += [
        payment(1, currency_code="brl", amount=1e15),
        payment(1, currency_code=None),
        payment(1, is_debit=None),
    ]
    expect = given(rows)
    brl_filter = "currency_code = 'BRL'"
    expect(
        "star_summary",
        [
            (2022, 1, "BRL", 2, 11.01),
            (2021, 1, "BRL", 1, 10.0),
            (2022, 1, None, 2, 10.0),
        ],
    )
    cells = [(5, "ADYEN", 2, 1), (5, None, 1, 0), (7, None, 3, 1)]
    expect(
        "payments_cube",
        cells,
        "totalled gateway_code payments customers",
        f"{brl_filter} AND totalled IN (5, 7)",
    )
    periods = [("day", 3, 10.0, 10.0), ("day", 10, 1.01, None)]
    periods += [("month", None, 11.01, 10.0), ("year", None, 11.01, 10.0)]
    expect(
        "payments_calendar_rollup",
        periods,
        "grain dia amount prior_year_amount",
        f"{brl_filter} AND anio = 2022",
    )
    weekdays = [
        ("BRL", "CASH", "Monday", 2, 2, 11.01, 2 / 3),
        ("BRL", "CASH", "Sunday", 1, 1, 10.0, 1 / 3),
    ]
    expect("weekday_profile", weekdays, where=brl_filter)
    table_counts = [
        ("tiempo_dim", 3, 0),
        ("divisa_dim", 4, 0),
        ("gateway_dim", 10, 0),
        ("metodopago_dim", 12, 0),
    ]
    table_counts += [("fact_payments", 5, 3), ("fact_chargebacks", 0, 0)]
    expect("star_build_from_staging", table_counts, "table_name row_count null_keys")


def test_gateway_ranks_allow_ties_and_growth_requires_previous_month(given):
    month_gateways = [
        (1, "ADYEN"),
        (2, "ADYEN"),
        (2, "ADYEN"),
        (2, None),
        (2, None),
        (2, "NEWPAY"),
        (4, "ADYEN"),
    ]
    expect = given(
        paid(20220001 + 100 * month, gateway_code=gateway)
        for month, gateway in month_gateways
    )
    shares = [("ADYEN", 1.0, 1, None)] * 2 + [
        ("ADYEN", 0.4, 1, 1.0),
        (None, 0.4, 1, None),
        ("NEWPAY", 0.2, 3, None),
    ]
    expect("gateway_share_monthly", shares, "gateway_code share share_rank growth")


def test_percentiles_are_not_interpolated(given):
    expect = given(payment(1, amount=float(amount)) for amount in range(-1, 12))
    expect(
        "ticket_size_by_method",
        [("BRL", "CASH", "t", "f", 11, 1.0, 6.0, 10.0, 11.0, 11.0)],
    )


def test_anomaly_thresholds_are_quarter_and_double_baseline(given):
    counts = {20220103: 8, 20220110: 4, 20220117: 4, 20220124: 1}
    expect = given(
        paid(day, loaded_at=datetime(2022, 2, 7))
        for day, count in counts.items()
        for _ in range(count)
    )
    anomalies = [(10, "peak", 4, 2.0), (24, "drop", 1, 4.0), (31, "drop", 0, 4.25)]
    expect(
        "gateway_volume_anomalies",
        [("ADYEN", date(2022, 1, day), *rest) for day, *rest in anomalies],
    )


def test_chargeback_rates_and_net_revenue(given):
    disputes = [
        chargeback(1, debit_date=20220203, amount=4.0, is_fraud="t"),
        chargeback(2, notification_date=20220301),
    ]
    disputes += [
        chargeback(3, currency_code="ARS", notification_date=None, debit_date=None)
    ]
    expect = given(
        [
            payment(1),
            payment(1),
            payment(2, amount=8.0, loaded_at=datetime(2022, 3, 1)),
        ],
        disputes,
    )
    rates = [
        (2022, 1, "BRL", 3, 28.0, 2, 14.0, 2 / 3, 0.5),
        (2022, 1, "ARS", 0, 0.0, 1, 10.0, None, None),
    ]
    expect("chargeback_rate_monthly", rates)
    expect(
        "net_revenue_daily",
        [
            ("BRL", PAID, 28.0, 0.0, 28.0, 28.0),
            ("BRL", date(2022, 2, 3), 0.0, 4.0, -4.0, 24.0),
        ],
    )
    debits = [
        (2022, 2, "BRL", 1, 4.0),
        (1900, 1, "BRL", 0, 0.0),
        (None, None, "ARS", 0, 0.0),
    ]
    expect(
        "chargebacks_by_date_role",
        debits,
        "anio mes currency_code frauds fraud_amount",
        "date_role = 'debit'",
    )
    expect(
        "chargeback_vintages",
        [(JANUARY, "BRL", offset, 2, n, n / 2) for offset, n in enumerate([1, 1, 2])],
    )
    expect("top_customers", [(2022, "BRL", 1, "tok_a", 3, 28.0, 14.0, 14.0)])


def test_chargeback_delays_and_backlog(given):
    cases = [
        (1, 20220103, 0),
        (1, 20220105, 20220110),
        (2, 20220110, 20220109),
        (3, 20220102, 19000101),
    ]
    expect = given(
        [],
        [
            chargeback(id, notification_date=notified, debit_date=debited)
            for id, notified, debited in cases
        ],
    )
    expect(
        "chargeback_delays",
        [
            ("notify", "BRL", "f", 3, 3.0, 2, 7, 7),
            ("debit", "BRL", "f", 1, 5.0, 5, 5, 5),
        ],
    )
    backlog = [(2, 1, 0, 1, 10.0), (3, 1, 0, 2, 20.0), (10, 1, 2, 1, 10.0)]
    expect(
        "open_chargebacks_daily",
        [("BRL", date(2022, 1, day), *rest) for day, *rest in backlog],
    )


def test_pending_chargeback_aging_buckets(given):
    # As of 1 June, these cases are -1, 0, 30, 31, 60, 61, 90 and 91 days old.
    days = [
        20220602,
        20220601,
        20220502,
        20220501,
        20220402,
        20220401,
        20220303,
        20220302,
    ]
    cases = [
        chargeback(id, notification_date=day, loaded_at=LATER)
        for id, day in enumerate(days)
    ]
    expect = given(
        [],
        [
            *cases,
            chargeback(8),
            chargeback(8, debit_date=20220111),
            chargeback(9, debit_date=None),
        ],
    )
    buckets = [("unknown", 1), ("0-30", 2), ("31-60", 2), ("61-90", 2), ("91+", 1)]
    expect("pending_chargeback_aging", buckets, "age_band cases")


def test_customer_velocity_over_rolling_seven_and_thirty_days(given):
    expect = given(
        [*map(paid, (20220101, 20220107, 20220108, 20220130, 20220131, 20220301))]
    )
    velocities = [(1, 1, None), (2, 2, 6), (2, 3, 1), (1, 4, 22), (2, 4, 1), (1, 2, 29)]
    expect(
        "customer_velocity", velocities, "payments_7d payments_30d days_since_previous"
    )


def test_customer_cohorts_rfm_scores_and_token_groups(given):
    rows = [
        ("b", 1, 20220103),
        ("a", 1, 20220103),
        ("a", 2, 20220301),
        ("Z", 2, 20220201),
        ("c", None, 20220201),
    ]
    disputes = [
        chargeback(id, token_customer=token)
        for id, token in [(1, "a"), (1, "b"), (2, "c")]
    ]
    expect = given(
        [paid(day, id, token_customer=token) for token, id, day in rows], disputes
    )
    cohorts = [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 2, 2, 1, 0.5),
        (date(2022, 2, 1), 0, 2, 2, 1.0),
    ]
    expect("customer_cohort_retention", cohorts)
    scores = [("b", 1, 1, 1), ("Z", 2, 1, 1), ("c", 2, 1, 1), ("a", 4, 4, 4)]
    expect(
        "customer_value_scores",
        scores,
        "token_customer recency_score frequency_score spend_score",
    )
    expect("customer_token_groups", [(token, "Z", 3, 1) for token in "abZ"])
    expect(
        "top_customers",
        [(1, "Z"), (2, "a"), (3, "b"), (4, "c")],
        "place token_customer",
    )
