"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tallystar.plans.reports import estimates
from tallystar.sources.dataset import Dataset
from tests.comparing import run_query, assert_same_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customers(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """SELECT gateway_code, year(paid_on) AS anio, month(paid_on) AS mes, count(*), count(DISTINCT token_customer)
        FROM payment_rows WHERE token_customer IS NOT NULL AND paid_on IS NOT NULL
        GROUP BY gateway_code, ROLLUP (anio, mes)""",
    )
    expected = {row[:3]: row[3:] for row in exact_rows}
    for (
        gateway,
        grain,
        year,
        month,
        payments,
        customers,
    ) in estimates.approx_active_customers(spark, data_dir).collect():
        exact_payments, exact_customers = expected.pop((gateway, year, month))
        assert grain == ("month" if month else "year" if year else "all")
        assert payments == exact_payments
        assert abs(customers - exact_customers) <= max(2, 0.05 * exact_customers)
    assert not expected


def test_amount_quantiles(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """SELECT date_trunc('month', paid_on)::DATE, currency_code, list(amount) FROM payment_rows
        WHERE paid_on IS NOT NULL AND currency_code IS NOT NULL AND money IS NOT NULL GROUP BY ALL""",
    )
    groups = {row[:2]: row[2] for row in exact_rows}
    for month, currency, payments, *quantiles in estimates.approx_amount_quantiles(
        spark, data_dir
    ).collect():
        amounts = groups.pop((month, currency))
        assert payments == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in amounts
            assert (
                sum(amount < value for amount in amounts)
                <= (probability + 0.002) * payments
            )
            assert (
                sum(amount <= value for amount in amounts)
                >= (probability - 0.002) * payments
            )
    assert not groups


def test_finds_all_heavy_hitters_with_exact_counts(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """SELECT feed, token_customer, count(*) AS n, sum(n) OVER (PARTITION BY feed) AS feed_rows FROM staged
        WHERE token_customer IS NOT NULL GROUP BY feed, token_customer QUALIFY n * 200 >= feed_rows""",
    )
    assert exact_rows
    assert_same_rows(
        estimates.approx_heavy_customers(spark, data_dir).collect(), exact_rows
    )


def test_known_id_screen_has_no_false_negatives(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """SELECT payment_id, count(*) FILTER (loaded_at >= '2022-09-01') AS n, min(loaded_at) < '2022-09-01'
        FROM stg_payments WHERE payment_id IS NOT NULL GROUP BY ALL HAVING n > 0""",
    )
    approx_rows = estimates.approx_known_id_screen(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in approx_rows], [row[:2] for row in exact_rows])
    known_ids, flagged_ids = (
        {row[0] for row in rows if row[2]} for rows in (exact_rows, approx_rows)
    )
    assert known_ids and known_ids <= flagged_ids
    assert len(flagged_ids - known_ids) <= max(
        5, 0.01 * (len(exact_rows) - len(known_ids))
    )


def test_audit_sample_is_uniform_and_deterministic(spark, data_dir, tmp_path):
    exact_rows = run_query(
        data_dir,
        """SELECT date_trunc('month', paid_on)::DATE, currency_code, list(DISTINCT payment_id) FROM payment_rows
        WHERE paid_on IS NOT NULL AND currency_code IS NOT NULL AND payment_id IS NOT NULL GROUP BY ALL""",
    )
    strata = {row[:2]: sorted(row[2]) for row in exact_rows}
    sample = estimates.audit_sample(spark, data_dir).collect()
    sampled_ids = defaultdict(set)
    relative_ranks = []
    for month, currency, payment_id, stratum_size, weight in sample:
        ids = strata[month, currency]
        assert (stratum_size, weight) == (len(ids), len(ids) / min(len(ids), 25))
        sampled_ids[month, currency].add(payment_id)
        relative_ranks.append((ids.index(payment_id) + 0.5) / stratum_size)
    assert {key: len(ids) for key, ids in sampled_ids.items()} == {
        key: min(len(ids), 25) for key, ids in strata.items()
    }
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.2 / math.sqrt(
        len(relative_ranks)
    )

    payments_df = Dataset(spark, data_dir).payments
    payments_df.union(payments_df).orderBy("amount").write.parquet(
        str(tmp_path / "stg_payments.parquet")
    )
    assert_same_rows(estimates.audit_sample(spark, str(tmp_path)).collect(), sample)
    assert set(estimates.audit_sample(spark, data_dir, seed=2).collect()) != set(sample)


def test_undersized_sample_is_retried_with_same_result(spark, awkward_dir, monkeypatch):
    sample = estimates.audit_sample(spark, awkward_dir).collect()
    monkeypatch.setattr(estimates, "_CONTENDERS_PER_PLACE", 0.5)
    assert_same_rows(estimates.audit_sample(spark, awkward_dir).collect(), sample)
