"""Separate each gateway's dispute risk from the effect of its payment method mix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.model import GATEWAYS, METHODS
from tallystar.operators.matching import with_dispute_flags
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import local_frame


def fit_factors(
    exposure: np.ndarray, events: np.ndarray, tolerance: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Fit row and column factors so that ``exposure * row * column`` matches the marginal totals of ``events``.

    This is a Poisson regression. It uses Newton's method because iterative proportional fitting converges
    slowly when a cell with exposure has a fitted count of zero. Rows and columns without events get factor 0.
    """
    row_mask = events.sum(axis=1) > 0
    column_mask = events.sum(axis=0) > 0
    row_factors = np.zeros(len(row_mask))
    column_factors = np.zeros(len(column_mask))
    exposure = exposure[np.ix_(row_mask, column_mask)]
    events = events[np.ix_(row_mask, column_mask)]
    row_factors[row_mask], column_factors[column_mask] = 1.0, events.sum(
        axis=0
    ) / exposure.sum(axis=0)
    for _ in range(500):
        expected = exposure * np.outer(
            row_factors[row_mask], column_factors[column_mask]
        )
        gradient = np.concatenate(
            [(events - expected).sum(axis=1), (events - expected).sum(axis=0)]
        )
        if np.abs(gradient).max(initial=0) <= tolerance:
            return row_factors, column_factors
        hessian = np.block(
            [
                [np.diag(expected.sum(axis=1)), expected],
                [expected.T, np.diag(expected.sum(axis=0))],
            ]
        )
        scale = 1 / np.sqrt(np.diag(hessian))
        step = (
            scale
            * np.linalg.lstsq(
                hessian * np.outer(scale, scale), gradient * scale, rcond=1e-14
            )[0]
        )
        multipliers = np.exp(step / max(1, np.abs(step).max()))
        row_factors[row_mask] *= multipliers[: len(expected)]
        column_factors[column_mask] *= multipliers[len(expected) :]
    raise ArithmeticError("the risk factors did not converge")


def dispute_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment and dispute counts, risk factors and expected disputes per listed gateway and method.

    Pairs with more disputes than ``expected`` carry risk that the two factors do not explain. Gateway
    factors are normalized to a payment-weighted mean of 1, so a method's factor is its dispute rate at an
    average gateway. Spark aggregates the payments per pair of listed codes, and the fit runs on the driver.
    """
    dataset = Dataset(spark, data_dir)
    listed_payments = dataset.payments.filter(dataset.codes.is_listed(GATEWAYS)).filter(
        dataset.codes.is_listed(METHODS)
    )
    pair_counts = (
        with_dispute_flags(listed_payments, dataset.chargebacks)
        .groupBy("gateway_code", "payment_method")
        .agg(F.count("*"), F.count_if("disputed"))
        .collect()
    )
    gateway_index = {
        code: index for index, code in enumerate(dataset.codes.of(GATEWAYS))
    }
    method_index = {code: index for index, code in enumerate(dataset.codes.of(METHODS))}
    payments, disputes = np.zeros((2, len(gateway_index), len(method_index)))
    for gateway, method, payment_count, dispute_count in pair_counts:
        payments[gateway_index[gateway], method_index[method]] = payment_count
        disputes[gateway_index[gateway], method_index[method]] = dispute_count

    gateway_factors, method_factors = fit_factors(payments, disputes)
    mean_factor = (
        np.average(gateway_factors, weights=payments.sum(axis=1))
        if disputes.any()
        else 1.0
    )
    fitted = local_frame(
        spark,
        [
            (
                *row,
                gateway_factors[gateway_index[row[0]]] / mean_factor,
                method_factors[method_index[row[1]]] * mean_factor,
            )
            for row in pair_counts
        ],
        "gateway_code string, payment_method string, payments bigint, disputed bigint,"
        " gateway_factor double, method_factor double",
    )
    return fitted.selectExpr(
        "*", "payments * gateway_factor * method_factor AS expected"
    )
