"""Forecasts of daily payment counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.model import CURRENCIES
from tallystar.operators.dimensions import build_seed_members
from tallystar.operators.validation import with_valid_date
from tallystar.sources.dataset import Dataset

#: Weekly decay factors for the level and for the weekday seasonality, which changes more slowly.
_LEVEL_DECAY, _PATTERN_DECAY = 0.94, 0.98


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2022, 9, 2), days: int = 28
) -> DataFrame:
    """Return forecast and actual daily payment counts per listed currency for ``days`` days from ``start``.

    Weekly totals follow a linear trend fitted with exponentially decaying weights (Brown's linear
    exponential smoothing), and are split across days by historical weekday share. Both steps use weighted
    sums over all earlier days, so days without payments need no rows. Only data before ``start`` is fitted.
    """
    dataset = Dataset(spark, data_dir)
    daily_counts = (
        with_valid_date(
            dataset.payments.filter(dataset.codes.is_listed(CURRENCIES)), "fecha"
        )
        .groupBy("currency_code", F.expr(f"datediff(fecha, DATE '{start}') AS day"))
        .count()
        .selectExpr("*", "IF(day < 0, (-1 - day) DIV 7, NULL) AS weeks_old")
    )
    # Add-one smoothing keeps the weekday shares close to uniform when history is sparse.
    weekday_sums = ", ".join(
        f"1 + sum(IF(pmod(day, 7) = {weekday}, count, 0) * pow({_PATTERN_DECAY}, weeks_old))"
        for weekday in range(7)
    )
    history = daily_counts.groupBy("currency_code").agg(
        F.expr(f"sum(count * pow({_LEVEL_DECAY}, weeks_old)) AS faded"),
        F.expr(
            f"sum(count * pow({_LEVEL_DECAY}, weeks_old) * weeks_old) AS faded_by_age"
        ),
        F.expr(f"array({weekday_sums}) AS pattern"),
        F.expr(f"7 + sum(count * pow({_PATTERN_DECAY}, weeks_old)) AS pattern_total"),
        F.expr(
            f"map_from_entries(collect_list((day, count)) FILTER (WHERE day >= 0 AND day < {days})) AS came"
        ),
    )
    alpha = 1 - _LEVEL_DECAY
    level = f"({1 - _LEVEL_DECAY**2}D * faded - {alpha**2}D * faded_by_age)"
    trend = f"({alpha**2}D * faded - {alpha**3 / _LEVEL_DECAY}D * faded_by_age)"
    forecast = (
        f"({level} + {trend} * (day DIV 7 + 1)) * pattern[day % 7] / pattern_total"
    )
    return (
        build_seed_members(spark, CURRENCIES, dataset.codes)
        .join(history, "currency_code", "left")
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS day")
        .selectExpr(
            "currency_code",
            f"date_add(DATE '{start}', day) AS fecha",
            "coalesce(try_element_at(came, day), 0) AS actual",
            f"greatest({forecast}, 0D) AS forecast",
        )
    )
