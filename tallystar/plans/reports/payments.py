"""Payment volume reports by calendar period, currency, gateway and method."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import calendar_parts, to_day, to_month
from tallystar.functions.money import as_doubles, is_valid_amount, total
from tallystar.model import CURRENCIES, DATES, GATEWAYS, METHODS, PAYMENTS
from tallystar.operators.dimensions import build_seed_members, find_new_date_members
from tallystar.operators.distinct import distinct_in_cube
from tallystar.operators.facts import summarize, with_date_keys, with_fixed_code_keys
from tallystar.operators.joins import join_on_hash
from tallystar.operators.quantiles import number_percentiles
from tallystar.operators.validation import with_valid_date, filter_loadable
from tallystar.sources.dataset import Dataset, last_load_day
from tallystar.sources.frames import empty_frame, union_all
from tallystar.sources.store import Store


def _aggregate_daily_totals(dataset: Dataset, *group_keys: Column) -> DataFrame:
    """Count and sum loadable payments per group and day, adding the date as ``fecha`` with its calendar parts."""
    return (
        filter_loadable(dataset.payments, PAYMENTS)
        .groupBy(*group_keys, "payment_date")
        .agg(F.expr("count(*) AS payments"), total().alias("amount"))
        .withColumn("fecha", to_day("payment_date"))
        .withColumns(calendar_parts("fecha"))
    )


def star_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly payment count and amount by currency, from the payment fact table and two of its dimensions.

    The fact table is derived from staging and not persisted. ``Star.summarize`` runs the same query on a
    stored star schema.
    """
    dataset = Dataset(spark, data_dir)
    date_dim_df = find_new_date_members(
        dataset.staging, empty_frame(spark, DATES.schema), after=0
    ).rows
    dimensions = {
        DATES: date_dim_df,
        CURRENCIES: build_seed_members(spark, CURRENCIES, dataset.codes),
    }
    facts_df = with_date_keys(
        filter_loadable(dataset.payments, PAYMENTS), PAYMENTS, date_dim_df
    )
    facts_df = with_fixed_code_keys(facts_df, PAYMENTS, dataset.codes)
    group_keys = [
        "payment_date.anio",
        "payment_date.mes",
        "currency_code.currency_code",
    ]
    return summarize(facts_df, PAYMENTS, dimensions, group_keys)


def payments_cube(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a per-currency cube of payment count, distinct customers and amount over year, gateway and method.

    ``totalled`` is the grouping id, a bitmask of rolled-up dimensions (year = 4, gateway = 2, method = 1)
    that distinguishes subtotals from null groups.
    """
    dataset = Dataset(spark, data_dir)
    codes = dataset.codes
    dimensions = ["anio", "gateway", "method"]
    payments_df = filter_loadable(dataset.payments, PAYMENTS).select(
        codes.text(CURRENCIES),
        F.expr("payment_date DIV 10000 AS anio"),
        F.zeroifnull(codes.place(GATEWAYS)).alias("gateway"),
        F.zeroifnull(codes.place(METHODS)).alias("method"),
        "token_customer",
        "amount",
    )
    grouping_sets = [
        ["currency_code", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    # Pre-aggregate to one row per cell, because the grouping sets expand each input row into eight.
    totals_df = (
        payments_df.groupBy("currency_code", *dimensions)
        .agg(F.expr("count(*) AS payments"), total().alias("amount"))
        .groupingSets(grouping_sets, "currency_code", *dimensions)
        .agg(
            *map(
                F.expr,
                [
                    "int(grouping_id()) AS totalled",
                    "sum(payments) AS payments",
                    "sum(amount) AS amount",
                ],
            )
        )
    )
    decoded_dimensions = [
        "anio",
        codes.code_at(GATEWAYS, "gateway"),
        codes.code_at(METHODS, "method"),
    ]
    cube_df = (
        union_all(
            [
                totals_df,
                distinct_in_cube(
                    payments_df,
                    ["currency_code"],
                    dimensions,
                    "token_customer",
                    "customers",
                ),
            ]
        )
        .groupBy("currency_code", "totalled", *decoded_dimensions)
        .agg(
            F.expr("sum(payments) AS payments"),
            F.expr("coalesce(sum(customers), 0) AS customers"),
            F.expr("double(sum(amount)) AS amount"),
        )
    )
    return Store(spark, out).write("payments_cube", cube_df)


def payments_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payments per currency by day, month, year and overall, with each period's prior-year amount."""
    dataset = Dataset(spark, data_dir)
    levels = ["currency_code", "anio", "mes", "dia"]
    grain_expr = "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END"
    rollup_df = (
        _aggregate_daily_totals(dataset, dataset.codes.text(CURRENCIES))
        .groupingSets([levels[:depth] for depth in (4, 3, 2, 1)], *levels)
        .agg(
            F.expr(f"{grain_expr} AS grain"),
            F.expr("sum(payments) AS payments"),
            F.expr("double(sum(amount)) AS amount"),
        )
    )
    prior_year_window = (
        Window.partitionBy("currency_code", "grain", "mes", "dia")
        .orderBy("anio")
        .rangeBetween(-1, -1)
    )
    prior_amount = F.when(
        F.expr("grain <> 'all'"), F.max("amount").over(prior_year_window)
    ).alias("prior_year_amount")
    return rollup_df.select(
        "currency_code",
        "grain",
        "anio",
        "mes",
        "dia",
        "payments",
        "amount",
        prior_amount,
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-of-week distribution of payments for each currency and method."""
    dataset = Dataset(spark, data_dir)
    return (
        _aggregate_daily_totals(
            dataset, dataset.codes.text(CURRENCIES), dataset.codes.text(METHODS)
        )
        .groupBy("currency_code", "payment_method", "dia_semana")
        .agg(
            F.expr("sum(payments) AS payments"),
            F.expr("count(*) AS active_days"),
            F.expr("double(sum(amount)) AS amount"),
        )
        .selectExpr(
            "*",
            "payments / sum(payments) OVER (PARTITION BY currency_code, payment_method) AS share",
        )
    )


def gateway_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's payment share, rank and month-over-month growth per listed currency and month.

    Raw gateway codes are used so that new gateways appear. Gateways with equal counts share a rank.
    """
    dataset = Dataset(spark, data_dir)
    partition_keys = ["currency_code", "payment_month"]
    counts_df = (
        filter_loadable(
            dataset.payments.filter(dataset.codes.is_listed(CURRENCIES)), PAYMENTS
        )
        .groupBy(
            "currency_code",
            to_month("payment_date").alias("payment_month"),
            "gateway_code",
        )
        .agg(F.expr("count(*) AS payments"))
    )
    # Gateway cardinality is unbounded, so rank the distinct counts instead: n payments yield fewer than sqrt(2n).
    partition_clause = f"PARTITION BY {', '.join(partition_keys)}"
    ranks_df = (
        counts_df.groupBy(*partition_keys, "payments")
        .agg(F.expr("count(*) AS gateways"))
        .selectExpr(
            *partition_keys,
            "payments",
            f"payments / sum(payments * gateways) OVER ({partition_clause}) AS share",
            f"int(sum(gateways) OVER ({partition_clause} ORDER BY payments DESC) - gateways + 1) AS share_rank",
        )
    )
    month_window = Window.partitionBy("currency_code", "gateway_code").orderBy(
        "payment_month"
    )
    lagged_df = counts_df.withColumn(
        "earlier", F.lag(F.struct("payment_month", "payments")).over(month_window)
    )
    growth_expr = "IF(add_months(earlier.payment_month, 1) = payment_month, payments / earlier.payments - 1, NULL)"
    return join_on_hash(
        lagged_df, ranks_df, [*partition_keys, "payments"], nulls_match=True
    ).selectExpr(*counts_df.columns, "share", "share_rank", f"{growth_expr} AS growth")


def ticket_size_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of positive payment amounts per listed currency, method and credit/debit flags."""
    dataset = Dataset(spark, data_dir)
    group_keys = ["currency_code", "payment_method", "is_credit", "is_debit"]
    positive_df = (
        dataset.payments.filter("amount > 0")
        .filter(is_valid_amount())
        .filter(dataset.codes.is_listed(CURRENCIES))
    )
    payments_df = filter_loadable(positive_df, PAYMENTS).withColumn(
        "payment_method", dataset.codes.text(METHODS)
    )
    percentiles = {"min_amount": 0, "p50": 50, "p90": 90, "p99": 99, "max_amount": 100}
    return number_percentiles(
        payments_df, group_keys, "amount", percentiles
    ).withColumnRenamed("rows", "payments")


def gateway_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    weeks: int = 4,
    min_baseline: float = 2,
    drop_ratio: float = 0.25,
    peak_ratio: float = 2,
) -> DataFrame:
    """Detect drops and peaks in each listed gateway's daily count relative to the trailing mean for that weekday.

    Days with no payments count as 0 and are also evaluated, up to the day before the last load. To avoid
    building a date spine, each day's count is exploded onto the same weekday of the following ``weeks``.
    """
    dataset = Dataset(spark, data_dir)
    daily_df = (
        filter_loadable(
            dataset.payments.filter(dataset.codes.is_listed(GATEWAYS)), PAYMENTS
        )
        .groupBy("gateway_code", to_day("payment_date").alias("day"))
        .count()
    )
    kind_expr = f"CASE WHEN payments <= baseline * {drop_ratio} THEN 'drop' WHEN payments >= baseline * {peak_ratio} THEN 'peak' END"
    return (
        daily_df.selectExpr("*", f"explode(sequence(0, {weeks})) AS weeks_ahead")
        .groupBy("gateway_code", F.expr("date_add(day, 7 * weeks_ahead) AS fecha"))
        .agg(
            F.expr("sum(IF(weeks_ahead = 0, count, 0)) AS payments"),
            F.expr(f"sum(IF(weeks_ahead > 0, count, 0)) / {weeks} AS baseline"),
        )
        .filter(F.col("fecha") < last_load_day(dataset.payments))
        .selectExpr(
            "gateway_code", "fecha", f"{kind_expr} AS kind", "payments", "baseline"
        )
        .filter(f"baseline >= {min_baseline} AND kind IS NOT NULL")
    )


def late_payment_restatements(
    spark: SparkSession, data_dir: str, closing_day: int = 5
) -> DataFrame:
    """Compare on-time and late-arriving payment totals per month and raw currency code.

    A payment is late if it was staged after its month closed, at the end of ``closing_day`` of the next month.
    """
    payments_df = with_valid_date(
        Dataset(spark, data_dir).payments, "paid_on"
    ).selectExpr(
        "trunc(paid_on, 'month') AS payment_month",
        "currency_code",
        "amount",
        f"date(loaded_at) > date_add(last_day(paid_on), {closing_day}) AS is_late",
        "datediff(date(loaded_at), paid_on) AS delay",
    )
    monthly_df = payments_df.groupBy("payment_month", "currency_code").agg(
        F.expr("count_if(NOT is_late) AS on_time_rows"),
        total(where="NOT is_late").alias("on_time_amount"),
        F.expr("count_if(is_late) AS late_rows"),
        total(where="is_late").alias("late_amount"),
        F.expr("max(delay) FILTER (WHERE is_late) AS max_delay_days"),
    )
    return monthly_df.withColumns(as_doubles("on_time_amount", "late_amount"))
