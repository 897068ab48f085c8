"""Jobs that build the star schema, or individual tables of it, from a dataset's staging tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import calendar_parts, to_day
from tallystar.model import (
    CHARGEBACKS,
    CODE_DIMENSIONS,
    CURRENCIES,
    DATES,
    DIMENSIONS,
    FEEDS,
    GATEWAYS,
    METHODS,
    PAYMENTS,
    CodeDimension,
    Feed,
    foreign_keys,
)
from tallystar.operators.dimensions import find_new_date_members
from tallystar.operators.facts import with_date_keys
from tallystar.operators.keys import get_max_key, number_rows
from tallystar.plans.loading.checksums import describe_star
from tallystar.plans.loading.star import LoadOptions, OnViolation, Star, extend_star
from tallystar.plans.loading.warehouse import build_star
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Store


def build_tables(
    dataset: Dataset,
    tables: Collection[str],
    out: str | None,
    feeds: Collection[Feed] = FEEDS,
    look_up_codes: bool = False,
) -> Star:
    """Build the given star tables in a new store from all staged rows of ``feeds``, quarantining invalid rows."""
    with Store.new(dataset.spark, out).transaction() as transaction:
        options = LoadOptions(OnViolation.QUARANTINE, dataset.codes, look_up_codes)
        extend_star(
            transaction,
            {feed: dataset.table(feed.staging_table) for feed in feeds},
            options,
            tables,
        )
    return Star(transaction)


def dim_date(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the date dimension: one row per distinct date in either feed, with a key and calendar attributes.

    A debit date of 0 maps to 1900-01-01. Dates that appear in neither feed are not generated.
    """
    return (
        build_tables(Dataset(spark, data_dir), [DATES.table], out)
        .tables.read(DATES.table)
        .drop("dia_semana")
    )


def _build_code_dimension(
    dataset: Dataset, dimension: CodeDimension, out: str | None
) -> DataFrame:
    feeds = [feed for feed, _ in dimension.sources]
    return build_tables(dataset, [dimension.table], out, feeds).tables.read(
        dimension.table
    )


def dim_currency(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the currency dimension: listed currencies with their fixed keys, then any others found in staging.

    Currencies that appear only on payments without a gateway are not added.
    """
    return _build_code_dimension(Dataset(spark, data_dir), CURRENCIES, out)


def dim_gateway(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the gateway dimension: listed gateways with their fixed keys, then any others found in staging."""
    return _build_code_dimension(Dataset(spark, data_dir), GATEWAYS, out)


def dim_method(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the payment method dimension: listed methods with their fixed keys, then any others found in staging."""
    return _build_code_dimension(Dataset(spark, data_dir), METHODS, out)


def dim_date_extend(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Import an existing date dimension built by other loads, and append the missing dates.

    Facts may reference any existing key, so all existing rows are kept, even with null or duplicate dates. All
    rows get calendar attributes and a weekday name; ``is_new`` flags the appended rows.
    """
    dataset = Dataset(spark, data_dir)
    existing_df = dataset.table("stored_dates")
    new_df = find_new_date_members(
        dataset.staging, existing_df, get_max_key(existing_df, DATES.key)
    ).rows
    enriched_df = existing_df.withColumns(calendar_parts(DATES.column))
    extended_df = enriched_df.selectExpr("*", "false AS is_new").unionByName(
        new_df.selectExpr("*", "true AS is_new")
    )
    return Store(spark, out).write(DATES.table, extended_df)


def resolve_stored_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up date keys for staged rows in an existing date dimension, without fan-out on duplicate dates.

    Rows with an unmatched payment date are dropped; a chargeback's other date keys are null when unmatched.
    """
    dataset = Dataset(spark, data_dir)
    date_dim_df = dataset.table("stored_dates")
    keyed_df = union_all(
        with_date_keys(df, feed, date_dim_df).selectExpr(
            f"'{feed.name}' AS feed", f"{feed.key} AS source_id", "*"
        )
        for feed, df in dataset.staging.items()
    )
    return keyed_df.filter("payment_date IS NOT NULL").selectExpr(
        "feed",
        "source_id",
        "payment_date AS payment_key",
        "notification_date AS notification_key",
        "debit_date AS debit_key",
        "amount",
    )


def dim_customer(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build a customer dimension with surrogate keys and activity metrics from the token shared by both facts.

    Staged rows are included without validation. ``main_currency`` is the customer's most frequent payment
    currency, with ties broken by the lowest code.
    """
    dataset = Dataset(spark, data_dir)
    payments_df = dataset.payments.select(
        "token_customer",
        "currency_code",
        to_day("payment_date").alias("paid_on"),
        F.expr("true AS is_payment"),
    )
    chargebacks_df = dataset.chargebacks.selectExpr(
        "token_customer", "is_fraud", "false AS is_payment"
    )
    per_currency_df = (
        union_all([payments_df, chargebacks_df])
        .filter("token_customer IS NOT NULL")
        .groupBy("token_customer", "currency_code")
        .agg(
            F.expr("count_if(is_payment) AS payments"),
            F.expr("count_if(NOT is_payment) AS chargebacks"),
            F.expr("count_if(is_fraud = 't') AS frauds"),
            F.expr("min(paid_on) AS first_paid"),
            F.expr("max(paid_on) AS last_paid"),
        )
    )
    top_currency_expr = (
        "min(struct(-payments, currency_code)) FILTER (WHERE currency_code IS NOT NULL)"
    )
    customers_df = per_currency_df.groupBy("token_customer").agg(
        F.expr("sum(payments) AS payments"),
        F.expr("sum(chargebacks) AS chargebacks"),
        F.expr("sum(frauds) AS frauds"),
        F.expr("min(first_paid) AS first_paid"),
        F.expr("max(last_paid) AS last_paid"),
        F.expr(f"({top_currency_expr}).currency_code AS main_currency"),
    )
    customer_dim_df = number_rows(
        materialize(customers_df, "customers"), "id_customer"
    ).rows
    return Store(spark, out).write("customer_dim", customer_dim_df)


def fact_payments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the payment fact table: each loadable payment with a sequential id, a date key and fixed code keys.

    ``fecha`` is the date referenced by the date key. All other staged payments go to the rejects table.
    """
    star = build_tables(
        Dataset(spark, data_dir), [DATES.table, PAYMENTS.fact_table], out
    )
    return star.facts(PAYMENTS, fecha="payment_date.fecha").select(
        "payment_id",
        "source_id",
        *foreign_keys(PAYMENTS),
        "fecha",
        "token_customer",
        "is_credit",
        "is_debit",
        "amount",
    )


def fact_chargebacks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the chargeback fact table: each loadable chargeback with a sequential id and its own three date keys.

    The result includes both the keys and their dates. All other staged chargebacks go to the rejects table.
    """
    star = build_tables(
        Dataset(spark, data_dir), [DATES.table, CHARGEBACKS.fact_table], out
    )
    date_keys = {
        "paid_on": "payment_date",
        "notified_on": "notification_date",
        "debited_on": "debit_date",
    }
    return star.facts(
        CHARGEBACKS, **{alias: f"{key}.fecha" for alias, key in date_keys.items()}
    ).select(
        "chargebacks_id",
        "source_id",
        *date_keys.values(),
        *date_keys,
        "currency_code",
        "token_customer",
        "amount",
        "is_fraud",
    )


def fact_payments_lookup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the payment fact table using dimension lookups, so unlisted gateways and currencies also get keys.

    The result includes both the keys and their codes.
    """
    tables = [*(dimension.table for dimension in DIMENSIONS), PAYMENTS.fact_table]
    star = build_tables(Dataset(spark, data_dir), tables, out, look_up_codes=True)
    attributes = {
        name: f"{dim.column}.{name}"
        for dim in CODE_DIMENSIONS
        for name in (dim.key, dim.column)
    }
    facts_df = star.facts(PAYMENTS, fecha="payment_date.fecha", **attributes)
    return facts_df.select("source_id", "fecha", *attributes, "amount")


def star_build_from_staging(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build or update all six star tables from staging, and check the integrity of the stored keys."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, out)
    build_star(
        spark,
        dataset.staging,
        store.root,
        LoadOptions(OnViolation.QUARANTINE, dataset.codes),
    )
    return describe_star(Star(store.snapshot()))
