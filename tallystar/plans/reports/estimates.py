"""Approximate reports that trade a documented error for lower cost, using sketches, a Bloom filter and sampling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import is_valid_date, timestamp_ntz_literal, to_month
from tallystar.functions.money import is_valid_amount
from tallystar.operators.bloom import BloomTable
from tallystar.operators.distinct import distinct_ids
from tallystar.operators.joins import skew_aware_join
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Store

#: Each HyperLogLog sketch has 2**14 registers (about 8 KB), giving a standard error of 0.8 percent.
_SKETCH_BITS = 14

#: Oversampling factor: expected candidate ids per sampled id. Affects performance only, not the resulting sample.
_CONTENDERS_PER_PLACE = 20


def approx_active_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate distinct paying customers per gateway by month, by year and overall.

    One HyperLogLog sketch is stored per gateway and month. Yearly and overall estimates merge these
    sketches, which avoids rescanning the payments.
    """
    valid_df = (
        Dataset(spark, data_dir)
        .payments.filter("token_customer IS NOT NULL")
        .filter(is_valid_date("payment_date"))
    )
    sketches_df = valid_df.groupBy(
        "gateway_code",
        F.expr("payment_date DIV 10000 AS anio"),
        F.expr("payment_date DIV 100 % 100 AS mes"),
    ).agg(
        F.expr("count(*) AS payments"),
        # Hash the token first, because the sketch ignores empty strings.
        F.expr(f"hll_sketch_agg(xxhash64(token_customer), {_SKETCH_BITS}) AS sketch"),
    )
    levels = ["gateway_code", "anio", "mes"]
    return (
        Store(spark, out)
        .write("customer_sketches", sketches_df)
        .groupingSets([levels[:depth] for depth in (3, 2, 1)], *levels)
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS grain"
            ),
            F.expr("sum(payments) AS payments"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS customers"),
        )
        .select("gateway_code", "grain", "anio", "mes", "payments", "customers")
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per month and currency, within a relative rank error of ``rank_error``."""
    payments_df = (
        Dataset(spark, data_dir)
        .payments.filter("currency_code IS NOT NULL")
        .filter(is_valid_amount())
    )
    return (
        payments_df.filter(is_valid_date("payment_date"))
        .groupBy(to_month("payment_date").alias("payment_month"), "currency_code")
        .agg(
            F.expr("count(*) AS payments"),
            F.expr(
                f"approx_percentile(amount, array(0.5, 0.9, 0.99), {round(1 / rank_error)}) AS found"
            ),
        )
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: tokens in at least ``min_share`` of a feed's rows, such as shared guest accounts.

    A fixed-size frequent-items summary finds candidates with no false negatives. A second scan computes
    exact counts for only those candidates, so the long tail of tokens is never shuffled.
    """
    reports = []
    for feed, staged_df in Dataset(spark, data_dir).staging.items():
        tokens_df = staged_df.select("token_customer").dropna()
        # There are at most 2 / min_share candidates.
        candidates_df = tokens_df.freqItems(
            ["token_customer"], min_share / 2
        ).selectExpr("explode(token_customer_freqItems) AS candidate")
        reports.append(
            tokens_df.join(
                F.broadcast(candidates_df), F.expr("token_customer = candidate"), "left"
            )
            .groupBy("candidate")
            .count()
            .selectExpr(
                "collect_list((candidate, count)) AS counted", "sum(count) AS feed_rows"
            )
            .selectExpr(
                f"'{feed.name}' AS feed",
                "inline(counted) AS (token_customer, estimated_rows)",
                "feed_rows",
            )
            .filter(
                f"token_customer IS NOT NULL AND estimated_rows >= {min_share:.10f} * feed_rows"
            )
        )
    return union_all(reports)


def approx_known_id_screen(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    new_from: datetime = datetime(2022, 9, 1),
) -> DataFrame:
    """Check payment ids staged at or after ``new_from`` against a stored Bloom filter of all earlier ids.

    If ``maybe_known`` is false, the id is guaranteed to be new and needs no lookup in historical data.
    """
    payments_df = Dataset(spark, data_dir).payments.filter("payment_id IS NOT NULL")
    store = Store(spark, out)
    is_new = F.col("loaded_at") >= timestamp_ntz_literal(new_from)
    write_known_ids_filter(store, payments_df.filter(~is_new))
    return screen_ids(store, payments_df.filter(is_new))


def write_known_ids_filter(store: Store, history_df: DataFrame) -> None:
    """Write a Bloom filter of the payment ids in ``history_df``, using about three bytes per id."""
    bloom = BloomTable.of(history_df, "payment_id")
    with store.transaction() as transaction:
        transaction.replace("known_payment_ids", bloom.table)
        transaction.notes["known_payment_ids.blocks"] = bloom.blocks


def screen_ids(store: Store, batch_df: DataFrame) -> DataFrame:
    """Return each payment id in the batch with its ``row_count`` and stored Bloom filter result, ``maybe_known``."""
    snapshot = store.snapshot()
    bloom = BloomTable(
        snapshot.read("known_payment_ids"), snapshot.notes["known_payment_ids.blocks"]
    )
    return bloom.screen(
        batch_df.groupBy("payment_id").agg(F.expr("count(*) AS row_count")),
        "payment_id",
        "maybe_known",
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 1
) -> DataFrame:
    """Return a stratified sample of up to ``size`` distinct payment ids per month and currency, with weights.

    The ids with the lowest hashes are selected, so a given seed yields the same sample regardless of row order.
    """
    stratum_keys = ["payment_month", "currency_code"]
    payments_df = Dataset(spark, data_dir).payments.filter(
        "payment_id IS NOT NULL AND currency_code IS NOT NULL"
    )
    ids_df = payments_df.filter(is_valid_date("payment_date")).select(
        to_month("payment_date").alias("payment_month"), "currency_code", "payment_id"
    )
    sizes_df = materialize(
        distinct_ids(ids_df, stratum_keys, "payment_id", "stratum_size"), "strata"
    )
    hashed_df = skew_aware_join(ids_df, sizes_df, stratum_keys, "inner").withColumn(
        "lot", F.xxhash64(F.lit(seed), *ids_df.columns)
    )
    rank_window = Window.partitionBy(*stratum_keys).orderBy("lot", "payment_id")
    return (
        _filter_sample_candidates(hashed_df, stratum_keys, sizes_df, size)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {size}")
        .selectExpr(
            *ids_df.columns,
            "stratum_size",
            f"stratum_size / least(stratum_size, {size}) AS weight",
        )
    )


def _filter_sample_candidates(
    hashed_df: DataFrame, stratum_keys: list[str], sizes: DataFrame, size: int
) -> DataFrame:
    """Return distinct rows whose hash (``lot``) is within the sampling threshold, so only candidates are shuffled.

    In the unlikely case that a stratum has too few candidates, double the sampling fraction and retry.
    """

    def compute_sample_size(strata_df: DataFrame, count_column: str) -> int | None:
        return strata_df.selectExpr(f"sum(least({count_column}, {size}))").first()[0]

    target_size = compute_sample_size(sizes, "stratum_size")
    expected_candidates = _CONTENDERS_PER_PLACE * size
    while True:
        candidates_df = materialize(
            hashed_df.filter(
                f"lot / {2**64}D + 0.5D <= {expected_candidates}D / stratum_size"
            ).distinct(),
            "lots",
        )
        if (
            compute_sample_size(candidates_df.groupBy(stratum_keys).count(), "count")
            == target_size
        ):
            return candidates_df
        expected_candidates *= 2
