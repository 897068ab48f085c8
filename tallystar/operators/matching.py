"""Match chargebacks and refunds to payments. Neither carries the id of the original payment.

A shared guest token can account for a large share of all rows, so many-to-many joins on the customer are avoided.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import is_valid_amount
from tallystar.model import CHARGEBACKS, PAYMENTS, REVERSAL_METHODS, Feed
from tallystar.operators.joins import skew_aware_join
from tallystar.operators.running import (
    Ordering,
    integer_blocks,
    number_blocks,
    scan_groups,
)
from tallystar.operators.validation import with_valid_date

#: The join key between a chargeback and the disputed payment, using the column names from :func:`matchable`.
MATCH_KEY = ["token_customer", "paid_on", "currency_code", "amount"]

IS_REVERSAL = f"coalesce(payment_method IN {REVERSAL_METHODS}, false)"


def filter_matchable(df: DataFrame) -> DataFrame:
    """Keep staged rows with a token, a currency, a valid amount and a valid payment date, added as ``paid_on``."""
    non_null_df = df.filter("token_customer IS NOT NULL AND currency_code IS NOT NULL")
    return with_valid_date(non_null_df.filter(is_valid_amount()), "paid_on")


def matchable(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply :func:`filter_matchable` to the rows with a non-null id."""
    return filter_matchable(df.filter(f"{feed.key} IS NOT NULL"))


def customer_cases(chargebacks: DataFrame) -> DataFrame:
    """Return one row per token and chargeback id, with its earliest valid notification date as ``notified_on``."""
    non_null_df = chargebacks.filter(
        "token_customer IS NOT NULL AND chargebacks_id IS NOT NULL"
    )
    notified_df = with_valid_date(non_null_df, "notified_on", "notification_date")
    return notified_df.groupBy("token_customer", "chargebacks_id").agg(
        F.expr("min(notified_on) AS notified_on")
    )


def with_dispute_flags(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Return payments with a valid date and positive amount, adding ``disputed`` and ``fraud`` chargeback flags."""
    join_keys = ["token_customer", "payment_date", "currency_code", "amount"]
    disputes = chargebacks.groupBy(*join_keys).agg(
        F.expr("bool_or(is_fraud <=> 't') AS fraud")
    )
    charges = with_valid_date(
        payments.filter("amount > 0").filter(is_valid_amount()), "paid_on"
    )
    flags = {"disputed": F.expr("fraud IS NOT NULL"), "fraud": F.expr("fraud <=> true")}
    return skew_aware_join(charges, disputes, join_keys).withColumns(flags)


def pair_one_to_one(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Within each match key, pair the k-th lowest chargeback id with the k-th lowest payment id.

    Returns each distinct chargeback with its ``payment_id`` (null if no unpaired payment remains) and the number
    of ``candidates``.
    """
    disputes = matchable(chargebacks, CHARGEBACKS).selectExpr(
        *MATCH_KEY, "chargebacks_id AS id", "false AS paid"
    )
    charges = matchable(payments, PAYMENTS).selectExpr(
        *MATCH_KEY, "payment_id AS id", "true AS paid"
    )
    candidates = skew_aware_join(
        charges, disputes.select(MATCH_KEY).distinct(), MATCH_KEY, "left_semi"
    )

    def pair_by_rank(df: DataFrame, ordering: Ordering) -> DataFrame:
        ranked_df = replace(ordering, group=[*MATCH_KEY, "paid"]).running(
            df, "place", "sum", F.lit(1)
        )
        return (
            ordering.overall(ranked_df, "candidates", F.count_if("paid"), df)
            .groupBy(*MATCH_KEY, "place", "candidates")
            .agg(
                F.expr("max(IF(paid, NULL, id)) AS chargebacks_id"),
                F.expr("max(IF(paid, id, NULL)) AS payment_id"),
            )
        )

    pairs = scan_groups(
        disputes.union(candidates).distinct(),
        Ordering(MATCH_KEY, ["id"], integer_blocks("id")),
        pair_by_rank,
    )
    return pairs.filter("chargebacks_id IS NOT NULL").select(
        "chargebacks_id", *MATCH_KEY, "payment_id", "candidates"
    )


def match_nearest_payments(
    payments: DataFrame, chargebacks: DataFrame, max_days: int = 3
) -> DataFrame:
    """Find the closest payment, if any, for each distinct chargeback without an exact match.

    Candidates have the same token and currency, a date within ``max_days`` and an equal or greater amount.
    They are ranked by smallest amount, then nearest date, earlier date and lowest id.

    Each chargeback is exploded into one probe row per day in range. A running minimum over that day's payments,
    in descending order of amount, then gives each probe the smallest payment of at least its amount.
    """
    daily_keys = ["token_customer", "currency_code", "day"]
    disputes = matchable(chargebacks, CHARGEBACKS).select("chargebacks_id", *MATCH_KEY)
    probes = (
        disputes.select(MATCH_KEY)
        .distinct()
        .selectExpr("*", f"explode(sequence(-{max_days}, {max_days})) AS day_gap")
        .selectExpr("*", "date_add(paid_on, day_gap) AS day")
    )
    charges = matchable(payments, PAYMENTS).withColumnRenamed("paid_on", "day")
    candidates = (
        skew_aware_join(
            charges, probes.select(daily_keys).distinct(), daily_keys, "left_semi"
        )
        .groupBy(*daily_keys, "amount")
        .agg(F.expr("min(payment_id) AS payment_id"))
    )

    def match_probes(df: DataFrame, ordering: Ordering) -> DataFrame:
        candidate = F.expr("IF(payment_id IS NULL, NULL, (amount, payment_id))")
        return ordering.running(df, "offer", "min", candidate).filter(
            "day_gap IS NOT NULL"
        )

    # Descending order puts nulls last, so a probe sorts after a payment of the same amount.
    amount_ordering = Ordering(
        daily_keys, ["amount", "payment_id"], number_blocks("amount"), descending=True
    )
    best_matches = (
        scan_groups(
            probes.unionByName(candidates, allowMissingColumns=True),
            amount_ordering,
            match_probes,
        )
        .filter("offer IS NOT NULL")
        .groupBy(MATCH_KEY)
        .agg(
            F.expr(
                "min((offer.amount, abs(day_gap) AS distance, day_gap, offer.payment_id)) AS best"
            )
        )
    )
    return (
        skew_aware_join(disputes.distinct(), best_matches, MATCH_KEY, like=disputes)
        .filter("best IS NULL OR best.amount <> amount OR best.day_gap <> 0")
        .selectExpr(
            "chargebacks_id",
            *MATCH_KEY,
            "best.payment_id",
            "best.amount AS payment_amount",
            "best.day_gap",
        )
    )


def match_reversals(
    payments: DataFrame, chargebacks: DataFrame, max_days: int = 90
) -> DataFrame:
    """Match each distinct refund or annulment to its original charge, and flag whether that was also disputed.

    The original is the latest charge with the same token, currency and absolute amount, up to ``max_days``
    earlier. Ties on the same day are broken by highest id.
    """
    join_keys = ["token_customer", "currency_code", "magnitude"]
    valid_df = matchable(payments, PAYMENTS)
    reversals = valid_df.filter(IS_REVERSAL).selectExpr(
        "payment_id AS refund_id", *MATCH_KEY, "abs(amount) AS magnitude"
    )
    reversals = reversals.withColumnRenamed("paid_on", "day")
    charges = valid_df.filter(f"NOT {IS_REVERSAL}").selectExpr(
        *MATCH_KEY, "payment_id", "false AS disputed"
    )
    disputes = filter_matchable(chargebacks).selectExpr(
        *MATCH_KEY, "bigint(NULL) AS payment_id", "true AS disputed"
    )
    history = charges.union(disputes).withColumnsRenamed(
        {"paid_on": "day", "amount": "magnitude"}
    )
    events = skew_aware_join(
        history, reversals.select(join_keys).distinct(), join_keys, "left_semi"
    ).unionByName(reversals.select(*join_keys, "day"), allowMissingColumns=True)
    # Aggregate to one row per day, so the date range bounds the size of each window partition.
    daily_df = events.groupBy(*join_keys, "day").agg(
        F.expr(
            "IF(count(payment_id) = 0, NULL, (day, max(payment_id) AS id, bool_or(disputed) AS disputed)) AS charge"
        )
    )
    latest_charge = F.last("charge", ignorenulls=True).over(
        Window.partitionBy(*join_keys).orderBy("day")
    )
    original_charges = daily_df.withColumn("charge", latest_charge).filter(
        f"datediff(day, charge.day) <= {max_days}"
    )
    return skew_aware_join(
        reversals.distinct(), original_charges, [*join_keys, "day"], like=reversals
    ).selectExpr(
        "refund_id",
        "token_customer",
        "day AS refunded_on",
        "currency_code",
        "amount",
        "charge.id AS payment_id",
        "charge.day AS paid_on",
        "charge.disputed <=> true AS also_disputed",
    )
