"""Incremental matching of chargebacks to payments, regardless of arrival order.

A stream-stream join would emit every pair of rows that share a match key, and the keys can be heavily skewed.
Instead, rows are buffered in state tables. Each linked chargeback ID has one output row, which is recomputed
whenever a micro-batch may have affected it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.model import CHARGEBACKS, PAYMENTS
from tallystar.operators.joins import skew_aware_join
from tallystar.operators.matching import MATCH_KEY, matchable
from tallystar.operators.nearby import find_partners_in_window
from tallystar.operators.sieve import KeyFilter
from tallystar.operators.updates import replace_keys
from tallystar.session import fits_broadcast
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Snapshot, Store, Transaction
from tallystar.streaming.batches import start_transactional_query
from tallystar.streaming.inbox import Streams, backfill

#: One row per linked ``chargebacks_id``, with its lowest ``payment_id``, ``candidates`` count and ``matched_at``.
LINKS = "chargeback_links"
STATE_TABLES = {PAYMENTS: "waiting_payments", CHARGEBACKS: "waiting_chargebacks"}

_LINKS_SCHEMA = "chargebacks_id bigint, payment_id bigint, candidates bigint, matched_at timestamp_ntz"
_STATE_COLUMNS = [*MATCH_KEY, "id", "loaded_at", "load_day"]
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def start_linking(
    streams: Streams, store: Store, every: str | None = None, max_days: int = 180
) -> StreamingQuery:
    """Maintain :data:`LINKS`. Rows match if they share a match key and were loaded at most ``max_days`` apart."""
    with store.transaction() as transaction:
        transaction.create(LINKS, _LINKS_SCHEMA)
    combined_stream = union_all(
        matchable(stream, feed).selectExpr(
            *MATCH_KEY,
            f"{feed.key} AS id",
            "loaded_at",
            "date(loaded_at) AS load_day",
            f"'{STATE_TABLES[feed]}' AS target",
        )
        for feed, stream in streams.items()
    )

    def upsert_links(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_df, batch_metrics = _observe_batch_metrics(batch_df)
        appended_dfs = transaction.append_split(
            batch_df,
            F.col("target"),
            dict.fromkeys(STATE_TABLES.values(), _STATE_COLUMNS),
        )
        affected, dispute_metrics = _observe_batch_metrics(
            _find_affected_disputes(
                transaction, union_all(appended_dfs.values()), batch_metrics, max_days
            )
        )
        disputes = materialize(affected, "disputes")
        if dispute_metrics.get["rows"]:
            payments = _find_match_candidates(
                transaction.read(STATE_TABLES[PAYMENTS]),
                disputes,
                dispute_metrics,
                max_days,
            )
            links = materialize(_build_links(disputes, payments, max_days), "links")
            replace_keys(transaction, LINKS, links, ["chargebacks_id"])

    return start_transactional_query(combined_stream, store, LINKS, upsert_links, every)


def _observe_batch_metrics(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation of its ``rows`` count and ``first_day``, available once it is written."""
    observation = Observation()
    return (
        df.observe(
            observation,
            F.expr("count(*) AS rows"),
            F.expr("min(load_day) AS first_day"),
        ),
        observation,
    )


def _filter_within_window(
    state_df: DataFrame, metrics: Observation, max_days: int
) -> DataFrame:
    """Filter out state rows loaded more than ``max_days`` before the earliest observed load date."""
    # Spark can skip files on a date predicate, but not on a TIMESTAMP_NTZ predicate.
    return state_df.filter(
        F.col("load_day") >= F.date_sub(F.lit(metrics.get["first_day"]), max_days)
    )


def _find_match_candidates(
    state_df: DataFrame, lookup_df: DataFrame, metrics: Observation, max_days: int
) -> DataFrame:
    """Return state rows within the lookback window that share a match key with ``lookup_df``."""
    recent_df = _filter_within_window(state_df, metrics, max_days)
    keys = lookup_df.select(MATCH_KEY)
    if not fits_broadcast(keys):
        # Without a broadcast, the join scans its input twice and shuffles it, so prefilter to possible matches.
        candidates, _ = KeyFilter(keys, metrics.get["rows"]).split(recent_df)
        recent_df = materialize(candidates, "candidates")
    return skew_aware_join(recent_df, keys.distinct(), MATCH_KEY, "left_semi")


def _find_affected_disputes(
    snapshot: Snapshot, new_df: DataFrame, metrics: Observation, max_days: int
) -> DataFrame:
    """Return all rows for the chargeback IDs whose links may be affected by ``new_df``."""
    disputes = snapshot.read(STATE_TABLES[CHARGEBACKS])
    recent_df = _filter_within_window(disputes, metrics, max_days)
    keys = new_df.select(MATCH_KEY)
    if not fits_broadcast(keys):
        # Prefilter to avoid shuffling the keys of undisputed payments.
        keys, _ = KeyFilter(recent_df.select(MATCH_KEY)).split(keys)
    affected_ids = (
        skew_aware_join(recent_df, keys.distinct(), MATCH_KEY, "left_semi")
        .select("id")
        .distinct()
    )
    return skew_aware_join(disputes, affected_ids, ["id"], "left_semi")


def _build_links(disputes: DataFrame, payments: DataFrame, max_days: int) -> DataFrame:
    events = union_all(
        df.selectExpr(
            *MATCH_KEY,
            "id",
            f"(loaded_at - {_EPOCH}) DIV {_MICROSECOND} AS at",
            f"{is_dispute} AS asks",
        )
        for is_dispute, df in ((True, disputes), (False, payments))
    )
    return find_partners_in_window(
        materialize(events, "matching"), MATCH_KEY, max_days * 86_400_000_000
    ).selectExpr(
        "id AS chargebacks_id",
        "lowest AS payment_id",
        "partners AS candidates",
        f"{_EPOCH} + {_MICROSECOND} * since AS matched_at",
    )


def stream_chargeback_match(
    spark: SparkSession, data_dir: str, out: str | None = None, waves: int = 3
) -> DataFrame:
    """Backfill :func:`start_linking` from staging, and return the stored links."""
    store = Store.new(spark, out)
    backfill(
        Dataset(spark, data_dir).staging,
        lambda streams: start_linking(streams, store),
        waves,
    )
    return store.read(LINKS)
