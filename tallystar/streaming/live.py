"""Registry of streaming jobs that can read directly from a landing directory."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tallystar.model import CHARGEBACKS, PAYMENTS, feeds_with_headers
from tallystar.sources.store import Store
from tallystar.streaming.alerts import start_alerts
from tallystar.streaming.inbox import read_landing_stream
from tallystar.streaming.links import start_linking
from tallystar.streaming.loading import start_ingest
from tallystar.streaming.payments import start_daily_totals, start_deduplication

_SINGLE_FEED_JOBS = {
    "totals": (start_daily_totals, PAYMENTS),
    "unique": (start_deduplication, PAYMENTS),
    "alerts": (start_alerts, CHARGEBACKS),
}

LIVE_JOBS = ("ingest", "links", *_SINGLE_FEED_JOBS)


def watch_landing(
    job: str,
    landing: object,
    store: Store,
    every: str | None = None,
    skip_headers: bool = False,
) -> StreamingQuery:
    """Start or resume one of the :data:`LIVE_JOBS`. Jobs can share a landing directory and a store.

    ``ingest`` processes every file delivery. The other jobs keep no ingestion log, so they process each file name
    only once, and fail at startup if a file has a name that Spark's file source ignores as hidden.
    """
    feeds = feeds_with_headers(skip_headers)
    if job == "ingest":
        return start_ingest(landing, store, every, feeds=feeds)
    streams = {feed: read_landing_stream(store.spark, landing, feed) for feed in feeds}
    if job == "links":
        return start_linking(streams, store, every)
    start_job, feed = _SINGLE_FEED_JOBS[job]
    return start_job(streams[feed], store, every)
