"""Staging with schema inference, for feeds that declare column names but no types."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from tallystar.model import Feed, Field
from tallystar.operators.parsing import infer_types
from tallystar.plans.loading.intake import Intake
from tallystar.sources.landing import Arrivals, Landing
from tallystar.sources.paths import DirectoryEntry
from tallystar.sources.store import Snapshot, Store


def stage_with_inferred_types(
    spark: SparkSession,
    landing: object,
    out: object,
    feeds: tuple[Feed, ...],
    arrivals: Arrivals | None = None,
) -> list[Feed]:
    """Stage new files, inferring each table's schema from its first non-empty file. Return the typed feeds.

    The schema is fixed once inferred. Later values are cast to it when the cast is lossless, such as
    ``20221003.0`` to ``bigint``; otherwise the line is stored as malformed. The first file is
    the earliest in ``arrivals``, falling back to the oldest modification time.
    """
    landing_zone = Landing.at(spark, landing)
    with Store(spark, out).transaction() as transaction:
        typed_feeds = [
            typed_feed
            for feed in feeds
            if (
                typed_feed := _resolve_typed_feed(
                    transaction, landing_zone, feed, arrivals
                )
            )
        ]
        intake = Intake(transaction, landing_zone, typed_feeds, arrivals)
        intake.stage()
        intake.record()
    return typed_feeds


def _resolve_typed_feed(
    snapshot: Snapshot, landing: Landing, feed: Feed, arrivals: Arrivals | None
) -> Feed | None:
    if feed.staging_table in snapshot.tables:
        types = dict(snapshot.read(feed.staging_table).dtypes)
    else:
        types = _infer_first_file_types(landing, feed, arrivals)
    return (
        replace(feed, fields=tuple(Field(name, types[name]) for name in feed.columns))
        if types
        else None
    )


def _infer_first_file_types(
    landing: Landing, feed: Feed, arrivals: Arrivals | None
) -> dict[str, str]:
    feed_arrivals = sorted(
        (time, name)
        for (feed_name, name), time in (arrivals or {}).items()
        if feed_name == feed.name
    )
    parts_by_file: dict[str, list[DirectoryEntry]] = {
        name: [] for _, name in feed_arrivals
    }
    for file in sorted(landing.feed_files(feed), key=lambda file: file.modified_ms):
        parts_by_file.setdefault(landing.whole_name(file.name), []).append(file)
    for parts in filter(None, parts_by_file.values()):
        columns = infer_types(landing.read(feed, parts), feed, ["file_name"]).collect()
        if columns:
            return {column.column_name: column.inferred_type for column in columns}
    return {}
