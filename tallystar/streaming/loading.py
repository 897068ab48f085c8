"""Streaming ingestion into the staging tables and the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.dates import to_date_number
from tallystar.model import FEEDS, Feed
from tallystar.operators.distinct import distinct_ids
from tallystar.plans.loading.checksums import fact_checksums, staging_checksums
from tallystar.plans.loading.intake import Intake, clear_landing, stage_files
from tallystar.plans.loading.replays import prepare_incremental_replay
from tallystar.plans.loading.staging import adding_to_backlog
from tallystar.plans.loading.star import (
    LoadOptions,
    OnViolation,
    Star,
    catch_up,
    create_star_tables,
)
from tallystar.plans.loading.warehouse import build_star, load_warehouse
from tallystar.session import UNSORTED_WRITES, settings
from tallystar.sources.archive import Replay
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.landing import Landing
from tallystar.sources.store import Store, Transaction
from tallystar.streaming.batches import (
    batch_transaction,
    start_transactional_query,
    start_query,
)
from tallystar.streaming.inbox import Streams, backfill

#: Maximum input bytes per feed in a micro-batch. A single larger file is still read in full.
MAX_BYTES_PER_BATCH = 64 << 30


def start_ingest(
    landing: object,
    store: Store,
    every: str | None = None,
    *,
    feeds: Sequence[Feed] = FEEDS,
    processed: object | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> StreamingQuery:
    """Watch the feeds' landing directories and stage each file delivery once, regardless of modification time.

    As in a batch run, the store's ingestion log determines which files are new. Streaming and batch runs can
    therefore alternate, and a replayed micro-batch stages nothing twice. See
    :class:`~tallystar.plans.loading.intake.Intake` for ``processed``.
    """
    landing = Landing.at(store.spark, landing)
    streams = [
        landing.stream(feed, max_bytes_per_batch).withColumn("feed", F.lit(feed.name))
        for feed in feeds
    ]
    # The heartbeat adds no rows. It forces a micro-batch on every trigger, to pick up files the file source misses.
    heartbeat = (
        store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )

    def stage_batch(batch_df: DataFrame, _: int) -> None:
        with batch_transaction(store) as transaction:
            intake = Intake(transaction, landing, feeds, processed=processed)
            intake.stage_batch(batch_df)
            intake.record()
        clear_landing(store)

    return start_query(
        union_all([*streams, heartbeat.filter("value < 0").select()]),
        store,
        "ingest",
        stage_batch,
        every,
    )


def stream_ingest_once(
    spark: SparkSession, data_dir: str, out: str | None = None, waves: int = 3
) -> DataFrame:
    """Replay the landing archive through :func:`start_ingest` in waves, restarting the query for each wave.

    A final restart finds no new files. Returns the row count, distinct ID count and amount checksum per staged file.
    """
    store = Store.new(spark, out)
    replay = Replay(Dataset(spark, data_dir))
    for landing in chain(replay.waves(waves), [replay.landing]):
        start_ingest(landing, store).awaitTermination()
    return staging_checksums(store.snapshot(), "file_name")


def warehouse_catch_up(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    staged_until: datetime = datetime(2022, 11, 1),
    streamed_until: datetime = datetime(2022, 12, 1),
) -> DataFrame:
    """Populate a warehouse's staging tables through every ingestion path, then load the backlog into the star schema.

    Copies in historical data, runs staging-only batch and streaming jobs, then runs a load and a final no-op build.
    Returns counts of staged rows, facts, distinct fact IDs and rejects per feed and staged payment date.
    """
    dataset = Dataset(spark, data_dir)
    store = Store.new(spark, out)
    replay = prepare_incremental_replay(dataset, store)
    options = LoadOptions(OnViolation.QUARANTINE, dataset.codes)
    stage_files(spark, replay.deliver(staged_until), store.root)
    start_ingest(replay.deliver(streamed_until), store).awaitTermination()
    load_warehouse(spark, replay.deliver(), store.root, options)
    build_star(spark, {}, store.root, options)

    star, tagged_dfs = Star(store.snapshot()), []
    for feed in FEEDS:
        facts = star.facts(feed, day="payment_date.fecha")
        feed_dfs = [
            facts.select(
                to_date_number("day").alias("payment_date"),
                F.col(feed.key).alias("key"),
            ),
            star.tables.read(feed.staging_table).selectExpr(
                "payment_date", "true AS is_staged"
            ),
            star.tables.read(feed.rejects_table).selectExpr(
                "payment_date", "true AS is_reject"
            ),
        ]
        tagged_dfs += [df.withColumn("feed", F.lit(feed.name)) for df in feed_dfs]
    count_exprs = {
        "staged_rows": F.count("is_staged"),
        "facts": F.count("key"),
        "rejects": F.count("is_reject"),
    }
    counts_df = distinct_ids(
        union_all(tagged_dfs),
        ["feed", "payment_date"],
        "key",
        "distinct_keys",
        **count_exprs,
    )
    return counts_df.select(
        "feed", "payment_date", "staged_rows", "facts", "distinct_keys", "rejects"
    )


def start_star_load(
    streams: Streams,
    store: Store,
    options: LoadOptions = LoadOptions(),
    every: str | None = None,
) -> StreamingQuery:
    """Stream both feeds into the warehouse's staging tables and star schema.

    The feeds run as one query because they share dimensions, and separate queries would race to assign surrogate keys.
    """
    with store.transaction() as transaction:
        create_star_tables(transaction)

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with adding_to_backlog(transaction, *FEEDS):
            columns_by_table = {
                feed.staging_table: [*feed.columns, "loaded_at"] for feed in FEEDS
            }
            transaction.append_split(batch_df, F.col("staging_table"), columns_by_table)
        catch_up(transaction, options)

    combined_stream = union_all(
        streams[feed].withColumn("staging_table", F.lit(feed.staging_table))
        for feed in FEEDS
    )
    # Micro-batches use the session configuration captured when the query starts.
    with settings(combined_stream.sparkSession, UNSORTED_WRITES):
        return start_transactional_query(
            combined_stream, store, "star_load", load_batch, every
        )


def stream_star_load(
    spark: SparkSession, data_dir: str, out: str | None = None, waves: int = 3
) -> DataFrame:
    """Backfill :func:`start_star_load` from staging, and return fact checksums per feed, day and currency."""
    dataset = Dataset(spark, data_dir)
    store = Store.new(spark, out)
    options = LoadOptions(OnViolation.QUARANTINE, dataset.codes)
    backfill(
        dataset.staging, lambda streams: start_star_load(streams, store, options), waves
    )
    star = Star(store.snapshot())
    attributes = {
        "fecha": "payment_date.fecha",
        "currency_code": "currency_code.currency_code",
        "id_tiempo": "payment_date.id_tiempo",
    }
    facts = union_all(
        star.facts(feed, **attributes).selectExpr(
            f"'{feed.name}' AS feed", *attributes, f"{feed.key} AS key", "amount"
        )
        for feed in FEEDS
    )
    return fact_checksums(facts, ["feed"], list(attributes))
