"""Exactly-once writes of streaming micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallystar.operators.updates import compact_small_folders
from tallystar.sources.paths import SharedPath
from tallystar.sources.scratch import short_lived_scratch
from tallystar.sources.store import Store, Transaction


def start_transactional_query(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume query ``name``, calling ``process_batch`` on each micro-batch in a :func:`batch_transaction`.

    The batch ID is committed together with the batch's changes, which makes the write idempotent. If the query
    stops before checkpointing a completed batch, Spark replays it and the stored ID shows it was already applied.
    """
    last_batch_key = f"last_batch.{name}"
    checkpoint = _checkpoint_path(store, name)
    if last_batch_key in store.snapshot().notes and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new input cannot be told from what {store.root} holds"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with batch_transaction(store) as transaction:
            if batch_id > transaction.notes.get(last_batch_key, -1):
                process_batch(transaction, batch_df)
                transaction.notes[last_batch_key] = batch_id
            else:
                # A replayed batch must still be evaluated for the query's state store to advance.
                batch_df.write.format("noop").mode("append").save()

    return start_query(stream, store, name, process_batch_once, every, output_mode)


def start_query(
    stream: DataFrame,
    store: Store,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query checkpointed in the store. ``on_batch`` has at-least-once semantics."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).trigger(**trigger)
    return (
        writer.option("checkpointLocation", str(_checkpoint_path(store, name)))
        .foreachBatch(on_batch)
        .start()
    )


@contextmanager
def batch_transaction(store: Store) -> Iterator[Transaction]:
    """Open a transaction that cleans up scratch tables and compacts small directories, so neither accumulates."""
    with short_lived_scratch(store.spark), store.transaction() as transaction:
        initial_path_counts = {
            table: len(paths) for table, paths in transaction.manifest.paths.items()
        }
        yield transaction
        for table in transaction.tables:
            if len(transaction.manifest.paths[table]) > initial_path_counts.get(
                table, 0
            ):
                compact_small_folders(transaction, table)


def _checkpoint_path(store: Store, name: str) -> SharedPath:
    return store.root / "_checkpoints" / name
