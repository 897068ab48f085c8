"""Copy-on-write table updates that rewrite only the files containing affected rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import skew_aware_join
from tallystar.operators.sieve import KeyFilter
from tallystar.session import fits_broadcast
from tallystar.sources.store import Snapshot, Transaction, stored_path

#: Compaction keeps a table that receives many small appends to about this many folders.
MAX_FOLDERS = 64


def update_where(
    transaction: Transaction,
    table: str,
    condition: Column,
    values: Mapping[str, Column],
) -> None:
    """Set columns to new ``values`` in the rows that match the condition."""
    if files := _find_files_where(transaction, table, condition):
        update_exprs = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
        updated_df = transaction.read(table, files).withColumns(update_exprs)
        transaction.leave_out(table, files)
        transaction.append(table, updated_df)


def delete_where(
    transaction: Transaction, table: str, condition: Column
) -> DataFrame | None:
    """Delete and return the rows that match the condition, or return None if no rows match."""
    if not (files := _find_files_where(transaction, table, condition)):
        return None
    affected_df = transaction.read(table, files)
    remaining_df = affected_df.filter(~condition.eqNullSafe(True))
    transaction.leave_out(table, files)
    if not remaining_df.isEmpty():
        transaction.append(table, remaining_df)
    return affected_df.filter(condition)


def replace_keys(
    transaction: Transaction,
    table: str,
    df: DataFrame,
    key_cols: Sequence[str],
    keys: DataFrame | None = None,
    partition_by: Column | None = None,
    candidate_files: Sequence[str] | None = None,
) -> None:
    """Delete the existing rows whose ``key_cols`` match a row in ``keys``, and append ``df``.

    ``keys`` has one row per key and defaults to ``df``, which makes this an upsert. It is read more than
    once, so it should be materialized. Key comparison is null-safe. If the keys are known to be confined to
    certain files, pass them as ``candidate_files`` to skip scanning the rest.
    """
    keys = (df if keys is None else keys).select(*key_cols)
    if files := find_files_with_keys(transaction, table, keys, candidate_files):
        unmatched_df = KeyFilter(keys).without(transaction.read(table, files))
        df = unmatched_df.unionByName(df)
        transaction.leave_out(table, files)
    transaction.append(table, df, partition_by)


def find_files_with_keys(
    snapshot: Snapshot,
    table: str,
    keys: DataFrame,
    candidate_files: Sequence[str] | None = None,
) -> list[str]:
    """Return the table's files that contain any of the ``keys``. Only the key columns are read."""
    if not snapshot.has_files(table) or candidate_files == []:
        return []
    df = _read_with_file_path(snapshot, table, candidate_files)
    key_cols = keys.columns
    if fits_broadcast(keys):
        return _collect_file_paths(
            skew_aware_join(df, keys, key_cols, "left_semi", nulls_match=True)
        )
    # A path is much larger than a key, so shuffle its hash instead. A collision only adds an extra file to the result.
    matched_df = skew_aware_join(
        df.withColumn("_file", F.xxhash64("_file")),
        keys,
        key_cols,
        "left_semi",
        nulls_match=True,
    )
    matched_hashes = {
        file_hash for (file_hash,) in matched_df.select("_file").distinct().collect()
    }
    file_listing = (
        df.select("_file").distinct().select("_file", F.xxhash64("_file")).collect()
    )
    return sorted(
        stored_path(uri)
        for uri, file_hash in file_listing
        if file_hash in matched_hashes
    )


def compact_small_folders(transaction: Transaction, table: str) -> None:
    """Compact the table's smallest folders into one if it has more than ``MAX_FOLDERS``.

    Compaction is size-tiered: a folder is merged only with smaller folders whose combined size is at least its own.
    A row's folder therefore doubles on each rewrite, so the cost per batch is at most logarithmic in the table's age.
    """
    paths = transaction.manifest.paths[table]
    if len(paths) > MAX_FOLDERS:
        sizes, paths_by_size = zip(
            *sorted(((transaction.root / path).size(), path) for path in paths)
        )
        prefix_sums = accumulate(sizes, initial=0)
        cutoff = 1 + max(
            (
                i
                for i, (size, total) in enumerate(zip(sizes, prefix_sums))
                if size <= total
            ),
            default=1,
        )
        transaction.manifest.paths[table] = sorted(paths_by_size[cutoff:])
        transaction.append(
            table,
            transaction.in_few_files(
                table, transaction.read(table, paths_by_size[:cutoff])
            ),
        )


def _find_files_where(snapshot: Snapshot, table: str, condition: Column) -> list[str]:
    return (
        _collect_file_paths(_read_with_file_path(snapshot, table).filter(condition))
        if snapshot.has_files(table)
        else []
    )


def _read_with_file_path(
    snapshot: Snapshot, table: str, files: Sequence[str] | None = None
) -> DataFrame:
    return snapshot.read(table, files).selectExpr("*", "_metadata.file_path AS _file")


def _collect_file_paths(affected_df: DataFrame) -> list[str]:
    """Collect the sorted, distinct paths of the files that contain the affected rows."""
    return sorted(
        stored_path(uri) for (uri,) in affected_df.select("_file").distinct().collect()
    )
