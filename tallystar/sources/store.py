"""A transactional store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a table while reading it destroys the data. Each write
therefore goes to a new directory, and a small JSON manifest, committed last, lists the paths of each table::

    <root>/<table>/<version>-<random>/part-*.parquet
    <root>/_manifests/<version>.json

An interrupted job leaves orphan directories that no manifest references, so readers never see them. Nothing is
overwritten or deleted, so all earlier versions remain readable. Only one process may write to a store at a time.
"""

from __future__ import annotations

import copy
import json
import re
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.sources.frames import empty_frame, align_to_schema
from tallystar.sources.paths import SharedPath
from tallystar.sources.scratch import new_scratch_path

MANIFESTS = "_manifests"

_commit_lock = threading.Lock()


class ConflictError(RuntimeError):
    """Raised when a concurrent writer has already committed changes to the same tables."""


def stored_path(file_uri: str) -> str:
    """Convert a file URI reported by Spark to the relative path used in the manifest."""
    return re.fullmatch(r".*/([^/]+/\d{6,}-[0-9a-f]{12}/.+)", unquote(file_uri)).group(
        1
    )


def _get_write_folder(path: str) -> str:
    """Return the output directory of the write that produced ``path``: ``<table>/<version>-<random>``."""
    return "/".join(path.split("/")[:2])


@dataclass
class Manifest:
    """The commit record of one version."""

    version: int = 0
    #: Table name to schema DDL.
    schemas: dict[str, str] = field(default_factory=dict)
    #: Table name to its data directories or files, relative to the root.
    paths: dict[str, list[str]] = field(default_factory=dict)
    #: Table name to its partition column. Partition directories are named ``part=<value>``.
    layouts: dict[str, str] = field(default_factory=dict)
    #: Metadata that jobs need to resume, such as the highest surrogate key assigned.
    notes: dict[str, Any] = field(default_factory=dict)


class Snapshot:
    """A view of a store's tables as of one manifest version."""

    def __init__(self, spark: SparkSession, root: SharedPath, manifest: Manifest):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    @property
    def notes(self) -> dict[str, Any]:
        return self.manifest.notes

    @property
    def tables(self) -> list[str]:
        return sorted(self.manifest.schemas)

    def has_files(self, table: str) -> bool:
        """Return whether the manifest lists any data paths for the table. Does not trigger a Spark job."""
        return bool(self.manifest.paths.get(table))

    def read(self, table: str, only: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the paths in ``only``."""
        if table not in self.manifest.schemas:
            raise KeyError(f"{self.root} has no table {table!r}")
        schema = self.manifest.schemas[table]
        paths = self.manifest.paths[table] if only is None else only
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(*((self.root / path).pattern for path in paths))

    def read_between(
        self, table: str, column: str, lower: object, upper: object
    ) -> DataFrame:
        """Read rows with ``column`` in an inclusive range, pruning partitions if it is the partition column."""
        if self.manifest.layouts.get(table) != column or not self.has_files(table):
            return self.read(table).filter(F.col(column).between(lower, upper))
        schema = StructType.fromDDL(self.manifest.schemas[table])
        reader = self.spark.read.schema(schema.add("part", schema[column].dataType))
        # Each write has its own partition root, which Spark would otherwise reject as belonging to another table.
        reader = reader.options(
            basePath=str(self.root / table), ignoreInvalidPartitionPaths=True
        )
        df = reader.parquet(
            *((self.root / path).pattern for path in self.manifest.paths[table])
        )
        return df.filter(F.col("part").between(lower, upper)).drop("part")


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which become visible to other readers on commit."""

    def create(self, table: str, schema: str, layout: str | None = None) -> None:
        """Create an empty table if it does not exist. If given, ``layout`` is the partition column for all writes."""
        if layout and table not in self.manifest.schemas:
            self.manifest.layouts[table] = layout
        self.manifest.schemas.setdefault(table, schema)
        self.manifest.paths.setdefault(table, [])

    def append(
        self, table: str, df: DataFrame, apart_by: Column | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating the table if needed, and return the written rows.

        Columns are matched by name and cast to the table's types; columns missing from ``df`` are null.
        Unless the table has a partition column, ``apart_by`` partitions the output so that each partition
        can be replaced independently.
        """
        self.create(table, df.schema.toNullable().toDDL())
        df = align_to_schema(df, StructType.fromDDL(self.manifest.schemas[table]))
        path = self._new_path(table)
        apart_by = (
            df[self.manifest.layouts[table]]
            if table in self.manifest.layouts
            else apart_by
        )
        writer = (
            df.write
            if apart_by is None
            else df.withColumn("part", apart_by).write.partitionBy("part")
        )
        writer.parquet(str(self.root / path))
        self.manifest.paths[table].append(path)
        return self.read(table, [path])

    def append_split(
        self,
        df: DataFrame,
        target: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Route each row to the table named by ``target`` in a single pass, with the columns listed for that table.

        Each table is one partition of a new directory under the first table. Returns the appended rows per table.
        """
        write_dir = self._new_path(next(iter(columns_by_table)))
        df.withColumn("table", target).write.partitionBy("table").parquet(
            str(self.root / write_dir)
        )
        written_names = (self.root / write_dir).names()
        appended_dfs = {}
        for table, columns in columns_by_table.items():
            self.create(table, df.select(*columns).schema.toNullable().toDDL())
            new_paths = [
                f"{write_dir}/{name}"
                for name in written_names
                if name == f"table={table}"
            ]
            self.manifest.paths[table].extend(new_paths)
            appended_dfs[table] = self.read(table, new_paths)
        return appended_dfs

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.manifest.schemas[table] = df.schema.toNullable().toDDL()
        self.truncate(table)
        return self.append(table, df)

    def in_few_files(self, table: str, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that writing it to the table produces well-sized files."""
        return df.hint("rebalance", *filter(None, [self.manifest.layouts.get(table)]))

    def truncate(self, table: str) -> None:
        """Empty the table. Its data files are retained for readers of earlier versions."""
        self.manifest.paths[table] = []

    def leave_out(self, table: str, files: Collection[str]) -> None:
        """Remove ``files`` from the table's manifest entry. As with :meth:`truncate`, they are not deleted."""
        write_dirs = {_get_write_folder(file) for file in files}
        affected_paths = [
            path
            for path in self.manifest.paths[table]
            if _get_write_folder(path) in write_dirs
        ]
        retained_files = set(
            map(stored_path, self.read(table, affected_paths).inputFiles())
        ).difference(files)
        self.manifest.paths[table] = sorted(
            set(self.manifest.paths[table]).difference(affected_paths) | retained_files
        )

    def _new_path(self, table: str) -> str:
        return f"{table}/{self.manifest.version + 1:06d}-{uuid.uuid4().hex[:12]}"


class Store:
    """A versioned collection of tables under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: object | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root or new_scratch_path(spark, "store"))
        self._version_seen = 0

    @classmethod
    def new(cls, spark: SparkSession, root: object | None = None) -> Store:
        """Open a store that must be empty, for full loads that would duplicate rows in existing tables."""
        store = cls(spark, root)
        if store.versions():
            raise FileExistsError(
                f"{store.root} holds tables already; this job needs a new folder"
            )
        return store

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        names = (self.root / MANIFESTS).names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of ``version``, or of the latest commit by default."""
        return Snapshot(self.spark, self.root, self._manifest(version))

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, commit, and return the written rows."""
        with self.transaction() as transaction:
            return transaction.replace(table, df)

    def compact(self, table: str) -> None:
        """Compact the small files left by frequent appends by rewriting the table."""
        with self.transaction() as transaction:
            transaction.replace(
                table, transaction.in_few_files(table, transaction.read(table))
            )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories not referenced by the last ``keep_versions`` versions, for retention cleanup.

        The result includes the uncommitted output of running jobs, so only call this between runs.
        """
        manifests = [
            self._manifest(version) for version in self.versions()[-keep_versions:]
        ]
        used = {
            _get_write_folder(path)
            for manifest in manifests
            for paths in manifest.paths.values()
            for path in paths
        }
        write_dirs = [
            f"{table}/{name}"
            for table in self.snapshot().tables
            for name in (self.root / table).names()
        ]
        return [
            str(self.root / write_dir)
            for write_dir in write_dirs
            if write_dir not in used
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        base = self._manifest()
        transaction = Transaction(self.spark, self.root, copy.deepcopy(base))
        yield transaction
        if transaction.manifest != base:
            with _commit_lock:
                self._publish(base, transaction.manifest)

    def _manifest_file(self, version: int) -> SharedPath:
        return self.root / MANIFESTS / f"{version:010d}.json"

    def _latest_version(self) -> int:
        """Return the latest committed version.

        Streams commit a version per micro-batch, so list the manifests only once and then probe for newer ones.
        """
        version = self._version_seen or max(self.versions(), default=0)
        while self._manifest_file(version + 1).exists():
            version += 1
        self._version_seen = version
        return version

    def _manifest(self, version: int | None = None) -> Manifest:
        if version is None:
            version = self._latest_version()
        return (
            Manifest(**json.loads(self._manifest_file(version).read_text()))
            if version
            else Manifest()
        )

    def _publish(self, base: Manifest, updated: Manifest) -> None:
        """Commit the changes on top of the latest manifest, which other threads may have advanced since ``base``."""
        latest = self._manifest()
        for section in ("schemas", "paths", "layouts", "notes"):
            base_entries = getattr(base, section)
            latest_entries = getattr(latest, section)
            for name, value in getattr(updated, section).items():
                if value != base_entries.get(name):
                    if latest_entries.get(name) != base_entries.get(name):
                        raise ConflictError(
                            f"{name!r} in {self.root} was changed by another writer"
                        )
                    latest_entries[name] = value
        latest.version += 1
        temp_path = self.root / MANIFESTS / f"{uuid.uuid4().hex}.draft"
        temp_path.write_text(json.dumps(asdict(latest), indent=1))
        temp_path.move_to(self._manifest_file(latest.version))
