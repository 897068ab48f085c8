"""The landing archive, which stores every delivered file as rows in ``landed_files`` and ``landed_lines``.

Audits query the archive directly. It can also be replayed into a landing zone to rebuild a warehouse or
test a loader change against the original files in their original arrival order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallystar.model import FEEDS, Feed
from tallystar.operators.joins import skew_aware_join
from tallystar.session import settings
from tallystar.sources.dataset import SCHEMAS, Dataset
from tallystar.sources.frames import local_frame
from tallystar.sources.landing import (
    SUFFIX,
    Arrivals,
    Landing,
    chunk_file_name,
    read_text,
)
from tallystar.sources.paths import DirectoryEntry, SharedPath
from tallystar.sources.scratch import new_scratch_path
from tallystar.sources.store import Store


def feed_files(files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return ``file_id``, ``feed``, ``file_name`` and ``landed_at`` for archived files eligible for loading."""
    feed_names_sql = ", ".join(f"'{feed.name}'" for feed in feeds)
    eligible_df = files.filter(
        f"folder IN ({feed_names_sql}) AND endswith(file_name, '{SUFFIX}')"
    )
    return eligible_df.selectExpr("file_id", "folder AS feed", "file_name", "landed_at")


def feed_lines(dataset: Dataset, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return ``file_id`` and ``line_text`` for every archived line of the given feeds."""
    files_df = feed_files(dataset.table("landed_files"), feeds)
    return skew_aware_join(
        dataset.table("landed_lines"), files_df, ["file_id"], "left_semi"
    ).select("file_id", "line_text")


def archive_landing(
    spark: SparkSession, landing: object, out: object | None = None
) -> Store:
    """Copy every file under a landing root, including non-feed files, into a new archive for auditing.

    File systems only record modification time, so it is also used as ``landed_at``.
    """
    landing = Landing.at(spark, landing)
    file_records: dict[tuple[str, str], tuple] = {}
    file_ids: dict[SharedPath, int] = {}
    for folder, entry in sorted(
        _walk(landing.root), key=lambda item: item[1].modified_ms
    ):
        file_key = (
            str(folder).removeprefix(str(landing.root)).lstrip("/"),
            landing.whole_name(entry.name),
        )
        modified_at = datetime.fromtimestamp(entry.modified_ms / 1000, UTC).replace(
            tzinfo=None
        )
        file_ids[folder / entry.name] = file_records.setdefault(
            file_key, (len(file_records) + 1, *file_key, modified_at, modified_at)
        )[0]

    store = Store.new(spark, out)
    with store.transaction() as transaction:
        transaction.append(
            "landed_files",
            local_frame(spark, file_records.values(), SCHEMAS["landed_files"]),
        )
        transaction.create("landed_lines", SCHEMAS["landed_lines"])
        if file_ids:
            transaction.append("landed_lines", _read_numbered_lines(spark, file_ids))
    return store


def _walk(folder: SharedPath) -> Iterator[tuple[SharedPath, DirectoryEntry]]:
    for entry in folder.entries():
        yield from [(folder, entry)] if entry.is_file else _walk(folder / entry.name)


def _read_numbered_lines(
    spark: SparkSession, file_ids: dict[SharedPath, int]
) -> DataFrame:
    """Read lines with IDs in file order: block rank in the upper bits, the task's row counter in the lower 33."""
    lines_df = read_text(spark, list(file_ids))
    file_id_by_path = {str(path): file_id for path, file_id in file_ids.items()}
    # Collects one small row per file block, comparable to planning any file scan. The lines are not shuffled.
    blocks = sorted(lines_df.select("path", "block").distinct().collect())
    block_ranks = [
        (path, block, file_id_by_path[path], rank)
        for rank, (path, block) in enumerate(blocks)
    ]
    block_ranks_df = local_frame(
        spark, block_ranks, "path string, block bigint, file_id bigint, rank bigint"
    )
    rank_sql = (
        "coalesce(rank, raise_error(concat('changed while it was read: ', path)))"
    )
    line_id_sql = f"shiftleft({rank_sql}, 33) + monotonically_increasing_id() % {1 << 33} AS line_id"
    return skew_aware_join(lines_df, block_ranks_df, ["path", "block"]).selectExpr(
        line_id_sql, "file_id", "line_text"
    )


class Replay:
    """Replays archived files into a new landing zone, preserving their names and modification times.

    Executors write the files once up front, splitting large ones into chunks. Delivery only renames them.
    """

    def __init__(
        self,
        dataset: Dataset,
        under: str = "",
        files: DataFrame | None = None,
        pieces: bool = True,
    ):
        """Stage the archived files whose folder path starts with the prefix ``under``.

        ``files`` overrides the ``landed_files`` table. If ``pieces`` is false, each file is written by a single task.
        """
        spark = dataset.spark
        root = SharedPath(spark, new_scratch_path(spark, "replay"))
        files = (dataset.table("landed_files") if files is None else files).filter(
            F.col("folder").startswith(under)
        )
        self.landing = Landing(spark, root / "landing", pieces)
        self._written = root / "written"
        self._waiting = sorted(
            files.collect(), key=lambda file: (file.landed_at, file.file_id)
        )
        #: The earliest arrival time of each file.
        self.arrivals: Arrivals = {
            (file.folder, file.file_name): file.landed_at
            for file in reversed(self._waiting)
        }
        self._taken: set[tuple[str, str]] = set()
        self._piece_numbers = count(1)
        lines_df = skew_aware_join(
            dataset.table("landed_lines"), files, ["file_id"], "left_semi"
        )
        partitioned_df = lines_df.hint(
            "rebalance" if pieces else "repartition", "file_id"
        )
        sorted_df = partitioned_df.sortWithinPartitions("file_id", "line_id")
        # File creation dominates the cost of writing small files, so keep parallelism high even for few lines.
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        ):
            sorted_df.select("file_id", "line_text").write.partitionBy("file_id").text(
                str(self._written)
            )

    def deliver(self, cutoff: datetime | None = None) -> Landing:
        """Deliver the pending files that landed before ``cutoff``, or all pending files if it is omitted."""
        self._deliver_next(
            sum(cutoff is None or file.landed_at < cutoff for file in self._waiting)
        )
        return self.landing

    def waves(self, num_batches: int) -> Iterator[Landing]:
        """Deliver the pending files in evenly sized batches, yielding the landing zone after each."""
        for remaining_batches in range(num_batches, 0, -1):
            self._deliver_next(len(self._waiting) // remaining_batches)
            yield self.landing

    def _deliver_next(self, files: int) -> None:
        batch, self._waiting = self._waiting[:files], self._waiting[files:]
        folders = {
            file.folder: self.landing.root / _sanitize_folder(file.folder)
            for file in batch
        }
        for folder in folders.values():
            folder.make_folder()
        for file in batch:
            self._deliver(file, folders[file.folder])

    def _deliver(self, file: Row, target_dir: SharedPath) -> None:
        source_dir = self._written / f"file_id={file.file_id}"
        part_files = source_dir.names()
        if not part_files:
            (source_dir / "empty").write_text("")
            part_files = ["empty"]
        file_key = (file.folder, file.file_name)
        can_keep_name = (
            len(part_files) == 1
            and _is_portable_name(file.file_name)
            and file_key not in self._taken
        )
        use_chunk_names = self.landing.pieces and not (
            can_keep_name and self.landing.whole_name(file.file_name) == file.file_name
        )
        self._taken.add(file_key)
        modified_ms = max(
            int(file.modified_at.replace(tzinfo=UTC).timestamp() * 1000), 0
        )
        for part_file in part_files:
            target_name = (
                chunk_file_name(file.file_name, next(self._piece_numbers))
                if use_chunk_names
                else file.file_name
            )
            (source_dir / part_file).set_modified(modified_ms)
            (source_dir / part_file).move_to(target_dir / target_name)


def _is_portable_name(name: str) -> bool:
    """Return whether the file name is valid as is on every file system that Spark supports."""
    return name.isascii() and not re.search(r"[/:]|^\.{0,2}$|\.crc$", name)


def _sanitize_folder(folder: str) -> str:
    """Encode an archived folder as a relative path, preventing path traversal outside the landing root."""
    return "/".join(
        quote(segment, safe="=").replace(".", "%2E") or "%00"
        for segment in folder.split("/")
    )
