"""The landing zone: one directory per feed, where upstream systems drop delimited files."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.model import Feed
from tallystar.session import settings
from tallystar.sources.frames import empty_frame, union_all
from tallystar.sources.paths import DirectoryEntry, SharedPath, is_hidden

SUFFIX = ".csv"

#: File arrival times, keyed by feed name and file name.
Arrivals = Mapping[tuple[str, str], datetime]

_CHUNK_PREFIX_PATTERN = "^piece-[0-9]+--"


def chunk_file_name(file_name: str, chunk_number: int) -> str:
    """Return the name for one chunk of a file, percent-encoded to be safe on any file system."""
    return f"piece-{chunk_number:05d}--{quote(file_name, safe='')}"


class Landing:
    """A landing zone. Feed files sit directly in their feed's directory and end in ``.csv`` (case-sensitive).

    If ``pieces`` is true, a file too large for a single write may arrive in chunks named by
    :func:`chunk_file_name`. Otherwise, chunk prefixes have no special meaning.
    """

    def __init__(self, spark: SparkSession, root: object, pieces: bool = False):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.pieces = pieces

    @classmethod
    def at(cls, spark: SparkSession, landing: object) -> Landing:
        """Return ``landing`` if it is already a :class:`Landing`, or create one rooted at that path."""
        return landing if isinstance(landing, Landing) else cls(spark, landing)

    def whole_name(self, landed_name: str) -> str:
        """Return the original file name for a chunk, or the name unchanged for any other file."""
        encoded_name, is_chunk = re.subn(_CHUNK_PREFIX_PATTERN, "", landed_name)
        return unquote(encoded_name) if self.pieces and is_chunk else landed_name

    def feed_files(self, feed: Feed) -> list[DirectoryEntry]:
        """List the feed's files. Returns an empty list if its directory does not exist."""
        return [
            file
            for file in (self.root / feed.name).entries()
            if file.is_file and file.name.endswith(SUFFIX)
        ]

    def read(
        self, feed: Feed, files: Sequence[DirectoryEntry] | None = None
    ) -> DataFrame:
        """Read ``file_name`` and ``line_text`` from the given files, defaulting to all of the feed's files.

        Lines are read as text rather than CSV because malformed lines must be preserved verbatim and stay
        distinguishable from each other. Large files are still split across tasks.
        """
        files = self.feed_files(feed) if files is None else files
        lines_df = read_text(
            self.spark, [self.root / feed.name / file.name for file in files]
        )
        return lines_df.select(self._file_name(), "line_text")

    def stream(self, feed: Feed, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Stream the same columns as :meth:`read`, plus each file's ``name``, ``size`` and ``modified_ms``.

        The file source processes each file name only once and skips names that start with ``_`` or ``.``.
        """
        feed_dir = self.root / feed.name
        feed_dir.make_folder()
        # By default, the file source skips files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", ignoreMissingFiles=True
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        # Recursive lookup disables partition discovery, so a key=value subdirectory cannot hide its sibling files.
        text_df = reader.text(
            feed_dir.pattern, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
        )
        depth = len(re.findall("/+", str(feed_dir))) + 1
        lines_df = text_df.filter(
            f"_metadata.file_path RLIKE '^(?:[^/]*+/++){{{depth}}}[^/]*+$'"
        ).selectExpr(
            f"{_uri_decode_sql('_metadata.file_name')} AS name",
            "_metadata.file_size AS size",
            "unix_millis(_metadata.file_modification_time) AS modified_ms",
            "value AS line_text",
        )
        return lines_df.select(self._file_name(), "*")

    def _file_name(self) -> Column:
        """Return an expression that applies the :meth:`whole_name` logic to the ``name`` column."""
        original_name_sql = _uri_decode_sql(
            f"regexp_replace(name, '{_CHUNK_PREFIX_PATTERN}', '')"
        )
        is_chunk_sql = f"{self.pieces} AND startswith(name, 'piece-') AND name RLIKE '{_CHUNK_PREFIX_PATTERN}'"
        return F.expr(f"IF({is_chunk_sql}, {original_name_sql}, name) AS file_name")


def read_text(spark: SparkSession, files: Sequence[SharedPath]) -> DataFrame:
    """Read each line as ``line_text``, with its file's ``path`` and ``name`` and its ``block`` start offset."""
    dfs = []
    # The paths are files rather than directories, so a parallel listing job only pays off for very many of them.
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "256"}
    ):
        if visible_paths := [
            file.pattern for file in files if not is_hidden(file.name)
        ]:
            metadata_columns = [
                F.expr(_uri_decode_sql(f"_metadata.file_{field}"))
                for field in ("path", "name")
            ]
            dfs.append(
                _with_file_metadata(spark.read.text(visible_paths), *metadata_columns)
            )
        if hidden_files := [file for file in files if is_hidden(file.name)]:
            dfs.append(_read_via_numbered_aliases(spark, hidden_files))
    return union_all(
        dfs
        or [
            empty_frame(
                spark, "path string, name string, block bigint, line_text string"
            )
        ]
    )


def _read_via_numbered_aliases(
    spark: SparkSession, files: Sequence[SharedPath]
) -> DataFrame:
    """Read hidden files, which Spark would skip, through numbered ViewFs links without copying or moving them."""
    mount_links = {
        f"fs.viewfs.mounttable.landed.link./{index}": file.uri
        for index, file in enumerate(files)
    }
    viewfs_options = {
        **mount_links,
        "fs.viewfs.impl.disable.cache": True,
        "fs.viewfs.enable.inner.cache": False,
    }
    text_df = spark.read.options(**viewfs_options).text(
        [f"viewfs://landed/{index}" for index in range(len(files))]
    )
    paths = F.from_json(
        F.lit(json.dumps([str(file) for file in files])), "array<string>"
    )
    path = F.get(paths, F.expr("int(_metadata.file_name)"))
    return _with_file_metadata(text_df, path, F.substring_index(path, "/", -1))


def _with_file_metadata(text_df: DataFrame, path: Column, name: Column) -> DataFrame:
    block_start = F.expr("_metadata.file_block_start AS block")
    return text_df.select(
        path.alias("path"),
        name.alias("name"),
        block_start,
        F.expr("value AS line_text"),
    )


def _uri_decode_sql(expr: str) -> str:
    """Return SQL that percent-decodes ``expr``. Spark reports file names and paths URI-encoded."""
    return f"IF(contains({expr}, '%'), coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr}), {expr})"
