"""Path utilities for any file system that Spark supports: HDFS, object stores or mounted disks."""

from __future__ import annotations

import copy
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class DirectoryEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    is_file: bool
    size: int
    modified_ms: int


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file with this name, even when given its path explicitly."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class SharedPath:
    """A file or directory accessible from every cluster node. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: object):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._fs.makeQualified(jvm_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = copy.copy(self)
        child._text = f"{self._text}/{name}"
        vars(child).pop("_path", None)
        return child

    @cached_property
    def _path(self):
        return self._hadoop_path(self._text)

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers treat it literally."""
        return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self._text)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def uri(self) -> str:
        return self._path.toUri().toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def entries(self) -> list[DirectoryEntry]:
        """Return the same listing as :meth:`names`, with each entry's type, size and modification time."""
        entries = [
            DirectoryEntry(
                status.getPath().getName(),
                status.isFile(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._statuses()
        ]
        return sorted(entries, key=lambda entry: entry.name)

    def _statuses(self) -> list:
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._path)
        return [statuses[index] for index in range(len(statuses))]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target`` without overwriting. The target's parent directory must exist."""
        destination = target._path
        if self._fs.exists(destination):
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, destination):
            raise OSError(f"could not move {self} to {target}")

    def set_modified(self, modified_ms: int) -> None:
        self._fs.setTimes(self._path, modified_ms, -1)
