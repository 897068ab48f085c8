"""Working space under the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallystar.session import is_local
from tallystar.sources.paths import SharedPath

#: Paths created by :func:`materialize` within the current :func:`short_lived_scratch` block.
_created_paths: ContextVar[list[str]] = ContextVar("made")


class _ScratchTable(SharedPath):
    """A directory created and owned by :func:`materialize`, and therefore the only kind of path ever deleted."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, fall back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallystar-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under a per-application parent directory."""
    app_id = spark.sparkContext.applicationId
    return f"{scratch_root(spark)}/tallystar-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer an accurate size
    for choosing between broadcast and shuffle joins. Pass ``spark`` to read the result in another session,
    for example when ``df`` comes from a streaming micro-batch, which has its own session.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    _created_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the tables created by :func:`materialize` inside the block and delete them on exit."""
    paths: list[str] = []
    token = _created_paths.set(paths)
    try:
        yield
    finally:
        _created_paths.reset(token)
        for path in paths:
            _ScratchTable(spark, path).remove()
