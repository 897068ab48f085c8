"""Helpers for vectorised processing of bounded-size chunks within Spark tasks."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Chunk size, in bytes of text or list elements. Only a large value can push a chunk over this limit.
CHUNK_SIZE = 2 << 20
#: Fixed per-row overhead, so that chunks of empty values are also bounded.
_ROW_SIZE = 64
#: Bytes per Arrow batch sent to Python, unless set in the session. The JVM and Python each hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_SIZE


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def pieces(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Slice a text or list array into roughly equal chunks of up to ``chunk_size``, never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(
        lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_SIZE
    )
    total_size = end_offsets.max(initial=0)
    num_chunks = max(ceil(total_size / chunk_size), 1)
    boundaries = [
        0,
        *np.searchsorted(
            end_offsets, np.arange(1, num_chunks) * total_size / num_chunks
        ).tolist(),
        len(values),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries) if start < stop)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, which ``compute`` returns as arrays for each chunk of ``input_col``.

    Existing columns with the same names are replaced. All other columns are preserved and never leave the JVM.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    arrow_struct = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in pieces(batch, chunk_size):
                columns = zip(compute(batch[chunk]), arrow_struct, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=list(arrow_struct))
            pa.default_memory_pool().release_unused()

    # Wrap the UDF in a generator (inline) so that predicate pushdown cannot duplicate it in downstream filters.
    rename_map = {f"{name}_{uuid.uuid4().hex}": name for name in schema.names}
    extended_df = df.select(
        "*", F.inline(F.array(compute_columns(input_col))).alias(*rename_map)
    )
    return extended_df.drop(*schema.names).withColumnsRenamed(rename_map)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into an Arrow array of lists with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
