"""Scores documents with a stupid-backoff n-gram model (Brants et al., EMNLP 2007) using distributed joins.

The model is never held on a single node. There are four kinds of table; the last three are built per n-gram order:

- *blocks*: the documents as dictionary-encoded words, a few megabytes of text per block;
- *n-grams*: each block exploded into its distinct n-grams and their block-level counts, partitioned by ``shard``;
- *counts*: the n-grams aggregated into corpus-level counts;
- *matches*: the n-grams joined to the counts, then shuffled back to their blocks and aggregated per document.

An n-gram is identified by its 64-bit hash, and a shard is a hash range. The entries for each block and shard are
shuffled as one row of compressed columns, because one row per entry would be several times the size of the text.
N-grams are deduplicated within each block, so frequent words do not skew their shards.

The shard count grows with the corpus, and a block split into millions of rows would no longer compress. Beyond a
few thousand shards, n-grams are therefore shuffled in stages. Each block is split by shard range, rows from many
blocks are aggregated into pools, and each pool is treated as a new block and split into narrower ranges. Matches
pass back through the same stages in reverse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import pieces, concat_ranges, sanitize_text
from tallystar.llm.words import Words, extend_hashes
from tallystar.session import settings
from tallystar.sources.frames import union_all
from tallystar.sources.scratch import materialize

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_backoffs long, log10_score double"
)
_NGRAMS_SCHEMA = "shard long, block long, ngrams binary, counts binary"
_MATCHES_SCHEMA = "block long, shard long, counts binary"
#: Deletes the shuffle files for one n-gram order before those for the next are written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class BackoffConfig:
    """Model hyperparameters and partition sizing."""

    #: Maximum n-gram length, in words.
    order: int = 3
    #: Multiplier applied for each backoff to a shorter context.
    discount: float = 0.4
    #: Bytes of text per block.
    block_bytes: int = 10 << 20
    #: Words of text per shard. Together with the block size, this bounds task memory.
    shard_words: int = 1_500_000
    #: Maximum rows a block or pool is split into. By default, one stage handles 6 billion words and two 25 trillion.
    fan_out: int = 4_096


def score_documents(
    documents: DataFrame,
    config: BackoffConfig = BackoffConfig(),
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Score each row of ``documents`` by how well the corpus n-grams predict its words.

    ASCII letters are lowercased. A word scores ``count(context and word) / count(context)`` for the longest
    context it follows in the corpus, multiplied by ``discount`` for each context word dropped. With no context,
    the denominator is the corpus word count; an out-of-vocabulary word backs off once more, to
    ``1 / (corpus word count + 1)``. The output has one row per input row, with ``doc_id``, ``n_words``,
    ``n_unseen``, ``n_backoffs``, the summed ``log10_score`` and the per-word ``perplexity``.

    If ``corpus`` is omitted, scoring is leave-one-out: each document is scored against all other rows, including
    its duplicates. Its own counts are excluded so that it does not predict itself.

    Text that is null or has no words scores 0 with a null perplexity. Duplicate rows and null ids are scored
    normally. Other columns are ignored, and empty input returns an empty result.
    """
    if config.order < 1 or not 0 < config.discount <= 1:
        raise ValueError(
            "the order is at least 1, and the discount is above 0 and at most 1"
        )
    if config.fan_out < 2:
        raise ValueError("a block is cut into at least 2 rows")
    blocks = _blocks(documents, config)
    leave_one_out = corpus is None
    corpus_blocks = (
        blocks
        if leave_one_out
        else _blocks(corpus.withColumn("doc_id", F.lit(None)), config)
    )
    num_words, num_corpus_words = (
        df.agg(F.sum("words")).first()[0] or 0 for df in (blocks, corpus_blocks)
    )
    num_shards = max(ceil(max(num_words, num_corpus_words) / config.shard_words), 2)
    range_sizes = _plan_shard_ranges(num_shards, config.fan_out)

    def match_ngrams(n: int) -> DataFrame:
        *earlier_stages, ngrams = _build_shuffle_stages(
            blocks, n, num_shards, range_sizes
        )
        corpus_ngrams = (
            ngrams
            if leave_one_out
            else _build_shuffle_stages(corpus_blocks, n, num_shards, range_sizes)[-1]
        )
        # Leave-one-out scoring can prune singletons: their only occurrence is in the document being scored.
        counts = _build_count_table(corpus_ngrams, 2 if leave_one_out else 1)
        matches = (
            ngrams.groupBy("shard")
            .cogroup(counts.groupBy("shard"))
            .applyInArrow(_join, _MATCHES_SCHEMA)
        )
        for stage in reversed(earlier_stages):
            matches = (
                stage.groupBy("pool")
                .cogroup(matches.groupBy("block"))
                .applyInArrow(_split_pool_matches, _MATCHES_SCHEMA)
            )
        with settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return materialize(matches, "matches").withColumn("n", F.lit(n))

    def score_block(block: pa.Table, matches: pa.Table) -> pa.Table:
        return _sum_scores(block, matches, config, num_corpus_words, leave_one_out)

    all_matches = union_all(map(match_ngrams, range(1, config.order + 1)))
    scores = (
        blocks.groupBy("block")
        .cogroup(all_matches.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))")
    )


def _blocks(documents: DataFrame, config: BackoffConfig) -> DataFrame:
    """Pack documents into blocks with unique ids, materialized so that they are stable across task retries."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"], config.block_bytes):
                words = Words.split(pc.ascii_lower(batch["text"][chunk]))
                doc_ids = batch["doc_id"][chunk]
                yield pa.record_batch(
                    {
                        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                        "lengths": [_pack(words.counts)],
                        "word_ids": [_pack(words.ids)],
                        "word_hashes": [_pack(words.vocabulary_hashes())],
                        "words": [len(words.ids)],
                    }
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    schema = "doc_ids array<long>, lengths binary, word_ids binary, word_hashes binary, words long"
    return materialize(
        texts.mapInArrow(pack_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        "blocks",
    )


def _decode_block(
    blocks: pa.Table | pa.RecordBatch, row_index: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's word hashes, each word's zero-based position in its document, and the document lengths."""
    lengths = _unpack(blocks["lengths"][row_index]).astype(np.int64)
    hashes = _unpack(blocks["word_hashes"][row_index])[
        _unpack(blocks["word_ids"][row_index])
    ]
    return hashes, concat_ranges(np.zeros_like(lengths), lengths), lengths


def _hash_ngrams(hashes: np.ndarray, positions: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word that has at least n - 1 preceding words."""
    ngram_hashes = hashes
    for _ in range(n - 1):
        ngram_hashes = extend_hashes(np.roll(ngram_hashes, 1), hashes)
    return ngram_hashes[positions >= n - 1]


def _plan_shard_ranges(num_shards: int, fan_out: int) -> list[int]:
    """Return the shards covered per row at each shuffle stage, using the fewest stages. The last value is 1."""
    num_stages = next(stages for stages in count(1) if fan_out**stages >= num_shards)
    num_splits = next(splits for splits in count(2) if splits**num_stages >= num_shards)
    return [num_splits**stage for stage in reversed(range(num_stages))]


def _build_shuffle_stages(
    blocks: DataFrame, n: int, num_shards: int, range_sizes: list[int]
) -> list[DataFrame]:
    """Return the n-grams at each shuffle stage. All stages but the last include each row's target ``pool``."""
    stages = [_explode_ngrams(blocks, n, num_shards, range_sizes[0])]
    for range_size, next_range_size in pairwise(range_sizes):
        stages[-1] = stages[-1].withColumn(
            "pool",
            F.expr(f"shard * {range_size} + pmod(xxhash64(block), {range_size})"),
        )
        stages.append(_merge_pools(stages[-1], num_shards, next_range_size))
    return stages


def _explode_ngrams(
    blocks: DataFrame, n: int, num_shards: int, range_size: int
) -> DataFrame:
    """Return one row per block and shard range, holding its sorted distinct n-grams and their counts."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                ngrams, counts = np.unique(
                    _hash_ngrams(*_decode_block(batch, row_index)[:2], n),
                    return_counts=True,
                )
                if len(ngrams):
                    yield from _split_by_shard(
                        block_id, ngrams, counts, num_shards, range_size
                    ).to_batches()

    return blocks.drop("doc_ids").mapInArrow(explode_blocks, _NGRAMS_SCHEMA)


def _merge_pools(ngrams_df: DataFrame, num_shards: int, range_size: int) -> DataFrame:
    """Aggregate each ``pool`` into one block and split it by shard range, as in :func:`_explode_ngrams`."""

    def merge_pool(rows: pa.Table) -> pa.Table:
        return _split_by_shard(
            rows["pool"][0].as_py(), *_sum_ngram_counts(rows), num_shards, range_size
        )

    return ngrams_df.groupBy("pool").applyInArrow(merge_pool, _NGRAMS_SCHEMA)


def _split_by_shard(
    block_id: int,
    ngrams: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
    range_size: int,
) -> pa.Table:
    range_ids, starts = np.unique(
        ngrams // np.uint64((2**64 // num_shards + 1) * range_size), return_index=True
    )
    return pa.table(
        {
            "shard": range_ids.astype(np.int64),
            "block": np.full(len(range_ids), block_id),
            "ngrams": [_pack_sorted(chunk) for chunk in np.split(ngrams, starts[1:])],
            "counts": [_pack(chunk) for chunk in np.split(counts, starts[1:])],
        }
    )


def _sum_ngram_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams in ``rows`` and their total counts."""
    ngrams, inverse = np.unique(
        np.concatenate(list(map(_unpack_sorted, rows["ngrams"]))), return_inverse=True
    )
    return ngrams, np.bincount(
        inverse, np.concatenate(list(map(_unpack, rows["counts"])))
    )


def _build_count_table(ngrams_df: DataFrame, min_count: int) -> DataFrame:
    """Aggregate counts across blocks into one row per shard, keeping n-grams seen at least ``min_count`` times."""

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        ngrams, counts = _sum_ngram_counts(rows)
        ngrams = ngrams[counts >= min_count]
        counts = counts[counts >= min_count]
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "ngrams": [_pack_sorted(ngrams)],
                "counts": [_pack(counts)],
            }
        )

    return ngrams_df.groupBy("shard").applyInArrow(
        aggregate_shard, "shard long, ngrams binary, counts binary"
    )


def _join(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Left join the query n-grams in ``asked`` to the corpus counts in ``known`` within one shard."""
    ngrams = np.concatenate(
        [*map(_unpack_sorted, known["ngrams"]), np.array([2**64 - 1], np.uint64)]
    )
    return _lookup_counts(
        asked,
        ngrams,
        np.concatenate([*map(_unpack, known["counts"]), np.zeros(1, np.uint64)]),
    )


def _split_pool_matches(asked: pa.Table, matches: pa.Table) -> pa.Table:
    """Map a pool's matched counts back to its source rows in ``asked``."""
    return _lookup_counts(
        asked,
        _sum_ngram_counts(asked)[0],
        np.concatenate(list(map(_unpack, matches.sort_by("shard")["counts"]))),
    )


def _lookup_counts(asked: pa.Table, ngrams: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Look up each row's counts, preserving n-gram order so that the hashes need not be shuffled back."""
    matched_counts = []
    for query_ngrams in map(_unpack_sorted, asked["ngrams"]):
        indices = np.searchsorted(ngrams, query_ngrams)
        matched_counts.append(
            _pack(np.where(ngrams[indices] == query_ngrams, counts[indices], 0))
        )
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "counts": pa.array(matched_counts, pa.binary()),
        }
    )


def _sum_scores(
    block: pa.Table,
    matches: pa.Table,
    config: BackoffConfig,
    num_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    hashes, positions, lengths = _decode_block(block, 0)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)

    # Start with the out-of-vocabulary score and overwrite it for each longer n-gram found in the corpus.
    context_counts = (num_corpus_words - leave_one_out * lengths[doc_indices]).astype(
        float
    )
    ratios = 1 / (context_counts + 1)
    longest_match = np.zeros(len(hashes), np.int8)
    for n in range(1, config.order + 1):
        shard_matches = matches.filter(pc.equal(matches["n"], n)).sort_by("shard")
        matched_counts = np.concatenate(
            [np.empty(0), *map(_unpack, shard_matches["counts"])]
        )
        inverse = np.unique(_hash_ngrams(hashes, positions, n), return_inverse=True)[1]
        has_ngram = positions >= n - 1
        counts = np.zeros(len(hashes))
        counts[has_ngram] = matched_counts[inverse] - (
            _occurrence_counts(doc_indices[has_ngram] * len(matched_counts) + inverse)
            if leave_one_out
            else 0
        )
        seen = (counts > 0) & (context_counts > 0)
        ratios[seen], longest_match[seen] = counts[seen] / context_counts[seen], n
        context_counts = np.roll(counts, 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(float)

    backoffs = sum_by_document(np.minimum(positions + 1, config.order) - longest_match)
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": lengths,
            "n_unseen": sum_by_document(longest_match == 0).astype(np.int64),
            "n_backoffs": backoffs.astype(np.int64),
            "log10_score": sum_by_document(np.log10(ratios))
            + backoffs * log10(config.discount),
        }
    )


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return the number of times each element occurs in ``values``, in input order."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that their unused high bytes take almost no space."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(data: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), "<u8")


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpack(data))
