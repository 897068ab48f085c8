"""Mix data sources according to target weights by allocating fixed-size token blocks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.joins import skew_aware_join
from tallystar.sources.frames import local_frame
from tallystar.sources.scratch import materialize

#: Row limit for the only table that is collected and broadcast, which has one small row per source.
MAX_SOURCES = 200_000

Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for sampling a weighted data mix from a corpus."""

    #: Weight per source (0 if omitted), or a function that computes the weights from the sorted source names.
    weights: Weights
    #: Size of the mix as a multiple of the corpus size.
    share: float = 1.0
    #: Maximum number of times a token may be sampled.
    max_repeats: int = 2
    #: Tokens per block. Reduced if the smallest target would otherwise get fewer than 1,000 blocks.
    block_tokens: int = 2048
    #: Approximate number of tokens per shard of a source. A shard is the largest unit that one task has to sort.
    shard_tokens: int = 500_000
    seed: int = 0


def plan_mix(documents: DataFrame, config: MixConfig, size: Column) -> DataFrame:
    """Add each document's ``size`` and sampled token count (``taken``), and its source's ``source_size`` and ``target``.

    Source targets are proportional to weight and capped at ``max_repeats`` times the source size, with any excess
    redistributed to the other sources. The Sainte-Lague method then allocates whole blocks to sources, and each
    source's blocks to its shards. Each shard treats its documents as a circular token sequence in seeded order and
    samples its quota of consecutive blocks from a seeded offset. At most two documents per shard are therefore
    partially sampled, and a source deviates from its target by at most about one block per shard. The result does
    not depend on partitioning.

    A null source is treated as a separate source and sorted last. Null or negative sizes count as 0, and those
    documents are never sampled. Duplicate rows and rows with a null ``doc_id`` are treated as regular documents.
    Input columns are preserved unless they share a name with one of the four new columns, in which case they are
    replaced. Empty input produces an empty result.
    """
    sized = documents.withColumn("size", F.greatest(size.cast("long"), F.lit(0)))
    sort_key = F.xxhash64("doc_id", "size", F.lit(config.seed)).alias("draw")
    # Give the input columns temporary aliases to avoid collisions with intermediate columns.
    aliases = {
        f"{uuid.uuid4().hex}_{index}": name for index, name in enumerate(sized.columns)
    }
    aliased = sized.select("*", F.col("source").cast("string"), "size", sort_key).toDF(
        *aliases, "source", "size", "draw"
    )

    sizes = materialize(aliased.select("source", "size", "draw"), "sizes")
    sources, block_size = _compute_source_quotas(sizes, config)
    sharded = _assign_shards(sizes, sources)
    quotas = materialize(
        _compute_shard_quotas(sharded, block_size, config.max_repeats), "quotas"
    )

    shard_window = (
        Window.partitionBy("number", "shard")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = skew_aware_join(
        _assign_shards(aliased, sources), quotas, ["number", "shard"], like=sharded
    ).withColumns(
        {
            "ends": F.sum("size").over(shard_window),
            "start": F.expr(
                f"{block_size} * pmod(xxhash64(source, shard, {config.seed}), tokens DIV {block_size} + 1)"
            ),
        }
    )
    taken_sql = f"IF(size = 0, 0, {_tokens_before_sql(f'start + quota * {block_size}')} - {_tokens_before_sql('start')})"
    passthrough = {
        alias: name
        for alias, name in aliases.items()
        if name.lower() not in ("source_size", "target", "taken")
    }
    plan = with_offsets.select(*passthrough, "source_size", "target", F.expr(taken_sql))
    return plan.toDF(*passthrough.values(), "source_size", "target", "taken")


def sample_mix(documents: DataFrame, config: MixConfig, size: Column) -> DataFrame:
    """Return each row of :func:`plan_mix` once per time it is sampled, rounding partial documents half up."""
    plan = plan_mix(documents, config, size).filter("taken > 0")
    temp_col = f"copy_{uuid.uuid4().hex}"
    return plan.withColumn(
        temp_col, F.expr("explode(array_repeat(0, int(round(taken / size))))")
    ).drop(temp_col)


def allocate_capped_shares(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, capping shares at ``limits`` and redistributing excess while capacity remains."""
    shares = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        shares[active] = (
            (total - shares[~active].sum()) * weights[active] / weights[active].sum()
        )
        over_limit = shares > limits
        if not over_limit.any():
            break
        shares[over_limit], active = limits[over_limit], active & ~over_limit
    return shares


def allocate_sainte_lague(
    total: int, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` whole units by weight using the Sainte-Lague method, subject to ``limits``.

    Each unit goes to the entry with the highest quotient ``weight / (2 * allocated + 1)`` that is below its limit.
    Ties go to the lowest index. Bisection finds the cutoff quotient, which avoids allocating units one at a time.
    """
    limits = np.where(weights > 0, limits, 0).astype(np.int64)
    if total >= limits.sum():
        return limits

    def allocate_at(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((weights / quotient + 1) / 2), limits).astype(
            np.int64
        )

    low = (weights / (2 * limits + 1))[limits > 0].min()
    high = 2.0 * weights.max()
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if allocate_at(middle).sum() > total else (low, middle)
        )
    allocated = allocate_at(high)
    tied = allocate_at(low) - allocated
    return allocated + np.clip(
        total - allocated.sum() - (np.cumsum(tied) - tied), 0, tied
    )


def _compute_source_quotas(
    sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each source's target, ``blocks`` quota and number of ``shards``, plus the block size."""
    totals = dict(sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; group the small ones first"
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    weights_by_name = (
        config.weights(names) if callable(config.weights) else config.weights
    )
    weights = np.array([weights_by_name.get(name, 0) for name in names], float)
    token_counts = np.array([totals[name] for name in names], np.int64)

    targets = allocate_capped_shares(
        config.share * token_counts.sum(), weights, config.max_repeats * token_counts
    )
    block_size = max(
        int(targets[targets > 0].min(initial=1000 * config.block_tokens) // 1000), 1
    )
    quotas = allocate_sainte_lague(
        round(targets.sum() / block_size),
        targets,
        config.max_repeats * token_counts // block_size,
    )
    shard_counts = [max(ceil(size / config.shard_tokens), 1) for size in token_counts]
    rows = zip(
        names,
        range(len(names)),
        token_counts.tolist(),
        targets.tolist(),
        quotas.tolist(),
        shard_counts,
    )
    schema = "name string, number long, source_size long, target double, blocks long, shards long"
    return local_frame(sizes.sparkSession, rows, schema), block_size


def _assign_shards(df: DataFrame, sources: DataFrame) -> DataFrame:
    joined = df.join(F.broadcast(sources), F.expr("source <=> name"))
    return joined.withColumn("shard", F.expr("pmod(xxhash64(draw), shards)"))


def _compute_shard_quotas(
    sharded: DataFrame, block_size: int, max_repeats: int
) -> DataFrame:
    """Compute each shard's token count (``tokens``) and its share of the source's blocks (``quota``)."""

    def allocate_blocks(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        token_counts = shards["tokens"].to_numpy()
        quotas = allocate_sainte_lague(
            shards["blocks"][0].as_py(),
            token_counts,
            max_repeats * token_counts // block_size,
        )
        return shards.drop_columns("blocks").append_column("quota", pa.array(quotas))

    totals = sharded.groupBy("number", "blocks", "shard").agg(
        F.sum("size").alias("tokens")
    )
    return totals.groupBy("number").applyInArrow(
        allocate_blocks, "number long, shard long, tokens long, quota long"
    )


def _tokens_before_sql(position: str) -> str:
    """Build SQL that counts a document's tokens in ``[0, position)``, including repeats as the shard wraps around."""
    return f"(({position}) DIV tokens * size + least(greatest(({position}) % tokens - (ends - size), 0), size))"
