"""Small test corpora and brute-force reference implementations. All texts and vectors are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.sources.frames import local_frame

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

#: Null, empty, blank, a single word, unusual whitespace, non-BMP characters, and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Solo",
    "a b c\x1fd\x85e",
    "É 💳 é\x00",
    "long text " * 120_000,
]

#: Column names that collide with those the operators create.
CONFLICTING_COLUMNS = "size node component region source_size target taken score secrets grade toxic rule cell id vector".split()


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return local_frame(spark, enumerate(texts), "doc_id long, text string").repartition(
        3
    )


def embeddings(spark, vectors: Iterable[Sequence[float] | None]) -> DataFrame:
    rows = [
        (vec_id, None if vector is None else list(vector))
        for vec_id, vector in enumerate(vectors)
    ]
    return local_frame(spark, rows, "vec_id long, embedding array<double>").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name`"]}
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 2000
) -> list[str]:
    """Generate words of two to nine letters, with frequencies skewed towards the start of the vocabulary."""
    word_ids = [int(vocab_size ** rng.random()) for _ in range(length)]
    return [
        "".join(random.Random(word_id).choices("aeiounrstl", k=2 + word_id % 8))
        for word_id in word_ids
    ]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities, with -inf on the diagonal to exclude self-matches."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T + np.diag(np.full(len(vectors), -np.inf))
