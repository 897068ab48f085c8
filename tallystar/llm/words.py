"""Tokenisation of text batches into flat word arrays. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded tokens of a batch of texts, in their original order."""

    #: Distinct words in the batch.
    vocabulary: pa.Array
    #: Vocabulary index of each token.
    ids: np.ndarray
    #: Index of the text that each token came from.
    texts: np.ndarray
    #: Number of tokens in each text.
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        text_ids = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_ids,
            np.bincount(text_ids, minlength=len(texts)),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each token, in order."""
        return self.vocabulary_hashes()[self.ids]


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    # The multipliers and shifts come from the SplitMix64 generator.
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def word_count(text_col: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
