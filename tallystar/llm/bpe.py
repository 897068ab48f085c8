"""Encodes text and decodes token ids with a byte-level BPE vocabulary in the ``tokenizer.json`` format."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    sanitize_text,
    with_computed_columns,
)
from tallystar.llm.merges import Merges
from tallystar.llm.pretokens import character_kinds, split_words

#: A task resets its cache of encoded words once the words exceed this many bytes.
_WORD_CACHE_BYTES = 4 << 20
#: Encoding uses about 50 bytes of memory per byte of input text.
_CHUNK_SIZE = 1 << 20


class Vocabulary:
    """The tokens, merge rules and added tokens of a byte-level BPE tokenizer.

    The file is read once, on the driver. Its truncation and padding settings are ignored.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_bpe(config)
        model = config["model"]
        alphabet = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= set(token)
                else token.encode()
            )

        bytes_to_id = {
            to_bytes(token): token_id for token, token_id in model["vocab"].items()
        }
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.merges = Merges(
            bytes_to_id, [(to_bytes(left), to_bytes(right)) for left, right in rules]
        )
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (model["vocab"] | self.added).items()
        }
        #: Token bytes indexed by id, with a trailing empty entry that unknown ids decode to.
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text, without adding special tokens around it.

    Uncached words are tokenized in bulk by greedy longest match. A vectorised check validates every adjacent token
    pair, and only words that fail fall back to rule-by-rule merging. Added tokens in the text map to their ids.

    Null or empty text produces no tokens. Rows are encoded independently, without a shuffle. An existing
    ``token_ids`` column is replaced; all other columns are preserved.
    """
    encoder = _Encoder(vocabulary, character_kinds())
    return with_computed_columns(
        documents, sanitize_text(text_col), "token_ids array<int>", encoder, _CHUNK_SIZE
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each list of token ids, including added tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    An existing ``decoded`` column is replaced; all other columns are preserved.
    """
    return with_computed_columns(
        encoded_df,
        F.col(token_ids_col),
        "decoded string",
        partial(_decode, spellings=vocabulary.spellings),
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    encoder = _Encoder(vocabulary, character_kinds())
    token_bytes = vocabulary.spellings

    def encode_and_decode(texts: pa.Array) -> list:
        (token_ids,) = encoder(texts)
        return [token_ids, *_decode(token_ids, token_bytes)]

    return with_computed_columns(
        documents,
        sanitize_text(text_col),
        "token_ids array<int>, decoded string",
        encode_and_decode,
        _CHUNK_SIZE,
    )


class _Encoder:
    """Encodes a task's texts chunk by chunk, caching the tokens of each distinct word."""

    def __init__(self, vocabulary: Vocabulary, char_classes: np.ndarray):
        self._merges = vocabulary.merges
        self._added = vocabulary.added
        self._kinds = char_classes
        self._words = pa.array(list(self._added), pa.large_binary())
        self._tokens = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        if self._words.nbytes > _WORD_CACHE_BYTES:
            self._words, self._tokens = (
                self._words[: len(self._added)],
                self._tokens[: len(self._added)],
            )
        words, text_starts = split_words(texts, self._kinds, self._added)
        # Put cached words first so that they keep their dictionary indices and new words are appended.
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._tokens = pa.concat_arrays(
            [self._tokens, self._merges.encode(self._words[num_cached:])]
        )
        tokens = self._tokens.take(dict_encoded.indices[num_cached:])
        return [
            to_list_array(
                tokens.flatten(),
                np.diff(
                    lengths_to_offsets(tokens.value_lengths().to_numpy())[text_starts]
                ),
            )
        ]


def _decode(lists: pa.Array, spellings: pa.Array) -> list[list[str]]:
    ids = lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(spellings) - 1
    token_bytes = spellings.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    text_bytes = pc.binary_join(
        to_list_array(token_bytes, lists.value_lengths().fill_null(0).to_numpy()), b""
    )
    return [[data.decode("utf-8", "replace") for data in text_bytes.to_pylist()]]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)).difference(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, prefixes, suffixes or dropout is supported"
        )
