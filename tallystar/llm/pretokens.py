r"""Pre-tokenization: splits a batch of texts into the words within which byte-level tokenizers apply merges.

This is a vectorised equivalent of applying the following regular expression to each text::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallystar.llm.batches import lengths_to_offsets

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class.

    ``regex`` adopts new Unicode versions sooner than Arrow and the tokenizers library. Letters and digits that
    Arrow does not recognise yet are therefore treated as punctuation, to match tokenizers.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_WHITE, r"\s"),
    ):
        matches = pa.array(regex.findall(pattern, all_chars))
        recognised = (
            matches
            if char_class == _WHITE
            else matches.filter(pc.utf8_is_alnum(matches))
        )
        char_classes[list(map(ord, recognised.to_pylist()))] = char_class
    return char_classes


def split_words(
    texts: pa.Array, char_classes: np.ndarray, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as bytes, in order, and the offset of each text's first word followed by the total count.

    Each string in ``special_tokens`` is kept as one word wherever it occurs, and splits the surrounding text.
    """
    text_list = texts.to_pylist()
    joined = "".join(text_list)
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    boundaries, in_special_token = np.zeros((2, len(code_points) + 1), bool)
    boundaries[text_starts] = True
    if present_tokens := sorted(
        (token for token in special_tokens if token in joined), key=len, reverse=True
    ):
        pattern = re.compile("|".join(map(re.escape, present_tokens)))
        for start, text in zip(text_starts.tolist(), text_list):
            for match in pattern.finditer(joined, start, start + len(text)):
                boundaries[list(match.span())] = in_special_token[
                    match.start() + 1 : match.end()
                ] = True
    starts = np.flatnonzero(
        _find_word_starts(code_points, char_classes[code_points], boundaries)
        & ~in_special_token
    )

    data = np.frombuffer(joined.encode() + b"\0", np.uint8)
    byte_starts = np.flatnonzero(data & 0xC0 != 0x80)[starts]
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, *map(pa.py_buffer, (byte_starts, data))],
    )
    return words, np.searchsorted(starts, text_starts)


def _find_word_starts(
    code_points: np.ndarray, char_classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a per-character mask of word starts, plus an end sentinel. Words never cross ``boundaries``."""
    is_start = boundaries.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run; a plain space becomes that word's prefix.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE) & (char_classes[1:] != _WHITE) & ~boundaries[1:-1]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start
