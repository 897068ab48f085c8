"""URL classification by glob rules, all evaluated together in a single bit-parallel automaton."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import (
    CHUNK_SIZE,
    lengths_to_offsets,
    sanitize_text,
    with_computed_columns,
)

ALLOW, BLOCK = "allow", "block"

_GLOB_SYMBOLS = re.compile(r"\*\*|\\.|.", re.DOTALL)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
#: Matches every address that :func:`_normalise_address` would change.
_NON_CANONICAL_PATTERN = r"^[^/]*(?:[@:]|\./|$)|%|//|/\.\.?(?:/|$)"
_PERCENT_ESCAPE_PATTERN = re.compile("%([0-9A-Fa-f]{2})")
_PORT_PATTERN = re.compile(r":[0-9]*\Z")
#: RFC 3986 unreserved characters, which are equivalent to their percent-encoded forms.
_UNRESERVED = string.ascii_letters + string.digits + "-._~"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """A rule that assigns a verdict to URLs whose canonical form fully matches a glob.

    The canonical form is a dot, the lowercase host and the path, e.g. ``.www.example.com/a/b``. In a glob,
    ``?`` matches one character and ``*`` any sequence of characters, both excluding ``/``. ``**`` matches any
    sequence including ``/``, and a backslash escapes the next character.
    """

    name: str
    glob: str
    verdict: str

    @classmethod
    def for_site(cls, host: str, path: str, verdict: str) -> Rule:
        """Create a rule matching the prefix ``path`` on a host and all its subdomains."""
        if not path.startswith("/"):
            raise ValueError(f"the path of a site rule starts with '/': {path!r}")
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", host.lower() + path)
        return cls(host + path, f"*.{escaped}**", verdict)


def site_rules(sites: Sequence[tuple[str, str, str]]) -> list[Rule]:
    """Build rules from ``(host, path, verdict)`` entries, sorted so that the longest match takes precedence."""
    return sorted(
        (Rule.for_site(*site) for site in sites), key=lambda rule: -len(rule.name)
    )


def host_word_rules(words: Sequence[str], verdict: str) -> list[Rule]:
    """Build rules matching hosts that contain any of ``words`` delimited by dots or hyphens."""
    return [
        Rule(word, f"*{start}{word}{end}**", verdict)
        for word in words
        for start in ".-"
        for end in ".-"
    ]


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    url_col: str = "url",
    normalise: bool = True,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the name of the first matching ``rule``, and its ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The
    path extends from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no
    rule matches, ``rule`` is null and the verdict is ``default``. Rows are classified independently, regardless of
    URL length and without a shuffle. Existing columns are preserved unless they share a name with an output column.

    With ``normalise``, addresses are normalised before matching so that equivalent URLs cannot bypass a rule.
    User info, the port and trailing dots are stripped from the host. Empty, ``.`` and ``..`` path segments are
    resolved, and an empty path becomes ``/``. Percent-encoded unreserved characters are decoded in both.
    Normalisation does not affect the ``host`` and ``path`` output columns.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = df.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    automaton = GlobAutomaton([*(rule.glob for rule in rules), "**"])
    rule_names = pa.array([*(rule.name for rule in rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in rules), default])

    def classify(addresses: pa.Array) -> tuple[pa.Array, pa.Array]:
        rule_indices = automaton.first_match(
            _normalise_addresses(addresses) if normalise else addresses
        )
        return rule_names.take(rule_indices), verdicts.take(rule_indices)

    # State vectors grow with the number of rules, so use smaller chunks for large rule sets.
    chunk_size = CHUNK_SIZE // max(len(automaton.starts) // 32, 1)
    return with_computed_columns(
        parsed,
        F.concat(F.lit("."), "host", "path"),
        "rule string, verdict string",
        classify,
        chunk_size,
    )


def _normalise_addresses(addresses: pa.Array) -> pa.Array:
    needs_normalising = pc.match_substring_regex(addresses, _NON_CANONICAL_PATTERN)
    normalised = pa.array(
        map(_normalise_address, addresses.filter(needs_normalising).to_pylist()),
        addresses.type,
    )
    return pc.replace_with_mask(addresses, needs_normalising, normalised)


def _normalise_address(address: str) -> str:
    def decode_unreserved(escape: re.Match) -> str:
        character = chr(int(escape[1], 16))
        return character if character in _UNRESERVED else escape[0].upper()

    authority, *segments = _PERCENT_ESCAPE_PATTERN.sub(
        decode_unreserved, address.removeprefix(".")
    ).split("/")
    host = (
        _PORT_PATTERN.sub("", authority.rpartition("@")[2])
        .rstrip(".")
        .translate(_LOWER)
    )
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment not in ("", "."):
            resolved_segments.append(segment)
    if not segments or segments[-1] in ("", ".", ".."):
        resolved_segments.append("")
    return "/".join([f".{host}", *resolved_segments])


class GlobAutomaton:
    """Multi-pattern Shift-And matcher (Baeza-Yates and Gonnet, 1992), with self-loops for ``*`` and ``**``.

    Each glob uses one bit for its start state and one per character it consumes. The bits are packed into
    64-bit words, so one shift and two masks per character advance every glob over every text.
    """

    def __init__(self, globs: Sequence[str]):
        symbols = [_GLOB_SYMBOLS.findall(glob) for glob in globs]
        self.alphabet = np.array(
            sorted(
                {ord("/"), *(ord(symbol[-1]) for glob in symbols for symbol in glob)}
            )
        )
        num_words = sum(1 + len(glob) for glob in symbols) // 64 + 1
        # One row of masks per alphabet character, plus a final row for all other characters.
        self.enters, self.stays = np.zeros(
            (2, len(self.alphabet) + 1, num_words), np.uint64
        )
        self.starts = np.zeros(num_words, np.uint64)
        not_slash = np.append(self.alphabet != ord("/"), True)
        state, final_states = 0, []
        for glob in symbols:
            self.starts[state // 64] |= _state_mask(state)
            for symbol in glob:
                if symbol in ("*", "**"):
                    self.stays[
                        not_slash | (symbol == "**"), state // 64
                    ] |= _state_mask(state)
                else:
                    state += 1
                    accepted = (
                        not_slash
                        if symbol == "?"
                        else np.searchsorted(self.alphabet, ord(symbol[-1]))
                    )
                    self.enters[accepted, state // 64] |= _state_mask(state)
            final_states.append(state)
            state += 1
        self.final_words = np.array(final_states) // 64
        self.final_bits = np.array(
            [_state_mask(final_state) for final_state in final_states]
        )

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        lengths = pc.utf8_length(texts).to_numpy()
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        )
        char_indices = np.searchsorted(self.alphabet, code_points)
        char_indices[self.alphabet.take(char_indices, mode="clip") != code_points] = (
            len(self.alphabet)
        )

        # Sort by descending length so that texts with characters remaining always form a prefix of the batch.
        order = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(lengths)[order]
        active_counts = len(texts) - np.cumsum(np.bincount(lengths))
        states = np.tile(self.starts, (len(texts), 1))
        for position, count in enumerate(active_counts[:-1]):
            active_states = states[:count]
            mask_rows = char_indices[offsets[:count] + position]
            shifted = active_states << np.uint64(1)
            shifted[:, 1:] |= active_states[:, :-1] >> np.uint64(63)
            states[:count] = (shifted & self.enters[mask_rows]) | (
                active_states & self.stays[mask_rows]
            )

        matched = (states[:, self.final_words] & self.final_bits) != 0
        return np.where(matched.any(axis=1), matched.argmax(axis=1), -1)[
            np.argsort(order)
        ]


def _state_mask(state: int) -> np.uint64:
    return np.uint64(1 << state % 64)
