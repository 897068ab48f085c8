"""Speculative byte-pair encoding (BPE): tokenize a batch greedily, validate, and fall back to exact BPE on failure.

A token sequence matches the BPE output if and only if each token, and each adjacent pair, is the BPE encoding of
its own bytes. This is cheap to check because the two tokens that each token was merged from are stored.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.batches import to_list_array, lengths_to_offsets

_NO_MERGE_RANK = np.iinfo(np.int32).max
#: Maximum word length in bytes for vectorized merging, one merge per step. Longer words would need too many steps.
_SHORT_WORD_LENGTH = 128


class _IntHashTable:
    """Immutable integer hash table with vectorized lookups, using linear probing and a low load factor."""

    def __init__(self, entries: dict[int, int], default: int):
        self.keys = np.array([*entries, -1])
        self.values = np.array([*entries.values(), default])
        self.bits = len(entries).bit_length() + 2
        self.slots = np.full((1 << self.bits) + len(entries), -1, np.int32)
        for entry, slot in enumerate(self._first_slots(self.keys[:-1]).tolist()):
            while self.slots[slot] >= 0:
                slot += 1
            self.slots[slot] = entry

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._first_slots(keys)
        entries = self.slots[slots]
        pending = np.flatnonzero((entries >= 0) & (self.keys[entries] != keys))
        while len(pending):
            slots[pending] += 1
            entries[pending] = probed = self.slots[slots[pending]]
            pending = pending[(probed >= 0) & (self.keys[probed] != keys[pending])]
        return self.values[entries]

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        # Fibonacci hashing: multiply by 2**64 divided by the golden ratio and keep the top bits.
        return (
            keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self.bits)
        ).view(np.int64)


class Merges:
    """Byte-level BPE encoder built from a vocabulary and merge rules, given as token pairs in rank order."""

    def __init__(self, ids: dict[bytes, int], rules: Sequence[tuple[bytes, bytes]]):
        self.stride = max(ids.values()) + 1
        self.byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self.results = [ids[left + right] for left, right in rules]
        self.ranks = {
            ids[left] * self.stride + ids[right]: rank
            for rank, (left, right) in enumerate(rules)
        }
        self.rank_table, self.result_array = _IntHashTable(
            self.ranks, _NO_MERGE_RANK
        ), np.array(self.results, np.int64)

        # For each token, store the rank of the merge that produces it (-1 for a byte) and that merge's two inputs.
        self.made_at, self.left, self.right = np.full((3, self.stride), -1)
        self.made_at[self.results] = np.arange(len(rules))
        self.left[self.results] = [ids[left] for left, _ in rules]
        self.right[self.results] = [ids[right] for _, right in rules]
        left = self.left[self.results]
        right = self.right[self.results]
        ranks = self.made_at[self.results]
        if (
            len(set(self.results)) < len(rules)
            or (np.maximum(self.made_at[left], self.made_at[right]) > ranks).any()
        ):
            raise ValueError(
                "each token must be made by one rule, from tokens that earlier rules make"
            )

        # Restrict greedy matching to tokens that are the BPE encoding of their own bytes.
        reachable = set(self.byte_ids)
        for token, left_id, right_id, is_valid in zip(
            self.results, left, right, self.compatible(left, right, ranks)
        ):
            if is_valid and left_id in reachable and right_id in reachable:
                reachable.add(token)
        self.trie, self.trie_tokens = _build_trie(
            {
                token_bytes: token
                for token_bytes, token in ids.items()
                if token in reachable
            }
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token IDs."""
        tokens, word_indices = self.longest_matches(words)
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        failed = np.zeros(len(words), bool)
        failed[
            word_indices[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True

        is_short = pc.binary_length(words).to_numpy() <= _SHORT_WORD_LENGTH
        short_indices = np.flatnonzero(failed & is_short)
        long_indices = np.flatnonzero(failed & ~is_short)
        greedy_tokens = to_list_array(
            tokens.astype(np.int32), np.bincount(word_indices, minlength=len(words))
        )
        long_word_tokens = pa.array(
            list(map(self.merge, words.take(long_indices).to_pylist())),
            greedy_tokens.type,
        )
        indices = np.arange(len(words))
        indices[np.append(short_indices, long_indices)] = len(words) + np.arange(
            failed.sum()
        )
        return pa.concat_arrays(
            [
                greedy_tokens,
                self.merge_together(words.take(short_indices)),
                long_word_tokens,
            ]
        ).take(indices)

    def longest_matches(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest match. Return the token IDs and each token's word index."""
        data, offsets = _flatten_word_bytes(words)
        token_at = np.full(len(data), -1)
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts):
            match_ends = starts.copy()
            active = np.arange(len(starts))
            pos = starts
            nodes = np.zeros(len(starts), np.int64)
            while len(active):
                nodes = self.trie.get(nodes * 256 + data[pos])
                pos = pos + 1
                matched = self.trie_tokens[nodes] >= 0
                token_at[starts[active[matched]]], match_ends[active[matched]] = (
                    self.trie_tokens[nodes[matched]],
                    pos[matched],
                )
                can_extend = (nodes > 0) & (pos < ends[active])
                active = active[can_extend]
                pos = pos[can_extend]
                nodes = nodes[can_extend]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        token_offsets = np.flatnonzero(token_at >= 0)
        return (
            token_at[token_offsets],
            np.searchsorted(offsets, token_offsets, side="right") - 1,
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the adjacent token pairs whose boundary no merge ranked below ``rank_limit`` crosses.

        Merges are undone in reverse order. At each step, the two tokens at the boundary must have no merge rule
        that takes priority over the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = (
                self.rank_table.get(left * self.stride + right) < rank_limit
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self.made_at[left], self.made_at[right]) >= 0
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            left_is_later = self.made_at[left] > self.made_at[right]
            # A rule applies left to right, so a match at the boundary takes priority over one inside the right token.
            rank_limit = np.where(
                left_is_later, self.made_at[left], self.made_at[right] + 1
            )
            left = np.where(left_is_later, self.right[left], left)
            right = np.where(left_is_later, right, self.left[right])
        return is_compatible

    def merge_together(self, words: pa.Array) -> pa.Array:
        """Run exact, vectorized BPE, applying the leftmost lowest-rank merge of every unfinished word at each step."""
        data, offsets = _flatten_word_bytes(words)
        tokens, token_offsets, lengths = (
            np.array(self.byte_ids)[data],
            np.arange(len(data)),
            np.diff(offsets),
        )
        token_at, ranks, stale = (
            tokens.copy(),
            np.empty(len(data), np.int64),
            np.ones(len(data), bool),
        )
        while len(lengths):
            ends = np.cumsum(lengths)
            stale_indices = np.flatnonzero(stale)
            pair_keys = tokens[stale_indices] * self.stride + tokens.take(
                stale_indices + 1, mode="clip"
            )
            ranks[stale_indices] = self.rank_table.get(pair_keys)
            ranks[ends - 1] = _NO_MERGE_RANK
            min_ranks, pos = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(ranks)), ends - lengths
                ),
                1 << 32,
            )
            can_merge = min_ranks < _NO_MERGE_RANK
            pos, keep_mask, stale = (
                pos[can_merge],
                np.repeat(can_merge, lengths),
                np.zeros(len(tokens), bool),
            )
            tokens[pos] = token_at[token_offsets[pos]] = self.result_array[
                min_ranks[can_merge]
            ]
            (
                token_at[token_offsets[pos + 1]],
                keep_mask[pos + 1],
                stale[pos],
                stale[pos - 1],
            ) = (-1, False, True, True)
            tokens, token_offsets, ranks, stale = (
                array[keep_mask] for array in (tokens, token_offsets, ranks, stale)
            )
            lengths = lengths[can_merge] - 1
        return to_list_array(
            token_at[token_at >= 0].astype(np.int32),
            np.diff(lengths_to_offsets(token_at >= 0)[offsets]),
        )

    def merge(self, word: bytes) -> list[int]:
        """Run exact BPE on a single word of any length in O(n log n) time."""
        get_rank = self.ranks.get
        stride = self.stride
        size = len(word)
        tokens = [self.byte_ids[byte] for byte in word]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        ranks = [
            *(
                get_rank(left * stride + right)
                for left, right in zip(tokens, tokens[1:])
            ),
            None,
        ]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[pos], ranks[removed_pos] = (
                self.results[rank],
                None,
                None,
                None,
            )
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if left >= 0 and right < size:
                    ranks[left] = rank = get_rank(tokens[left] * stride + tokens[right])
                    if rank is not None:
                        heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token is not None]


def _flatten_word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words and their start offsets, followed by the final end offset."""
    data = np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
    return data, lengths_to_offsets(pc.binary_length(words).to_numpy())


def _build_trie(ids: dict[bytes, int]) -> tuple[_IntHashTable, np.ndarray]:
    """Build a byte trie and return its transition table and each node's token ID (-1 if it has none).

    The table maps ``node * 256 + byte`` to the child node, or to the root (0) if there is no such child.
    """
    transitions, node_tokens = {}, {}
    for token_bytes, token in ids.items():
        node = 0
        for byte in token_bytes:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        node_tokens[node] = token
    return _IntHashTable(transitions, 0), np.array(
        [node_tokens.get(node, -1) for node in range(len(transitions) + 1)]
    )
