"""Byte-pair encoding (BPE) by backtracking search, and decoding with an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning
that re-encoding the pair's concatenated text yields the same two tokens (Berglund and van der Merwe, 2023;
van Antwerpen and Neubeck, 2024). This sequence is unique, so a longest-match-first search that memoizes
dead ends finds it in linear time.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa

from splitline.llm.kernels.texts import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from splitline.llm.kernels.word_cache import ID_BYTES, ID_TYPE

MAX_TABLE_PAIRS = 500_000


class TokenCompatibilityCache(dict):
    """Lazily populated cache of token pair compatibility, keyed by `left * n_tokens + right`.

    Token ids follow creation order: `n_symbols` base symbols, then one token per merge.
    """

    def __init__(self, n_symbols: int, merges: Sequence[tuple[int, int]]):
        super().__init__()
        self.n_tokens = n_symbols + len(merges)
        self._n_symbols = n_symbols
        self._halves = [None] * n_symbols + list(merges)
        self._merged = {
            left * self.n_tokens + right: token
            for token, (left, right) in enumerate(merges, n_symbols)
        }

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= MAX_TABLE_PAIRS:
            self.clear()
        self[pair_key] = is_compatible = self.stay_apart(
            *divmod(pair_key, self.n_tokens), self.n_tokens
        )
        return is_compatible

    def stay_apart(self, left: int, right: int, limit: int) -> bool:
        """Check that no merge with an id below `limit` crosses the token boundary, undoing merges latest first."""
        while self._merged.get(left * self.n_tokens + right, limit) >= limit:
            if max(left, right) < self._n_symbols:
                return True
            if left > right:
                limit, left = left, self._halves[left][1]
            else:
                # Occurrences of the same merge apply left to right, so the one at the boundary takes precedence.
                limit, right = right + 1, self._halves[right][0]
        return False


class BacktrackingEncoder:
    """BPE encoder for strings of single-character `symbols`. Token ids follow `TokenCompatibilityCache`."""

    def __init__(self, symbols: Sequence[str], merges: Sequence[tuple[int, int]]):
        self._compatible = TokenCompatibilityCache(len(symbols), merges)
        token_texts = list(symbols)
        reachable = {symbol: token for token, symbol in enumerate(symbols)}
        for token, (left, right) in enumerate(merges, len(symbols)):
            token_texts.append(token_texts[left] + token_texts[right])
            parts_reachable = (
                reachable.get(token_texts[left]) == left
                and reachable.get(token_texts[right]) == right
            )
            if parts_reachable and self._compatible.stay_apart(left, right, token):
                reachable[token_texts[token]] = token

        self._sizes = [len(text) for text in token_texts]
        self._next_shorter = [
            next(
                (
                    reachable[text[:n]]
                    for n in range(len(text) - 1, 0, -1)
                    if text[:n] in reachable
                ),
                None,
            )
            for text in token_texts
        ]
        # Aho-Corasick reports the end position of each match, so matching reversed text gives token start positions.
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in reachable.items():
            self._matcher.add_word(text[::-1], token)
        self._matcher.make_automaton()

    def encode(self, text: str) -> list[int]:
        sizes = self._sizes
        next_shorter = self._next_shorter
        compatible = self._compatible
        n_tokens = compatible.n_tokens
        # Positions are indexed by the number of remaining symbols. The longest match at each is reported first.
        longest_match = [None] * (len(text) + 1)
        for end_index, token in self._matcher.iter(text[::-1]):
            if longest_match[end_index + 1] is None:
                longest_match[end_index + 1] = token

        tokens: list[int] = []
        remaining = len(text)
        is_dead_end = bytearray(remaining + 1)
        token = longest_match[remaining]
        while remaining:
            if token is None:
                is_dead_end[remaining] = True
                remaining += sizes[tokens[-1]]
                token = next_shorter[tokens.pop()]
            elif is_dead_end[remaining - sizes[token]] or (
                tokens and not compatible[tokens[-1] * n_tokens + token]
            ):
                token = next_shorter[token]
            else:
                tokens.append(token)
                remaining -= sizes[token]
                token = longest_match[remaining]
        return tokens


class OffsetTable:
    """Decoding table that stores all token bytes in one array, with a start offset per token id."""

    def __init__(self, tokens: Sequence[bytes], separator: bytes):
        self._data, self._offsets = flatten_bytes(
            pa.array([token + separator for token in tokens], pa.binary())
        )
        self._separator_size = len(separator)

    def decode(self, packed_ids: pa.BinaryArray) -> pa.BinaryArray:
        """Decode each row's ids and join the tokens with the separator. Unknown ids are skipped."""
        data, offsets = flatten_bytes(packed_ids)
        ids = data.view(ID_TYPE)
        is_known = ids < len(self._offsets) - 1
        ids = ids[is_known]
        offsets = lengths_to_offsets(is_known)[offsets // ID_BYTES]
        starts = self._offsets[ids]
        sizes = self._offsets[ids + 1] - starts
        sizes[offsets[1:][np.diff(offsets) > 0] - 1] -= self._separator_size
        return unflatten_bytes(
            self._data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)[offsets]
        )
