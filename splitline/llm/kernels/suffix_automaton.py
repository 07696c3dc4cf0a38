"""A word-level suffix automaton (Blumer et al., 1985) for computing the matching statistics of passages."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from splitline.llm.kernels.texts import parent_indices, split_words


class SuffixAutomaton:
    """Indexes every word span in `passages`, along with the smallest id of a document that contains it."""

    def __init__(self, passages: pa.Array, doc_ids: np.ndarray):
        doc_order = np.argsort(doc_ids)
        words, offsets = split_words(passages.take(doc_order))
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        # Reserve two symbols after the vocabulary: a passage separator and an out-of-vocabulary marker.
        self._n_symbols = len(self._vocabulary) + 2
        symbols = np.insert(
            encoded.indices.to_numpy(), offsets[1:], self._n_symbols - 2
        )

        transitions, links, lengths, first_ends = _build_automaton(symbols.tolist())
        self._links = np.array(links, np.int32)
        self._lengths = np.array(lengths, np.int32)
        self._first_ids = np.repeat(doc_ids[doc_order], np.diff(offsets) + 1)[
            first_ends
        ]
        sources = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
        edge_keys = sources * self._n_symbols + np.fromiter(
            chain.from_iterable(transitions), np.int64
        )
        edge_order = np.argsort(edge_keys)
        self._edges = edge_keys[edge_order]
        self._targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )[edge_order]

    def matching_statistics(
        self, words: pa.Array, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest span ending at each word that occurs in a document with a smaller id.

        Matching is vectorized across passages: in each step, a passage consumes one word or follows one suffix link.
        """
        symbols = (
            pc.index_in(words, self._vocabulary)
            .fill_null(self._n_symbols - 1)
            .to_numpy()
        )
        match_lengths = np.zeros(len(words), np.int64)
        positions, stops = offsets[:-1], offsets[1:]
        states, n_matched = np.zeros((2, len(doc_ids)), np.int64)
        while (is_active := positions < stops).any():
            positions, stops, doc_ids, states, n_matched = (
                values[is_active]
                for values in (positions, stops, doc_ids, states, n_matched)
            )
            edge_keys = states * self._n_symbols + symbols[positions]
            edge_indices = np.minimum(
                np.searchsorted(self._edges, edge_keys), len(self._edges) - 1
            )
            targets = self._targets[edge_indices].astype(np.int64)
            can_extend = (self._edges[edge_indices] == edge_keys) & (
                self._first_ids[targets] < doc_ids
            )
            should_advance = can_extend | (states == 0)
            states = np.where(can_extend, targets, np.maximum(self._links[states], 0))
            match_lengths[positions] = n_matched = np.where(
                can_extend, n_matched + 1, self._lengths[states]
            )
            positions = positions + should_advance
        return match_lengths

    def maximal_spans(
        self, passages: pa.Array, doc_ids: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, ...]:
        """Return the passage index and `[start, stop)` word range of each maximal match of at least `min_words`."""
        words, offsets = split_words(passages)
        match_lengths = self.matching_statistics(words, offsets, doc_ids)
        match_ends = np.flatnonzero(
            (match_lengths >= min_words)
            & (np.append(match_lengths[1:], 0) <= match_lengths)
        )
        passage_indices = parent_indices(offsets)[match_ends]
        stops = match_ends + 1 - offsets[passage_indices]
        return passage_indices, stops - match_lengths[match_ends], stops


def _build_automaton(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link, maximum length, and end position of its first occurrence."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [0]
    last = 0
    for position, symbol in enumerate(symbols):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(position + 1)
        first_ends.append(position)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_ends.append(first_ends[target])
        links[target] = links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, lengths, first_ends
