"""Sparse text features from hashed character n-grams."""

from __future__ import annotations

from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa

from splitline.llm.kernels.texts import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
BLOCK_CHARACTERS = 1 << 19

_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[indices], self.values[indices]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this sparse matrix by `weights.T`. Every sparse row must be non-empty."""
        return np.stack(
            [
                np.add.reduceat(row[self.features] * self.values, self.offsets[:-1])
                for row in weights
            ],
            1,
        )


def count_ngrams(texts: pa.Array, longest: int) -> tuple[SparseRows, np.ndarray]:
    """Return n-gram counts (n = 1 to `longest`) for one chunk of texts, and whether each text contains a letter.

    Texts are lowercased and padded with a space at each end. Runs of characters other than letters and
    combining marks collapse to a single space.
    """
    code_points, offsets, has_letter = _normalize_texts(texts)
    blocks = [
        _count_block(code_points, offsets, start, longest)
        for start in range(0, len(code_points), BLOCK_CHARACTERS)
    ]
    keys, counts = map(np.concatenate, zip(*blocks))
    if len(blocks) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    row_offsets = np.searchsorted(keys >> FEATURE_BITS, np.arange(len(offsets)))
    return (
        SparseRows(
            row_offsets, (keys % N_FEATURES).astype(np.intp), counts.astype(np.float32)
        ),
        has_letter,
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors with sublinear term frequency."""
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(np.add.reduceat(values * values, counts.offsets[:-1]))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    padded = [
        f" {text.decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)

    char_map = np.full(code_points.max() + 1, _SPACE, np.uint32)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        is_letter[code_point] = chr(code_point).isalpha()
        if category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])

    code_points = char_map.take(code_points)
    keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    return (
        code_points[keep_mask],
        lengths_to_offsets(np.add.reduceat(keep_mask, offsets[:-1])),
        has_letter,
    )


def _count_block(
    code_points: np.ndarray, offsets: np.ndarray, start: int, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start in one block. Return the distinct packed (row, feature) keys and their counts."""
    stop = start + BLOCK_CHARACTERS + longest - 1
    code_points = code_points[start:stop]
    row_bits = parent_indices(offsets, start, stop).astype(np.uint32) << FEATURE_BITS
    hashes, keys = np.zeros_like(code_points), []
    for shift in range(min(longest, len(code_points))):
        count = min(BLOCK_CHARACTERS, len(code_points) - shift)
        hashes = (hashes[:count] ^ code_points[shift : shift + count]) * _MULTIPLIER
        is_within_text = row_bits[:count] == row_bits[shift : shift + count]
        keys.append((row_bits[:count] | hashes >> (32 - FEATURE_BITS))[is_within_text])
    keys = np.sort(np.concatenate(keys))
    group_starts = run_starts(keys)
    return keys[group_starts], np.diff(group_starts, append=len(keys))
