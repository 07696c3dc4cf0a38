"""TLSH-style text digests based on the quartiles of bucket counts."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from splitline.llm.kernels.texts import (
    add_affixes,
    flatten_bytes,
    parent_indices,
    mix64,
)

N_BUCKETS = 256
WINDOW = 5
LENGTH_STEPS_PER_DOUBLING = 4
BLOCK_BYTES = 1 << 15

# A triplet is a window's first byte plus two of its other bytes. Each has a mask and an odd hash multiplier.
MASKS = np.array(
    [
        0xFF | 0xFF << 8 * i | 0xFF << 8 * j
        for i, j in combinations(range(1, WINDOW), 2)
    ],
    np.uint64,
)
MULTIPLIERS = mix64(MASKS) | 1


def digest(texts: pa.Array) -> pa.Array:
    """Return hex digests: a length byte, a byte with two quartile ratios, then the high and low bucket bit planes."""
    counts, sizes = bucket_counts(texts)
    q1, q2, q3 = np.sort(counts)[:, N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4].T
    levels = sum(counts > quartile[:, None] for quartile in (q1, q2, q3))
    log_length = np.floor(LENGTH_STEPS_PER_DOUBLING * np.log2(sizes + 1))
    ratios = 15 * q1 // np.maximum(q3, 1) * 16 + 15 * q2 // np.maximum(q3, 1)
    encoded = np.column_stack(
        [
            log_length,
            ratios,
            np.packbits(levels >> 1, axis=1),
            np.packbits(levels & 1, axis=1),
        ]
    )
    return pa.array(
        [row.tobytes().hex() for row in encoded.astype(np.uint8)], pa.string()
    )


def bucket_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's triplet counts per bucket and its size in bytes. Texts are zero-padded at both ends."""
    data, offsets = flatten_bytes(add_affixes(texts, "\0" * (WINDOW - 1), ""))
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    counts = np.zeros(len(texts) * N_BUCKETS, np.int64)
    for start in range(0, len(data), BLOCK_BYTES):
        block = windows[start : start + BLOCK_BYTES].copy()
        row_offsets = parent_indices(offsets, start, start + BLOCK_BYTES) * N_BUCKETS
        counts_view = counts[row_offsets[0] : row_offsets[-1] + N_BUCKETS]
        row_offsets = row_offsets - row_offsets[0]
        for mask, multiplier in zip(MASKS, MULTIPLIERS):
            counts_view += np.bincount(
                row_offsets + ((block & mask) * multiplier >> 56).view(np.int64),
                minlength=len(counts_view),
            )
    return counts.reshape(-1, N_BUCKETS), np.diff(offsets) - (WINDOW - 1)
