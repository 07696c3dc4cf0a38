"""Line counts stored in arrays indexed by a minimal perfect hash.

Each line is identified by a 128-bit hash, stored as a row of two 64-bit words: the *address*, which selects
the shard, and the *fingerprint*. The perfect hash is BBHash (Limasset, Rizk, Chikhi and Peterlongo, 2017).
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from splitline.llm.kernels.texts import WHITESPACE, lengths_to_offsets, mix64

BITS_PER_UNPLACED_KEY = 2


def hash_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and length in code points of every normalized line, and each text's line offsets."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.values, WHITESPACE))
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    return (
        np.frombuffer(digests, "<i8").reshape(-1, 2),
        pc.utf8_length(keys).to_numpy(),
        lines.offsets.to_numpy(),
    )


class MinimalPerfectHash:
    """Maps n distinct keys to slots 0 to n - 1, using about five bits per key.

    Keys are hashed into a bit array, and colliding keys are rehashed into a smaller one at the next level.
    A key's slot is the rank of its bit: the number of set bits before it.
    """

    def __init__(self, keys: np.ndarray):
        levels = []
        while len(keys):
            size = 64 * (BITS_PER_UNPLACED_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        self._level_starts = lengths_to_offsets([len(level) for level in levels])
        self._words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        self._ranks = lengths_to_offsets(np.bitwise_count(self._words)).astype(np.int32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to an arbitrary occupied slot."""
        slots = np.zeros(len(keys), np.int64)
        unresolved = np.arange(len(keys))
        for level, size in enumerate(np.diff(self._level_starts).tolist()):
            word, bit = np.divmod(
                self._level_starts[level]
                + _bit_positions(keys[unresolved], level, size),
                64,
            )
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[unresolved[is_set]] = (
                self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            unresolved = unresolved[~is_set]
        return slots


class CountShard:
    """Counts for a non-empty key set. Stores a fingerprint per slot instead of the full key to detect unknown keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._hash = MinimalPerfectHash(keys)
        slot_order = np.argsort(self._hash.slots(keys))
        self._fingerprints = keys[slot_order, 1]
        self._counts = counts[slot_order].astype(np.min_scalar_type(counts.max()))

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 for unknown keys."""
        slots = self._hash.slots(keys)
        return np.where(
            self._fingerprints[slots] == keys[:, 1],
            self._counts[slots].astype(np.int64),
            0,
        )


def probe_shards(
    shards: Mapping[int, CountShard], n_shards: int, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's count in the shard selected by its address. Empty shards may be omitted from `shards`."""
    counts = np.zeros(len(keys), np.int64)
    shard_ids = keys[:, 0] % n_shards
    for shard_id, shard in shards.items():
        counts[shard_ids == shard_id] = shard.probe(keys[shard_ids == shard_id])
    return counts


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(keys[:, 0].view(np.uint64) ^ mix64(keys[:, 1] + level)) % size
    ).astype(np.int64)
