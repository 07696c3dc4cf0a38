"""SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from splitline.llm.kernels.texts import (
    add_affixes,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
)

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_simhashes(texts: pa.Array, shingle_size: int, seed: int) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_starts = flatten_bytes(add_affixes(words, "", " "))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    rows = parent_indices(lengths_to_offsets(n_shingles))
    first_words = concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[first_words]
    stops = word_starts[np.minimum(first_words + shingle_size, offsets[rows + 1])] - 1

    data = word_bytes.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(data[i:j], seed) for i, j in zip(starts.data, stops.data)),
        "<u8",
        len(starts),
    )

    # Deriving bit counts from a histogram of each byte is much cheaper than counting all 64 bits separately.
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())
