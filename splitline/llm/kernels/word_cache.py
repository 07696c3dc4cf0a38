"""Tokenize texts with a cache that avoids re-encoding repeated words."""

from __future__ import annotations

import struct
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from splitline.llm.kernels.texts import (
    as_lists,
    unflatten_bytes,
    flatten_bytes,
    is_whitespace,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
CACHED_WORDS = 400_000
MAX_ENTRY_SIZE = 80
# ASCII punctuation, excluding the brackets, pipes and connectors used in special tokens.
WORD_TERMINATORS = "!\"#$%&'()*+,.:;=?@"

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to their storage format, little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache:
    """Split texts at boundaries that no token can cross, and cache each word's packed ids from `encode_word`.

    The most recently used words are kept in Arrow arrays, which take a fraction of the memory of Python objects.
    """

    def __init__(self, encode_word: Callable[[str], list[int]]):
        self._encode_word = encode_word
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        words, offsets = _split_at_word_boundaries(texts)
        encoded = words.dictionary_encode()
        return pc.binary_join(
            as_lists(self._look_up(encoded.dictionary).take(encoded.indices), offsets),
            b"",
        )

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the packed ids of `words`, which must be distinct, encoding any misses and updating the cache."""
        positions = pc.index_in(self._known["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        ids = pa.concat_arrays(
            [
                self._known["ids"].filter(positions.is_valid()),
                self._encode_anew(words.take(misses)),
            ]
        )
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))

        is_cacheable = (
            pc.binary_length(words).to_numpy() + pc.binary_length(ids).to_numpy()
            <= MAX_ENTRY_SIZE
        )
        recent_entries = pa.record_batch({"word": words, "ids": ids}).filter(
            is_cacheable
        )
        self._known = pa.concat_batches(
            [recent_entries, self._known.filter(positions.is_null())]
        )[:CACHED_WORDS]
        return ids

    def _encode_anew(self, words: pa.StringArray) -> pa.BinaryArray:
        ids, offsets = array("I"), [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids.fromlist(self._encode_word(word))
            offsets.append(len(ids))
        return unflatten_bytes(
            np.array(ids, ID_TYPE).view(np.uint8), np.array(offsets) * ID_BYTES
        )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split only at unambiguous boundaries: before whitespace or punctuation ending a word, or a space starting one."""
    data, offsets = flatten_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _is_between(prev_bytes, b"!~") & is_whitespace(next_bytes)
    is_boundary[1:-1] |= _ends_latin_letter(prev_bytes) & _is_in(
        next_bytes, WORD_TERMINATORS.encode()
    )
    is_boundary[:-2] |= (
        (prev_bytes == ord(" "))
        & ~is_whitespace(next_bytes)
        & ~_is_in(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _ends_latin_letter(data: np.ndarray) -> np.ndarray:
    """Flag the last byte of each letter in A-Z, a-z and U+00C0 to U+00FF (U+00D7 and U+00F7 are not letters)."""
    is_letter_end = _is_between(data | 0x20, b"az")
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    return is_letter_end


def _is_between(data: np.ndarray, bounds: bytes) -> np.ndarray:
    return (data >= bounds[0]) & (data <= bounds[1])


def _is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))[data]
