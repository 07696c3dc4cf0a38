"""Sliding-window word hashes for finding candidate pairs of document segments, and span removal."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from splitline.llm.kernels.texts import (
    as_lists,
    unflatten_bytes,
    flatten_bytes,
    is_whitespace,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix64,
    split_words,
)

OCCURRENCE_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("segment", "<i4")])
OCCURRENCES_PER_STEP = 2 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_window_occurrences(
    texts: pa.Array, doc_ids: np.ndarray, n_words: int, segment_windows: int
) -> np.ndarray:
    """Return window occurrences as `OCCURRENCE_DTYPE` records, deduplicated within the batch.

    `texts` must be sorted by `doc_ids`. A window is emitted only for the first document that contains it, so
    frequent windows can't skew a bucket. A segment of a later document is linked to the matching segment of
    the first by two occurrences of a synthetic hash derived from that pair.
    """
    words, offsets = split_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    window_hashes = np.zeros(max(len(words) - n_words + 1, 0), np.uint64)
    for shift in range(n_words):
        window_hashes *= _MULTIPLIER
        window_hashes += word_hashes[shift : shift + len(window_hashes)]

    n_windows = np.maximum(np.diff(offsets) - n_words + 1, 0)
    starts = concat_ranges(offsets[:-1], n_windows)
    text_idx = parent_indices(lengths_to_offsets(n_windows))
    occurrences = np.empty(len(starts), OCCURRENCE_DTYPE)
    occurrences["hash"], occurrences["doc_id"] = (
        window_hashes[starts],
        doc_ids[text_idx],
    )
    occurrences["segment"] = (starts - offsets[text_idx]) // segment_windows

    hash_ids = pa.array(window_hashes[starts]).dictionary_encode().indices.to_numpy()
    unique_idx = run_starts(np.maximum.accumulate(hash_ids))
    first_idx = unique_idx[hash_ids]
    is_intra_doc_repeat = (doc_ids[text_idx] == doc_ids[text_idx[first_idx]]) & (
        occurrences["segment"] != occurrences["segment"][first_idx]
    )
    later, earlier = _distinct_candidate_pairs(occurrences, first_idx)
    later["hash"] = earlier["hash"] = mix64(
        mix64(_segment_hashes(later)) + _segment_hashes(earlier)
    )
    return np.concatenate(
        [
            occurrences.take(unique_idx),
            np.unique(occurrences[is_intra_doc_repeat]),
            later,
            earlier,
        ]
    )


def pack_by_bucket(occurrences: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Partition occurrences by hash and pack each `bucket` into one binary value."""
    buckets = ((occurrences["hash"] >> 16) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    packed = unflatten_bytes(
        occurrences.take(order).view(np.uint8),
        np.append(starts, len(order)) * OCCURRENCE_DTYPE.itemsize,
    )
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), "sightings": packed}
    )


def find_candidate_pairs(
    batches: Iterable[pa.Array], step: int = OCCURRENCES_PER_STEP
) -> Iterator[pa.RecordBatch]:
    """Pair each segment in one bucket with an earlier `source_id` and `source_segment`, for each hash that has one.

    Occurrences are processed in chunks of about `step`, and only those from each hash's earliest document so far
    are carried over. Memory therefore scales with the bucket's distinct hashes, regardless of how many batches
    contain the same window.
    """
    carryover = np.empty(0, OCCURRENCE_DTYPE)
    for chunk in _chunk_occurrences(batches, step):
        occurrences = np.concatenate([carryover.view(np.uint8), *chunk]).view(
            OCCURRENCE_DTYPE
        )
        order = np.argsort(occurrences["hash"])
        matches_next = np.diff(occurrences["hash"][order]) == 0
        is_shared = np.append(matches_next, False) | np.append(False, matches_next)
        shared = occurrences.take(order[is_shared])
        shared = shared.take(
            np.lexsort([shared[field] for field in reversed(OCCURRENCE_DTYPE.names)])
        )
        shared = shared.take(
            run_starts(*(shared[field] for field in OCCURRENCE_DTYPE.names))
        )
        starts = run_starts(shared["hash"])
        first_idx = np.repeat(starts, np.diff(starts, append=len(shared)))

        columns = [
            side[field]
            for side in _distinct_candidate_pairs(shared, first_idx)
            for field in ("doc_id", "segment")
        ]
        names = ["doc_id", "segment", "source_id", "source_segment"]
        yield pa.record_batch(list(map(np.ascontiguousarray, columns)), names)
        earliest = shared[shared["doc_id"] == shared["doc_id"][first_idx]]
        carryover = np.concatenate([occurrences.take(order[~is_shared]), earliest])


def remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove the words in each span's range [`start`, `stop`), along with their trailing whitespace."""
    data, offsets = flatten_bytes(texts)
    is_space = is_whitespace(data)
    follows_space = np.append(True, is_space)
    follows_space[offsets] = True
    word_starts = np.flatnonzero(follows_space[:-1] & ~is_space)
    word_offsets = np.searchsorted(word_starts, offsets)

    # A padding slot after each text prevents spans in adjacent texts from merging.
    bases = word_offsets + np.arange(len(offsets))
    shifts = np.repeat(bases[:-1], spans.value_lengths().fill_null(0).to_numpy())
    n_starts, n_stops = (
        np.bincount(shifts + bound.to_numpy(), minlength=bases[-1])
        for bound in spans.flatten().flatten()
    )
    starts, stops = (
        np.flatnonzero(np.diff(np.cumsum(n_starts - n_stops) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    span_offsets = np.searchsorted(starts, bases)
    text_idx = parent_indices(span_offsets)

    byte_starts = word_starts[starts - text_idx]
    sizes = (
        np.minimum(
            np.append(word_starts, len(data))[stops - text_idx], offsets[text_idx + 1]
        )
        - byte_starts
    )
    cleaned = unflatten_bytes(
        np.delete(data, concat_ranges(byte_starts, sizes)),
        offsets - lengths_to_offsets(sizes)[span_offsets],
    )
    merged_spans = pa.StructArray.from_arrays(
        [starts - bases[text_idx], stops - bases[text_idx]], ["start", "stop"]
    )
    n_removed = np.diff(lengths_to_offsets(stops - starts)[span_offsets])
    fields = [
        cleaned.view(pa.string()),
        np.diff(word_offsets),
        n_removed,
        as_lists(merged_spans, span_offsets),
    ]
    return pa.StructArray.from_arrays(
        fields, ["text", "n_words", "n_removed", "removed_spans"]
    )


def _chunk_occurrences(
    batches: Iterable[pa.Array], step: int
) -> Iterator[list[np.ndarray]]:
    """Buffer the raw bytes of packed batches, flushing once at least `step` occurrences accumulate or input ends."""
    buffer, n_bytes = [], 0
    for packed in batches:
        buffer.append(flatten_bytes(packed)[0])
        n_bytes += len(buffer[-1])
        if n_bytes >= step * OCCURRENCE_DTYPE.itemsize:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def _segment_hashes(occurrences: np.ndarray) -> np.ndarray:
    return mix64(
        mix64(occurrences["doc_id"]) + occurrences["segment"].astype(np.uint64)
    )


def _distinct_candidate_pairs(
    occurrences: np.ndarray, first_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair occurrences with their hash's first occurrence in an earlier document, deduplicated by segment pair."""
    repeat_idx = np.flatnonzero(
        occurrences["doc_id"] > occurrences["doc_id"][first_idx]
    )
    later = occurrences.take(repeat_idx)
    earlier = occurrences.take(first_idx[repeat_idx])
    columns = [
        side[field] for side in (later, earlier) for field in ("doc_id", "segment")
    ]
    order = np.lexsort(columns)
    unique_idx = order[run_starts(*(column[order] for column in columns))]
    return later.take(unique_idx), earlier.take(unique_idx)
