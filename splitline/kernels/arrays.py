"""Helpers for reshaping and deduplicating Arrow data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert each list to a matrix row, mapping null to NaN. Requires at least one list, all of equal length."""
    return (
        pc.list_flatten(lists)
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(lists), -1)
    )


def deduplicate_batch(
    batch: pa.RecordBatch, key_columns: Sequence[str]
) -> pa.RecordBatch:
    """Deduplicate on `key_columns`, keeping the first row. Nulls compare as equal."""
    indexed = pa.table(batch.select(key_columns)).append_column(
        "_place", pa.array(np.arange(len(batch)))
    )
    first_indices = indexed.group_by(key_columns, use_threads=False).aggregate(
        [("_place", "min")]
    )
    return batch.take(first_indices["_place_min"].to_numpy())
