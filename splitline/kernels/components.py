"""Connected components for graphs that fit in a single task's memory."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def label_components(edges: pa.Table, group_keys: Sequence[str]) -> pa.Table:
    """Return each `node` of the (`a`, `b`) edges with its `group_keys` and a representative node as `component`."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    roots = union_components(np.arange(len(endpoints.dictionary)), src, dst)
    key_table = edges.select(group_keys).take(np.zeros(len(roots), dtype=np.int64))
    return key_table.append_column("node", endpoints.dictionary).append_column(
        "component", endpoints.dictionary.take(roots)
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return updated `roots` (the lowest node in each node's component) after adding edges from `src` to `dst`."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
