"""Nearest-neighbour donor search within a tile, and k-d tree construction for partitioning into tiles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from splitline.kernels.arrays import as_matrix

DISTANCE_DECIMALS = 9
_BLOCK_CELLS = 1 << 16
# Allows for floating-point error in the matrix product and for distances that tie after rounding.
_SHORTLIST_TOLERANCE = 1e-8
# Up to this multiple of k, sorting all candidates is cheaper than pruning them first.
_SHORTLIST_EXCESS = 4


def search_tile(
    tile: pa.Table,
    k: int,
    id_columns: Sequence[str],
    passthrough_columns: Sequence[str],
    rescale: bool,
) -> pa.Table:
    """Return one row per `wanted` cell in `tile`, with `passthrough_columns`, `position` and the `k` nearest `donors`.

    If the tile has a `radius` column, donors beyond it (plus a tolerance) are excluded. Cells are skipped
    if no donor has a value at their position.
    """
    receivers = tile.take(pc.list_parent_indices(tile["wanted"]))
    positions = pc.list_flatten(tile["wanted"])
    donors = tile.filter(pc.is_valid(tile["seconds"])).sort_by(
        [(column, "ascending") for column in id_columns]
    )

    cell_idx = donor_idx = np.empty(0, dtype=np.int64)
    distances = seconds = np.empty(0)
    target_positions = positions.to_numpy()
    donor_points = as_matrix(donors["z"]) if len(donors) else np.empty((0, 0))
    searchable_idx = np.flatnonzero(
        np.isin(target_positions, np.flatnonzero(~np.isnan(donor_points).all(axis=0)))
    )
    if len(searchable_idx):
        radius = (
            receivers["radius"].to_numpy()
            if "radius" in tile.column_names
            else np.full(len(target_positions), np.inf)
        )
        points = as_matrix(receivers["z"])
        cell_idx, donor_idx, distances = _find_nearest_donors(
            points[searchable_idx],
            target_positions[searchable_idx],
            radius[searchable_idx],
            donor_points,
            k,
            rescale,
        )
        cell_idx = searchable_idx[cell_idx]
        seconds = as_matrix(donors["seconds"])[donor_idx, target_positions[cell_idx]]

    neighbours = pa.StructArray.from_arrays(
        [
            *(donors[column].take(donor_idx).combine_chunks() for column in id_columns),
            pa.array(distances),
            pa.array(seconds),
        ],
        [*id_columns, "distance", "seconds"],
    )
    offsets = np.searchsorted(cell_idx, np.arange(len(receivers) + 1)).astype(np.int32)
    cells = receivers.select(passthrough_columns).append_column("position", positions)
    return cells.append_column("donors", pa.ListArray.from_arrays(offsets, neighbours))


def _find_nearest_donors(
    points: np.ndarray,
    target_positions: np.ndarray,
    radius: np.ndarray,
    donors: np.ndarray,
    k: int,
    rescale: bool,
):
    """Return cell indices, donor indices and distances, sorted by cell and rank, with ties broken by donor index.

    A matrix product selects candidates for each block of cells; exact distances are computed only for those.
    """
    eligible_idx = _limit_duplicate_donors(donors, k)
    donors = donors[eligible_idx]
    donor_has_value = ~np.isnan(donors.T)
    donor_values = np.where(donor_has_value, donors.T, 0.0)
    donor_terms = np.vstack([donor_has_value, donor_values, donor_values**2])
    if (donor_has_value == donor_has_value[:, :1]).all():
        donor_has_value = donor_has_value[:, :1]
    has_value = ~np.isnan(points)
    values = np.nan_to_num(points)
    point_terms = np.hstack([values**2, -2 * values, has_value])

    block_size = max(1, _BLOCK_CELLS // len(donors))
    block_results = []
    for start in range(0, len(points), block_size):
        block = slice(start, start + block_size)
        shared_dims = has_value[block].astype(float) @ donor_has_value
        shared_dims[(shared_dims == 0) | ~donor_has_value[target_positions[block]]] = (
            np.nan
        )
        scale = points.shape[1] / shared_dims if rescale else np.sign(shared_dims)
        sq_distances = point_terms[block] @ donor_terms
        sq_distances *= scale
        cell_idx, donor_idx = _shortlist_candidates(
            sq_distances, radius[block] ** 2, (values[block] ** 2).sum(axis=1), k
        )

        exact_sq_distances = np.nansum(
            (points[block][cell_idx] - donors[donor_idx]) ** 2, axis=1
        )
        distances = np.sqrt(
            np.broadcast_to(scale, sq_distances.shape)[cell_idx, donor_idx]
            * exact_sq_distances
        )
        order = np.lexsort((donor_idx, distances.round(DISTANCE_DECIMALS), cell_idx))
        top_k = order[
            np.arange(len(cell_idx)) - np.searchsorted(cell_idx, cell_idx) < k
        ]
        block_results.append(
            (cell_idx[top_k] + start, eligible_idx[donor_idx[top_k]], distances[top_k])
        )
    return tuple(np.concatenate(arrays) for arrays in zip(*block_results))


def _limit_duplicate_donors(donors: np.ndarray, k: int) -> np.ndarray:
    """Return sorted donor indices, keeping only the first `k` of each set of identical donors."""
    comparable = np.nan_to_num(donors, nan=np.inf)
    order = np.lexsort(comparable.T)
    is_excess_duplicate = (comparable[order[k:]] == comparable[order[:-k]]).all(axis=1)
    return np.delete(np.arange(len(donors)), order[k:][is_excess_duplicate])


def _shortlist_candidates(
    sq_distances: np.ndarray, limit: np.ndarray, magnitude: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (cell, donor) pairs that may be within `limit` and in the cell's top `k`. NaN marks ineligible pairs."""

    def is_within(bound: np.ndarray) -> np.ndarray:
        return (
            sq_distances
            <= (bound + _SHORTLIST_TOLERANCE * (1 + np.abs(bound) + magnitude))[:, None]
        )

    is_candidate = is_within(limit)
    if np.count_nonzero(is_candidate) > _SHORTLIST_EXCESS * k * len(sq_distances):
        is_candidate = is_within(
            np.fmin(limit, np.partition(sq_distances, k - 1, axis=1)[:, k - 1])
        )
    return np.divmod(np.flatnonzero(is_candidate), sq_distances.shape[1])


def build_kd_tree(
    sample: np.ndarray, depth: int, weights: np.ndarray
) -> tuple[list[int], list[float]]:
    """Build a k-d tree of `depth` levels, splitting `sample` at the median of the axis with the most weighted spread.

    Returns split axes and thresholds in heap order: from node n, a point goes to 2n + 2 if it is above the
    threshold and to 2n + 1 otherwise. All points must have the same missing dimensions.
    """
    axes, thresholds = [], []
    nodes = [np.nan_to_num(sample)]
    for node in range(2**depth - 1):
        points, axis, threshold = nodes[node], 0, np.inf
        if len(points) and np.ptp(points, axis=0).any():
            axis = int(
                np.where(
                    np.ptp(points, axis=0) > 0, points.std(axis=0) * weights, -1
                ).argmax()
            )
            values = np.sort(points[:, axis])
            threshold = min(
                values[(len(values) - 1) // 2], values[values < values[-1]][-1]
            )
        is_above = points[:, axis] > threshold
        nodes += [points[~is_above], points[is_above]]
        axes.append(axis)
        thresholds.append(float(threshold))
    return axes, thresholds
