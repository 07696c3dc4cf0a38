"""A hierarchical index for Hamming distance over codes in Gray order (Tang, Yu, Aref, Malluhi and Ouzzani, 2015).

Adjacent codes in Gray order share most of their leading bits, even at boundaries where binary order would
flip them all. Each node covers a contiguous range of codes and stores their common bits, excluding those
already stored by an ancestor. A search accumulates the differing bits as it descends, and prunes a subtree
as soon as the distance limit is exceeded.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from splitline.kernels.components import union_components

FANOUT = 4
VISITS_PER_STEP = 1 << 14

# Pairs of (bitmask, maximum Hamming distance over the masked bits).
DistanceBudget = Sequence[tuple[int, int]]


class Level(NamedTuple):
    """One tree level. Node i covers `span` codes starting at `i * span`, which match `patterns[i]` under `masks[i]`."""

    span: int
    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's rank in reflected binary Gray code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """Index over a non-empty array. `codes` is the input permuted by `order`; `levels` run from leaves to root."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes))
        self.codes = codes[self.order]
        self.levels: list[Level] = []
        all_set, all_clear = self.codes, ~self.codes
        while len(all_set) > 1:
            parent_set = _reduce_by_parent(np.bitwise_and, all_set)
            parent_clear = _reduce_by_parent(np.bitwise_and, all_clear)
            parent_masks = np.repeat(parent_set | parent_clear, FANOUT)[: len(all_set)]
            self.levels.append(
                Level(
                    FANOUT ** len(self.levels),
                    (all_set | all_clear) & ~parent_masks,
                    all_set,
                )
            )
            all_set, all_clear = parent_set, parent_clear
        self.levels.append(
            Level(FANOUT ** len(self.levels), all_set | all_clear, all_set)
        )

    def link(self, budget: DistanceBudget) -> np.ndarray:
        """Link pairs of `codes` within `budget` and return the smallest index in each code's connected component.

        Each code searches only the codes after it, and skips nodes that are already entirely in its component,
        so a dense cluster costs far less than an all-pairs comparison.
        """
        roots = np.arange(len(self.codes))
        common_roots = self._common_roots(roots)
        stack = [
            (
                len(self.levels),
                roots.copy(),
                np.zeros_like(roots),
                np.zeros_like(self.codes),
            )
        ]
        while stack:
            height, *visits = stack.pop()
            if len(visits[0]) > VISITS_PER_STEP:
                stack.append((height, *(part[VISITS_PER_STEP:] for part in visits)))
            queries, nodes, diff_bits = (
                np.repeat(part[:VISITS_PER_STEP], FANOUT) for part in visits
            )

            level = self.levels[height - 1]
            nodes = nodes * FANOUT + np.arange(len(nodes)) % FANOUT
            has_later_codes = (nodes < len(level.masks)) & (
                (nodes + 1) * level.span - 1 > queries
            )
            queries = queries[has_later_codes]
            nodes = nodes[has_later_codes]
            diff_bits = (
                diff_bits[has_later_codes]
                | (self.codes[queries] ^ level.patterns[nodes]) & level.masks[nodes]
            )
            is_candidate = common_roots[height - 1][nodes] != roots[queries]
            for mask, max_distance in budget:
                is_candidate &= np.bitwise_count(diff_bits & mask) <= max_distance

            if is_candidate.any() and height > 1:
                stack.append(
                    (
                        height - 1,
                        queries[is_candidate],
                        nodes[is_candidate],
                        diff_bits[is_candidate],
                    )
                )
            elif is_candidate.any():
                roots = union_components(
                    roots, queries[is_candidate], nodes[is_candidate]
                )
                common_roots = self._common_roots(roots)
        return roots

    def _common_roots(self, roots: np.ndarray) -> list[np.ndarray]:
        """Return, per level and node, the component root shared by all of the node's codes, or -1 if they differ."""
        common_roots = [roots]
        for _ in self.levels[1:]:
            min_roots = _reduce_by_parent(np.minimum, common_roots[-1])
            common_roots.append(
                np.where(
                    min_roots == _reduce_by_parent(np.maximum, common_roots[-1]),
                    min_roots,
                    -1,
                )
            )
        return common_roots


def _reduce_by_parent(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    return ufunc.reduceat(values, np.arange(0, len(values), FANOUT))
