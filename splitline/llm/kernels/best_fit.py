"""Best-fit decreasing bin packing, batched over runs of equal-length chunks and equally full context windows."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of chunks `[first, stop)` of a given `length` to consecutive windows, `each` chunks per window."""

    length: int
    first: int
    stop: int
    each: int
    first_window: int
    first_offset: int


class OpenWindows:
    """Runs of windows indexed by free space, with a segment tree that counts the runs in each free-space range."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._n_runs = [0] * (2 * self._n_leaves)
        self._runs: list[deque[range]] = [deque() for _ in range(capacity + 1)]

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self._runs[free_space].appendleft(windows)
            self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop the best-fitting run for `length` and return `(free_space, run)`. At least one run must fit."""
        node = self._n_leaves + length
        while not self._n_runs[node]:
            while node & 1:
                node >>= 1
            node += 1
        while node < self._n_leaves:
            node = 2 * node if self._n_runs[2 * node] else 2 * node + 1
        free_space = node - self._n_leaves
        self._count(free_space, -1)
        return free_space, self._runs[free_space].popleft()

    def _count(self, free_space: int, delta: int) -> None:
        node = self._n_leaves + free_space
        while node:
            self._n_runs[node] += delta
            node >>= 1


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Place `counts[length]` chunks of each length, longest first, each in the fullest window that can hold it.

    A window that has just received a chunk remains the best fit for that length until it runs out of
    space, so all windows in a run are filled identically. Windows are numbered consecutively from 0.
    """
    windows = OpenWindows(capacity)
    windows.add(capacity, range(sum(counts.values())))
    for length in sorted(counts, reverse=True):
        placed = 0
        while remaining := counts[length] - placed:
            free_space, run = windows.take_tightest(length)
            per_window = min(free_space // length, remaining)
            filled = run[: remaining // per_window]
            yield Placement(
                length,
                placed,
                placed + per_window * len(filled),
                per_window,
                filled.start,
                capacity - free_space,
            )
            placed += per_window * len(filled)
            windows.add(free_space, run[len(filled) :])
            windows.add(free_space - per_window * length, filled)
