"""Centres of posting lists, and the graph over them that a query walks."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: A vector joins other lists whose centres are at most so many times as far as its nearest,
#: up to so many lists.
BORDER, COPIES = 1.05, 3
#: Links of each centre in the graph.
DEGREE = 24
#: Rows whose distances to all centres are in memory at a time.
ROWS_AT_ONCE = 1024


def squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between rows and centres."""
    return np.maximum((rows * rows).sum(1)[:, None] + (centres * centres).sum(1) - 2 * rows @ centres.T, 0)


def sliced(rows: np.ndarray, centres: np.ndarray) -> Iterator[np.ndarray]:
    """``squares`` of ``ROWS_AT_ONCE`` rows after another."""
    return (squares(rows[at:at + ROWS_AT_ONCE], centres) for at in range(0, len(rows), ROWS_AT_ONCE))


def lifted(rows: np.ndarray, norm: float) -> np.ndarray:
    """Stored vectors with one more number, which brings them all to the length ``norm``."""
    return np.column_stack([rows, np.sqrt(np.maximum(norm ** 2 - (rows * rows).sum(1), 0))])


def scaled(queries: np.ndarray, norm: float) -> np.ndarray:
    """Queries in the space of ``lifted``, at the stored vectors' length, which changes no order."""
    return np.column_stack([queries * (norm / np.sqrt((queries * queries).sum(1, keepdims=True))), np.zeros(len(queries))])


def balanced_means(rows: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` clusters; a cluster that grows too large pushes its outer vectors to
    its neighbours."""
    rng = np.random.default_rng(7)
    points = rows[rng.choice(len(rows), lists, replace=False)]
    weight = np.zeros(lists)
    for _ in range(12):
        found = [((far + weight).argmin(1), far.min(1)) for far in sliced(rows, points)]
        nearest, least = (np.concatenate(part) for part in zip(*found))
        sizes = np.bincount(nearest, minlength=lists)
        weight += 0.1 * least.mean() * (sizes * lists / len(rows) - 1)
        sums = np.zeros_like(points)
        np.add.at(sums, nearest, rows)
        points = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], points)
    return points


@dataclass
class Centres:
    """Centres of the lists in a space with one more dimension, where the nearest vector is
    the one of largest inner product: every stored vector is lifted to the length ``norm``,
    and queries have zero there."""

    points: np.ndarray
    graph: np.ndarray
    norm: float

    @classmethod
    def fit(cls, rows: np.ndarray, norm: float, lists: int) -> Centres:
        points = balanced_means(lifted(rows, norm), lists)
        return cls(points, np.concatenate([far.argsort(1)[:, 1:DEGREE + 1] for far in sliced(points, points)]), norm)

    def borders(self, rows: np.ndarray) -> list[list[int]]:
        """The lists that each stored vector belongs to."""
        found = []
        for far in sliced(lifted(rows, self.norm), self.points):
            order = far.argsort(1)[:, :COPIES]
            close = np.take_along_axis(far, order, 1)
            found += [o[c <= BORDER ** 2 * c[0]].tolist() for o, c in zip(order, close)]
        return found

    def nearest(self, queries: np.ndarray) -> np.ndarray:
        """How far each query is from its nearest centre."""
        return np.sqrt(np.concatenate([far.min(1) for far in sliced(scaled(queries, self.norm), self.points)]))

    def walk(self, query: np.ndarray, ratio: float, sizes: np.ndarray, least: int) -> list[int]:
        """The lists a query reads: walks the graph from centre to centre, nearest first, as
        long as they are at most ``ratio`` times as far as the nearest one seen, or the lists'
        own ``sizes`` sum to less than ``least``."""
        query = scaled(query[None], self.norm)[0]
        start = np.arange(0, len(self.points), max(1, len(self.points) // DEGREE))
        seen = np.zeros(len(self.points), bool)
        ready: list[tuple[float, int]] = []

        def meet(centres: np.ndarray) -> None:
            seen[centres] = True
            for item in zip(np.sqrt(((self.points[centres] - query) ** 2).sum(1)).tolist(), centres.tolist()):
                heapq.heappush(ready, item)

        meet(start)
        best, held, lists = ready[0][0], 0, []
        while ready and (ready[0][0] <= ratio * best or held < least):
            far, centre = heapq.heappop(ready)
            lists.append((far, centre, held < least))
            held += int(sizes[centre])
            meet(self.graph[centre][~seen[self.graph[centre]]])
            best = min(best, ready[0][0]) if ready else best
        if held < least:  # fewer vectors than asked for within the graph's reach
            return list(range(len(self.points)))
        return [centre for far, centre, needed in lists if needed or far <= ratio * best]
