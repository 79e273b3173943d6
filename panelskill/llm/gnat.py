"""Exact nearest neighbours among a few integer points, by a geometric near-neighbour access tree.

A node holds some of the points as split points; every other point goes to the
subtree of its nearest one.  The node keeps, for each split point and subtree,
the range of distances between them.  A query measures its distance to the
split points and leaves out every subtree whose range proves all its points to
be farther than the nearest point so far.

Distances are roots and so may be rounded; a subtree is left out only if it is
farther beyond any rounding.  What decides are squared distances in whole
numbers, so points at equal distance are told apart: the smaller number wins.
"""

from __future__ import annotations

import numpy as np

SPLITS = 8
# Far wider than the rounding of a root and a sum, far narrower than a useful distance.
SURELY_LESS, SURELY_MORE = 1 - 2.0**-48, 1 + 2.0**-48


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, :] - others[None, :, :]).sum(axis=2)


class NearestPoints:
    """The tree over ``points`` (int64, one a row), or over those that ``numbers`` names."""

    def __init__(self, points: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(points)) if numbers is None else numbers
        gap = np.full(len(numbers), np.iinfo(np.int64).max)
        chosen: list[int] = []
        while len(chosen) < min(SPLITS, len(numbers)):
            # Each split point lies as far from the others as can be.
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared_distances(points[numbers], points[numbers[chosen[-1:]]])[:, 0])
            gap[chosen] = -1
        self.numbers = numbers[chosen]
        self.splits = points[self.numbers]
        rest = np.delete(numbers, chosen)
        squares = squared_distances(self.splits, points[rest])
        nearest = squares.argmin(axis=0) if len(rest) else np.zeros(0, int)
        self.subtrees = []
        for split in np.unique(nearest):
            far = np.sqrt(squares[:, nearest == split])
            self.subtrees.append((NearestPoints(points, rest[nearest == split]), far.min(axis=1), far.max(axis=1)))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest point to each query, and its squared distance."""
        number = np.full(len(queries), np.iinfo(np.int64).max)
        square = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), number, square)
        return number, square

    def _search(self, queries: np.ndarray, asked: np.ndarray, number: np.ndarray, square: np.ndarray) -> None:
        squares = squared_distances(queries[asked], self.splits)
        for own, found in zip(self.numbers, squares.T):
            better = (found < square[asked]) | ((found == square[asked]) & (own < number[asked]))
            number[asked[better]], square[asked[better]] = own, found[better]
        away = np.sqrt(squares)
        for subtree, low, high in self.subtrees:
            reach = np.sqrt(square[asked])[:, None]
            beyond = (away * SURELY_LESS > (high + reach) * SURELY_MORE) | (low * SURELY_LESS > (away + reach) * SURELY_MORE)
            left = asked[~beyond.any(axis=1)]
            if len(left):
                subtree._search(queries, left, number, square)
