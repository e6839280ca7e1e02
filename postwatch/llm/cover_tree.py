"""Search for large inner products within given ranges, over a cover tree.

Vectors get one more coordinate that makes them all equally long. Then the
angle to a query decides the inner product, and a node whose members lie within
some angle of its center bounds the products of all of them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np


#: Products compared at a time; bounds the memory of a search.
PRODUCTS_AT_A_TIME = 1 << 21


@dataclass
class Queries:
    """Vectors to search with. Only rows with (or without) the query's label count, never the row with its id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool


@dataclass
class Ranges:
    """Range i wants the rows with low[i] <= 100 * product with query[i] <= high[i]."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _Best:
    """The best rows of every range so far; `need` is what a row must reach to become one."""

    def __init__(self, ranges: Ranges, k: int):
        self.ranges, self.k = ranges, k
        self.need = ranges.low.astype(np.float64)
        self.kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, of_range: np.ndarray, ids: np.ndarray, products: np.ndarray) -> None:
        self.new.append((of_range, ids, products))
        if sum(len(x[0]) for x in self.new) > len(self.kept[0]):
            self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        of_range, ids, products = (np.concatenate(x) for x in zip(self.kept, *self.new))
        order = np.lexsort((ids, -products, of_range))
        of_range, ids, products = of_range[order], ids[order], products[order]
        place = np.arange(len(order)) - np.searchsorted(of_range, of_range)
        last = place == self.k - 1
        self.need[of_range[last]] = np.maximum(self.need[of_range[last]], 100 * products[last])
        good = place < self.k
        self.kept, self.new = (of_range[good], ids[good], products[good]), []
        return self.kept


@dataclass
class Node:
    """Either `rows`, or children given by their centers and covering angles."""

    rows: slice | None = None
    centers: np.ndarray | None = None
    angles: np.ndarray | None = None
    children: tuple["Node", ...] = ()


class CoverTree:
    """A tree over `vectors` (one a row), with the `ids` and `labels` of its rows.

    A node's children are picked farthest first: each next center is the member
    furthest from all centers so far. So centers are at least as far apart as the
    angle that any of them covers, at every level. The rows of a leaf lie next to
    each other.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = 512, fanout: int = 16):
        self.leaf, self.fanout = leaf, fanout
        squares = (vectors**2).sum(axis=1)
        self.length = float(np.sqrt(squares.max(initial=0.0)))
        last = np.sqrt(np.maximum(self.length**2 - squares, 0.0))
        self._points = np.column_stack([vectors, last]) / (self.length or 1.0)
        self._order: list[np.ndarray] = []
        self.root = self._node(np.arange(len(ids)))
        order = np.concatenate(self._order)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        del self._points, self._order

    def _leaf(self, rows: np.ndarray) -> Node:
        first = sum(map(len, self._order))
        self._order.append(rows)
        return Node(slice(first, first + len(rows)))

    def _node(self, rows: np.ndarray) -> Node:
        if len(rows) <= self.leaf:
            return self._leaf(rows)
        points = self._points[rows]
        centers, nearest, owner = [0], points @ points[0], np.zeros(len(rows), dtype=np.int64)
        while len(centers) < self.fanout:
            far = int(nearest.argmin())
            if nearest[far] > 1 - 1e-12:
                break
            cosines = points @ points[far]
            cosines[far] = max(cosines[far], 1.0)
            owner[cosines > nearest] = len(centers)
            nearest = np.maximum(nearest, cosines)
            centers.append(far)
        if len(centers) == 1:  # copies of one vector
            return self._leaf(rows)
        parts = [owner == i for i in range(len(centers))]
        angles = np.arccos(np.clip([nearest[p].min() for p in parts], -1.0, 1.0))
        return Node(None, points[centers][:, :-1], angles, tuple(self._node(rows[p]) for p in parts))

    def search(self, queries: Queries, ranges: Ranges, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each range, the `k` rows with the largest products within it: (range, id, product) arrays.

        Ties go to the smaller id. Nodes are opened best first, each for all
        ranges that it may still improve; the others are outside or already have
        `k` better rows. The rows of leaves are compared exactly.
        """
        best = _Best(ranges, k)
        reach = np.sqrt((queries.vectors**2).sum(axis=1)) * self.length
        scale = np.divide(self.length, reach, out=np.zeros_like(reach), where=reach > 0)
        slack = 1e-6 * reach  # far above the rounding of angles
        tie = count()
        everything = np.arange(len(ranges.query))
        heap = [(-np.inf, next(tie), self.root, everything, np.full(len(everything), np.inf))]
        while heap:
            _, _, node, wanted, most = heapq.heappop(heap)
            wanted = wanted[most >= best.need[wanted]]
            if not len(wanted):
                continue
            mine, of_range = np.unique(ranges.query[wanted], return_inverse=True)
            if node.rows is not None:
                step = max(1, PRODUCTS_AT_A_TIME // len(wanted))
                for first in range(node.rows.start, node.rows.stop, step):
                    self._compare(slice(first, min(first + step, node.rows.stop)), queries, mine, of_range, wanted, best)
                continue
            angle = np.arccos(np.clip((node.centers @ queries.vectors[mine].T) * scale[mine], -1.0, 1.0))
            cover = node.angles[:, None]
            upper = 100 * (reach[mine] * np.cos(np.maximum(angle - cover, 0.0)) + slack[mine])
            lower = 100 * (reach[mine] * np.cos(np.minimum(angle + cover, np.pi)) - slack[mine])
            for child, most, least in zip(node.children, upper[:, of_range], lower[:, of_range]):
                good = (most >= best.need[wanted]) & (least <= ranges.high[wanted])
                if good.any():
                    heapq.heappush(heap, (-most[good].max(), next(tie), child, wanted[good], most[good]))
        return best.result()

    def _compare(self, rows: slice, queries: Queries, mine: np.ndarray, of_range: np.ndarray, wanted: np.ndarray, best: _Best) -> None:
        products = self.vectors[rows] @ queries.vectors[mine].T
        usable = (self.labels[rows, None] == queries.labels[mine]) == queries.same_label
        usable &= self.ids[rows, None] != queries.ids[mine]
        products = np.where(usable, products, np.nan)[:, of_range]
        row, at = np.nonzero((100 * products >= best.need[wanted]) & (100 * products <= best.ranges.high[wanted]))
        if len(row):
            best.add(wanted[at], self.ids[rows][row], products[row, at])
