"""Clustering-feature trees (BIRCH: Zhang, Ramakrishnan and Livny, 1996).

A clustering feature sums up a group of points by their number, their sum and the sum of their squared
norms. Two features add up to that of both groups, so trees over parts of the data can be merged by
inserting the leaf entries of one into another.
"""

from __future__ import annotations

import numpy as np

BRANCHING = 100


class _Node:
    """Up to ``size`` entries, each a feature; inner nodes hold a child for each entry."""

    def __init__(self, size: int, dims: int, leaf: bool) -> None:
        self.count = 0
        self.n = np.zeros(size + 1)
        self.sums = np.zeros((size + 1, dims))
        self.squares = np.zeros(size + 1)
        self.children: list[_Node] | None = None if leaf else []
        self.first: list = []

    def nearest(self, centre: np.ndarray) -> int:
        gaps = self.sums[: self.count] / self.n[: self.count, None] - centre
        return int(np.argmin((gaps * gaps).sum(axis=1)))

    def append(self, n: float, sums: np.ndarray, squares: float, child: _Node | None, first) -> None:
        k = self.count
        self.n[k], self.sums[k], self.squares[k] = n, sums, squares
        if self.children is not None:
            self.children.append(child)
        self.first.append(first)
        self.count += 1

    def total(self) -> tuple[float, np.ndarray, float]:
        return self.n[: self.count].sum(), self.sums[: self.count].sum(axis=0), self.squares[: self.count].sum()


class FeatureTree:
    """A height-balanced tree whose leaf entries have at most radius ``threshold``."""

    def __init__(self, dims: int, threshold: float, branching: int = BRANCHING) -> None:
        self.dims, self.limit, self.branching = dims, threshold * threshold + 1e-12, branching
        self.root = _Node(branching, dims, leaf=True)

    def insert(self, n: float, sums: np.ndarray, squares: float, first) -> None:
        """Add a point or a group; ``first`` is a name, of which each entry keeps the smallest."""
        halves = self._insert(self.root, n, sums, squares, first)
        if halves:
            self.root = _Node(self.branching, self.dims, leaf=False)
            for half in halves:
                self.root.append(*half.total(), half, None)

    def _insert(self, node: _Node, n: float, sums: np.ndarray, squares: float, first) -> tuple[_Node, _Node] | None:
        if node.count:
            k = node.nearest(sums / n)
            if node.children is not None:
                halves = self._insert(node.children[k], n, sums, squares, first)
                if not halves:
                    node.n[k] += n
                    node.sums[k] += sums
                    node.squares[k] += squares
                    return None
                node.n[k], node.sums[k], node.squares[k] = halves[0].total()
                node.children[k] = halves[0]
                node.append(*halves[1].total(), halves[1], None)
                return self._split(node) if node.count > self.branching else None
            new_n, new_sums, new_squares = node.n[k] + n, node.sums[k] + sums, node.squares[k] + squares
            if new_squares / new_n - float(new_sums @ new_sums) / (new_n * new_n) <= self.limit:
                node.n[k], node.sums[k], node.squares[k] = new_n, new_sums, new_squares
                node.first[k] = min(node.first[k], first)
                return None
        node.append(n, sums, squares, None, first)
        return self._split(node) if node.count > self.branching else None

    def _split(self, node: _Node) -> tuple[_Node, _Node]:
        """Deal the entries of a full node to two, around the pair that lies farthest apart."""
        centres = node.sums / node.n[:, None]
        norms = (centres * centres).sum(axis=1)
        gaps = norms[:, None] + norms[None, :] - 2 * centres @ centres.T
        a, b = np.unravel_index(int(np.argmax(gaps)), gaps.shape)
        halves = tuple(_Node(self.branching, self.dims, node.children is None) for _ in range(2))
        for k in range(node.count):
            side = int(k != a and (k == b or gaps[k, b] < gaps[k, a]))
            halves[side].append(node.n[k], node.sums[k], node.squares[k], node.children[k] if node.children is not None else None, node.first[k])
        return halves

    def clusters(self) -> list[tuple[float, np.ndarray, float, object]]:
        """Number, sum, sum of squares and smallest name of every leaf entry."""
        out, nodes = [], [self.root]
        while nodes:
            node = nodes.pop()
            if node.children is not None:
                nodes.extend(node.children)
            else:
                out += [(node.n[k], node.sums[k], node.squares[k], node.first[k]) for k in range(node.count)]
        return out

    def height(self) -> int:
        levels, node = 1, self.root
        while node.children is not None:
            node, levels = node.children[0], levels + 1
        return levels
