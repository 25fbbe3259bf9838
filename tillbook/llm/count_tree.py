"""Packed R-tree over count vectors, for joins by set overlap.

A set's members are hashed into groups and its group counts are a point.
Two sets share at most the sum of the smaller counts of each group.  A node
keeps the largest counts below it, so the same sum bounds what any two sets
below two nodes share.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LEAF = 16
FANOUT = 8
STEP_BYTES = 8 << 20   # of the counts compared in one array step


class Forest:
    """Union-find over positions; ``labels`` are the roots as of the last refresh."""

    def __init__(self, n: int):
        self.parent = np.arange(n)
        self.labels = self.parent

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return int(x)

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)

    def refresh(self) -> np.ndarray:
        """The root of every position."""
        roots = self.parent
        while not np.array_equal(above := roots[roots], roots):
            roots = above
        self.parent, self.labels = roots.copy(), roots
        return roots


def link_overlapping(counts: np.ndarray, part: np.ndarray, guest: np.ndarray, num: int, den: int,
                     verify: Callable[[int, int], bool] | None = None) -> Forest:
    """Union-find of the sets linked by Jaccard similarity ``num / den`` or more.

    ``counts`` holds one row of group counts for each set.  Sets of equal
    ``part`` are not compared (negative: compared with all), nor are two
    guests.  ``verify`` decides each pair that survives the bound; without it
    the bound alone links.  Sets and whole subtrees that are already
    connected are skipped, so a group of near-copies costs little more than
    its number of sets.
    """
    sizes = counts.sum(1, dtype=np.int64)
    order = np.lexsort((*counts.T[:4], sizes))
    join = _LeafJoin(counts[order], sizes[order], part[order], guest[order], order, num, den, verify)
    levels = [(join.points, join.sizes)]
    width = LEAF
    while len(levels[-1][0]) > 1:
        top, low = levels[-1]
        cuts = np.arange(0, len(top), width)
        levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts)))
        width = FANOUT
    if len(levels) == 1:
        return join.forest
    # similar sets are mostly neighbours, so these are joined first
    leaf = np.arange(len(levels[1][0]))
    join.run(np.stack([leaf, leaf], 1))
    join.run(np.stack([leaf[:-1], leaf[1:]], 1))
    pairs = np.zeros((1, 2), np.int64)
    for depth in range(len(levels) - 1, 1, -1):
        boxes, low = levels[depth - 1]
        step = np.arange(FANOUT)
        left = (pairs[:, 0, None, None] * FANOUT + step[:, None] + 0 * step).reshape(-1)
        right = (pairs[:, 1, None, None] * FANOUT + step + 0 * step[:, None]).reshape(-1)
        keep = (left <= right) & (right < len(boxes))
        left, right = left[keep], right[keep]
        keep = ~join.connected(left, right, LEAF * FANOUT ** (depth - 2))
        left, right = left[keep], right[keep]
        found = [np.zeros((0, 2), np.int64)]
        rows = max(STEP_BYTES // (4 * counts.shape[1]), 1)
        for at in range(0, len(left), rows):
            a, b = left[at:at + rows], right[at:at + rows]
            shared = np.minimum(boxes[a], boxes[b]).sum(1)
            ok = (num + den) * shared >= num * (low[a] + low[b])
            found.append(np.stack([a[ok], b[ok]], 1))
        pairs = np.concatenate(found)
    join.run(pairs[pairs[:, 1] > pairs[:, 0] + 1])
    return join.forest


class _LeafJoin:
    """Compares the sets of pairs of leaves, many pairs in one array step."""

    def __init__(self, points, sizes, part, guest, order, num, den, verify):
        self.points, self.sizes, self.part, self.guest, self.order = points, sizes, part, guest, order
        self.num, self.den, self.verify = num, den, verify
        self.forest = Forest(len(order))

    def connected(self, left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        """Whether all sets below two nodes of ``width`` sets are in one component."""
        labels = self.forest.refresh()[self.order]
        cuts = np.arange(0, len(labels), width)
        low, high = np.minimum.reduceat(labels, cuts), np.maximum.reduceat(labels, cuts)
        return (low[left] == high[left]) & (low[right] == high[right]) & (low[left] == low[right])

    def run(self, pairs: np.ndarray) -> None:
        rows = max(STEP_BYTES // (4 * LEAF * LEAF * self.points.shape[1]), 1)
        while len(pairs):
            pairs = pairs[~self.connected(pairs[:, 0], pairs[:, 1], LEAF)]
            for at in range(0, min(len(pairs), 64 * rows), rows):
                self._compare(pairs[at:at + rows])
            pairs = pairs[64 * rows:]

    def _compare(self, pairs: np.ndarray) -> None:
        n = len(self.sizes)
        left, right = (pairs[:, k, None] * LEAF + np.arange(LEAF) for k in (0, 1))
        a, b = np.minimum(left, n - 1), np.minimum(right, n - 1)
        shared = np.minimum(self.points[a][:, :, None], self.points[b][:, None]).sum(3, dtype=np.int64)
        ok = (self.num + self.den) * shared >= self.num * (self.sizes[a][:, :, None] + self.sizes[b][:, None])
        ok &= (left[:, :, None] < right[:, None]) & (right[:, None] < n)
        part = self.part[a][:, :, None]
        ok &= (part < 0) | (part != self.part[b][:, None])
        ok &= ~(self.guest[a][:, :, None] & self.guest[b][:, None])
        forest = self.forest
        for p, i, j in np.argwhere(ok).tolist():
            x, y = int(self.order[left[p, i]]), int(self.order[right[p, j]])
            if forest.root(x) != forest.root(y) and (self.verify is None or self.verify(x, y)):
                forest.join(x, y)
