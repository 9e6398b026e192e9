"""Thinning links inside a task, so that a group of n near copies gives n - 1 links and not all pairs."""

import numpy as np


class Forest:
    """Keeps those of the given links that join what was not yet connected."""

    def __init__(self, size: int):
        self._root = np.arange(size)
        self.a: list[int] = []
        self.b: list[int] = []

    def _find(self, i: int) -> int:
        root = self._root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            while not np.array_equal(up := self._root[self._root], self._root):
                self._root = up
            apart = self._root[a] != self._root[b]
            a, b = a[apart], b[apart]
            # After a slice is joined, most of the remaining links are within one tree.
            for i, j in zip(a[:1000].tolist(), b[:1000].tolist(), strict=True):
                x, y = self._find(i), self._find(j)
                if x != y:
                    self._root[max(x, y)] = min(x, y)
                    self.a.append(i)
                    self.b.append(j)
            a, b = a[1000:], b[1000:]
