"""Union-find for reducing a task's links to a spanning forest: O(n) links for n duplicates, not O(n^2)."""

import numpy as np


class UnionFind:
    """Disjoint sets over the nodes 0 to `size` - 1, with vectorised batch unions."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair. `roots` then maps each node to the smallest node in its set."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
