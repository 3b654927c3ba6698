"""A balanced k-d tree for low-dimensional points."""

import math

import numpy as np


class KdTree:
    """Splits points at the median of their widest dimension until it has at least ``n_leaves`` leaves.

    Attributes:
        lows, highs: The bounding box of each leaf. Together the boxes cover the whole space.
    """

    def __init__(self, points: np.ndarray, n_leaves: float):
        self._depth = min(
            math.ceil(math.log2(max(n_leaves, 1))), len(points).bit_length() - 1
        )
        self.lows = np.full((1, points.shape[1]), -np.inf)
        self.highs = -self.lows
        nodes, split_dims, split_values = [points], [], []
        for _ in range(self._depth):
            self.lows, self.highs = self.lows.repeat(2, axis=0), self.highs.repeat(
                2, axis=0
            )
            parents, nodes = nodes, []
            for node in parents:
                split_dim = np.ptp(node, axis=0).argmax()
                mid = len(node) // 2
                node = node[np.argpartition(node[:, split_dim], mid)]
                split_dims.append(split_dim)
                split_values.append(node[mid, split_dim])
                self.highs[len(nodes), split_dim] = self.lows[
                    len(nodes) + 1, split_dim
                ] = split_values[-1]
                nodes += [node[:mid], node[mid:]]
        self._dimensions = np.array(split_dims, np.int64)
        self._cuts = np.array(split_values)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for _ in range(self._depth):
            nodes = (
                2 * nodes
                + 1
                + (points[rows, self._dimensions[nodes]] >= self._cuts[nodes])
            )
        return nodes - len(self._cuts)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        squared_distances = np.zeros((len(points), len(self.lows)))
        for values, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            squared_distances += (values - values.clip(lows, highs)) ** 2
        return squared_distances
