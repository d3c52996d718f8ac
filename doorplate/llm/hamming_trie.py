"""Hamming distance self-join of 64-bit fingerprints, vectorized over many small binary tries."""

from collections.abc import Iterator

import numpy as np

from doorplate.kernels.labels import label_components

_PAIRS_PER_STEP = 1 << 16


class HammingTries:
    """Path-compressed tries, one per segment of sorted, distinct values delimited by ``offsets``.

    Leaves come first in the node arrays. For each node, ``bits`` holds the value of one descendant
    leaf, and ``settled`` is a mask of the bits on which all its leaves agree. Nodes share a
    ``group`` label once all their leaves are known to be in the same connected component.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.leaves = n_leaves = len(values)
        # Node n_leaves + i is the lowest common ancestor of leaves i and i + 1.
        self.bits = np.concatenate([values, values])
        self.height = np.zeros(2 * n_leaves, np.uint8)
        self.height[n_leaves:-1] = _bit_length(values[:-1] ^ values[1:])
        self.height[n_leaves + offsets[1:] - 1] = 0
        self.settled = np.full(2 * n_leaves, ~np.uint64(0))
        self.children = np.zeros((2, 2 * n_leaves), np.int64)
        self.group = np.arange(2 * n_leaves)
        self._levels = [
            np.flatnonzero(self.height == height) for height in range(1, 65)
        ]

        first = np.tile(np.arange(n_leaves), 2)
        last = np.tile(np.arange(n_leaves), 2)
        ending_at = np.arange(n_leaves)
        starting_at = np.arange(n_leaves)
        for nodes in self._levels:
            left = ending_at[nodes - n_leaves]
            right = starting_at[nodes - n_leaves + 1]
            self.children[:, nodes] = left, right
            matching_bits = ~(self.bits[left] ^ self.bits[right])
            self.settled[nodes] = (
                self.settled[left] & self.settled[right] & matching_bits
            )
            first[nodes], last[nodes] = first[left], last[right]
            starting_at[first[nodes]] = ending_at[last[nodes]] = nodes

    def connect(self, pairs: np.ndarray) -> None:
        """Merge the components of the given leaf pairs, so the search can skip connected nodes."""
        leaf_labels = self.group[: self.leaves]
        leaf_labels[:] = label_components(self.leaves, *leaf_labels[pairs])[leaf_labels]
        for nodes in self._levels:
            left, right = self.group[self.children[:, nodes]]
            self.group[nodes] = np.where(left == right, left, nodes)

    def close_leaves(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield batches of each trie's unconnected leaf pairs at most ``max_distance`` bits apart.

        The two children of every node are traversed together, always expanding the taller one. Each
        step fixes more bits, and a pair is pruned once too many of the fixed bits differ.
        """
        stack = [self.children[:, np.concatenate(self._levels[::-1])]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_STEP:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            left, right = pairs
            fixed_mask = self.settled[left] & self.settled[right]
            differing_bits = (self.bits[left] ^ self.bits[right]) & fixed_mask
            is_unconnected = self.group[left] != self.group[right]
            pairs = pairs[
                :, is_unconnected & (np.bitwise_count(differing_bits) <= max_distance)
            ]
            pairs = np.where(
                self.height[pairs[0]] < self.height[pairs[1]], pairs[::-1], pairs
            )
            is_leaf_pair = pairs[0] < self.leaves
            yield pairs[:, is_leaf_pair]
            taller, shorter = pairs[:, ~is_leaf_pair]
            if len(taller):
                stack.append(
                    np.stack([self.children[:, taller].ravel(), np.tile(shorter, 2)])
                )


def find_spanning_edges(
    values: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return at most one edge per value, preserving the connected components of all close pairs."""
    tries = HammingTries(values, offsets)
    edge_buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for pairs in tries.close_leaves(max_distance):
        edge_buffer.append(pairs)
        if (n_buffered := n_buffered + pairs.shape[1]) > len(values) // 8:
            tries.connect(np.hstack(edge_buffer))
            edge_buffer, n_buffered = edge_buffer[:1], 0
    tries.connect(np.hstack(edge_buffer))
    non_roots = np.flatnonzero(tries.group[: len(values)] != np.arange(len(values)))
    return values[np.stack([tries.group[non_roots], non_roots])]


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return np.bitwise_count(values)
