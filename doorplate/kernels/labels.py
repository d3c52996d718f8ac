"""Connected-component labelling for graphs and map tiles that fit in memory."""

import numpy as np
import pyarrow as pa

# Tile cells are encoded as x * STRIDE + y, with x and y less than STRIDE - 1.
STRIDE = 1024
_FORWARD_NEIGHBOURS = (1, STRIDE - 1, STRIDE, STRIDE + 1)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest id in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
        src, dst = labels[src], labels[dst]
    return labels


def label_nodes(edges: pa.Table) -> pa.Table:
    """Map each ``node`` in a ``src``/``dst`` edge list to its ``component`` representative."""
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    labels = label_components(len(nodes), *np.split(endpoints.indices.to_numpy(), 2))
    return pa.table({"node": nodes, "component": nodes.take(labels)})


def label_tiles(tiles: pa.Array) -> pa.Array:
    """Label each cell with the lowest cell id in its 8-connected component within the tile."""
    sizes = tiles.value_lengths().to_numpy()
    cells = (
        np.repeat(np.arange(len(tiles)) * STRIDE**2, sizes) + tiles.flatten().to_numpy()
    )
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    neighbours = unique_cells[:, None] + np.array(_FORWARD_NEIGHBOURS)
    neighbour_idx = np.searchsorted(unique_cells, neighbours).clip(
        max=len(unique_cells) - 1
    )
    is_match = unique_cells[neighbour_idx] == neighbours
    labels = label_components(
        len(unique_cells), is_match.nonzero()[0], neighbour_idx[is_match]
    )
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()), unique_cells[labels[inverse]] % STRIDE**2
    )
