"""Planar geometry kernels for a municipality's points, pre-aggregated by Spark."""

import numpy as np
import pyarrow as pa

_RELATIVE_TOLERANCE = 1e-4
_ABSOLUTE_TOLERANCE = 1e-10
_MAX_ITERATIONS = 10_000


def _weiszfeld(points: np.ndarray, weights: np.ndarray) -> tuple[complex, float]:
    """Return the geometric median of complex points and a lower bound on the minimum mean distance.

    The Weiszfeld update divides by zero at a data point and converges slowly near one, so the
    nearest point's term is excluded and handled exactly. The bound comes from the dual problem.
    """
    median, mean = 0j, weights @ points
    for _ in range(_MAX_ITERATIONS):
        offsets = points - median
        distances = np.abs(offsets)
        nearest = distances.argmin()
        inv_dist_weights = weights / np.maximum(distances, 1e-18)
        inv_dist_weights[nearest] = 0
        neg_gradient = inv_dist_weights @ offsets
        cost = weights @ distances
        nearest_weight = weights[nearest]
        if distances[nearest] > 0:
            residual = (
                neg_gradient + nearest_weight * offsets[nearest] / distances[nearest]
            )
        else:
            residual = neg_gradient * (
                1 - nearest_weight / max(abs(neg_gradient), nearest_weight)
            )
        lower_bound = (cost - (residual.conjugate() * (mean - median)).real) / (
            1 + abs(residual)
        )
        if cost - lower_bound <= _RELATIVE_TOLERANCE * cost + _ABSOLUTE_TOLERANCE:
            break
        inv_dist_sum = inv_dist_weights.sum()
        direction = neg_gradient - inv_dist_sum * offsets[nearest]
        median = points[nearest]
        if abs(direction) > nearest_weight:
            median += direction * (1 - nearest_weight / abs(direction)) / inv_dist_sum
    return median, lower_bound


def geometric_median(cells: pa.Table) -> pa.Table:
    """Compute the geometric median from cell ``weight``, centroid ``dx``/``dy`` and ``variance``.

    Returns one row with the median in ``dx`` and ``dy``. ``cost`` is an upper bound on its mean
    distance to the underlying points, and ``least_cost`` is a lower bound on the mean distance
    from any position. Other columns are copied from the first row.
    """
    summary_cols = ["weight", "dx", "dy", "variance"]
    counts, dx, dy, variance = (cells[name].to_numpy() for name in summary_cols)
    points = dx + 1j * dy
    weights = counts / counts.sum()
    median, lower_bound = _weiszfeld(points, weights)
    cost = weights @ np.sqrt(np.abs(points - median) ** 2 + variance)
    result = cells.drop_columns(summary_cols).slice(0, 1)
    output_values = {
        "dx": median.real,
        "dy": median.imag,
        "cost": cost,
        "least_cost": lower_bound,
    }
    for name, value in output_values.items():
        result = result.append_column(name, pa.array([value], pa.float64()))
    return result


def _half_hull(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Build half of a convex hull with Andrew's monotone chain, keeping only left turns."""
    hull: list[tuple[int, int]] = []
    for x, y in points:
        while len(hull) > 1:
            (x0, y0), (x1, y1) = hull[-2:]
            if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                break
            hull.pop()
        hull.append((x, y))
    return hull


def convex_rings(shapes: pa.Array) -> pa.Array:
    """Return a closed, anticlockwise convex hull for each list of grid columns (x, low, high)."""
    rings = []
    for columns in shapes.to_pylist():
        bottom = sorted((c["x"] + side, c["low"]) for c in columns for side in (0, 1))
        top = sorted((c["x"] + side, c["high"] + 1) for c in columns for side in (0, 1))
        ring = _half_hull(bottom) + _half_hull(top[::-1])
        rings.append([*ring, ring[0]])
    return pa.array(rings, pa.list_(pa.struct([("x", pa.int64()), ("y", pa.int64())])))
