"""Vector distances: a fast low-precision candidate filter, and exact distances for the pairs that pass it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MANHATTAN = "manhattan"
EUCLIDEAN = "euclidean"
CHEBYSHEV = "chebyshev"
METRICS = (MANHATTAN, EUCLIDEAN, CHEBYSHEV)
# Euclidean distance over the components present in both vectors, rescaled to the full dimensionality.
PARTIAL_EUCLIDEAN = "partial_euclidean"

# Distances are compared at this precision so that floating-point summation order cannot affect tie-breaking.
DECIMALS = 9
TIE_TOLERANCE = 2 * 10.0**-DECIMALS

# Approximate pairwise distances, their scale factor, and their maximum absolute error.
_ApproxDistances = tuple[np.ndarray, float, np.ndarray | float]
_DIFFS_PER_BATCH = 1 << 16
# Above this many dimensions, lower bounds summed per axis prune too few candidates.
MAX_NARROW_DIMENSIONS = 40
# More intervals per axis tighten the Manhattan lower bound but make its matrix product more expensive.
_INTERVALS_PER_AXIS = 2
# If more than this fraction of pairs pass that bound, approximating their distances is cheaper than computing them exactly.
_FILTER_PASS_FRACTION = 1 / 16


def compute_exact_distances(
    metric: str, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the distance between corresponding rows of ``left`` and ``right``, or NaN where it is undefined."""
    diffs = np.abs(left - right)
    if metric == MANHATTAN:
        return diffs.sum(axis=1)
    if metric == CHEBYSHEV:
        return diffs.max(axis=1)
    if metric == EUCLIDEAN:
        return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    shared_dims = np.count_nonzero(~np.isnan(diffs), axis=1)
    return np.sqrt(
        diffs.shape[1]
        / np.where(shared_dims, shared_dims, np.nan)
        * np.nansum(diffs * diffs, axis=1)
    )


def extent_of(columns: np.ndarray) -> tuple[float, float]:
    """Return the maximum L1 norm and maximum squared L2 norm of the vectors, used to bound rounding errors."""
    return (
        np.nansum(np.abs(columns), axis=0).max(),
        np.nansum(np.square(columns, dtype=float), axis=0).max(),
    )


def screen(
    metric: str,
    queries: np.ndarray,
    columns: np.ndarray,
    extent: tuple[float, float],
    radius: np.ndarray,
    k: int,
    choice: tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]] | None = None,
    by_bound: bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, point) index pairs that may be within the row's ``radius`` and in its query's local top ``k``.

    ``queries`` has one vector per row and ``columns`` one per column, as float32 relative to a nearby origin.
    Thresholds are widened by the worst-case rounding error, so no true neighbour is ever filtered out.
    ``choice`` gives the query index of each radius and a function returning the allowed-point mask for given rows,
    so several rows can reuse one query's distances.
    If ``by_bound`` is set and every radius is finite, Manhattan distances are first filtered by a lower bound.
    """
    power = 2 if metric in (EUCLIDEAN, PARTIAL_EUCLIDEAN) else 1
    magnitude = np.einsum(
        "ij->i", np.fmax(np.square(queries) if power == 2 else np.abs(queries), 0)
    )
    has_infinite_radius = np.isinf(radius).any()
    use_lower_bound = (
        metric == MANHATTAN
        and by_bound
        and not has_infinite_radius
        and len(columns) <= MAX_NARROW_DIMENSIONS
    )
    distance_fn = (
        _compute_squared_distances
        if power == 2
        else _compute_manhattan_lower_bounds if use_lower_bound else _axis_wise
    )
    approx, scale, max_error = distance_fn(
        metric, queries, columns, magnitude + extent[power - 1]
    )
    query_idx = choice[0] if choice else np.arange(len(queries))
    max_error = (np.zeros(len(queries)) + max_error)[query_idx]

    def compute_thresholds() -> np.ndarray:
        return (((radius + TIE_TOLERANCE) ** power + max_error) / scale).astype(
            np.float32
        )

    # Comparisons are negated so that NaNs from overflow, which compare false, fall through to the exact distance.
    rows = np.flatnonzero(~(approx.min(axis=1)[query_idx] > compute_thresholds()))
    if not len(rows):
        return rows, rows
    approx, radius, max_error = approx[query_idx[rows]], radius[rows], max_error[rows]
    if choice:
        approx = np.where(allowed := choice[1](rows), approx, np.float32(np.inf))
    if approx.shape[1] > k and has_infinite_radius:
        kth_distance = np.partition(approx, k - 1, axis=1)[:, k - 1]
        radius = np.fmin(
            radius, (kth_distance.astype(float) * scale + max_error) ** (1 / power)
        )
    within_threshold = ~(approx > compute_thresholds()[:, None])
    candidates = np.flatnonzero(
        within_threshold & allowed if choice else within_threshold
    )
    if use_lower_bound and len(
        candidates
    ) > _FILTER_PASS_FRACTION * within_threshold.size + _DIFFS_PER_BATCH // len(
        columns
    ):
        remaining_choice = (
            (np.arange(len(rows)), allowed.__getitem__) if choice else None
        )
        row_idx, point_idx = screen(
            metric,
            queries[query_idx[rows]],
            columns,
            extent,
            radius,
            k,
            remaining_choice,
            by_bound=False,
        )
    else:
        row_idx, point_idx = np.divmod(candidates, approx.shape[1])
    return rows[row_idx], point_idx


def _compute_squared_distances(
    metric: str, queries: np.ndarray, columns: np.ndarray, magnitude: np.ndarray
) -> _ApproxDistances:
    """Approximate squared Euclidean distances using matrix products."""
    num_dims = len(columns)
    max_error = magnitude * (2 * (num_dims + 4) * np.finfo(np.float32).eps)
    if metric == EUCLIDEAN:
        left = np.ones((len(queries), num_dims + 2), np.float32)
        right = np.ones((num_dims + 2, len(columns.T)), np.float32)
        left[:, :num_dims], left[:, -1] = -2 * queries, np.einsum(
            "ij,ij->i", queries, queries
        )
        right[:num_dims], right[-2] = columns, np.einsum("ij,ij->j", columns, columns)
        return left @ right, 1.0, max_error
    query_mask = (~np.isnan(queries)).astype(np.float32)
    point_mask = (~np.isnan(columns)).astype(np.float32)
    queries = np.where(query_mask, queries, 0)
    columns = np.where(point_mask, columns, 0)
    approx = np.hstack([queries**2, query_mask, -2 * queries]) @ np.vstack(
        [point_mask, columns**2, columns]
    )
    approx /= query_mask @ point_mask
    return approx, num_dims, max_error * num_dims


def _compute_manhattan_lower_bounds(
    metric: str, queries: np.ndarray, columns: np.ndarray, magnitude: np.ndarray
) -> _ApproxDistances:
    """Compute lower bounds on Manhattan distances using a matrix product.

    Each axis is split into intervals. Within an interval, the absolute difference between a point and a query is at
    least their difference taken with either sign. The sign is chosen per query, and is correct for all points unless
    the query lies inside the interval.
    """
    edges = np.sort(columns, axis=1).T[
        np.arange(_INTERVALS_PER_AXIS + 1)
        * (len(columns.T) - 1)
        // _INTERVALS_PER_AXIS,
        :,
        None,
    ]
    low = edges[:-1]
    high = edges[1:]
    query_columns = np.ascontiguousarray(queries.T)
    left, right = (
        np.ones((low.size + 1, len(matrix.T)), np.float32)
        for matrix in (query_columns, columns)
    )
    signs = left[:-1].reshape(_INTERVALS_PER_AXIS, *query_columns.shape)
    signs[:] = 1 - 2 * (query_columns > (low + high) / 2).view(np.int8)
    distance_to_box = np.abs(
        query_columns - query_columns.clip(edges[0], edges[-1])
    ).sum(axis=0)
    left[-1] = distance_to_box - np.einsum(
        "sij,sij->j", signs, query_columns.clip(low, high)
    )
    right[:-1] = columns.clip(low, high).reshape(low.size, -1)
    max_error = (magnitude + 4 * np.abs(edges).sum()) * (
        2 * (len(left) + 4) * np.finfo(np.float32).eps
    )
    return left.T @ right, 1.0, max_error


def _axis_wise(
    metric: str, queries: np.ndarray, columns: np.ndarray, magnitude: np.ndarray
) -> _ApproxDistances:
    """Approximate distances axis by axis on values quantised to int16, which has twice the SIMD throughput of float32."""
    scale = max(float(magnitude.max()), TIE_TOLERANCE) / (
        np.iinfo(np.int16).max - 2 * len(columns)
    )
    queries, columns = (
        np.rint(matrix / scale).astype(np.int16) for matrix in (queries, columns)
    )
    combine = np.add if metric == MANHATTAN else np.maximum
    approx = np.zeros((len(queries), columns.shape[1]), np.int16)
    batch_size = _DIFFS_PER_BATCH // columns.shape[1] + 1
    # A tiny buffer makes NumPy subtract in place instead of first copying both broadcast operands.
    previous_bufsize = np.setbufsize(16)
    for start in range(0, len(approx), batch_size):
        diffs = np.empty_like(batch := approx[start : start + batch_size])
        for query_values, point_values in zip(
            queries.T[:, start : start + batch_size, None], columns
        ):
            combine(
                batch,
                np.abs(np.subtract(query_values, point_values, out=diffs), out=diffs),
                out=batch,
            )
    np.setbufsize(previous_bufsize)
    return approx, scale, 1.1 * scale * (len(columns) if metric == MANHATTAN else 1)
