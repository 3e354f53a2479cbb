"""Distance computations on batches of vectors within a Spark task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Maximum number of elements in a temporary matrix.
MAX_MATRIX_ELEMENTS = 1 << 21
# Conservative bound on the relative rounding error of distances computed by matrix multiplication.
MATMUL_ERROR_BOUND = 1e-11


def matrix(rows: pa.Table | pa.RecordBatch, column: str = "embedding") -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix with one vector per row."""
    vectors = rows.column(column)
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def approx_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice of `left` with its approximate (matmul) squared distances to `right`."""
    right_norms = squared_norms(right)
    scaled = -2 * right.T
    batch_size = max(1, MAX_MATRIX_ELEMENTS // len(right))
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        distances = left[batch] @ scaled
        distances += right_norms
        distances += squared_norms(left[batch])[:, None]
        yield batch, distances


def rounding_error_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the absolute error bound of the approximate distances for each row of `left`."""
    return MATMUL_ERROR_BOUND * (squared_norms(left) + squared_norms(right).max())


def exact_distances(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute squared distances for the given row pairs. Equal pairs give bit-identical results."""
    distances = np.zeros(len(left_rows))
    batch_size = max(1, MAX_MATRIX_ELEMENTS // left.shape[1])
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        diffs = left[left_rows[batch]] - right[right_rows[batch]]
        distances[batch] = np.cumsum(diffs * diffs, axis=1)[:, -1]
    return distances


def nearest(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the `k` nearest neighbors in `right` for each row of `left`.

    Returns row indices and exact squared distances, each with one column per rank. Ties are
    broken by the lowest row index.
    """
    k = min(k, len(right))
    rows = np.zeros((len(left), k), np.int64)
    distances = np.zeros((len(left), k))
    error_bounds = rounding_error_bounds(left, right)
    for batch, approx in approx_distances(left, right):
        kth = (
            approx.min(axis=1)
            if k == 1
            else np.partition(approx, k - 1, axis=1)[:, k - 1]
        )
        query_idx, candidates = np.nonzero(
            approx <= (kth + 2 * error_bounds[batch])[:, None]
        )
        exact = exact_distances(left[batch], right, query_idx, candidates)
        order = np.lexsort((exact, query_idx))
        top_k = order[
            np.searchsorted(query_idx, np.arange(len(approx)))[:, None] + np.arange(k)
        ]
        rows[batch], distances[batch] = candidates[top_k], exact[top_k]
    return rows, distances


def nearest_by_partition(
    left: np.ndarray, partitions: Iterable[tuple[np.ndarray, np.ndarray]], k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Like `nearest`, over partitions given as (row indices of `left`, vectors to search).

    Yields (partition index, rows of `left`, rows of the partition, exact squared distances). A row
    of `left` has more than `k` matches only if partitions tie for its k-th neighbor.
    """
    best = np.full((len(left), k), np.inf)
    matches = []
    for partition_id, (query_rows, right) in enumerate(partitions):
        queries = left[query_rows]
        last_rank = min(k, len(right)) - 1
        error_bounds = rounding_error_bounds(queries, right)
        radii = best[query_rows, -1] + error_bounds
        block_starts = np.arange(0, len(right), max(len(right) // (3 * k), 1))
        for batch, approx in approx_distances(queries, right):
            # The k-th smallest block minimum bounds the k-th distance and is cheaper to compute.
            minima = np.sort(np.minimum.reduceat(approx, block_starts, axis=1), axis=1)
            thresholds = np.minimum(
                radii[batch], minima[:, last_rank] + 2 * error_bounds[batch]
            )
            active = np.flatnonzero(minima[:, 0] <= thresholds)
            flat_idx = np.flatnonzero(approx[active] <= thresholds[active, None])
            query_idx, candidates = np.divmod(flat_idx, len(right))
            left_rows = query_rows[batch][active]
            exact = exact_distances(left, right, left_rows[query_idx], candidates)
            ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            top_k = np.lexsort((exact, query_idx))[ranks < k]
            matches.append(
                (
                    partition_id,
                    left_rows[query_idx[top_k]],
                    candidates[top_k],
                    exact[top_k],
                )
            )

            new_distances = np.full((len(left_rows), k), np.inf)
            new_distances[query_idx[top_k], ranks[ranks < k]] = exact[top_k]
            best[left_rows] = np.sort(
                np.hstack([best[left_rows], new_distances]), axis=1
            )[:, :k]
    for partition_id, left_rows, right_rows, distances in matches:
        in_top_k = distances <= best[left_rows, -1]
        yield partition_id, left_rows[in_top_k], right_rows[in_top_k], distances[
            in_top_k
        ]


def nearest_row(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of the nearest row of `right` for each row of `left`."""
    return nearest(left, right, 1)[0][:, 0]


def nearest_in_regions(
    left: np.ndarray, right: np.ndarray, regions: np.ndarray, n_searched: int
) -> np.ndarray:
    """Like `nearest_row`, but probe only the `n_searched` regions with the nearest centroids.

    `regions` holds the region ID of each row of `right`. IDs must be contiguous and start at 0.
    """
    sizes = np.bincount(regions)
    probes, _ = nearest(
        left, group_sums(right, regions, len(sizes)) / sizes[:, None], n_searched
    )
    rows = np.zeros_like(probes)
    distances = np.zeros(probes.shape)
    for region in np.unique(probes):
        probe_idx = np.nonzero(probes == region)
        members = np.flatnonzero(regions == region)
        best_rows, best_distances = nearest(left[probe_idx[0]], right[members], 1)
        rows[probe_idx], distances[probe_idx] = (
            members[best_rows[:, 0]],
            best_distances[:, 0],
        )
    return np.where(
        distances == distances.min(axis=1, keepdims=True), rows, len(right)
    ).min(axis=1)


def group_sums(vectors: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the vectors in each group."""
    return np.stack(
        [np.bincount(groups, component, n_groups) for component in vectors.T], axis=1
    )


def to_list_array(vectors: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, vectors.ravel(), mask=mask)
