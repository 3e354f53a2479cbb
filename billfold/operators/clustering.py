"""K-means clustering over the vectors in the `embedding` column.

MLlib's KMeans initialization depends on how the input is partitioned. Here it depends only on
the vectors themselves, so the same rows produce the same cells. Convergence is measured by the
fraction of points reassigned to another cell, which is what matters for a search index.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold import schemas, workers
from billfold.functions.distances import (
    exact_distances,
    group_sums,
    to_list_array,
    matrix,
    nearest,
    nearest_row,
    approx_distances,
)
from billfold.operators.skew import hash_fraction

# Number of vectors sampled to initialize the centroids. All rows are then used to refine them.
SEED_SAMPLE_SIZE = 2048
EMPTY_CENTROIDS = np.zeros((0, 0))


class Clustering(NamedTuple):
    """A fitted model. Points map to the nearest row of `centres`; `means` holds the cell means."""

    centres: np.ndarray
    means: np.ndarray


class IterationStats(NamedTuple):
    """Cell means, cell sizes and the fraction of points reassigned in one Lloyd iteration."""

    means: np.ndarray
    sizes: np.ndarray
    share_moved: float


def approx_count_distinct_vectors(points: DataFrame) -> int:
    """Return the approximate number of distinct vectors."""
    return points.agg(F.approx_count_distinct(F.xxhash64("embedding"))).first()[0]


def sample_distinct_vectors(
    points: DataFrame, n_distinct: int, size: int
) -> np.ndarray:
    """Deterministically sample up to `size` distinct vectors, regardless of partitioning."""
    sampled = (
        points.select("embedding")
        .filter(hash_fraction("embedding") < 2 * size / n_distinct)
        .distinct()
    )
    return matrix(sampled.orderBy(hash_fraction("embedding")).limit(size).toArrow())


def init_centroids(sample: np.ndarray, k: int, attempts: int) -> np.ndarray:
    """Return up to `k` initial centroids from the best of `attempts` k-means++ runs."""
    if k >= len(sample):
        return sample
    rng = np.random.default_rng(0)
    candidates = [
        refine_centroids(sample, _kmeans_plus_plus(sample, k, rng))
        for _ in range(attempts)
    ]
    return min(candidates, key=lambda centroids: nearest(sample, centroids, 1)[1].sum())


def train_kmeans(
    points: DataFrame,
    k: int,
    tolerance=0.03,
    max_iter=50,
    attempts=4,
    sample_size=SEED_SAMPLE_SIZE,
) -> Clustering:
    """Initialize on a sample and iterate until the reassigned fraction is at most `tolerance`."""
    n_distinct = approx_count_distinct_vectors(points)
    if not n_distinct:
        return Clustering(EMPTY_CENTROIDS, EMPTY_CENTROIDS)
    sample = sample_distinct_vectors(points, n_distinct, max(k, sample_size))
    centroids = init_centroids(sample, k, attempts)
    stats = run_lloyd_iteration(points, centroids)
    for _ in range(max_iter):
        # Reseed empty cells with the sample vectors farthest from their nearest cell mean.
        next_centroids = stats.means.copy()
        is_empty = stats.sizes == 0
        farthest_indices = np.argsort(-nearest(sample, stats.means, 1)[1][:, 0])
        next_centroids[is_empty] = sample[farthest_indices[: is_empty.sum()]]
        next_stats = run_lloyd_iteration(points, next_centroids, earlier=centroids)
        if next_stats.share_moved <= tolerance and not is_empty.any():
            return Clustering(centroids, stats.means)
        centroids, stats = next_centroids, next_stats
    logging.getLogger(__name__).warning(
        "The cells have not settled in %d passes", max_iter
    )
    return Clustering(centroids, stats.means)


def run_lloyd_iteration(
    points: DataFrame,
    centroids: np.ndarray,
    earlier: np.ndarray | None = None,
    choose=nearest_row,
) -> IterationStats:
    """Assign points to their nearest centroid and count reassignments relative to `earlier`.

    Each task pre-aggregates its points, so at most one row per cell and task is shuffled.
    """
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(
        (centroids, earlier)
    )
    shape = len(centroids), centroids.shape[1] + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = broadcast_centroids.value
        sums = np.zeros(shape)
        for vectors in map(matrix, filter(len, batches)):
            cells = choose(vectors, current)
            reassigned = cells != (
                cells if previous is None else nearest_row(vectors, previous)
            )
            sums += group_sums(
                np.c_[np.ones(len(cells)), reassigned, vectors], cells, len(current)
            )
        nonempty_cells = np.flatnonzero(sums[:, 0])
        yield pa.record_batch(
            {"cell": nonempty_cells, "sums": to_list_array(sums[nonempty_cells])}
        )

    workers.register_pickle_by_value()
    elementwise_sum = F.array(
        *[F.expr(f"sum(sums[{position}])") for position in range(shape[1])]
    )
    partial_sums = points.select("embedding").mapInArrow(
        aggregate_partition, "cell long, sums array<double>"
    )
    totals = partial_sums.groupBy("cell").agg(elementwise_sum.alias("sums")).toArrow()
    sums = np.zeros(shape)
    sums[totals["cell"].to_numpy()] = matrix(totals, "sums")
    sizes, reassigned, vector_sums = np.hsplit(sums, [1, 2])
    means = np.where(sizes > 0, vector_sums / np.maximum(sizes, 1), centroids)
    return IterationStats(means, sizes[:, 0], reassigned.sum() / sizes.sum())


def assign_cells(
    points: DataFrame, clustering: Clustering, choose=nearest_row
) -> DataFrame:
    """Add each point's `cell` and its squared `distance` to that cell's mean."""
    broadcast_clustering = points.sparkSession.sparkContext.broadcast(tuple(clustering))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, means = broadcast_clustering.value
        for batch in filter(len, batches):
            vectors = matrix(batch)
            cells = choose(vectors, centroids)
            # Round off floating-point noise in the means, which depends on summation order.
            distances = exact_distances(
                vectors, means, np.arange(len(cells)), cells
            ).round(9)
            with_cell = batch.append_column("cell", pa.array(cells, pa.int32()))
            yield with_cell.append_column("distance", pa.array(distances))

    workers.register_pickle_by_value()
    schema = schemas.schema(points.schema, cell=schemas.INT, distance=schemas.DOUBLE)
    return points.mapInArrow(assign_batches, schema)


def refine_centroids(
    sample: np.ndarray, centroids: np.ndarray, max_steps: int = 15
) -> np.ndarray:
    """Run Lloyd iterations on the sample, stopping on convergence or before a cell is emptied."""
    cells = nearest_row(sample, centroids)
    for _ in range(max_steps):
        sizes = np.bincount(cells, minlength=len(centroids))[:, None]
        means = group_sums(sample, cells, len(centroids)) / np.maximum(sizes, 1)
        cells = nearest_row(sample, means)
        if np.array_equal(means, centroids) or len(np.unique(cells)) < len(centroids):
            break
        centroids = means
    return centroids


def _kmeans_plus_plus(
    sample: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select `k` centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centroids = []
    min_distances = np.full(len(sample), np.inf)
    for _ in range(k):
        weights = (
            min_distances / min_distances.sum()
            if centroids and min_distances.any()
            else None
        )
        candidates = sample[rng.choice(len(sample), size=4, p=weights)]
        [(_, distances)] = approx_distances(candidates, sample)
        candidate_min_distances = np.minimum(min_distances, distances.clip(min=0))
        best_index = candidate_min_distances.sum(axis=1).argmin()
        centroids.append(candidates[best_index])
        min_distances = candidate_min_distances[best_index]
    return np.array(centroids)
