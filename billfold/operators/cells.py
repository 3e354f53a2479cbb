"""An inverted file (IVF) index (Jegou et al., 2011) implemented as a Spark join.

Documents are assigned to the cell of their nearest centroid. Each query probes a few cells and is
compared only with their documents. Cells are packed into equal-sized shards, and a query is
shuffled to a shard once, however many of its cells it probes. To handle skew, large cells span
several shards and hot shards get several tasks, which balances load for any vector distribution.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from billfold import schemas, settings, workers
from billfold.functions.distances import (
    MAX_MATRIX_ELEMENTS,
    group_sums,
    matrix,
    nearest,
    nearest_in_regions,
    nearest_row,
    approx_distances,
    rounding_error_bounds,
)
from billfold.functions.expressions import nested_literal
from billfold.operators import clustering
from billfold.workspace import materialize

# Centroids are broadcast, so their count is capped. Past the cap, more documents mean larger cells.
MAX_CELLS = 65_536
# Split a cell when it clearly exceeds this multiple of the average cell size.
OVERSIZED_CELL_FACTOR = 3
# Approximate centroids per region. A document is compared only with the centroids of a few regions.
REGION_CENTRES = 256
REGIONS_SEARCHED = 16
# Rows are replicated to each task that needs them, so task count scales with cores, not data size.
TASKS_PER_CORE = 2
# In multiples of `settings.task_rows`: the minimum number of vectors that justifies a task, and
# the maximum number of documents that a task holds in memory.
LEAST_SHARE, LARGEST_SHARD = 1 / 16, 8

# For each probed cell: the row indices of the queries probing it, and its documents sorted by doc_id.
CellProbes = list[tuple[np.ndarray, pa.Table]]
# Compares a batch of queries with the documents in their probed cells.
CellComparison = Callable[[pa.Table, CellProbes], pa.Table]
# Maps queries, centroids and cell sizes to a boolean (query, cell) mask of the cells to probe.
ProbeSelector = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CellIndex:
    """An IVF index: documents with a `cell` column, plus each cell's centroid and document count."""

    documents: DataFrame
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(
        cls, documents: DataFrame, n_cells: int | None = None, exact=True
    ) -> "CellIndex":
        """Build the index by assigning documents to the centroids from `train_centroids`."""
        centres = train_centroids(documents, n_cells)
        assigned = materialize(file_documents(documents, centres, exact))
        return cls(assigned, centres, count_rows_per_cell(assigned, len(centres)))

    def compare(
        self,
        queries: DataFrame,
        visits: ProbeSelector,
        comparison: CellComparison,
        schema: StructType,
    ) -> DataFrame:
        """Run `comparison` between the queries and all documents in the cells `visits` selects."""
        spark = queries.sparkSession
        if not self.sizes.any():
            return spark.createDataFrame([], schema)
        workers.register_pickle_by_value()
        shared = spark.sparkContext.broadcast((self.centres, self.sizes))
        n_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        min_rows, max_rows = (
            n * settings.task_rows(spark) for n in (LEAST_SHARE, LARGEST_SHARD)
        )
        # A square grid of tasks minimizes replication (Okcan and Riedewald, 2011).
        shard_size = math.ceil(
            np.clip(self.sizes.sum() / math.isqrt(n_tasks), min_rows, max_rows)
        )

        # Give each cell a contiguous range of document positions, then split positions into shards.
        cell_ends = self.sizes.cumsum()
        cell_starts = cell_ends - self.sizes
        shard_starts = np.arange(0, cell_ends[-1], shard_size)
        cell_spans = np.searchsorted(cell_ends, shard_starts, "right"), np.searchsorted(
            cell_starts, shard_starts + shard_size
        )
        routed = materialize(
            _with_shards(queries, visits, shared, list(map(slice, *cell_spans)))
        )
        shard_queries = routed.withColumn("_shard", F.explode("_shards"))
        queries_per_shard = count_rows_per_cell(
            shard_queries.select(F.col("_shard").alias("cell")), len(shard_starts)
        )
        if not queries_per_shard.any():
            return spark.createDataFrame([], schema)
        cell_hits = count_rows_per_cell(
            routed.select(F.explode("_cells").alias("cell")), len(self.centres)
        )
        probed_cells_sql = ", ".join(map(str, np.flatnonzero(cell_hits)))
        position = _lookup_by_position(cell_starts, "cell") + F.pmod(
            F.xxhash64("doc_id"), _lookup_by_position(self.sizes, "cell")
        )
        documents = self.documents.filter(f"cell IN ({probed_cells_sql})")
        documents = documents.withColumn("_shard", (position / shard_size).cast("int"))

        tasks_per_shard = (
            np.rint(
                queries_per_shard / max(queries_per_shard.sum() / n_tasks, min_rows)
            )
            .astype(int)
            .clip(1)
        )
        first_task = _lookup_by_position(
            tasks_per_shard.cumsum() - tasks_per_shard, "_shard"
        )
        n_shard_tasks = _lookup_by_position(tasks_per_shard, "_shard")
        replicated_documents = documents.select(
            F.explode(F.sequence(first_task, first_task + n_shard_tasks - 1)).alias(
                "task"
            ),
            F.struct(*self.documents.columns).alias("document"),
        )
        salted_queries = shard_queries.select(
            (first_task + F.pmod(F.xxhash64("question_id"), n_shard_tasks)).alias(
                "task"
            ),
            F.struct(*queries.columns).alias("query"),
        )
        return (
            replicated_documents.unionByName(salted_queries, allowMissingColumns=True)
            .repartitionById(int(tasks_per_shard.sum()), F.col("task").cast("int"))
            .sortWithinPartitions(
                *map(F.asc_nulls_last, ["document.cell", "document.doc_id"])
            )
            .mapInArrow(partial(_compare_in_shard, visits, shared, comparison), schema)
        )


def _lookup_by_position(values: np.ndarray, index_column: str) -> Column:
    return nested_literal(values.tolist(), "array<bigint>")[F.col(index_column)]


def _iter_probe_batches(
    queries: pa.RecordBatch, visits: ProbeSelector, shared: Broadcast
) -> Iterator[np.ndarray]:
    """Yield the probe mask for each successive batch of queries. Empty cells are never probed."""
    centres, sizes = shared.value
    non_empty = sizes > 0
    batch_size = max(1, MAX_MATRIX_ELEMENTS // len(sizes))
    centres = centres[non_empty]
    sizes = sizes[non_empty]
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        probe_mask = np.zeros((len(batch), len(non_empty)), bool)
        probe_mask[:, non_empty] = visits(batch, centres, sizes)
        yield probe_mask


def _with_shards(
    queries: DataFrame,
    visits: ProbeSelector,
    shared: Broadcast,
    shard_cells: list[slice],
) -> DataFrame:
    """Add the `_shards` each query probes, and the `_cells` it is first in its partition to probe."""

    def mask_to_index_lists(mask: np.ndarray) -> pa.Array:
        offsets = np.r_[0, mask.sum(axis=1).cumsum()].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen = np.ones(len(shared.value[0]), bool)
        for batch in filter(len, batches):
            shards, cells = [], []
            for probe_mask in _iter_probe_batches(batch, visits, shared):
                shard_masks = [probe_mask[:, span].any(axis=1) for span in shard_cells]
                new_cells = np.flatnonzero(unseen & probe_mask.any(axis=0))
                is_first = np.zeros_like(probe_mask)
                (
                    is_first[probe_mask[:, new_cells].argmax(axis=0), new_cells],
                    unseen[new_cells],
                ) = (True, False)
                shards.append(mask_to_index_lists(np.column_stack(shard_masks)))
                cells.append(mask_to_index_lists(is_first))
            with_shards = batch.append_column("_shards", pa.concat_arrays(shards))
            yield with_shards.append_column("_cells", pa.concat_arrays(cells))

    int_array_type = ArrayType(schemas.INT)
    schema = schemas.schema(
        queries.schema, _shards=int_array_type, _cells=int_array_type
    )
    return queries.mapInArrow(route_queries, schema)


def _compare_in_shard(
    visits: ProbeSelector,
    shared: Broadcast,
    comparison: CellComparison,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer the shard's documents, which sort first, then stream query batches against them."""

    def extract_struct(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(batch[column].drop_null())

    document_batches = []
    for last_batch in batches:
        document_batches.append(extract_struct(last_batch, "document"))
        if last_batch["document"].null_count:
            break
    else:
        return
    documents = pa.Table.from_batches(document_batches)
    cells, *bounds = np.unique(
        documents["cell"].to_numpy(), return_index=True, return_counts=True
    )
    cell_tables = list(map(documents.slice, *bounds))

    for queries in filter(
        len, (extract_struct(batch, "query") for batch in chain([last_batch], batches))
    ):
        # Recompute the probes, since shuffled probe lists would quickly grow larger than the vectors.
        probe_mask = np.vstack(
            [mask[:, cells] for mask in _iter_probe_batches(queries, visits, shared)]
        )
        cell_probes = [
            (np.flatnonzero(mask), table)
            for mask, table in zip(probe_mask.T, cell_tables)
            if mask.any()
        ]
        if cell_probes:
            yield from comparison(pa.table(queries), cell_probes).to_batches()


def count_rows_per_cell(df: DataFrame, n_cells: int) -> np.ndarray:
    """Return an array of row counts indexed by `cell`."""
    counts = df.groupBy("cell").count().toArrow()
    sizes = np.zeros(n_cells, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def make_probe_selector(n_probes: int, min_documents: int) -> ProbeSelector:
    """Return a selector for the `n_probes` nearest cells, plus any needed to reach `min_documents`."""

    def select_probes(
        queries: pa.RecordBatch, centres: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        vectors = matrix(queries)
        kth = min(n_probes, len(centres)) - 1
        [(_, distances)] = approx_distances(vectors, centres)
        thresholds = np.partition(distances, kth, axis=1)[
            :, kth
        ] + 2 * rounding_error_bounds(vectors, centres)
        probe_mask = distances <= thresholds[:, None]

        # Rank cells exactly only for queries with near ties or too few candidate documents.
        rerank_rows = np.flatnonzero(
            (probe_mask.sum(axis=1) > n_probes) | (probe_mask @ sizes < min_documents)
        )
        cells, _ = nearest(vectors[rerank_rows], centres, max(n_probes, min_documents))
        n_preceding_docs = sizes[cells].cumsum(axis=1) - sizes[cells]
        should_probe = (np.arange(cells.shape[1]) < n_probes) | (
            n_preceding_docs < min_documents
        )
        probe_mask[rerank_rows] = False
        probe_mask[rerank_rows[:, None], cells] = should_probe
        return probe_mask

    return select_probes


def cells_in_reach(
    queries: pa.RecordBatch, centres: np.ndarray, _: np.ndarray
) -> np.ndarray:
    """Select every cell that could contain a document within the squared distance `reach`.

    A cell lies beyond the bisecting hyperplane between its centroid and the query's nearest
    centroid. If that hyperplane is outside the search radius, so is every document in the cell.
    """
    vectors = matrix(queries)
    radii = np.sqrt(queries["reach"].to_numpy())
    margins = 4 * rounding_error_bounds(vectors, centres)[:, None]
    [(_, distances)] = approx_distances(vectors, centres)
    [(_, centroid_distances)] = approx_distances(
        centres[distances.argmin(axis=1)], centres
    )
    excess = distances - distances.min(axis=1, keepdims=True) - margins
    return excess <= 2 * radii[:, None] * np.sqrt(centroid_distances + margins)


def train_centroids(
    documents: DataFrame,
    n_cells: int | None = None,
    sample_size: int = clustering.SEED_SAMPLE_SIZE,
) -> np.ndarray:
    """Train about `n_cells` centroids; by default, the square root of the distinct vector count.

    Centroids are initialized from `sample_size` random vectors, which follow the data distribution,
    and then refined on all documents. Raises ValueError unless `n_cells` is from 1 to MAX_CELLS.
    """
    if n_cells is not None and not 0 < n_cells <= MAX_CELLS:
        raise ValueError(
            f"The number of cells must be from 1 to {MAX_CELLS}, not {n_cells}"
        )
    n_distinct = clustering.approx_count_distinct_vectors(documents)
    if not n_distinct:
        return clustering.EMPTY_CENTROIDS
    n_cells = n_cells or min(math.isqrt(n_distinct), MAX_CELLS)
    sample = clustering.sample_distinct_vectors(
        documents, n_distinct, max(n_cells, sample_size)
    )
    seeds = sample[:n_cells]
    if len(sample) > n_cells:
        seeds = clustering.refine_centroids(sample, seeds, max_steps=5)
    refined = clustering.run_lloyd_iteration(
        documents, seeds, choose=make_hierarchical_assigner(seeds)
    )
    return _split_oversized_cells(refined.means, sample)


def file_documents(
    documents: DataFrame, centres: np.ndarray, exact: bool = False
) -> DataFrame:
    """Assign each document a `cell` using `make_hierarchical_assigner`.

    If `exact` is set, use the true nearest centroid instead, as `cells_in_reach` requires.
    """
    assigner = (
        nearest_row
        if exact or not len(centres)
        else make_hierarchical_assigner(centres)
    )
    assigned = clustering.assign_cells(
        documents, clustering.Clustering(centres, centres), assigner
    )
    return assigned.drop("distance")


def make_hierarchical_assigner(
    centres: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a two-level nearest-centroid search whose cost barely grows with the centroid count."""
    n_regions = math.ceil(len(centres) / REGION_CENTRES)
    # Seeding from round-robin group means gives more balanced regions than individual centroids do.
    initial_regions = np.arange(len(centres)) % n_regions
    seeds = (
        group_sums(centres, initial_regions, n_regions)
        / np.bincount(initial_regions)[:, None]
    )
    region_centroids = clustering.refine_centroids(centres, seeds)
    _, regions = np.unique(nearest_row(centres, region_centroids), return_inverse=True)
    return partial(nearest_in_regions, regions=regions, n_searched=REGIONS_SEARCHED)


def _split_oversized_cells(
    centres: np.ndarray, sample: np.ndarray, max_iterations: int = 3
) -> np.ndarray:
    """Replace the centroid of each oversized cell with several of its sampled vectors.

    K-means can leave a dense cluster with one centroid, forcing an all-pairs comparison within it.
    """
    avg_cell_size = len(sample) // len(centres)
    for _ in range(max_iterations):
        cells = nearest_row(sample, centres)
        is_oversized = np.bincount(
            cells, minlength=len(centres)
        ) > OVERSIZED_CELL_FACTOR * (avg_cell_size + 2)
        if not is_oversized.any():
            break
        centres = np.vstack(
            [centres[~is_oversized], sample[is_oversized[cells]][::avg_cell_size]]
        )
    return centres
