"""Nearest-neighbour search between a table of questions and a table of documents.

Distances are squared Euclidean, with ties broken by ascending doc_id. Rows without a valid
`embedding` are excluded. Each question_id must be unique.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billfold import schemas, settings, workers
from billfold.functions.distances import (
    exact_distances,
    matrix,
    nearest,
    nearest_by_partition,
    approx_distances,
    rounding_error_bounds,
)
from billfold.functions.vectors import (
    DIMENSIONS,
    is_valid_embedding,
    get_embedding_model,
    require_same_model,
)
from billfold.operators.cells import (
    CellIndex,
    CellProbes,
    ProbeSelector,
    cells_in_reach,
    make_probe_selector,
)
from billfold.operators.skew import hash_fraction
from billfold.workspace import materialize

TOP_K = 5
TARGET_RECALL = 0.97
# Number of questions searched exactly to calibrate the probe count for approximate search.
CALIBRATION_SAMPLE_SIZE = 256

# A search strategy: (questions, vectors, k, carry, dimensions) -> hits.
Search = Callable[..., DataFrame]
# Compares a block of queries with a block of documents.
Comparison = Callable[[pa.Table, pa.Table], pa.Table]

log = logging.getLogger(__name__)


def nearest_documents(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = TOP_K,
    carry: Sequence[str] = (),
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the exact `k` nearest documents: question_id, rank, doc_id, distance and `carry` columns.

    Small question sets are broadcast, so the documents are scanned once without a shuffle.
    For larger sets, the nearest cell gives each question an upper bound on distance, and only
    cells within that bound are searched.
    """
    queries, documents = prepare_search_inputs(questions, vectors, carry, dimensions)
    compare_fn, schema = _make_top_k_comparison(queries, documents, k)
    local_queries = _collect_if_broadcastable(queries)
    if local_queries is not None:
        hits = _broadcast_compare(
            local_queries, documents, compare_fn, schema, partial(_keep_top_k_hits, k)
        )
        return rank_candidates(hits, k)

    index = CellIndex.build(limit_duplicate_vectors(documents, k))
    distance_bounds = (
        _search_probed_cells(queries, index, make_probe_selector(1, k), k, schema)
        .groupBy("question_id")
        .agg(F.max("distance").alias("reach"))
    )
    bounded_queries = queries.join(distance_bounds, "question_id")
    return _search_probed_cells(bounded_queries, index, cells_in_reach, k, schema)


def nearest_documents_approx(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = TOP_K,
    carry: Sequence[str] = (),
    dimensions: int = DIMENSIONS,
    cells: int | None = None,
    probes: int | None = None,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the approximate `k` nearest documents, with the same schema as `nearest_documents`.

    Intended for large tables. Partitions the documents into `cells` cells for `search_cells`.
    """
    _, documents = prepare_search_inputs(questions, vectors, carry, dimensions)
    index = CellIndex.build(limit_duplicate_vectors(documents, k), cells, exact=False)
    return search_cells(questions, index, k, carry, dimensions, probes, recall)


def search_cells(
    questions: DataFrame,
    index: CellIndex,
    k: int = TOP_K,
    carry: Sequence[str] = (),
    dimensions: int = DIMENSIONS,
    probes: int | None = None,
    recall: float = TARGET_RECALL,
    sample_size: int = CALIBRATION_SAMPLE_SIZE,
) -> DataFrame:
    """Return the `k` nearest documents, reading only each question's `probes` nearest cells.

    By default, `probes` is the smallest count that achieves the target `recall` on a sample of
    `sample_size` questions. This calibration does scan all documents.
    """
    queries, _ = prepare_search_inputs(questions, index.documents, carry, dimensions)
    documents = index.documents.select("doc_id", *carry, "embedding")
    probes = probes or calibrate_probes(queries, index, k, recall, sample_size) or 1
    _, schema = _make_top_k_comparison(queries, documents, k)
    return _search_probed_cells(
        queries, index, make_probe_selector(probes, k), k, schema
    )


def find_similar_documents(vectors: DataFrame, k: int = TOP_K, **options) -> DataFrame:
    """Find each document's `k` nearest neighbours, excluding itself, with `nearest_documents_approx`."""
    questions = vectors.select(F.col("doc_id").alias("question_id"), "embedding")
    hits = nearest_documents_approx(questions, vectors, k + 1, **options)
    neighbours = hits.filter(F.col("question_id") != F.col("doc_id")).drop("rank")
    return rank_candidates(neighbours, k).toDF(
        "doc_id", "rank", "neighbour_id", "distance"
    )


def compute_target_rank(
    questions: DataFrame, vectors: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return (question_id, wanted_rank): the rank of target document `wanted_id` at distance `reach`.

    Counts higher-ranked documents instead of sorting, so a rank of millions costs no more than one.
    """
    queries = questions.select("question_id", "embedding", "wanted_id", "reach")
    documents = vectors.filter(is_valid_embedding(dimensions=dimensions)).select(
        "doc_id", "embedding"
    )
    schema = schemas.schema(queries.select("question_id").schema, n_ahead=schemas.LONG)
    local_queries = _collect_if_broadcastable(queries)
    if local_queries is not None:
        counts = _broadcast_compare(
            local_queries, documents, _count_higher_ranked, schema, _sum_counts
        )
    else:
        index = CellIndex.build(documents)
        counts = index.compare(
            queries, cells_in_reach, _count_higher_ranked_in_cells, schema
        )
    return counts.groupBy("question_id").agg(
        (F.sum("n_ahead") + 1).alias("wanted_rank")
    )


def prepare_search_inputs(
    questions: DataFrame, vectors: DataFrame, carry: Sequence[str], dimensions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the questions and documents with valid embeddings. Both must use the same model."""
    require_same_model(get_embedding_model(questions), get_embedding_model(vectors))
    is_valid = is_valid_embedding(dimensions=dimensions)
    return (
        questions.filter(is_valid).select("question_id", "embedding"),
        vectors.filter(is_valid).select("doc_id", *carry, "embedding"),
    )


def _collect_if_broadcastable(queries: DataFrame) -> pa.Table | None:
    """Collect the queries to the driver, or return None if they exceed the broadcast limit."""
    max_queries = settings.get_max_broadcast_queries(queries.sparkSession)
    head = queries.limit(max_queries + 1).toArrow()
    return head if len(head) <= max_queries else None


def _broadcast_compare(
    queries: pa.Table,
    documents: DataFrame,
    compare_fn: Comparison,
    schema: StructType,
    reduce_fn: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Compare broadcast queries in one document scan. `reduce_fn` bounds each task's running result."""
    broadcast_queries = documents.sparkSession.sparkContext.broadcast(queries)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = []
        for batch in batches:
            if len(batch) and len(broadcast_queries.value):
                batch_result = compare_fn(broadcast_queries.value, pa.table(batch))
                acc = [
                    (
                        reduce_fn(pa.concat_tables([*acc, batch_result]))
                        if acc
                        else batch_result
                    )
                ]
        for result in acc:
            yield from result.to_batches()

    workers.register_pickle_by_value()
    return documents.mapInArrow(scan_partition, schema)


def _keep_top_k_hits(k: int, hits: pa.Table) -> pa.Table:
    hits = hits.sort_by(
        [(name, "ascending") for name in ("question_id", "distance", "doc_id")]
    )
    query_idx = (
        hits["question_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return hits.filter(np.arange(len(hits)) - np.searchsorted(query_idx, query_idx) < k)


def _sum_counts(counts: pa.Table) -> pa.Table:
    totals = counts.group_by("question_id", use_threads=False).aggregate(
        [("n_ahead", "sum")]
    )
    return totals.rename_columns(counts.column_names)


def limit_duplicate_vectors(documents: DataFrame, k: int) -> DataFrame:
    """Keep the first `k` documents per distinct embedding, since the rest can never rank in the top `k`."""
    embedding_window = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy(
        "doc_id"
    )
    numbered = documents.withColumn("_copy", F.row_number().over(embedding_window))
    return materialize(numbered.filter(F.col("_copy") <= k).drop("_copy"))


def _make_top_k_comparison(
    queries: DataFrame, documents: DataFrame, k: int
) -> tuple[Comparison, StructType]:
    """Return a function that finds each query's top `k` hits in a block, and its output schema."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    metadata_schema = documents.drop("embedding").schema
    metadata_cols = metadata_schema.names

    def compare_blocks(query_block: pa.Table, document_block: pa.Table) -> pa.Table:
        sorted_docs = document_block.sort_by("doc_id")
        doc_idx, distances = nearest(matrix(query_block), matrix(sorted_docs), k)
        question_ids = query_block["question_id"].take(
            np.arange(len(doc_idx)).repeat(doc_idx.shape[1])
        )
        hits = (
            sorted_docs.select(metadata_cols)
            .take(doc_idx.ravel())
            .append_column("question_id", question_ids)
        )
        return hits.append_column("distance", pa.array(distances.ravel()))

    question_id_schema = queries.select("question_id").schema
    return (
        compare_blocks,
        schemas.schema(
            metadata_schema, question_id_schema, distance=schemas.DOUBLE
        ).toNullable(),
    )


def _search_probed_cells(
    queries: DataFrame,
    index: CellIndex,
    probe_selector: ProbeSelector,
    k: int,
    schema: StructType,
) -> DataFrame:
    """Return ranked hits from the probed cells. Each shard emits only its top `k` hits per query."""
    metadata_cols = schema.names[:-2]

    def compare_cells(query_block: pa.Table, meetings: CellProbes) -> pa.Table:
        n_hits = min(k, sum(len(block) for _, block in meetings))
        partitions = ((indices, matrix(block)) for indices, block in meetings)
        cell_hits = []
        for cell_idx, query_idx, doc_idx, distances in nearest_by_partition(
            matrix(query_block), partitions, n_hits
        ):
            metadata = meetings[cell_idx][1].select(metadata_cols).take(doc_idx)
            cell_hits.append(
                pa.table([*metadata.columns, query_idx, distances], schema.names)
            )
        hits = _keep_top_k_hits(k, pa.concat_tables(cell_hits))
        question_ids = query_block["question_id"].take(hits["question_id"])
        return hits.set_column(len(metadata_cols), "question_id", question_ids)

    # Tasks have no extra hits to prune, so repartition explicitly to skip the pre-shuffle sort.
    return rank_candidates(
        index.compare(queries, probe_selector, compare_cells, schema).repartition(
            "question_id"
        ),
        k,
    )


def _count_higher_ranked_in_cells(queries: pa.Table, meetings: CellProbes) -> pa.Table:
    counts = np.zeros(len(queries), np.int64)
    for query_idx, documents in meetings:
        counts[query_idx] += _count_higher_ranked(queries.take(query_idx), documents)[
            "n_ahead"
        ].to_numpy()
    return pa.table({"question_id": queries["question_id"], "n_ahead": counts})


def _count_higher_ranked(queries: pa.Table, documents: pa.Table) -> pa.Table:
    query_matrix = matrix(queries)
    doc_matrix = matrix(documents)
    target_dist = queries["reach"].to_numpy()
    error_bounds = rounding_error_bounds(query_matrix, doc_matrix)
    counts = np.zeros(len(query_matrix), np.int64)
    for chunk, distances in approx_distances(query_matrix, doc_matrix):
        distances -= target_dist[chunk, None]
        counts[chunk] = (distances < -error_bounds[chunk, None]).sum(axis=1)
        query_idx, doc_idx = np.nonzero(np.abs(distances) <= error_bounds[chunk, None])
        query_idx += chunk.start
        exact = exact_distances(query_matrix, doc_matrix, query_idx, doc_idx)
        has_lower_id = pc.less(
            documents["doc_id"].take(doc_idx), queries["wanted_id"].take(query_idx)
        )
        ranks_higher = (exact < target_dist[query_idx]) | (
            exact == target_dist[query_idx]
        ) & has_lower_id.to_numpy()
        np.add.at(counts, query_idx[ranks_higher], 1)
    return pa.table({"question_id": queries["question_id"], "n_ahead": counts})


def rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each question's `k` nearest candidates with a `rank` column."""
    # Spark limits each task to its top `k` rows per question before the shuffle.
    rank_window = Window.partitionBy("question_id").orderBy("distance", "doc_id")
    leading_cols = ["question_id", "rank", "doc_id", "distance"]
    return (
        candidates.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select(
            *leading_cols,
            *[name for name in candidates.columns if name not in leading_cols],
        )
    )


def calibrate_probes(
    queries: DataFrame,
    index: CellIndex,
    k: int,
    recall: float,
    sample_size=CALIBRATION_SAMPLE_SIZE,
) -> int | None:
    """Estimate how many nearest cells each query must probe to achieve the target `recall`.

    Runs an exact search on `sample_size` queries, and returns None if they have no hits.
    """
    sample = queries.orderBy(hash_fraction("question_id")).limit(sample_size).toArrow()
    documents = index.documents.select("doc_id", "cell", "embedding")
    compare_fn, schema = _make_top_k_comparison(queries, documents, k)
    candidates = _broadcast_compare(
        sample, documents, compare_fn, schema, partial(_keep_top_k_hits, k)
    )
    ground_truth = rank_candidates(candidates, k).toArrow()
    if not len(ground_truth):
        return None
    query_matrix = matrix(sample)[
        pc.index_in(ground_truth["question_id"], sample["question_id"]).to_numpy()
    ]
    cells = ground_truth["cell"].to_numpy()[:, None]
    required_probes = [
        (distances <= np.take_along_axis(distances, cells[chunk], axis=1)).sum(axis=1)
        for chunk, distances in approx_distances(query_matrix, index.centres)
    ]
    probes = int(np.quantile(np.concatenate(required_probes), recall, method="higher"))
    log.info("Each question is to visit %d of %d cells", probes, len(index.centres))
    return probes
