"""Build and maintain the persisted retrieval index."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold import schemas
from billfold.functions.distances import to_list_array, matrix
from billfold.functions.vectors import is_valid_embedding
from billfold.models.embedders import Embedder, resolve_offline_embedder
from billfold.operators.cells import CellIndex, count_rows_per_cell
from billfold.operators.clustering import EMPTY_CENTROIDS, assign_cells, train_kmeans
from billfold.operators.corpus import (
    CITY,
    CUSTOMER,
    build_corpus,
    assign_sequential_ids,
    summary_documents,
)
from billfold.operators.increments import filter_new_rows
from billfold.operators.inference import embed_text
from billfold.operators.summaries import build_city_and_customer_summaries
from billfold.sources import vector_store as stored
from billfold.sources.buckets import BucketedTable
from billfold.sources.csv_files import read_summary_csv, write_csv
from billfold.sources.filesystem import join
from billfold.sources.versioned import VersionedTable
from billfold.workspace import materialize

log = logging.getLogger(__name__)


def build_index(
    invoices: DataFrame,
    index: str,
    embedder: Embedder | None = None,
    refresh: bool = False,
) -> int:
    """Index the summaries of `invoices` under ids such as 'city:Pune'; see `index_documents`."""
    return index_documents(
        build_corpus(*build_city_and_customer_summaries(invoices)),
        index,
        embedder,
        refresh,
    )


def publish_summaries(invoices: DataFrame, folder: str) -> tuple[str, str]:
    """Write the city and customer summaries as CSV under `folder` and return their paths."""
    paths = join(folder, CITY), join(folder, CUSTOMER)
    for summary, path in zip(build_city_and_customer_summaries(invoices), paths):
        write_csv(summary, path)
    return paths


def index_summary_files(
    spark: SparkSession,
    cities_path: str,
    customers_path: str,
    index: str,
    embedder: Embedder | None = None,
    refresh: bool = False,
    positional: bool = False,
) -> int:
    """Index the city and customer summaries from CSV files or folders; see `index_documents`.

    `positional` assigns sequential ids (doc_0, doc_1, ...), which only suits static summaries.
    """
    corpus = build_corpus(
        read_summary_csv(spark, cities_path, CITY),
        read_summary_csv(spark, customers_path, CUSTOMER),
    )
    if positional:
        corpus = assign_sequential_ids(materialize(corpus))
    return index_documents(corpus, index, embedder, refresh)


def index_documents(
    documents: DataFrame,
    index: str,
    embedder: Embedder | None = None,
    refresh: bool = False,
) -> int:
    """Embed and append documents with new ids, and return the total number indexed.

    `refresh` embeds all documents and overwrites the index, which is required to change models.
    Otherwise, raises ValueError if the index maps the same ids to other cities or customers.
    """
    table = stored.open_vector_store(documents.sparkSession, index)
    if refresh or not table.exists():
        table.replace(stored.to_store_schema(embed_text(documents, embedder)))
    else:
        documents = materialize(documents)
        existing = table.read()
        _require_consistent_ids(documents, existing)
        table.append(
            stored.to_store_schema(
                embed_text(filter_new_rows(documents, existing, "doc_id"), embedder)
            )
        )
    return _log_index_size(documents.sparkSession, index)


def refresh_index(
    invoices: DataFrame, index: str, embedder: Embedder | None = None
) -> DataFrame:
    """Sync the index with the summaries of `invoices`, embedding only new and changed documents.

    Returns the `action` for each doc_id: insert, update, delete or keep. The embedder must match
    the index's model. An index of external vectors has no known model, so it is re-embedded once.
    """
    table = stored.open_vector_store(invoices.sparkSession, index)
    model = table.model()
    embedder = embedder or resolve_offline_embedder(model)
    existing = table.read().select("doc_id", F.struct("text").alias("stored"))
    action = (
        F.when(F.col("stored").isNull(), "insert")
        .when(F.col("text").isNull(), "delete")
        .when(F.col("stored.text") == F.col("text"), "keep")
        .otherwise("update")
    )
    joined = summary_documents(invoices).join(existing, "doc_id", "full")
    actions = materialize(joined.withColumn("action", action).drop("stored"))
    if model:
        upserts = embed_text(actions.filter("action IN ('insert', 'update')"), embedder)
        table.upsert(
            stored.to_store_schema(upserts), deletes=actions.filter("action = 'delete'")
        )
    else:
        table.replace(
            stored.to_store_schema(
                embed_text(actions.filter("action != 'delete'"), embedder)
            )
        )
    return actions.select("doc_id", "action")


def is_valid_offer() -> Column:
    return F.col("doc_id").isNotNull() & is_valid_embedding()


def rejected_offers_table(spark: SparkSession, path: str) -> BucketedTable:
    return BucketedTable(spark, path, schemas.VECTOR_OFFERS, bucket_by="offer_id")


def quarantine_offers(offers: DataFrame, path: str) -> None:
    """Append offers with a null doc_id or invalid embedding to `path`, deduplicated by offer_id."""
    table = rejected_offers_table(offers.sparkSession, path)
    invalid_offers = offers.filter(~is_valid_offer()).dropDuplicates(["offer_id"])
    table.append(
        filter_new_rows(invalid_offers, table.read_near(invalid_offers), "offer_id")
    )


def deduplicate_offers(offers: DataFrame, newest: bool) -> DataFrame:
    """Return the earliest or latest valid offer for each doc_id, breaking ties by offer_id."""
    agg_fn = F.max_by if newest else F.min_by
    selected_offer = agg_fn(
        F.struct(*offers.columns), F.struct("embedded_at", "offer_id")
    )
    return (
        offers.filter(is_valid_offer())
        .groupBy("doc_id")
        .agg(selected_offer.alias("o"))
        .select("o.*")
    )


def append_offers(offers: DataFrame, index: str, quarantine_path: str) -> int:
    """Append the earliest valid offer for each new doc_id and return the total number indexed."""
    quarantine_offers(offers, quarantine_path)
    stored.append_vectors(deduplicate_offers(offers, newest=False), index)
    return _log_index_size(offers.sparkSession, index)


def write_cell_index(vectors: DataFrame, output: str, n_cells: int = 16) -> DataFrame:
    """Cluster valid vectors and write `cell_centres` and `cell_vectors` (partitioned by cell)."""
    spark = vectors.sparkSession
    centroids_table, vectors_table = _cell_tables(spark, output)
    valid_vectors = vectors.filter(is_valid_embedding()).select(*schemas.VECTORS.names)
    clustering = train_kmeans(valid_vectors, n_cells)
    cell_ids = np.arange(len(clustering.means), dtype=np.int32)
    centroids = pa.table({"cell": cell_ids, "centre": to_list_array(clustering.means)})
    vectors_table.replace(assign_cells(valid_vectors, clustering))
    centroids_table.replace(spark.createDataFrame(centroids))
    return vectors_table.read()


def read_cell_index(spark: SparkSession, output: str) -> CellIndex:
    """Read the index written by `write_cell_index`, for approximate search with `search_cells`."""
    centroids_table, vectors_table = _cell_tables(spark, output)
    stored_centroids = centroids_table.read().toArrow().sort_by("cell")
    cell_vectors = vectors_table.read()
    centroids = (
        matrix(stored_centroids, "centre") if len(stored_centroids) else EMPTY_CENTROIDS
    )
    return CellIndex(
        cell_vectors, centroids, count_rows_per_cell(cell_vectors, len(centroids))
    )


def _cell_tables(
    spark: SparkSession, output: str
) -> tuple[VersionedTable, VersionedTable]:
    return (
        VersionedTable(spark, join(output, "cell_centres"), schemas.CELL_CENTRES),
        VersionedTable(
            spark,
            join(output, "cell_vectors"),
            schemas.CELL_VECTORS,
            partition_by=["cell"],
        ),
    )


def _require_consistent_ids(documents: DataFrame, existing: DataFrame) -> None:
    """Raise ValueError if `documents` conflicts with the index's one-to-one id-entity mapping."""
    incoming_ids, existing_ids = (
        df.select("doc_id", F.struct("kind", "entity_key").alias("entity"))
        for df in (documents, existing)
    )
    new_mappings = incoming_ids.subtract(existing_ids)
    for conflicts in new_mappings.join(
        existing_ids, "doc_id", "left_semi"
    ), new_mappings.join(existing_ids, "entity", "left_semi"):
        for row in conflicts.take(1):
            raise ValueError(
                f"{row.doc_id} for {row.entity.entity_key} does not fit the ids in the index; "
                "build it anew with refresh"
            )


def _log_index_size(spark: SparkSession, index: str) -> int:
    size = stored.count_vectors(stored.read_vectors(spark, index)).first().n_indexed
    log.info("The index at %s holds %d documents", index, size)
    return size
