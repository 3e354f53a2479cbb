"""Approximate nearest-neighbour search over a persisted, incrementally updated cell (IVF) index."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from billfold import schemas
from billfold.functions.distances import to_list_array, matrix
from billfold.functions.vectors import DIMENSIONS, get_embedding_model
from billfold.operators import search
from billfold.operators.cells import (
    CellIndex,
    count_rows_per_cell,
    file_documents,
    train_centroids,
)
from billfold.sources.filesystem import join
from billfold.sources.versioned import VersionedTable
from billfold.workspace import materialize

# Retrain the centroids once the document count has grown by more than this factor.
RETRAIN_GROWTH_FACTOR = 4

# One row per cell. The columns after `size` are index-level metadata, repeated on every row.
CELL_METADATA_SCHEMA = schemas.schema(
    schemas.CELL_CENTRES,
    size=schemas.LONG,
    probes=schemas.LONG,
    n_trained=schemas.LONG,
    settings=schemas.TEXT,
    edition=schemas.TEXT,
    filing=schemas.TEXT,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CellSearch:
    """Like `nearest_documents_approx`, but persists the cell index and probe count at `path`.

    The first call trains the centroids and calibrates how many cells a query must probe to reach
    `recall`. Later calls assign only new and changed documents. `edition` optionally identifies
    the corpus version; if it is unchanged, only the cells probed by the queries are read.
    """

    path: str
    edition: str = ""
    recall: float = search.TARGET_RECALL

    def __call__(
        self,
        questions: DataFrame,
        vectors: DataFrame,
        k: int = search.TOP_K,
        carry: Sequence[str] = (),
        dimensions: int = DIMENSIONS,
    ) -> DataFrame:
        spark = questions.sparkSession
        queries, documents = search.prepare_search_inputs(
            questions, vectors, carry, dimensions
        )
        schema = schemas.schema(documents.schema, cell=schemas.INT)
        doc_table = VersionedTable(
            spark, join(self.path, "documents"), schema, ["doc_id"], ["cell"]
        )
        metadata_table = VersionedTable(
            spark, join(self.path, "directory"), CELL_METADATA_SCHEMA
        )
        settings = repr(
            (get_embedding_model(vectors), dimensions, k, list(carry), self.recall)
        )

        cells = (
            metadata_table.read().toArrow().sort_by("cell")
            if metadata_table.exists()
            else []
        )
        stored_state = cells.slice(0, 1).to_pylist()[0] if len(cells) else {}
        # A job interrupted between its two writes leaves the metadata behind the document table.
        if (stored_state.get("settings"), stored_state.get("filing")) != (
            settings,
            _get_latest_version(doc_table),
        ):
            stored_state = {}
        if stored_state and self.edition and stored_state["edition"] == self.edition:
            index = CellIndex(
                doc_table.read(), matrix(cells, "centre"), cells["size"].to_numpy()
            )
        else:
            documents = search.limit_duplicate_vectors(documents, k)
            if (
                stored_state
                and documents.count()
                <= RETRAIN_GROWTH_FACTOR * stored_state["n_trained"]
            ):
                index = _reassign_cells(documents, doc_table, matrix(cells, "centre"))
            else:
                index = _train_index(documents, doc_table)
                stored_state = {"n_trained": int(index.sizes.sum()), "probes": None}

        probes = stored_state["probes"] or search.calibrate_probes(
            queries, index, k, self.recall
        )
        state = {"probes": probes, "settings": settings, "edition": self.edition}
        state |= {
            "n_trained": stored_state["n_trained"],
            "filing": _get_latest_version(doc_table),
        }
        if not state.items() <= stored_state.items():
            metadata_table.replace(
                spark.createDataFrame(_build_metadata_table(index, state)).coalesce(1)
            )
        return search.search_cells(questions, index, k, carry, dimensions, probes or 1)


def _get_latest_version(table: VersionedTable) -> str:
    return "".join(version.path.rpartition("/")[2] for version in table.versions()[-1:])


def _build_cell_index(doc_table: VersionedTable, centroids: np.ndarray) -> CellIndex:
    documents = doc_table.read()
    return CellIndex(
        documents, centroids, count_rows_per_cell(documents, len(centroids))
    )


def _train_index(documents: DataFrame, doc_table: VersionedTable) -> CellIndex:
    centroids = train_centroids(documents)
    log.info(
        "Filing the documents in %d new cells at %s", len(centroids), doc_table.path
    )
    doc_table.replace(file_documents(documents, centroids).hint("rebalance", "cell"))
    return _build_cell_index(doc_table, centroids)


def _reassign_cells(
    documents: DataFrame, doc_table: VersionedTable, centroids: np.ndarray
) -> CellIndex:
    content_hash = F.xxhash64(*documents.columns)
    stored = doc_table.read().select("doc_id", "cell", content_hash.alias("stored"))
    joined = documents.withColumn("current", content_hash).join(
        stored, "doc_id", "full"
    )
    changes = materialize(joined.where(~F.col("current").eqNullSafe(F.col("stored"))))
    if not changes.isEmpty():
        upserts = file_documents(
            changes.dropna(subset="current").select(documents.columns), centroids
        )
        doc_table.upsert(
            upserts.hint("rebalance", "cell"), deletes=changes.where("current IS NULL")
        )
    return _build_cell_index(doc_table, centroids)


def _build_metadata_table(index: CellIndex, state: dict) -> pa.Table:
    n_cells = len(index.sizes)
    cell_columns = {
        "cell": range(n_cells),
        "centre": to_list_array(index.centres),
        "size": index.sizes,
    }
    state_columns = {name: [value] * n_cells for name, value in state.items()}
    return pa.table(cell_columns | state_columns, to_arrow_schema(CELL_METADATA_SCHEMA))
