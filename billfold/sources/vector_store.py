"""The vector store: one row per document with its text and embedding, all from the same model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold import schemas
from billfold.functions.vectors import (
    get_embedding_model,
    require_same_model,
    with_embedding_model,
)
from billfold.operators.increments import filter_new_rows
from billfold.sources import filesystem
from billfold.sources.buckets import BucketedTable
from billfold.sources.tables import table_path


class VectorStore(BucketedTable):
    """A table that tags reads with its embedding model. Changing models requires a full replace."""

    def model(self) -> str | None:
        version_path = self._filled_version()
        return version_path and _read_model_name(self.spark, version_path)

    def append(self, df: DataFrame, label: str = "") -> None:
        super().append(self._of_own_model(df), label)

    def upsert(
        self, df: DataFrame, deletes: DataFrame | None = None, label: str = ""
    ) -> None:
        super().upsert(self._of_own_model(df), deletes, label)

    def _combine(self, *args) -> DataFrame:
        return with_embedding_model(super()._combine(*args), self.model())

    def _filled_version(self) -> str | None:
        paths = (version.path for version in reversed(self.versions()))
        return next(
            (path for path in paths if filesystem.has_data(self.spark, path)), None
        )

    def _of_own_model(self, df: DataFrame) -> DataFrame:
        if self._filled_version():
            require_same_model(get_embedding_model(df), self.model())
        return df


def open_vector_store(spark: SparkSession, path: str) -> VectorStore:
    """The store at `path`, which need not exist yet. A plain Parquet table there is refused."""
    if _is_plain_table(spark, path):
        raise ValueError(
            f"{path} is a plain Parquet table, which cannot be changed safely; "
            "copy it to a new store with create_if_absent"
        )
    return _build_store(spark, path)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from a store or from Parquet in any layout. A missing index reads as empty."""
    if not _is_plain_table(spark, path):
        return _build_store(spark, path).read()
    df = spark.read.schema(schemas.STORED_VECTORS).parquet(filesystem.escape_glob(path))
    return with_embedding_model(
        df.select(*schemas.STORED_VECTORS.names), _read_model_name(spark, path)
    )


def read_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the index_vectors table from `data_dir`."""
    return read_vectors(spark, table_path(data_dir, "index_vectors"))


def edition(spark: SparkSession, path: str) -> str:
    """Return a version token that changes with the documents at `path`. Reads only metadata."""
    if not _is_plain_table(spark, path):
        return str(
            [version.path for version in _build_store(spark, path).versions()[-1:]]
        )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(filesystem.escape_glob(path))
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def to_store_schema(vectors: DataFrame) -> DataFrame:
    """Conform `vectors` to the store schema; offer_id and embedded_at default to null."""
    missing_fields = [
        field for field in schemas.STORED_VECTORS if field.name not in vectors.columns
    ]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return vectors.withColumns(null_columns).select(*schemas.STORED_VECTORS.names)


def create_if_absent(vectors: DataFrame, path: str) -> None:
    """Create a store from `vectors`, unless one already exists."""
    store = open_vector_store(vectors.sparkSession, path)
    if not store.exists():
        store.replace(to_store_schema(vectors))


def append_vectors(vectors: DataFrame, path: str) -> None:
    """Append documents with unique ids, skipping existing ones and creating the store if needed."""
    store = open_vector_store(vectors.sparkSession, path)
    store.append(
        to_store_schema(filter_new_rows(vectors, store.read_near(vectors), "doc_id"))
    )


def count_vectors(vectors: DataFrame) -> DataFrame:
    """Return a single row with the document count as n_indexed."""
    return vectors.agg(F.count("*").alias("n_indexed"))


def _build_store(spark: SparkSession, path: str) -> VectorStore:
    return VectorStore(
        spark, path, schemas.STORED_VECTORS, ["doc_id"], bucket_by="doc_id"
    )


def _is_plain_table(spark: SparkSession, path: str) -> bool:
    return filesystem.has_data(spark, path) and not _build_store(spark, path).attempts()


def _read_model_name(spark: SparkSession, path: str) -> str | None:
    return get_embedding_model(spark.read.parquet(filesystem.escape_glob(path)))
