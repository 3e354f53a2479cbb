"""Column expressions for embeddings and helpers for tracking the embedding model.

The model name is stored in the `embedding` column's metadata, so it persists in Parquet files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 64


def is_valid_embedding(
    embedding: Column | str = "embedding", dimensions: int = DIMENSIONS
) -> Column:
    """Check whether a vector has exactly `dimensions` elements, all finite. Never null."""
    # array_contains returns null instead of false when the array contains a null.
    is_valid = (
        (F.size(embedding) == dimensions)
        & ~F.array_contains(embedding, F.lit(float("nan")).cast("float"))
        & (F.array_max(embedding) < float("inf"))
        & (F.array_min(embedding) > float("-inf"))
    )
    return F.coalesce(is_valid, F.lit(False))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance, summing left to right in double precision."""
    diffs = F.zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def get_embedding_model(df: DataFrame) -> str | None:
    """Return the embedding model name, or None for externally generated vectors."""
    return df.schema["embedding"].metadata.get("model")


def with_embedding_model(df: DataFrame, model: str | None) -> DataFrame:
    return df.withMetadata("embedding", {"model": model}) if model else df


def require_same_model(input_model: str | None, index_model: str | None) -> None:
    """Raise ValueError if the models differ, to avoid comparing or mixing their vectors."""
    if input_model != index_model:
        input_model, index_model = (
            model or "an outside model" for model in (input_model, index_model)
        )
        raise ValueError(
            f"The index holds vectors of {index_model}, but these come from {input_model}"
        )


def require_dimensions(index: DataFrame, dimensions: int) -> None:
    """Raise ValueError if the index has vectors but none with the expected dimensions."""
    size = F.array_size("embedding")
    if index.filter(size == dimensions).isEmpty():
        for (actual,) in index.filter(size > 0).select(size).take(1):
            raise ValueError(
                f"The index holds vectors of {actual} numbers, not of {dimensions}"
            )
