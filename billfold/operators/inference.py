"""Batch inference over DataFrames with pluggable embedding and language models."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold import schemas, workers
from billfold.functions.distances import to_list_array
from billfold.functions.text import format_template, has_text
from billfold.functions.vectors import DIMENSIONS, with_embedding_model
from billfold.models.embedders import Embedder, HashingEmbedder, get_model_name
from billfold.models.language import (
    NOT_IN_CONTEXT,
    SYSTEM_MESSAGE,
    USER_MESSAGE,
    LanguageModel,
)

# A hyphen after a letter or digit, as in 2023-2024, is not a minus sign.
_ID_OR_SIGNED_NUMBER = r"CUST[0-9]+|(?:(?<![\p{L}0-9])-)?[0-9]+(?:\.[0-9]+)?"


def embed_text(
    df: DataFrame,
    embedder: Embedder | None = None,
    column: str = "text",
    batch_size: int = 256,
) -> DataFrame:
    """Set `embedding` to the L2-normalized vector of the full text in `column`, or null if blank.

    Texts are deduplicated within each Arrow batch and sent to the embedder at most `batch_size`
    at a time. The default embedder is the offline `HashingEmbedder`.
    """
    embedder = embedder or HashingEmbedder()

    def embed_and_normalize(texts: list[str]) -> np.ndarray:
        vectors = np.asarray(embedder(texts), np.float64)
        if vectors.ndim != 2 or len(vectors) != len(texts):
            raise ValueError("The embedder must return one vector per text")
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        if not np.all(np.isfinite(norms) & (norms > 0)):
            raise ValueError(
                "The embedder returned a vector that is zero or not finite"
            )
        return (vectors / norms).astype(np.float32)

    @F.arrow_udf(schemas.VECTOR)
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            encoded = batch.dictionary_encode()
            texts = encoded.dictionary.to_pylist()
            chunks = [
                texts[start : start + batch_size]
                for start in range(0, len(texts), batch_size)
            ]
            if chunks:
                yield to_list_array(
                    np.vstack(list(map(embed_and_normalize, chunks)))
                ).take(encoded.indices)
            else:
                yield pa.nulls(len(batch), pa.list_(pa.float32()))

    workers.register_pickle_by_value()
    embedded = df.withColumn(
        "embedding", embed(F.when(has_text(column), F.col(column)))
    )
    return with_embedding_model(embedded, get_model_name(embedder))


def get_embedding_dimensions(embedded: DataFrame) -> int:
    """Return the embedding dimension, assuming all vectors come from the same model."""
    return embedded.agg(F.max(F.array_size("embedding"))).first()[0] or DIMENSIONS


def build_prompts(df: DataFrame, system_message: str = SYSTEM_MESSAGE) -> DataFrame:
    """Add `system_message`, and a `user_message` built from each row's `context` and `question`."""
    return df.withColumns(
        {
            "system_message": F.lit(system_message),
            "user_message": format_template(USER_MESSAGE),
        }
    )


def generate_answers(prompts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the model's `answer` to each prompt, or an `error` if the call failed.

    Spark may evaluate a DataFrame more than once, so materialize the result before using it. A
    model with a `concurrency` attribute is called from that many threads in each task.
    """
    n_threads = getattr(model, "concurrency", 1)

    def try_complete(system_message: str, user_message: str) -> dict[str, str]:
        messages = [
            {"role": "system", "content": system_message},
            {"role": "user", "content": user_message},
        ]
        try:
            response = model(messages)
        except ImportError:
            # A missing model library on an executor is a cluster problem, not a bad prompt.
            raise
        except Exception as exc:
            return {"error": f"{type(exc).__name__}: {exc}"}
        if isinstance(response, str) and response:
            return {"answer": response}
        return {"error": "The model returned no text"}

    @F.arrow_udf(schemas.schema(answer=schemas.TEXT, error=schemas.TEXT))
    def complete(system_messages: pa.Array, user_messages: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(n_threads) as pool:
            map_fn = pool.map if n_threads > 1 else map
            results = list(
                map_fn(
                    try_complete, system_messages.to_pylist(), user_messages.to_pylist()
                )
            )
        return pa.array(
            results, pa.struct({"answer": pa.string(), "error": pa.string()})
        )

    workers.register_pickle_by_value()
    result = complete.asNondeterministic()("system_message", "user_message")
    return prompts.withColumn("_outcome", result).select(*prompts.columns, "_outcome.*")


def suppress_ungrounded_answers(answers: DataFrame) -> DataFrame:
    """Replace each `answer` containing a number or ID found in neither context nor question.

    The ungrounded values are listed in `unsupported`. Signs must match, and digits inside an ID
    do not count as an amount. This catches hallucinated numbers, not incorrect reasoning.
    """

    def extract_numbers_and_ids(text: Column | str) -> Column:
        normalized = F.translate(F.upper(text), "\N{MINUS SIGN}", "-")
        without_commas = F.regexp_replace(normalized, r"(?<=[0-9]),(?=[0-9])", "")
        without_trailing_zeros = F.regexp_replace(
            without_commas, r"(?<=[0-9])(?:\.0+|(\.[0-9]*?)0+)(?![0-9])", "$1"
        )
        return F.regexp_extract_all(
            without_trailing_zeros, F.lit(_ID_OR_SIGNED_NUMBER), 0
        )

    prompt_values = extract_numbers_and_ids(F.concat_ws("\n", "context", "question"))
    checked = answers.withColumn(
        "unsupported", F.array_except(extract_numbers_and_ids("answer"), prompt_values)
    )
    is_ungrounded = F.array_size("unsupported") > 0
    return checked.withColumn(
        "answer", F.when(is_ungrounded, NOT_IN_CONTEXT).otherwise(F.col("answer"))
    )
