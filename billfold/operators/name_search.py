"""Hybrid search for hashed embeddings, which match names in a question rather than its meaning.

These vectors do not cluster, so high recall would require probing nearly every cell. However, the
relevant neighbours are the customers and cities that a question mentions, and a keyword join
finds those. The cell search then only has to fill the remaining ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.vectors import DIMENSIONS, squared_distance
from billfold.operators.search import (
    TOP_K,
    Search,
    rank_candidates,
    prepare_search_inputs,
)
from billfold.operators.skew import lookup_join

# Target recall for the cell search alone, before keyword matches are added.
HASHED_TEXT_RECALL = 0.8


def with_named_documents(search: Search) -> Search:
    """Wrap `search` to merge its hits with keyword matches and rerank them by exact distance.

    A document matches if the longest word of its `entity_key` is a word in the `question`.
    """

    def hybrid_search(
        questions: DataFrame,
        vectors: DataFrame,
        k: int = TOP_K,
        carry: Sequence[str] = (),
        dimensions: int = DIMENSIONS,
    ) -> DataFrame:
        words_with_length = F.transform(
            _distinct_words("entity_key"), lambda w: F.struct(F.length(w), w.alias("w"))
        )
        keyed_vectors = vectors.withColumn("word", F.array_max(words_with_length)["w"])
        queries, documents = prepare_search_inputs(
            questions, keyed_vectors, [*carry, "word"], dimensions
        )
        question_words = questions.select(
            "question_id", F.explode(_distinct_words("question")).alias("word")
        )
        documents = documents.withColumnRenamed("embedding", "named_embedding")
        keyword_matches = (
            lookup_join(
                question_words,
                documents,
                ["word"],
                spread_by="question_id",
                how="inner",
            )
            .join(queries, "question_id")
            .withColumn("distance", squared_distance("embedding", "named_embedding"))
        )
        hits = search(questions, vectors, k, carry, dimensions).drop("rank")
        candidates = hits.union(keyword_matches.select(hits.columns)).repartition(
            "question_id"
        )
        return rank_candidates(candidates.distinct(), k)

    return hybrid_search


def _distinct_words(text: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}\p{N}]*"), 0)
    )
