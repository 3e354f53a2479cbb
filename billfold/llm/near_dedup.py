"""Near-duplicate detection using a chosen-path set similarity join on word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.chosen_path import Forest, find_candidate_groups, sketch_documents
from billfold.llm.components import connected_components
from billfold.llm.confirmation import verify_candidate_groups
from billfold.llm.documents import distinct_documents, deduplicate_by_key
from billfold.llm.groups import with_group_totals, exclude_ids
from billfold.workers import register_pickle_by_value
from billfold.workspace import materialize


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    node_size: int = 256,
    block_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard similarity >= `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. Every edge is verified on the full shingle sets. `node_size` and
    `block_size` limit how many sketches and texts are compared at once without dropping candidates.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `kept`. A
    text shorter than a shingle counts as one shingle, and long texts are not truncated. Null or
    blank texts have no shingles and never match. Rows with a null id are dropped, duplicate ids
    resolve to the lexicographically greatest text, other columns are ignored, and empty input
    returns no rows.
    """
    register_pickle_by_value()
    docs = distinct_documents(docs)
    forest = Forest.for_recall(recall, threshold, docs.count(), node_size)
    sketches = materialize(sketch_documents(docs, shingle_words, forest))

    # Deduplicate identical shingle sets before candidate generation, keeping the minimum id.
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    with_first_id = materialize(
        with_group_totals(non_empty, ["digest"], "doc_id", first=(F.min, "doc_id"))
    )
    groups = find_candidate_groups(
        with_first_id.filter(F.col("doc_id") == F.col("first")), forest
    )
    edges = verify_candidate_groups(groups, docs, shingle_words, threshold, block_size)
    components = connected_components(edges).withColumnRenamed("doc_id", "first")

    doc_components = with_first_id.select("doc_id", "first").join(
        components, "first", "left"
    )
    component_id = F.coalesce("component_id", "first", "doc_id")
    return sketches.join(doc_components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, preserving all columns."""
    return exclude_ids(
        deduplicate_by_key(docs),
        find_near_duplicates(docs, **options).filter(~F.col("kept")),
    )
