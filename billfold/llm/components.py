"""Connected components for distributed edge lists and small in-memory adjacency matrices."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.groups import with_group_totals
from billfold.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each document in the (`doc_id`, `other`) edge list to the minimum id in its component.

    The document with the minimum id is itself omitted. Alternates large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so even a long chain
    converges in a logarithmic number of iterations.
    """
    endpoints = F.greatest("doc_id", "other").alias("doc_id"), F.least(
        "doc_id", "other"
    ).alias("other")
    oriented_edges = materialize(
        edges.filter(F.col("doc_id") != F.col("other")).select(*endpoints).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges))).distinct()
        )
    return oriented_edges.withColumnRenamed("other", "component_id")


def local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        np.minimum.at(min_labels, labels, min_labels)
        labels = min_labels[min_labels]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "doc_id"))


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every document with an edge to a smaller id has exactly one edge."""
    summary = (
        _symmetrize_edges(oriented_edges)
        .groupBy("doc_id")
        .agg(F.min("other"), F.count("*"))
    )
    return (
        summary.toDF("doc_id", "least", "n")
        .filter("least < doc_id AND n > 1")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["doc_id"], "other", least=(F.min, F.least("doc_id", "other"))
    )


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each document's larger neighbours to the minimum id among it and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(oriented_edges)).filter(
        F.col("other") > F.col("doc_id")
    )
    return larger_neighbours.select("other", "least").toDF("doc_id", "other")


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each document and its smaller neighbours to the minimum id among them."""
    source = F.when(F.col("other") == F.col("least"), F.col("doc_id")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(oriented_edges)
        .select(source, "least")
        .toDF("doc_id", "other")
    )
