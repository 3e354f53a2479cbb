"""Entity resolution: link customer ids that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions import money
from billfold.operators.skew import lookup_join
from billfold.workspace import materialize


def find_linked_accounts(invoices: DataFrame) -> DataFrame:
    """Group customer ids linked, directly or transitively, by a shared billing name and city."""
    match_keys = ["name", "place"]
    identities = materialize(
        invoices.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_name", "city")
        .agg(F.sum("bill_due").alias("paid"))
        .select(
            "customer_id",
            _normalize_match_key("customer_name").alias("name"),
            _normalize_match_key("city").alias("place"),
            "paid",
        )
    )
    # Link each id to the minimum id for its match key, so n ids need O(n) edges instead of O(n^2).
    complete_identities = identities.dropna(subset=match_keys)
    shared_identities = (
        complete_identities.groupBy(*match_keys)
        .agg(F.min("customer_id").alias("parent"), F.max("customer_id").alias("last"))
        .filter(F.col("parent") < F.col("last"))
    )
    edges = lookup_join(
        complete_identities,
        shared_identities,
        match_keys,
        spread_by="customer_id",
        how="inner",
    )
    components = connected_components(
        edges.select(F.col("customer_id").alias("node"), "parent")
    )

    accounts = materialize(
        identities.groupBy("customer_id")
        .agg(F.sum("paid").alias("paid"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "customer_id", F.coalesce("parent", "customer_id").alias("group_id"), "paid"
        )
    )
    group_totals = accounts.groupBy("group_id").agg(
        F.count("*").alias("n_accounts"), money.total("paid").alias("group_paid")
    )
    with_totals = lookup_join(
        accounts, group_totals, ["group_id"], spread_by="customer_id"
    )
    return with_totals.select("customer_id", "group_id", "n_accounts", "group_paid")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Rewrite (node, parent) edges until each node points to the minimum node in its component.

    Root nodes have no output row. Alternates large-star and small-star steps (Kiveris et al.,
    2014), so the number of iterations is logarithmic in the length of the longest path.
    """
    node, parent = F.col("node"), F.col("parent")
    edges = materialize(
        input_edges.select(
            F.greatest(node, parent).alias("node"),
            F.least(node, parent).alias("parent"),
        )
        .filter(node != parent)
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = lookup_join(edges, min_neighbours, ["parent"], spread_by="node")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("least"))
    source = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(
        edges, min_neighbours, ["node"], spread_by="parent", how="inner"
    )
    return joined.select(
        source.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("has_parent") & (F.count("*") > 1)).alias("inner")
    )
    return nodes.filter(F.col("inner")).isEmpty()


def _normalize_match_key(column: str) -> Column:
    return F.nullif(
        F.trim(F.translate(column, ascii_uppercase, ascii_lowercase)), F.lit("")
    )
