"""Verifies candidate groups on full shingle sets, splitting large groups across tasks.

Groups from different trees overlap heavily, so they are first merged into cells around a central
document (the hub), and each text is shuffled roughly once. Each cell is partitioned into blocks of
bounded size. Each block, plus the hub, is compared pairwise, and only a spanning forest of its
edges is kept. Two documents that are both connected to the hub need no further comparison. A second
pass compares the remaining documents with all their potential matches (see the `strays` module), so
no edge that would change a component is lost.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold import schemas
from billfold.llm.components import local_components
from billfold.llm.groups import with_group_totals, join_texts
from billfold.llm.strays import (
    plan_cheapest_comparisons,
    seating,
    plan_full_cell_comparisons,
    with_join_roles,
)
from billfold.llm.words import shingle_sets
from billfold.workspace import materialize

# A document uses one slot of block capacity (the `seats` column) per this many shingles.
SHINGLES_PER_SLOT = 1024
HUB_STEPS = 2
# Up to this many blocks, comparing against all of them is cheaper than pruning.
SMALL_CELL_BLOCKS = 8
MAX_MATRIX_ELEMENTS = 2**22


def verify_candidate_groups(
    groups: DataFrame,
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return edges (`doc_id`, `other`) connecting all pairs in a group that meet the threshold."""
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    def compare(assignments: DataFrame) -> DataFrame:
        return _compare_blocks(
            join_texts(assignments, docs), shingle_words, min_similarity
        )

    members = materialize(_assign_blocks(materialize(_cells(groups)), block_size))
    compared = materialize(compare(_add_hubs_to_blocks(members)))
    is_multi_block = F.col("n_blocks") > 1
    label = F.when(is_multi_block & F.col("reaches_hub"), F.col("cell")).otherwise(
        F.col("other")
    )
    edges = compared.select("doc_id", label.alias("other"))
    max_blocks = members.agg(F.max("n_blocks")).first()[0] or 0
    if max_blocks <= 1:
        return edges

    split_cells = (
        compared.where(is_multi_block)
        .where("doc_id != cell")
        .withColumn("label", label)
    )
    is_large = F.col("n_blocks") > SMALL_CELL_BLOCKS
    comparisons = plan_full_cell_comparisons(split_cells.where(~is_large))
    if max_blocks > SMALL_CELL_BLOCKS:
        with_roles = materialize(
            with_join_roles(
                split_cells.where(is_large), docs, shingle_words, min_similarity
            )
        )
        edges = edges.union(with_roles.where("label != crowd").select("label", "crowd"))
        comparisons = comparisons.union(plan_cheapest_comparisons(with_roles))
    assignments = materialize(seating(materialize(comparisons), block_size))
    return edges.union(compare(assignments).select(edges.columns))


def _cells(groups: DataFrame) -> DataFrame:
    """Assign all members of each group to the cell of the most central nearby document."""
    doc_window = Window.partitionBy("doc_id")
    centrality = F.struct(
        F.sum("group_size").over(doc_window).alias("company"), "doc_id"
    )
    members = groups.withColumn("hub", centrality)
    for _ in range(HUB_STEPS):
        best_hubs = materialize(
            members.withColumn("best", F.max("hub").over(doc_window)).drop("hub")
        )
        members = with_group_totals(best_hubs, ["group"], "doc_id", hub=(F.max, "best"))
    n_slots = F.ceil(F.col("n_shingles") / SHINGLES_PER_SLOT)
    cells = members.select(
        F.col("hub.doc_id").alias("cell"), "doc_id", n_slots.alias("seats")
    )
    return cells.where(F.col("doc_id") != F.col("cell")).distinct()


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each cell's members into `n_blocks` blocks."""
    with_totals = with_group_totals(
        members,
        ["cell"],
        "doc_id",
        all_seats=(F.sum, "seats"),
        first_id=(F.min, "doc_id"),
    )
    with_block_count = with_totals.withColumn(
        "n_blocks", F.ceil(F.col("all_seats") / block_size)
    )
    return with_block_count.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "n_blocks")
    )


def _add_hubs_to_blocks(members: DataFrame) -> DataFrame:
    """Replicate each cell's hub into every block of that cell."""
    block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    hubs = members.where("doc_id = first_id").select(
        "cell", F.col("cell").alias("doc_id"), "seats", "n_blocks", block_ids
    )
    return members.select(*hubs.columns).union(hubs).withColumn("party", F.lit(0))


def _compare_blocks(
    blocks: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Link each document to the minimum id in its connected component within the block.

    `least` is the minimum Jaccard similarity for an edge.
    """

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        doc_ids = block["doc_id"].to_numpy()
        overlaps = intersection_sizes(
            shingle_sets(block["text"].combine_chunks(), shingle_words)
        )
        union_sizes = overlaps.diagonal() + overlaps.diagonal()[:, None] - overlaps
        labels = local_components(
            overlaps * least.denominator >= union_sizes * least.numerator
        )
        reaches_hub = np.isin(labels, labels[doc_ids == block["cell"].to_numpy()])
        edges = block.drop_columns("text").append_column(
            "other", pa.array(doc_ids[labels])
        )
        return edges.append_column("reaches_hub", pa.array(reaches_hub))

    base_schema = blocks.drop("text").schema
    schema = schemas.schema(
        base_schema, other=schemas.LONG, reaches_hub=schemas.BOOLEAN
    )
    return blocks.groupBy("cell", "block", "party").applyInArrow(
        compare, schema.toNullable()
    )


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as incidence matrix products, chunked by column."""
    sizes = [len(shingle_set) for shingle_set in sets]
    element_ids, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(element_ids) > 1
    row = np.repeat(np.arange(len(sets)), sizes)[is_shared[element_ids]]
    column = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = int(is_shared.sum())
    chunk_width = max(MAX_MATRIX_ELEMENTS // len(sets), 1)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (column >= start) & (column < start + chunk_width)
        chunk = np.zeros((len(sets), min(chunk_width, n_columns - start)), np.float32)
        chunk[row[in_chunk], column[in_chunk] - start] = 1
        overlaps += (chunk @ chunk.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps
