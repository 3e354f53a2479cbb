"""Candidate generation with chosen-path trees, which bucket similar sets into small nodes.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018. Each node
uses its id to select MinHash functions, 1 / threshold of them on average, and has one child per
distinct token under each function. Two sets at the threshold share one child of a common node on
average, while less similar sets separate quickly. Sufficiently small nodes are compared pairwise,
and independent trees are added until the recall target is met.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.arrays import (
    to_binary_array,
    rebatch_by_text_size,
    flatten_bytes,
    flatten_lists,
    mix,
    odd_multipliers,
    lengths_to_offsets,
)
from billfold.llm.components import local_components
from billfold.llm.groups import drop_singleton_groups
from billfold.llm.words import TEXT_BATCH_BYTES, shingle_sets
from billfold.workspace import materialize

SKETCH_TOKENS = 128
# Tree depth is chosen to split a corpus in which all document pairs have this similarity.
BACKGROUND_SIMILARITY = 0.25
# Fraction of the false negative budget allocated to sketch comparison.
SKETCH_FALSE_NEGATIVE_RATE = 0.05


@dataclass(frozen=True)
class Forest:
    """Forest parameters, including tree count, depth and the minimum matching sketch tokens."""

    threshold: float
    node_size: int
    depth: int
    trees: int
    min_agreement: int

    @classmethod
    def for_recall(
        cls, recall: float, threshold: float, n_docs: int, node_size: int
    ) -> "Forest":
        """Return the smallest forest that achieves `recall` for pairs exactly at the threshold."""
        if not (0.5 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )
        depth = max(
            math.ceil(math.log(node_size / max(n_docs, 1), BACKGROUND_SIMILARITY)), 2
        )
        n = SKETCH_TOKENS
        pmf = np.array(
            [
                math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
                for k in range(n + 1)
            ]
        )
        min_agreement = int(
            np.searchsorted(np.cumsum(pmf), (1 - recall) * SKETCH_FALSE_NEGATIVE_RATE)
        )

        # Probability that a pair shares a path to the last level, per number of matching tokens.
        survival = 1.0 * (np.arange(n + 1) >= min_agreement)
        fork_prob = 1 / threshold - 1
        for _ in range(depth - 1):
            branch_survival = survival * np.arange(n + 1) / n
            survival = branch_survival + fork_prob * branch_survival * (
                1 - branch_survival
            )
        miss_prob = 1 - threshold * survival
        trees = next(
            trees for trees in count(1) if pmf @ miss_prob**trees <= 1 - recall
        )
        return cls(threshold, node_size, depth, trees, min_agreement)


def sketch_documents(docs: DataFrame, shingle_words: int, forest: Forest) -> DataFrame:
    """Compute each document's shingle count, shingle set digest and MinHash tokens.

    `roots` holds one full token per tree. `sketch` holds one byte of each remaining token.
    """
    return docs.mapInArrow(
        partial(_sketch_batches, shingle_words, forest.trees),
        "doc_id long, n_shingles long, digest binary, roots array<long>, sketch binary",
    )


def find_candidate_groups(sketches: DataFrame, forest: Forest) -> DataFrame:
    """Return overlapping candidate groups as (`group`, `group_size`, `doc_id`, `n_shingles`).

    A group is either a connected component of similar sketches within a small node, or an entire
    node whose documents are so similar that it is still oversized at the maximum depth.
    """
    roots = sketches.select("doc_id", F.explode("roots").alias("node"))
    payload = sketches.select("doc_id", "n_shingles", "sketch")
    is_large = F.col("group_size") > forest.node_size
    levels = [materialize(drop_singleton_groups(roots, "node").join(payload, "doc_id"))]
    while (
        len(levels) < forest.depth
        and not (large_nodes := levels[-1].filter(is_large)).isEmpty()
    ):
        child = F.explode(_children(forest.threshold)).alias("node")
        children = materialize(large_nodes.select(child, *payload.columns))
        levels.append(materialize(drop_singleton_groups(children, "node")))

    small_nodes = reduce(DataFrame.unionByName, levels).filter(~is_large)
    members = F.collect_list(F.struct("doc_id", "n_shingles", "sketch")).alias(
        "members"
    )
    sketch_groups = (
        small_nodes.groupBy("node")
        .agg(members)
        .mapInArrow(
            partial(_compare_sketches, forest),
            "group long, group_size long, doc_id long, n_shingles long",
        )
    )
    large_leaves = (
        levels[-1].filter(is_large).select("node", "group_size", "doc_id", "n_shingles")
    )
    return sketch_groups.union(large_leaves)


def _children(threshold: float) -> Column:
    """Return the ids of the child nodes for a document, given its `node` and `sketch`."""

    def hash_child(branch: int) -> Column:
        token_index = F.pmod(F.hash("node", F.lit(branch)), F.lit(SKETCH_TOKENS))
        return F.xxhash64(
            "node", F.lit(branch), F.substring("sketch", token_index + 1, 1)
        )

    should_fork = F.pmod(F.xxhash64("node"), F.lit(2**20)) / 2**20 < 1 / threshold - 1
    return F.when(should_fork, F.array(hash_child(0), hash_child(1))).otherwise(
        F.array(hash_child(0))
    )


def _sketch_batches(shingle_words: int, trees: int, batches: Iterable[pa.RecordBatch]):
    permutations = odd_multipliers(trees + SKETCH_TOKENS)
    for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
        sets = shingle_sets(batch["text"], shingle_words)
        sizes, shingles = np.array(
            [len(shingle_set) for shingle_set in sets]
        ), np.concatenate(sets)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        minhashes = [
            np.minimum.reduceat(shingles * factor, starts) for factor in permutations
        ]
        tokens = np.zeros((len(sets), len(permutations)), np.int64)
        tokens[sizes > 0] = mix(np.transpose(minhashes)).view(np.int64)

        row_offsets = np.arange(len(sets) + 1)
        sketches = tokens[:, trees:].astype(np.uint8).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets
                ],
                "roots": pa.ListArray.from_arrays(
                    row_offsets * trees, tokens[:, :trees].ravel()
                ),
                "sketch": to_binary_array(sketches, row_offsets * SKETCH_TOKENS),
            }
        )


def _compare_sketches(
    forest: Forest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each node and yield groups of similar documents.

    A group's id is the sum of its hashed member ids, so it is the same in every tree.
    """
    for batch in batches:
        members, node_offsets = flatten_lists(batch["members"])
        doc_ids = members.field("doc_id").to_numpy()
        sizes = members.field("n_shingles").to_numpy()
        sketches = flatten_bytes(members.field("sketch"))[0].reshape(-1, SKETCH_TOKENS)
        labels = np.arange(len(doc_ids))
        for start, end in pairwise(node_offsets):
            tokens = sketches[start:end]
            set_sizes = sizes[start:end]
            n_matches = (tokens[:, None] == tokens).sum(axis=2, dtype=np.uint8)
            size_filter = set_sizes + 1 >= forest.threshold * set_sizes[:, None]
            adjacency = (
                (n_matches >= forest.min_agreement) & size_filter & size_filter.T
            )
            labels[start:end] = start + local_components(adjacency)

        group_ids = np.zeros(len(doc_ids), np.uint64)
        np.add.at(group_ids, labels, mix(doc_ids.view(np.uint64) + odd_multipliers(1)))
        group_sizes = np.bincount(labels)[labels]
        columns = [group_ids[labels].view(np.int64), group_sizes, doc_ids, sizes]
        grouped = pa.record_batch(
            columns, ["group", "group_size", "doc_id", "n_shingles"]
        )
        yield grouped.filter(group_sizes > 1)
