"""Plan the remaining comparisons for documents that are not connected to their cell's hub.

A comparison group is a set of (`cell`, `doc_id`, `seats`, `hosts`, `visits`) rows in which every
probe-side document (`visits`) is compared with every build-side document (`hosts`). Using the full
cell as one group is always sufficient, but has quadratic cost. Large cells can instead use the much
smaller groups derived from their `cores`.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.cores import Block, Core
from billfold.llm.groups import with_group_totals, join_texts
from billfold.llm.words import shingle_sets
from billfold.workspace import materialize

COMPARISON_COLUMNS = ("cell", "doc_id", "seats", "hosts", "visits")
# Approximate cost of shuffling one text to a comparison group, measured in comparisons.
SHUFFLE_COST = 256


def plan_full_cell_comparisons(members: DataFrame) -> DataFrame:
    """Plan one comparison group per cell, probing with members whose `label` is not the hub."""
    is_unmatched = F.col("label") != F.col("cell")
    return members.withColumns({"hosts": F.lit(True), "visits": is_unmatched}).select(
        *COMPARISON_COLUMNS
    )


def with_join_roles(
    members: DataFrame, docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Add join `roles` and the connected cluster (`crowd`), if any, to the materialized `members`.

    Each cell's cores are computed from its first block and then replicated to all of its blocks.
    """

    def make_block(table: pa.Table) -> Block:
        sets = [
            shingles.view(np.int64)
            for shingles in shingle_sets(table["text"].combine_chunks(), shingle_words)
        ]
        return Block(sets, table["label"].to_numpy(), threshold)

    def find_cores(table: pa.Table) -> pa.Table:
        block = make_block(table)
        cell = table["cell"][0].as_py()
        indexed_cores = enumerate(block.find_cores(block.labels != cell))
        return pa.Table.from_pylist(
            [{"cell": cell, "number": n, **c._asdict()} for n, c in indexed_cores]
        )

    def assign_roles(table: pa.Table, core_table: pa.Table) -> pa.Table:
        sorted_cores = core_table.sort_by("number").select(Core._fields)
        empty_core = Core(
            np.zeros(0, np.int64), np.zeros(0, np.int64), table["cell"][0].as_py()
        )
        cores = list(
            map(Core, *(column.to_numpy() for column in sorted_cores.columns))
        ) or [empty_core]
        block = make_block(table)
        cluster_ids = block.crowds(cores)
        row_idx, *fields = block.roles(cores, cluster_ids)
        offsets = np.searchsorted(row_idx, np.arange(len(table) + 1)).astype(np.int32)
        roles = pa.StructArray.from_arrays(fields, ["key", "hosts", "visits"])
        is_unmatched = ~np.isin(cluster_ids, [core.crowd for core in cores])
        return (
            table.select(["cell", "doc_id", "seats", "label"])
            .append_column("crowd", pa.array(cluster_ids, mask=is_unmatched))
            .append_column("roles", pa.ListArray.from_arrays(offsets, roles))
        )

    keys = ["cell", "block"]
    first_blocks = join_texts(members.filter(F.col("block") == 0), docs).groupBy("cell")
    cell_cores = first_blocks.applyInArrow(
        find_cores,
        "cell long, number long, shingles array<long>, hub array<long>, crowd long",
    )
    block_cores = materialize(members.select(keys).distinct().join(cell_cores, "cell"))
    blocks = join_texts(members, docs).groupBy(keys).cogroup(block_cores.groupBy(keys))
    return blocks.applyInArrow(
        assign_roles,
        "cell long, doc_id long, seats long, label long, crowd long,"
        " roles array<struct<key:long,hosts:boolean,visits:boolean>>",
    )


def plan_cheapest_comparisons(members: DataFrame) -> DataFrame:
    """Choose the cheaper plan, role-based or full-cell, per cell of the materialized `members`."""
    role_plan = _plan_role_comparisons(members).withColumn("is_narrow", F.lit(True))
    full_plan = plan_full_cell_comparisons(members).withColumns(
        {"meeting": F.col("cell"), "is_narrow": F.lit(False)}
    )
    plans = materialize(role_plan.unionByName(full_plan))

    cost = F.count_if("hosts") * F.count_if("visits").cast(
        "double"
    ) + SHUFFLE_COST * F.count("*")
    signed_cost = F.when(F.col("is_narrow"), -cost).otherwise(cost)
    costs = plans.groupBy("cell", "meeting", "is_narrow").agg(
        signed_cost.alias("saved")
    )
    plans_and_costs = plans.unionByName(costs, allowMissingColumns=True)
    with_savings = with_group_totals(
        plans_and_costs, ["cell"], "doc_id", saving=(F.sum, "saved")
    )
    selected = with_savings.filter("doc_id IS NOT NULL AND is_narrow = (saving > 0)")
    return selected.withColumn("cell", F.col("meeting")).select(*COMPARISON_COLUMNS)


def seating(comparisons: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition both sides of each comparison group and pair up the partitions.

    Build-side rows are assigned a `block` and probe-side rows a `party`. Each row is then
    replicated to every partition of the opposite side.
    """
    with_sizes = with_group_totals(
        comparisons,
        ["cell"],
        "doc_id",
        block_seats=(F.sum, F.when(F.col("hosts"), F.col("seats"))),
        party_seats=(F.sum, F.when(F.col("visits"), F.col("seats"))),
    )

    sides = F.array(F.when(F.col("hosts"), "block"), F.when(F.col("visits"), "party"))
    assigned = with_sizes.withColumn("own", F.explode(F.array_compact(sides)))
    for side in ("block", "party"):
        n_partitions = F.ceil(F.col(f"{side}_seats") / block_size)
        own_partition = F.array(F.pmod(F.xxhash64("doc_id"), n_partitions))
        all_partitions = F.sequence(F.lit(0), n_partitions - 1)
        partition_ids = F.when(F.col("own") == side, own_partition).otherwise(
            all_partitions
        )
        assigned = assigned.withColumn(side, F.explode(partition_ids))
    return assigned.select("cell", "doc_id", "block", "party")


def _plan_role_comparisons(members: DataFrame) -> DataFrame:
    build_side_cluster = F.when(F.col("hosts"), F.col("crowd"))
    # Shingles from the same edit occur in the same documents, so they share a comparison group.
    with_group_stats = with_group_totals(
        members.select("cell", "doc_id", "seats", "crowd", F.inline("roles")),
        ["cell", "key"],
        "doc_id",
        meeting=(F.bit_xor, F.xxhash64("doc_id", "hosts", "visits")),
        first_id=(F.min, "doc_id"),
        last_id=(F.max, "doc_id"),
        first_crowd=(F.min, build_side_cluster),
        last_crowd=(F.max, build_side_cluster),
        has_host=(F.max, "hosts"),
        has_visitor=(F.max, "visits"),
    )
    with_build_side = with_group_stats.filter("has_host AND first_id < last_id")
    candidates = with_build_side.filter("has_visitor OR first_crowd < last_crowd")
    # When several clusters share a shingle, all but the first are on the probe side.
    is_probe = F.col("visits") | F.coalesce(
        F.col("crowd") > F.col("first_crowd"), F.lit(False)
    )
    return (
        candidates.withColumn("visits", is_probe)
        .select(*COMPARISON_COLUMNS, "meeting")
        .distinct()
    )
