"""Packs tokenized documents into training sequences, splitting only those longer than a sequence.

Only the histogram of piece lengths is collected to the driver, where `packing_plan` turns it into
slots. Each piece is then assigned a slot by its rank among pieces of the same length, so packing is
global rather than per partition.
"""

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billfold.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from billfold.llm.documents import distinct_documents
from billfold.llm.groups import get_shuffle_partitions
from billfold.llm.packing_plan import PackingPattern, plan_sequences
from billfold.llm.tokenizing import Tokens, make_document_tokenizer
from billfold.workspace import materialize

SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into pieces of up to `capacity` tokens.

    Only the first piece of a document may be shorter than `capacity`. Returns `doc_id`, `piece`,
    `start` (token offset within the document), `length` and `ids` (as little-endian unsigned 32-bit
    integers). A null or empty text yields one piece containing only `end_id`. Rows with a null id
    are dropped, duplicate ids resolve to the lexicographically greatest text, other columns are
    ignored, and empty input returns no rows.
    """
    tokenize = make_document_tokenizer(docs.sparkSession, tokenizer_file, end_id)
    return distinct_documents(docs).mapInArrow(
        lambda batches: (
            _split_tokens(tokens, capacity) for tokens in tokenize(batches)
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence.

    Requires `doc_id`, `piece` and `length`. Existing `sequence_id` and `offset` columns are
    replaced, and all others are preserved. Pieces of equal length are placed in a deterministic
    order, and empty input returns no rows. Raises `ValueError` if any length is null or not between
    1 and `capacity`.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length = F.col("length")
    counts = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces are not 1 to {capacity} tokens long")
    slots = _build_slots(pieces.sparkSession, plan_sequences(counts, capacity))

    # Each pattern exhausts a length or splits an earlier pattern, so capacity bounds the broadcast.
    ranked = _rank_within_length(pieces)
    rank = F.col("rank")
    in_slot = (rank >= slots["first_rank"]) & (rank < slots["end_rank"])
    assigned = ranked.join(
        F.broadcast(slots), (ranked["length"] == slots["length"]) & in_slot
    )
    rank_in_slot = rank - F.col("first_rank")
    per_sequence = F.col("each")
    return assigned.select(
        "row.*",
        (
            F.col("first_sequence") + F.call_function("div", rank_in_slot, per_sequence)
        ).alias("sequence_id"),
        (F.col("first_offset") + rank_in_slot % per_sequence * slots["length"]).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the `doc_ids` and `offsets` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _split_tokens(tokens: Tokens, capacity: int) -> pa.RecordBatch:
    doc_lengths = np.diff(tokens.offsets)
    first_piece = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_index = offsets_to_segment_ids(first_piece)
    piece_index = np.arange(len(doc_index)) - first_piece[doc_index]
    start = np.maximum(piece_index * capacity - (-doc_lengths % capacity)[doc_index], 0)
    piece_offsets = np.append(tokens.offsets[doc_index] + start, len(tokens.ids))
    return pa.record_batch(
        {
            "doc_id": tokens.doc_ids[doc_index],
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(tokens.ids, piece_offsets),
        }
    )


def _build_slots(spark: SparkSession, patterns: Iterable[PackingPattern]) -> DataFrame:
    """Build one row per pattern and piece length, with the range of piece ranks assigned to it."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in lengths.items():
            first_rank = next_rank[length]
            end_rank = next_rank[length] + per_sequence * repeats
            slots.append(
                (length, first_rank, end_rank, per_sequence, sequence_id, offset)
            )
            next_rank[length], offset = end_rank, offset + per_sequence * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return spark.createDataFrame(
        pa.table(dict(zip(SLOT_COLUMNS, columns, strict=True)))
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting to spread frequent lengths across tasks."""
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(pieces)))
    salted = pieces.select("length", salt.alias("salt"), F.struct("*").alias("row"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    buckets = salted.groupBy("length", "salt").count()
    buckets = buckets.select(
        "length", "salt", (running_count - F.col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("before") + F.row_number().over(bucket_window) - 1
    return salted.join(buckets, ["length", "salt"]).select(
        "length", "row", rank.alias("rank")
    )
