"""Substring deduplication using a distributed merge sort of suffixes.

1. Count anchors (see `suffixes`) and filter out suffixes whose leading bytes occur only once.
2. Each task sorts its remaining suffixes into runs, deduplicates within each run, and shuffles the
   rest, front-coded, to buckets keyed by family (the suffixes that share an anchor hash).
3. Each bucket merges its runs with loser trees (see `string_merge`) and finds the remaining
   duplicates from the longest common prefix (LCP) array that the merge produces.
4. Partitioning a run across too many buckets would produce tiny runs, so above `fan_out` buckets
   the shuffle has multiple levels, each of which merges runs and repartitions them more finely.

To handle skew, a hot family (one too large for a bucket) is expanded to one suffix per window and
partitioned by a hash of the whole window. A run contains each window at most once, however often
it occurs in the run's documents.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold.llm.arrays import (
    to_binary_array,
    rebatch_by_text_size,
    flatten_bytes,
    flatten_lists,
    mix,
    lengths_to_offsets,
    offsets_to_segment_ids,
    rechunk_arrays,
    run_starts,
)
from billfold.llm.documents import distinct_documents
from billfold.llm.groups import get_shuffle_partitions
from billfold.llm.string_merge import front_code, front_decode, merge_runs, sort_rows
from billfold.llm.suffixes import Anchors, Spans, SuffixLayout, hash_rows
from billfold.workers import register_pickle_by_value
from billfold.workspace import materialize

MAX_BATCH_BYTES = 2**22
ANCHOR_BATCH_ROWS = 2**20
# Caps the hot family broadcast at 32 MB: each must hold over 1 / MAX_HOT_FAMILIES of the suffixes.
MAX_HOT_FAMILIES = 2**22

# Each shuffle message is either a sorted run of suffixes or a known duplicate span.
MESSAGE_SCHEMA = "bucket int, run binary, doc_id long, start long, end long"


class ShuffleLevel(NamedTuple):
    """A shuffle stage that partitions routing keys into `groups`, each with `mergers` buckets."""

    groups: int
    mergers: int


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, run_rows: int = 2**17, fan_out: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same
    document. Matches may overlap but never cross documents. `run_rows` is the approximate number
    of suffixes a task holds in memory, and `fan_out` is the maximum number of partitions per run.
    Neither affects the result.

    Returns `doc_id`, `n_bytes`, `spans` (the maximal removed byte ranges), `kept` (the remaining
    bytes) and `text` (`kept` as a string, with U+FFFD where a removal splits a character). Null
    texts are treated as empty, and long texts are processed in chunks. Rows with a null id are
    dropped, duplicate ids are resolved to the maximum text, other columns are ignored, and empty
    input returns no rows.
    """
    register_pickle_by_value()
    layout = SuffixLayout(min_bytes)
    docs = distinct_documents(docs)
    shared_anchors = materialize(_find_shared_anchors(docs, layout))
    hot_families, n_suffixes = _find_hot_families(shared_anchors, layout, run_rows)
    hot_families_bc = docs.sparkSession.sparkContext.broadcast(hot_families)
    n_tasks = get_shuffle_partitions(docs)
    levels = _plan_shuffle_levels(max(n_tasks, n_suffixes // run_rows + 1), fan_out)

    def emit_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emit_sorted_runs(
            _extract_candidate_suffixes(batches, layout),
            layout,
            hot_families_bc.value,
            levels[0],
            run_rows,
        )

    candidates = shared_anchors.groupBy("doc_id").agg(
        F.collect_list("at").alias("wanted")
    )
    messages = _order_deterministically(docs.join(candidates, "doc_id")).mapInArrow(
        emit_runs, MESSAGE_SCHEMA
    )
    for next_level in [*levels[1:], None]:
        shuffled = messages.repartitionById(n_tasks, "bucket").sortWithinPartitions(
            "bucket"
        )
        messages = shuffled.mapInArrow(
            partial(_merge_buckets, layout, next_level), MESSAGE_SCHEMA
        )
    spans = messages.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    deduplicated = docs.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary",
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _plan_shuffle_levels(n_buckets: int, fan_out: int) -> list[ShuffleLevel]:
    """Plan the fewest levels that reach `n_buckets` groups, each subdividing the previous level."""
    if fan_out < 2:
        raise ValueError("A run must be dealt to at least two buckets")
    depth = next(depth for depth in count(1) if fan_out**depth >= n_buckets)
    width = math.ceil(n_buckets ** (1 / depth))
    return [
        ShuffleLevel(width**level, width ** (depth - level))
        for level in range(1, depth + 1)
    ]


def _order_deterministically(docs: DataFrame) -> DataFrame:
    """Sort each partition: task output depends on row batching and must be identical on retry."""
    return docs.sortWithinPartitions("doc_id")


def _find_shared_anchors(docs: DataFrame, layout: SuffixLayout) -> DataFrame:
    """Return anchors that occur more than once. Where `n` > 0, `size` is the family size."""
    schema = "family long, n int, doc_id long, at int"
    anchor_counts = _order_deterministically(docs).mapInArrow(
        partial(_count_anchors, layout), schema
    )
    with_size = anchor_counts.withColumn(
        "size", F.sum("n").over(Window.partitionBy("family"))
    )
    return with_size.filter((F.col("n") == 0) | (F.col("size") > 1))


def _count_anchors(
    layout: SuffixLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchor, with each family's count per batch on its first row.

    The other rows have `n` = 0, which marks them as shared, and salted keys, so that a frequent
    family does not skew a single task.
    """

    def iter_occurrences() -> Iterator[np.ndarray]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            for anchors in layout.anchors(data, offsets):
                locations = _place(batch, offsets, anchors)
                yield np.column_stack(
                    [layout.families_at(data, anchors.at), *locations]
                )

    for occurrences in rechunk_arrays(iter_occurrences(), ANCHOR_BATCH_ROWS):
        families, doc_ids, positions = occurrences[
            np.argsort(occurrences[:, 0], kind="stable")
        ].T
        starts = run_starts(families)
        counts = np.zeros(len(families), np.int32)
        counts[starts] = np.diff(starts, append=len(families))
        families = (
            families + np.arange(len(families)) - np.repeat(starts, counts[starts])
        )
        yield pa.record_batch(
            {
                "family": families,
                "n": counts,
                "doc_id": doc_ids,
                "at": positions.astype(np.int32),
            }
        )


def _place(batch: pa.RecordBatch, offsets: np.ndarray, anchors: Anchors):
    """Return each anchor's document id and byte offset within that document."""
    row_idx = np.searchsorted(offsets, anchors.at, "right") - 1
    return batch["doc_id"].to_numpy()[row_idx], anchors.at - offsets[row_idx]


def _find_hot_families(
    shared_anchors: DataFrame, layout: SuffixLayout, run_rows: int
) -> tuple[np.ndarray, int]:
    """Return the hot families and the estimated number of suffixes to sort after expanding them."""
    n_anchors = shared_anchors.count()
    threshold = max(run_rows // 4, n_anchors // MAX_HOT_FAMILIES)
    oversized = shared_anchors.filter((F.col("n") > 0) & (F.col("size") > threshold))
    hot_families = oversized.select("family", "size").distinct().toArrow()
    n_windows = int(hot_families["size"].to_numpy().sum()) * layout.reach // 2
    return np.sort(hot_families["family"].to_numpy()), n_anchors + n_windows


def _extract_candidate_suffixes(
    batches: Iterable[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[np.ndarray]:
    for batch in rebatch_by_text_size(batches, MAX_BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        positions, list_offsets = flatten_lists(batch["wanted"])
        is_candidate = np.zeros(len(data), bool)
        is_candidate[
            offsets[offsets_to_segment_ids(list_offsets)] + positions.to_numpy()
        ] = True
        for anchors in layout.anchors(data, offsets):
            anchors = Anchors(*(values[is_candidate[anchors.at]] for values in anchors))
            yield layout.rows(data, anchors, *_place(batch, offsets, anchors))


def _emit_sorted_runs(
    suffixes: Iterable[np.ndarray],
    layout: SuffixLayout,
    hot_families: np.ndarray,
    level: ShuffleLevel,
    run_rows: int,
) -> Iterator[pa.RecordBatch]:
    chunk_rows = max(run_rows // (layout.reach + 1), 1)
    for rows in rechunk_arrays(suffixes, run_rows):
        spans, rows = _deduplicate_suffixes(rows, layout)
        families = layout.families(rows)
        is_hot = np.searchsorted(hot_families, families, "right") > np.searchsorted(
            hot_families, families
        )
        yield from (
            _build_span_messages(spans),
            _build_run_messages(rows[~is_hot], layout, level),
        )

        hot_rows = rows[is_hot]
        chunks = (
            hot_rows[i : i + chunk_rows] for i in range(0, len(hot_rows), chunk_rows)
        )
        for windows in rechunk_arrays(map(layout.one_row_per_window, chunks), run_rows):
            spans, windows = _deduplicate_suffixes(windows, layout)
            yield from (
                _build_span_messages(spans),
                _build_run_messages(windows, layout, level),
            )


def _deduplicate_suffixes(
    rows: np.ndarray, layout: SuffixLayout
) -> tuple[Spans, np.ndarray]:
    """Return the duplicate spans and the sorted suffixes that still have a non-duplicate window."""
    order, lcp = sort_rows(rows)
    rows = rows[order]
    spans, is_redundant = layout.repeats(rows, lcp)
    return spans, rows[~is_redundant]


def _merge_buckets(
    layout: SuffixLayout, onward: ShuffleLevel | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs one bucket at a time, passing span messages through unchanged."""

    def merge_bucket(runs: list[bytes]) -> Iterator[pa.RecordBatch]:
        if runs:
            rows, lcp = merge_runs(*front_decode(runs, layout.record.itemsize))
            spans, is_redundant = layout.repeats(rows, lcp)
            yield _build_span_messages(spans)
            if onward:
                yield _build_run_messages(rows[~is_redundant], layout, onward)

    current_bucket, runs = None, []
    for batch in batches:
        yield batch.filter(batch["run"].is_null())
        for message in batch.select(["bucket", "run"]).drop_null().to_pylist():
            if message["bucket"] != current_bucket:
                yield from merge_bucket(runs)
                current_bucket, runs = message["bucket"], []
            runs.append(message["run"])
    yield from merge_bucket(runs)


def _build_span_messages(spans: Spans) -> pa.RecordBatch:
    """Build span messages. Spans can go to any bucket, so hash by document id to balance load."""
    buckets = mix(spans.doc.view(np.uint64)) >> 33
    return _build_message_batch(buckets, pa.nulls(len(buckets), pa.binary()), *spans)


def _build_run_messages(
    rows: np.ndarray, layout: SuffixLayout, level: ShuffleLevel
) -> pa.RecordBatch:
    """Partition sorted rows into one front-coded run per routing key group."""
    group_ids = layout.routing_keys(rows) % level.groups
    merger_id = hash_rows(rows[:1]).sum() % level.mergers
    order = np.argsort(group_ids, kind="stable")
    starts = run_starts(group_ids[order])
    runs = pa.array(
        [front_code(rows[idx]) for idx in np.split(order, starts)[1:]], pa.binary()
    )
    null_spans = [pa.nulls(len(runs), pa.int64())] * 3
    return _build_message_batch(
        merger_id * level.groups + group_ids[order[starts]], runs, *null_spans
    )


def _build_message_batch(buckets: np.ndarray, *columns) -> pa.RecordBatch:
    names = ["bucket", "run", "doc_id", "start", "end"]
    return pa.record_batch([buckets.astype(np.int32), *columns], names)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, MAX_BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        raw_spans, list_offsets = flatten_lists(batch["spans"])
        row_idx, start, end = Spans(
            offsets_to_segment_ids(list_offsets),
            *(f.to_numpy() for f in raw_spans.flatten())
        ).merged()

        boundaries = (np.column_stack([start, end]) + offsets[row_idx, None]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        list_offsets = np.searchsorted(row_idx, np.arange(len(offsets))).astype(
            np.int32
        )
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(list_offsets, spans),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(end - start)[list_offsets],
                ),
            }
        )
