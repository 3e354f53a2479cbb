"""Building blocks for a string merge sort that uses longest common prefixes (LCP).

Strings are the rows of a byte matrix. Each sorted run has an LCP array (`lcp`): the number of
leading bytes each row shares with the previous row. Runs are front-coded for transfer and merged by
LCP-aware loser trees (Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting",
2020). Splitters partition a merge into many small merges whose trees advance in lockstep, so a
single vectorized numpy call handles thousands of them.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from billfold.llm.arrays import lengths_to_offsets, concat_ranges

TREE_LEVELS = 4
FAN_IN = 2**TREE_LEVELS
ROWS_PER_TREE = 64
# Sentinel row index and LCP for an exhausted run. It loses every comparison.
END_OF_RUN = -1


def sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows and the LCP array of the sorted rows."""
    order = np.argsort(_as_strings(rows))
    return order, adjacent_lcp(rows[order])


def adjacent_lcp(rows: np.ndarray) -> np.ndarray:
    lcp = np.zeros(len(rows), np.int32)
    lcp[1:] = _common_prefix_lengths(rows[:-1], rows[1:])
    return lcp


def front_code(rows: np.ndarray) -> bytes:
    """Front-code a sorted run as its row count, LCP array and row suffixes, then compress it."""
    lcp = adjacent_lcp(rows)
    suffixes = rows[np.arange(rows.shape[1]) >= lcp[:, None]]
    encoded = (
        len(rows).to_bytes(4, "little")
        + lcp.astype("<u2").tobytes()
        + suffixes.tobytes()
    )
    return zstandard.compress(encoded, 1)


def front_decode(
    runs: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode front-coded runs into their concatenated rows, LCP array and run offsets."""
    lcps, suffixes = [], []
    for encoded in map(zstandard.decompress, runs):
        count = int.from_bytes(encoded[:4], "little")
        lcps.append(np.frombuffer(encoded, "<u2", count, offset=4))
        suffixes.append(np.frombuffer(encoded, np.uint8, offset=4 + 2 * count))
    lcp = np.concatenate(lcps).astype(np.int32)
    rows = np.zeros((len(lcp), width), np.uint8)
    rows[np.arange(width) >= lcp[:, None]] = np.concatenate(suffixes)

    fill_idx = np.arange(len(lcp))
    for column in range(lcp.max(initial=0)):
        fill_idx = fill_idx[lcp[fill_idx] > column]
        follows_source = np.diff(fill_idx, prepend=-1) > 1
        source_idx = np.maximum.accumulate(np.where(follows_source, fill_idx - 1, 0))
        rows[fill_idx, column] = rows[source_idx, column]
    return rows, lcp, lengths_to_offsets([len(run) for run in lcps])


def merge_runs(
    rows: np.ndarray, lcp: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs delimited by `offsets` and return the merged rows and LCP array."""
    while len(offsets) > 2:
        offsets = np.pad(offsets, (0, -(len(offsets) - 1) % FAN_IN), "edge")
        splits = [
            _partition_runs(rows, offsets[i : i + FAN_IN + 1])
            for i in range(0, len(offsets) - 1, FAN_IN)
        ]
        starts = np.vstack([split[:-1] for split in splits])
        ends = np.vstack([split[1:] for split in splits])
        order, lcp = _run_tournaments(rows, lcp, starts, ends)
        rows, offsets = rows[order], offsets[::FAN_IN]

        boundaries = np.cumsum((ends - starts).sum(axis=1))
        boundaries = boundaries[(boundaries > 0) & (boundaries < len(rows))]
        lcp[boundaries] = _common_prefix_lengths(rows[boundaries - 1], rows[boundaries])
    return rows, lcp


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _common_prefix_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    differs = first != second
    mismatch_idx = differs.argmax(axis=1)
    return np.where(
        differs[np.arange(len(mismatch_idx)), mismatch_idx],
        mismatch_idx,
        first.shape[1],
    )


def _partition_runs(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Partition runs at shared splitters. Element [t, r] is where tree t starts in run r."""
    strings = _as_strings(rows)
    splitters = np.sort(
        strings[offsets[0] + ROWS_PER_TREE : offsets[-1] : ROWS_PER_TREE]
    )
    split_points = [
        start + strings[start:end].searchsorted(splitters)
        for start, end in pairwise(offsets)
    ]
    return np.vstack([offsets[:-1], np.transpose(split_points), offsets[1:]])


def _run_tournaments(rows, lcp, starts, ends) -> tuple[np.ndarray, np.ndarray]:
    """Merge the ranges `starts[t]` to `ends[t]` in each loser tree t.

    Returns the sort order and LCP array, concatenated across trees.
    """
    width = rows.shape[1]
    bytes_from = sliding_window_view(np.append(rows, np.zeros(width, np.uint8)), width)
    lengths = ends - starts
    row_to_leaf = np.empty(len(rows), np.int64)
    leaves = FAN_IN + np.arange(lengths.size) % FAN_IN
    row_to_leaf[concat_ranges(starts.ravel(), lengths.ravel())] = np.repeat(
        leaves, lengths.ravel()
    )
    successor = np.arange(1, len(rows) + 1)
    successor[ends[lengths > 0] - 1] = END_OF_RUN

    # Node n has children 2n and 2n + 1. It stores the loser of its last comparison and the LCP
    # between that loser and the corresponding winner.
    loser = np.empty_like(starts)
    loser_lcp = np.empty_like(starts)
    winner = np.where(lengths > 0, starts, END_OF_RUN)
    winner_lcp = np.where(lengths > 0, 0, END_OF_RUN)
    for level in reversed(range(TREE_LEVELS)):
        nodes = np.s_[:, 2**level : 2 ** (level + 1)]
        winner, winner_lcp, loser[nodes], loser_lcp[nodes] = _play(
            bytes_from,
            winner[:, ::2],
            winner_lcp[:, ::2],
            winner[:, 1::2],
            winner_lcp[:, 1::2],
        )

    order = np.empty(len(rows), np.int64)
    merged_lcp = np.empty_like(lcp)
    tree = np.arange(len(starts))
    output_pos = lengths_to_offsets(lengths.sum(axis=1))[:-1]
    winner = winner[:, 0]
    winner_lcp = winner_lcp[:, 0]
    while (active := winner != END_OF_RUN).any():
        tree = tree[active]
        output_pos = output_pos[active]
        winner = winner[active]
        winner_lcp = winner_lcp[active]
        order[output_pos], merged_lcp[output_pos] = winner, winner_lcp
        output_pos += 1
        node = row_to_leaf[winner]
        winner = successor[winner]
        winner_lcp = np.where(winner == END_OF_RUN, END_OF_RUN, lcp[winner])
        for _ in range(TREE_LEVELS):
            node //= 2
            winner, winner_lcp, loser[tree, node], loser_lcp[tree, node] = _play(
                bytes_from, winner, winner_lcp, loser[tree, node], loser_lcp[tree, node]
            )
    return order, merged_lcp


def _play(bytes_from, first, first_lcp, second, second_lcp):
    """Compare pairs of rows using their known LCPs with the last output row.

    The row with the longer LCP is the smaller one, so no bytes need to be read. Bytes are compared
    only when the LCPs are equal, starting after the shared prefix. Returns the winners, their LCPs
    with the last output row, the losers, and their LCPs with the winners.
    """
    width = bytes_from.shape[1]
    first_wins = first_lcp > second_lcp
    pair_lcp = np.minimum(first_lcp, second_lcp)
    tied = (first_lcp == second_lcp) & (first != END_OF_RUN)
    if tied.any():
        known_lcp = pair_lcp[tied]
        first_pos = first[tied] * width + known_lcp
        second_pos = second[tied] * width + known_lcp
        extra_lcp = _common_prefix_lengths(
            bytes_from[first_pos], bytes_from[second_pos]
        )
        extra_lcp = np.minimum(extra_lcp, width - known_lcp)
        first_wins[tied] = (
            bytes_from[first_pos + extra_lcp, 0]
            <= bytes_from[second_pos + extra_lcp, 0]
        )
        pair_lcp[tied] = known_lcp + extra_lcp
    winner = np.where(first_wins, first, second)
    loser = np.where(first_wins, second, first)
    return winner, np.maximum(first_lcp, second_lcp), loser, pair_lcp
