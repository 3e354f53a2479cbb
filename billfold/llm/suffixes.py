"""A sparse suffix array for finding all duplicate fixed-length windows.

Each window's anchor is its minimizer: the leftmost short substring with the smallest hash (Roberts
et al., "Reducing storage requirements for biological sequence comparison", 2004). Equal windows
have the same anchor, and about 40 adjacent 100-byte windows share one. Only suffixes that start at
anchors are therefore sorted, each stored with its preceding bytes. Hashes are used only to select
and partition suffixes; window equality is checked on the actual bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from billfold.llm.arrays import (
    sliding_uint64_view,
    mix,
    odd_multipliers,
    concat_ranges,
    run_starts,
)
from billfold.llm.string_merge import sort_rows

# Windows are scanned in chunks that fit in the CPU cache.
STRETCH = 2**15
POSITION_MASK = np.uint64(2**16 - 1)
MIN_WINDOW, MAX_WINDOW = 16, 4096


class Anchors(NamedTuple):
    """Anchors at byte offsets `at`. An anchor's windows start `near` to `far` bytes before it."""

    at: np.ndarray
    near: np.ndarray
    far: np.ndarray


class Spans(NamedTuple):
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent spans and return them sorted by document and start."""
        order = np.lexsort((self.start, self.doc))
        doc_ids, start, end = (values[order].astype(np.int64) for values in self)
        doc_offsets = np.searchsorted(doc_ids, doc_ids) << 32
        max_end = np.maximum.accumulate(doc_offsets + end)
        first_idx = np.flatnonzero(doc_offsets + start > np.append(-1, max_end)[:-1])
        return Spans(
            doc_ids[first_idx], start[first_idx], np.maximum.reduceat(end, first_idx)
        )


class SuffixLayout:
    """Selects suffixes for `window`-byte windows and encodes each as a fixed-width byte row."""

    def __init__(self, window: int):
        if not MIN_WINDOW <= window <= MAX_WINDOW:
            raise ValueError(
                f"The window must be {MIN_WINDOW} to {MAX_WINDOW} bytes long"
            )
        self.window = window
        self.anchor = 8 * min(max(window // 32, 1), 3)
        self.reach = window - self.anchor
        self.record = np.dtype(
            [
                ("suffix", "u1", (window,)),
                ("before", "u1", (self.reach,)),
                ("doc", "<i8"),
                ("at", "<i4"),
                ("near", "<i2"),
                ("far", "<i2"),
                ("is_window", "?"),
            ]
        )

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Anchors]:
        """Yield the anchors of all windows in `data` that do not cross a document boundary."""
        for base in range(0, len(data) - self.window + 1, STRETCH):
            minimizers = self._choose(data[base : base + STRETCH + self.window - 1])
            doc_range = np.searchsorted(
                offsets, [base + 1, base + len(minimizers) + self.window]
            )
            doc_ends = offsets[slice(*doc_range)] - base
            cross_doc = np.clip(
                [doc_ends - self.window + 1, doc_ends], 0, len(minimizers)
            )
            minimizers[concat_ranges(cross_doc[0], cross_doc[1] - cross_doc[0])] = -1

            first = run_starts(minimizers)
            last, pos = np.append(first[1:], len(minimizers)) - 1, minimizers[first]
            yield Anchors(
                *(values[pos >= 0] for values in (base + pos, pos - last, pos - first))
            )

    def _choose(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor position for each window of `data`."""
        words = sliding_uint64_view(data).copy()
        n_hashes = len(data) - self.anchor + 1
        hashes = np.zeros(n_hashes, np.uint64)
        for i, multiplier in enumerate(odd_multipliers(self.anchor // 8)):
            hashes += words[8 * i : 8 * i + n_hashes] * multiplier
        hashes = (hashes & ~POSITION_MASK) | np.arange(n_hashes, dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return (hashes & POSITION_MASK).view(np.int64)

    def families_at(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Hash the anchor at each position. Suffixes with the same anchor hash form a family."""
        return hash_rows(sliding_window_view(data, self.anchor)[positions])

    def families(self, rows: np.ndarray) -> np.ndarray:
        return hash_rows(rows[:, : self.anchor])

    def routing_keys(self, rows: np.ndarray) -> np.ndarray:
        """Return partition keys that co-locate all suffixes that could share a window."""
        keys = self.families(rows)
        is_window = self._as_records(rows)["is_window"]
        keys[is_window] = hash_rows(rows[is_window, : self.window])
        return keys

    def rows(
        self,
        data: np.ndarray,
        anchors: Anchors,
        doc_ids: np.ndarray,
        positions: np.ndarray,
    ):
        """Build suffix rows for anchors located at `positions` within the documents `doc_ids`.

        `before` is stored in reverse order. Bytes outside all of an anchor's windows are zeroed.
        """
        records = np.zeros(len(positions), self.record)
        forward = np.arange(self.window)
        backward = np.arange(1, self.reach + 1)
        start, near, far = (values[:, None] for values in anchors)
        records["suffix"] = data.take(start + forward, mode="clip") * (
            forward < self.window - near
        )
        records["before"] = data.take(start - backward, mode="clip") * (backward <= far)
        records["doc"], records["at"] = doc_ids, positions
        records["near"], records["far"] = anchors.near, anchors.far
        return self._as_rows(records)

    def one_row_per_window(self, rows: np.ndarray) -> np.ndarray:
        """Explode anchored suffixes into one suffix starting at each of their windows."""
        anchored = self._as_records(rows)
        counts = anchored["far"] - anchored["near"] + 1
        row_idx = np.repeat(np.arange(len(rows)), counts)
        shift = concat_ranges(anchored["near"], counts)
        context = np.hstack([anchored["before"][:, ::-1], anchored["suffix"]])
        records = np.zeros(len(row_idx), self.record)
        records["suffix"] = sliding_window_view(context, self.window, 1)[
            row_idx, self.reach - shift
        ]
        records["doc"], records["at"] = (
            anchored["doc"][row_idx],
            anchored["at"][row_idx] - shift,
        )
        records["is_window"] = True
        return self._as_rows(records)

    def repeats(self, rows: np.ndarray, lcp: np.ndarray) -> tuple[Spans, np.ndarray]:
        """Find windows that duplicate an earlier window within the sorted suffixes.

        Returns the duplicate spans and a mask of the rows whose windows are all duplicates.
        Two windows starting `shift` bytes before their anchors are equal if their suffixes share an
        LCP interval of depth `window - shift` and their `before` bytes share one of depth `shift`.
        """
        shares_anchor = lcp >= self.anchor
        candidates = np.flatnonzero(shares_anchor | np.roll(shares_anchor, -1))
        records = self._as_records(rows[candidates])
        lcp = lcp[candidates]
        before_order, before_lcp = sort_rows(records["before"])
        doc_order = np.lexsort((records["at"], records["doc"]))
        before_rank = np.argsort(before_order)[doc_order]
        doc_ids, positions, near, far = (
            records[name][doc_order] for name in ("doc", "at", "near", "far")
        )

        min_shift, max_shift, n_duplicates = (
            np.zeros(len(candidates), np.int32) for _ in range(3)
        )
        for shift in range(far.max(initial=-1) + 1):
            active_idx = np.flatnonzero((near <= shift) & (shift <= far))
            suffix_group = np.cumsum(lcp < self.window - shift)[doc_order[active_idx]]
            before_group = np.cumsum(before_lcp < shift)[before_rank[active_idx]]
            duplicate_idx = active_idx[
                pd.Index(
                    suffix_group * (len(candidates) + 1) + before_group
                ).duplicated()
            ]
            min_shift[duplicate_idx[n_duplicates[duplicate_idx] == 0]] = shift
            max_shift[duplicate_idx] = shift
            n_duplicates[duplicate_idx] += 1

        is_redundant = np.zeros(len(rows), bool)
        is_redundant[candidates[doc_order]] = n_duplicates > far - near
        spans = (doc_ids, positions - max_shift, positions - min_shift + self.window)
        return (
            Spans(*(values[n_duplicates > 0] for values in spans)).merged(),
            is_redundant,
        )

    def _as_rows(self, records: np.ndarray) -> np.ndarray:
        return records.view(np.uint8).reshape(-1, self.record.itemsize)

    def _as_records(self, rows: np.ndarray) -> np.ndarray:
        return rows.view(self.record).ravel()


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each row of a byte matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = mix(hashes + word)
    return hashes.view(np.int64)
