"""Segments words into pieces using suffix-array matching and edge relaxation.

The words are concatenated and their suffixes sorted. Two binary searches per piece find the range
of suffixes that start with it. Those occurrences are the edges of a lattice; they are sorted by
position and relaxed from left to right.

For a unigram model, each position keeps the incoming edge with the best total score (Viterbi). BPE
cannot be decoded by total score. Its result is the unique path on which every adjacent pair of
pieces is the BPE encoding of its own concatenation, so each position keeps the edge that is
compatible with the one selected at that edge's start.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from billfold.llm.arrays import lengths_to_offsets, concat_ranges
from billfold.llm.piece_model import BPE, BYTE, NORMAL, UNKNOWN, PieceModel

# SentencePiece scores an unknown character this much below its lowest-scoring piece.
UNKNOWN_PENALTY = 10
STRETCH = 2**18
PAIR_CACHE_SIZE = 2**18
MAX_UNICODE_CHAR = "\U0010ffff"
WORD_START = -1


class Lattice:
    """Segmentation lattice for a unigram or BPE model.

    An edge label is a piece id or, for an unknown character, vocabulary size plus code point.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        vocab = dict(sorted(model.ids_of_type(NORMAL).items()))
        self.score_of = {piece: model.scores[id_] for piece, id_ in vocab.items()}
        self.depth = max(map(len, vocab))
        self.ids = np.array(list(vocab.values()))
        self.lengths = np.array(list(map(len, vocab)))
        self.lowest = np.array(list(vocab), f"<U{self.depth}")
        self.highest = np.array(
            [piece.ljust(self.depth, MAX_UNICODE_CHAR) for piece in vocab]
        )
        self.byte_ids = {
            model.surface(id_)[0]: id_ for id_ in model.ids_of_type(BYTE).values()
        }
        self.unknown_id = model.types.index(UNKNOWN)
        self.suits = lru_cache(PAIR_CACHE_SIZE)(self._suits)

    def segment(self, words: list[str]) -> pa.ListArray:
        """Return the piece ids of each normalized word."""
        # Separate words by one character, so that no position both ends one and starts another.
        offsets = lengths_to_offsets([len(word) + 1 for word in words])
        best_labels: list[int | None] = [None] * offsets[-1]
        for start in offsets[:-1].tolist():
            best_labels[start] = WORD_START
        relax = (
            self._relax_by_merges
            if self.model.algorithm == BPE
            else self._relax_by_scores
        )
        relax(chain.from_iterable(self._edges(" ".join(words), offsets)), best_labels)
        paths = [self._path_to(end - 1, best_labels) for end in offsets[1:].tolist()]
        return pa.array(paths, pa.list_(pa.int32()))

    def _edges(self, text: str, word_offsets: np.ndarray) -> Iterator[Iterable[tuple]]:
        """Yield the (start, end, label) edges within words, sorted by end and then longest first.

        Edges are yielded one chunk of text at a time, to limit memory use on very long words.
        """
        for chunk_start in range(0, len(text), STRETCH):
            window_start = max(chunk_start - self.depth, 0)
            starts, ends, labels = self._occurrences(
                text[window_start : chunk_start + STRETCH]
            )
            starts = starts + window_start
            ends = ends + window_start
            positions = np.arange(window_start, min(chunk_start + STRETCH, len(text)))
            word_ends = (
                word_offsets[np.searchsorted(word_offsets, positions, "right")] - 1
            )
            max_ends = np.minimum(word_ends, chunk_start + STRETCH)[
                starts - window_start
            ]
            in_bounds = np.flatnonzero((chunk_start < ends) & (ends <= max_ends))
            order = in_bounds[
                np.argsort(ends[in_bounds] * len(text) + starts[in_bounds])
            ]
            yield zip(
                starts[order].tolist(), ends[order].tolist(), labels[order].tolist()
            )

    def _occurrences(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        suffixes = sliding_window_view(np.pad(codes, (0, self.depth - 1)), self.depth)
        suffixes = np.ascontiguousarray(suffixes).view(self.lowest.dtype).ravel()
        suffix_array = np.argsort(suffixes)
        lower_bounds = np.searchsorted(suffixes, self.lowest, "left", suffix_array)
        counts = (
            np.searchsorted(suffixes, self.highest, "right", suffix_array)
            - lower_bounds
        )

        starts = suffix_array[concat_ranges(lower_bounds, counts)]
        ends = starts + np.repeat(self.lengths, counts)
        labels = np.repeat(self.ids, counts)
        unknown = np.flatnonzero(
            np.bincount(starts[ends == starts + 1], minlength=len(codes)) == 0
        )
        labels = np.append(labels, len(self.model.pieces) + codes[unknown])
        return np.append(starts, unknown), np.append(ends, unknown + 1), labels

    def _relax_by_scores(self, edges, best_labels: list) -> None:
        scores = self.model.scores
        unknown_score = min(self.score_of.values()) - UNKNOWN_PENALTY
        best_scores = [
            0.0 if best_label == WORD_START else -math.inf for best_label in best_labels
        ]
        for start, end, label in edges:
            total = best_scores[start] + (
                scores[label] if label < len(scores) else unknown_score
            )
            if total > best_scores[end]:
                best_scores[end], best_labels[end] = total, label

    def _relax_by_merges(self, edges, best_labels: list) -> None:
        is_compatible = self.suits
        for start, end, label in edges:
            if best_labels[end] is None and is_compatible(best_labels[start], label):
                best_labels[end] = label

    def _suits(self, prev_label: int, label: int) -> bool:
        """Check whether BPE encodes the concatenation of two pieces as exactly those pieces.

        The highest-scoring pair is merged first, and ties go to the leftmost pair.
        """
        expected = [self._spelling(x) for x in (prev_label, label) if x != WORD_START]
        symbols = list("".join(expected))
        get_score = self.score_of.get
        no_merge = -math.inf
        scores = [
            get_score(left + right, no_merge) for left, right in pairwise(symbols)
        ]
        while (best_score := max(scores, default=no_merge)) > no_merge:
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del scores[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(scores))):
                scores[i] = get_score(symbols[i] + symbols[i + 1], no_merge)
        return symbols == expected

    def _spelling(self, label: int) -> str:
        pieces = self.model.pieces
        return pieces[label] if label < len(pieces) else chr(label - len(pieces))

    def _path_to(self, end: int, best_labels: list) -> list[int]:
        pieces, backtrace = self.model.pieces, []
        while (label := best_labels[end]) != WORD_START:
            if label < len(pieces):
                backtrace.append(label)
                end -= len(pieces[label])
            else:
                encoded = reversed(self._spelling(label).encode())
                backtrace += (
                    map(self.byte_ids.get, encoded)
                    if self.byte_ids
                    else [self.unknown_id]
                )
                end -= 1
        return backtrace[::-1]
