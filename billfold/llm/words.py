"""Vectorized 64-bit hashing of words and word n-grams over batches of text."""

import numpy as np
import pyarrow as pa

from billfold.llm.arrays import (
    distinct,
    sliding_uint64_view,
    flatten_bytes,
    mix,
    odd_multipliers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_bytes,
    concat_ranges,
)

TEXT_BATCH_BYTES = 2**19
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split concatenated texts on ASCII whitespace and return word hashes and per-text offsets."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # A word's hash is the sum of its 8-byte chunk hashes, each salted by its distance from the end.
    chunk_offsets = lengths_to_offsets((ends - starts + 7) >> 3)
    word_ids = offsets_to_segment_ids(chunk_offsets)
    chunk_starts = starts[word_ids] + 8 * (
        np.arange(len(word_ids)) - chunk_offsets[word_ids]
    )
    bytes_left = ends[word_ids] - chunk_starts
    chunks = (
        sliding_uint64_view(np.pad(data, (0, 8)))[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    chunk_hashes = mix(chunks + bytes_left.view(np.uint64) * odd_multipliers(1))
    return np.add.reduceat(chunk_hashes, chunk_offsets[:-1]), np.searchsorted(
        starts, offsets
    )


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets.

    A non-empty text with fewer than `n` words yields a single n-gram.
    """
    n_words = np.diff(offsets)
    starts = offsets + (n - 1) * np.arange(len(offsets))
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hashes
    sums = np.zeros(starts[-1], np.uint64)
    for position, multiplier in enumerate(odd_multipliers(n, seed=n)):
        sums += padded[position : position + len(sums)] * multiplier
    counts = np.maximum(n_words - n + 1, np.minimum(n_words, 1))
    return mix(sums[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(counts)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct word n-gram hashes, after lowercasing ASCII letters."""
    sets = []
    for batch_slice in slice_by_bytes(texts, TEXT_BATCH_BYTES):
        data, offsets = flatten_bytes(texts[batch_slice])
        shingles, offsets = ngram_hashes(*word_hashes(LOWER_CASE[data], offsets), n)
        sets += map(distinct, np.split(shingles, offsets[1:-1]))
    return sets
