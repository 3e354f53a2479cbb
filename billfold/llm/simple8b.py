"""Simple-8b word-aligned encoding (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each word select how many values are packed into the remaining 60. Values too
wide to pack efficiently are replaced by an escape code and stored in a separate array. Words never
cross block boundaries, and each block's word and escape offsets are recorded, so any range can be
decoded independently.
"""

from typing import NamedTuple

import numpy as np

from billfold.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
PAYLOAD_BITS = 60
BLOCK = 1024


class PackedValues(NamedTuple):
    """Simple-8b encoded values. The last block is zero-padded."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray
    escape_code: int


def pack(values: np.ndarray) -> PackedValues:
    """Encode unsigned integers of any bit width."""
    min_dtype = np.min_scalar_type(values.max(initial=0))
    blocks = np.pad(values.astype(min_dtype), (0, -len(values) % BLOCK)).reshape(
        -1, BLOCK
    )
    escape_code = _choose_escape_code(blocks)
    is_escaped = blocks >= escape_code
    escapes = blocks[is_escaped]
    if len(escapes):
        blocks = np.minimum(blocks, escape_code)

    selectors = _widest_selectors(blocks).ravel()
    starts = _word_starts(selectors)
    selectors = selectors[starts]
    codes = blocks.ravel()
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for _, word_idx, slots, shifts in _group_by_selector(selectors):
        words[word_idx] |= np.bitwise_or.reduce(
            codes[starts[word_idx] + slots] << shifts, axis=0
        )
    word_offsets = np.searchsorted(starts, np.arange(len(blocks) + 1) * BLOCK)
    return PackedValues(
        words,
        word_offsets,
        escapes,
        lengths_to_offsets(is_escaped.sum(axis=1)),
        escape_code,
    )


def unpack(packed: PackedValues, start: int, stop: int) -> np.ndarray:
    """Return the values in `[start, stop)`, decoding only the blocks that contain them."""
    start_block = start // BLOCK
    end_block = -(-stop // BLOCK)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(starts[-1], packed.escapes.dtype)
    for selector, word_idx, slots, shifts in _group_by_selector(selectors):
        values[starts[word_idx] + slots] = (words[word_idx] >> shifts) & (
            2 ** BITS[selector] - 1
        )
    escape_slice = slice(
        packed.escape_offsets[start_block], packed.escape_offsets[end_block]
    )
    values[values == packed.escape_code] = packed.escapes[escape_slice]
    return values[start - start_block * BLOCK : stop - start_block * BLOCK]


def _choose_escape_code(blocks: np.ndarray) -> int:
    """Return the all-ones code for the bit width that minimizes the size of words plus escapes."""

    def estimate_size(bits: int) -> float:
        n_escaped = np.count_nonzero(blocks >= 2**bits - 1)
        return blocks.size * 8 / (PAYLOAD_BITS // bits) + n_escaped * blocks.itemsize

    return 2 ** min(BITS[BITS.index(8) :], key=estimate_size) - 1


def _widest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    selectors = np.full(blocks.shape, len(BITS) - 1, np.uint8)
    window_or = blocks
    for selector in reversed(range(len(BITS) - 1)):
        step = COUNTS[selector] - COUNTS[selector + 1]
        window_or = window_or[:, :-step] | window_or[:, step:]
        selectors[:, : window_or.shape[1]] -= window_or < 2 ** BITS[selector]
    return selectors


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Find the start position of each word, stepping through all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[positions % BLOCK != 0]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray):
    """Yield (selector, word indices, slots, shifts) for each used selector of nonzero bit width.

    Slots and shifts are column vectors.
    """
    for selector in np.flatnonzero(np.bincount(selectors)):
        if BITS[selector]:
            slots = np.arange(COUNTS[selector])[:, None]
            shifts = (slots * BITS[selector]).astype(np.uint64)
            yield selector, np.flatnonzero(selectors == selector), slots, shifts
