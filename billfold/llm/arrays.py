"""NumPy and Arrow helpers for executor-side processing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Return deterministic pseudo-random odd multipliers, each a bijection on uint64 values."""
    return mix(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is bytes i to i + 7 of `data` as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into bytes and offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row i holds the bytes of values[offsets[i]:offsets[i + 1]]."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into values and offsets, treating nulls as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def slice_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of up to `max_bytes`; an oversized string gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        stop = max(int(stop_within_limit), start + 1)
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to bound memory usage."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
            # Arrow's allocator would otherwise keep the freed memory, even in an idle worker.
            pa.default_memory_pool().release_unused()


def rechunk_arrays(
    arrays: Iterable[np.ndarray], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield the elements of `arrays` in chunks of `chunk_size`; only the last may be shorter."""
    buffer, n_buffered = [], 0
    for array in arrays:
        while n_buffered + len(array) >= chunk_size:
            chunk = np.concatenate([*buffer, array[: chunk_size - n_buffered]])
            array = array[chunk_size - n_buffered :]
            buffer, n_buffered = [], 0
            yield chunk
        buffer.append(array)
        n_buffered += len(array)
    if n_buffered:
        yield np.concatenate(buffer)
