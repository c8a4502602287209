"""NumPy and Arrow helpers for work inside a task.

A ragged array is a flat array of values plus ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

MAX_SLICE_ROWS = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def ragged_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each value of a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array, which is zero for an empty row."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], axis=0)
    return sums


def run_lengths(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and how often each occurs."""
    changes = np.ones(len(ordered) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=changes[1:-1])
    bounds = np.flatnonzero(changes)
    return ordered.take(bounds[:-1]), np.diff(bounds)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as a ragged array of bytes. Null is empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Texts as Python strings. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") if value else "" for value in raw]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each row of a ragged array."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_ragged_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lists as a ragged array. A null list is empty."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(lengths)


def text_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive runs of whole texts, each of at most ``size`` bytes or of one longer text."""
    bounds = lengths_to_offsets(np.asarray(pc.fill_null(pc.binary_length(texts), 0)))
    first = 0
    while first < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        end = min(max(fitting, first + 1), first + MAX_SLICE_ROWS)
        yield slice(first, end)
        first = end
