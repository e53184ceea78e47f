"""NumPy and Arrow helpers used inside Spark tasks."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_LENGTH = 1 << 21


def batch_slices(values: pa.Array, length: int = SLICE_LENGTH) -> list[slice]:
    """Split non-null strings or lists into slices of about ``length`` bytes or items. Primitives are not split."""
    if not len(values):
        return []
    if pa.types.is_primitive(values.type):
        return [slice(0, len(values))]
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    batch_starts = run_starts(lengths_to_offsets(sizes.to_numpy() + 1)[:-1] // length)
    return [
        slice(start, stop)
        for start, stop in pairwise([*batch_starts.tolist(), len(values)])
    ]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of Python ``bytes``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each offset-delimited group into one binary value, which Spark transfers much faster than a list."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_arrays(
    values: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_arrays`` into a flat numeric array and its group offsets."""
    data, offsets = flatten_bytes(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each offset-delimited group. Empty groups sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal values in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def merge_windows(
    starts: np.ndarray, width: int, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows per group into (starts, ends, groups). ``starts`` must be ascending."""
    is_boundary = (np.diff(starts) > width) | (np.diff(groups) != 0)
    is_first, is_last = np.ones((2, len(starts)), bool)
    is_first[1:] = is_last[:-1] = is_boundary
    return starts[is_first], starts[is_last] + width, groups[is_first]


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply the SplitMix64 output function, which is a permutation of the 64-bit integers for each seed."""
    values = values + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
