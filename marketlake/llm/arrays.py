"""NumPy helpers for hashing and ragged arrays. A ragged array is flat `values` plus `bounds`, its n_rows + 1 offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

RaggedArray = tuple[np.ndarray, np.ndarray]

# The 64-bit golden ratio constant and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. This is several times faster than `np.unique` on short arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    sums = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size exceeds `limit` by at most one item."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    boundaries = [0, *split_points.tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def from_lists(rows: pa.ListArray) -> RaggedArray:
    """Convert a numeric Arrow list array without nulls to a ragged array."""
    return rows.flatten().to_numpy(), lengths_to_offsets(
        rows.value_lengths().to_numpy()
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing the raw bytes of each row."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    rows: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View an Arrow string or binary array without nulls as a ragged array that shares its memory."""
    rows = rows.cast(pa.large_binary())
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, rows.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode (LEB128) each row of unsigned integers into one binary value, using seven data bits per byte."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return to_binary(data, offsets[bounds])


def unpack(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = from_binary(rows)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.uint64)
    widths = np.diff(ends, prepend=-1)
    pending = np.flatnonzero(widths > 1)
    for offset_from_end in range(1, widths.max(initial=0)):
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 127
        )
        pending = pending[widths[pending] > offset_from_end + 1]
    return values, np.searchsorted(ends, bounds)


def pack_steps(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each row before applying `pack`. The deltas are small when rows are mostly ascending."""
    deltas = np.diff(values, prepend=np.uint64(0))
    row_starts = bounds[:-1][np.diff(bounds) > 0]
    deltas[row_starts] = values[row_starts]
    return pack(deltas, bounds)


def unpack_steps(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, bounds = unpack(rows)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(deltas)])
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )
