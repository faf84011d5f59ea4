"""Vectorized NumPy utilities for ragged arrays, stored as flat values plus row offsets.

As in Arrow list arrays, row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row's values along the first axis. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def argsort_by_row(row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices that sort by row index, then by value."""
    order = np.argsort(values)
    # NumPy uses a linear-time radix sort for integers of up to 16 bits.
    downcast_indices = row_indices.astype(
        np.min_scalar_type(row_indices.max(initial=0))
    )
    return order[np.argsort(downcast_indices[order], kind="stable")]


def distinct_by_row(
    row_indices: np.ndarray, values: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts, and the row offsets."""
    order = argsort_by_row(row_indices, values)
    row_indices = row_indices[order]
    values = values[order]
    run_offsets = find_run_offsets(row_indices, values)
    offsets = lengths_to_offsets(
        np.bincount(row_indices[run_offsets[:-1]], minlength=row_count)
    )
    return values[run_offsets[:-1]], np.diff(run_offsets), offsets


def window_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's sliding windows of ``width`` values. Return the hashes and row offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for i in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += values[i : i + len(hashes)]
    return mix(hashes[concat_ranges(offsets[:-1], counts)]), lengths_to_offsets(counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a numeric Arrow list array."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(lengths)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class KeyIndex:
    """Static hash index with constant-time lookup of uniformly distributed 64-bit keys."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys.view(np.uint64))
        self._keys = np.append(keys.view(np.uint64)[order], ~np.uint64(0))
        self._places = np.append(order, -1).astype(np.int32)
        slot_bits = len(keys).bit_length() + 1
        self._shift = 64 - slot_bits
        slot_starts = np.arange(1 << slot_bits, dtype=np.uint64) << self._shift
        self._first_of_slot = np.searchsorted(self._keys, slot_starts).astype(np.int32)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original array, or -1 if it is missing."""
        keys = keys.view(np.uint64)
        positions = self._first_of_slot[(keys >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < keys[pending]]
        return np.where(self._keys[positions] == keys, self._places[positions], -1)
