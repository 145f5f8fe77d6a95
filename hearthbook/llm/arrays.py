"""Ragged array utilities for vectorizing NumPy operations over many short sequences."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# Number of values per slice when a memory-intensive operation processes a very long row.
STRETCH = 2**19


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array. Row ``n`` is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array) -> Self:
        """Convert an Arrow list array, or a binary array as bytes. Nulls are not supported."""
        if pa.types.is_list(array.type):
            return cls(
                array.flatten().to_numpy(),
                lengths_to_bounds(array.value_lengths().to_numpy()),
            )
        offset_dtype = np.int64 if pa.types.is_large_binary(array.type) else np.int32
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, offset_dtype, array.offset + len(array) + 1)[
            array.offset :
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(values, bounds.astype(np.int64) - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        return gather_slices(self.values, self.bounds[rows], self.lengths[rows])

    def view(self, dtype: np.dtype | str) -> "Ragged":
        """Return the same rows with their bytes reinterpreted as ``dtype``."""
        values = self.values.view(dtype)
        return Ragged(values, self.bounds * self.values.itemsize // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


class Runs(NamedTuple):
    """Half-open ranges into a ``Ragged``'s values, grouped into rows by ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> Runs:
    """Find the maximal runs of true values in ``mask``, split at the row ``bounds``."""
    padded = np.concatenate([[False], mask, [False]])
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & after)
    return Runs(
        starts, np.flatnonzero(is_boundary & before), np.searchsorted(starts, bounds)
    )


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def positions_to_rows(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def prefix_mask(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a flat mask that selects the first ``counts[n]`` values of each row ``n``."""
    run_lengths = np.column_stack([counts, lengths - counts]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[n], starts[n] + lengths[n])``."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Ragged:
    """Copy the given, possibly overlapping, slices of ``values`` into a ragged array."""
    return Ragged(values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths))


def iter_overlapping_slices(size: int, window: int = 1) -> Iterator[slice]:
    """Yield bounded slices over ``size`` values so each sliding ``window`` fits in exactly one."""
    for start in range(0, max(size - window + 1, 1), STRETCH):
        yield slice(start, start + STRETCH + window - 1)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(changes(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))
