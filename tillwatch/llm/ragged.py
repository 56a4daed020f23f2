"""Ragged arrays: one variable-length numeric list per row, stored as flat values and offsets."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, then the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size)."""
    bounds = bounds_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: type = np.uint8) -> Self:
        """Reinterpret the bytes of a non-null string or binary column as `dtype` values."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> Self:
        """Build a ragged array from an Arrow list column without nulls."""
        return cls(
            column.flatten().to_numpy(),
            bounds_from_sizes(column.value_lengths().to_numpy()),
        )

    @classmethod
    def from_pairs(
        cls, row_indices: np.ndarray, values: np.ndarray, n_rows: int
    ) -> Self:
        """Group values by row index into `n_rows` rows."""
        order = np.argsort(row_indices, kind="stable")
        return cls(
            values[order], bounds_from_sizes(np.bincount(row_indices, minlength=n_rows))
        )

    @classmethod
    def side_by_side(cls, parts: Sequence[Self]) -> Self:
        """Concatenate the corresponding rows of several ragged arrays."""
        sizes = np.concatenate([part.sizes for part in parts])
        stacked = cls(
            np.concatenate([part.values for part in parts]), bounds_from_sizes(sizes)
        )
        interleaved = stacked.take(
            np.arange(len(sizes)).reshape(len(parts), -1).T.ravel()
        )
        return cls(interleaved.values, interleaved.bounds[:: len(parts)])

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary column containing the raw bytes of each row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return concat_ranges(0, self.sizes)

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same row lengths and the given values."""
        return type(self)(values, self.bounds)

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the order given."""
        starts = self.bounds[row_indices]
        sizes = self.bounds[row_indices + 1] - starts
        return type(self)(
            self.values[concat_ranges(starts, sizes)], bounds_from_sizes(sizes)
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Return the float64 sum of each row, or 0 for an empty row."""
        totals = np.zeros(len(self))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return totals

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return the distinct values of each row in ascending order, and their per-row counts."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        return self.holding(values).where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def distinct(self) -> Self:
        """Deduplicate each row and sort it in ascending order."""
        return self.counted()[0]

    def overlaps(self, members: np.ndarray) -> np.ndarray:
        """Count each row's values found in `members`, which must be a non-empty, ascending set."""
        candidates = members.take(np.searchsorted(members, self.values), mode="clip")
        return self.where(candidates == self.values).sizes
