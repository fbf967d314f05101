"""Ragged arrays: variable-length rows in one flat array, as in Arrow's string and list layouts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def slice_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield row slices with about ``SLICE_BYTES`` in ``column``, plus at most one large value."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_bounds(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    )
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


class Ragged(NamedTuple):
    """Ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> Ragged:
        """Reinterpret a string or binary column as ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.sizes)

    def take(self, rows: np.ndarray) -> Ragged:
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return Ragged(self.values[concat_ranges(starts, sizes)], sizes_to_bounds(sizes))

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], indices.searchsorted(self.bounds))

    def reduce(self, data: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``data`` (one entry per value) by row with ``ufunc``. Empty rows give 0."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(data, self.bounds[:-1][non_empty])
        result = np.zeros(self.n_rows, reduced.dtype)
        result[non_empty] = reduced
        return result

    def sorted(self) -> Ragged:
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        return Ragged(values, self.bounds)

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        mask = np.ones(len(self.values), bool)
        mask[1:] = self.values[1:] != self.values[:-1]
        mask[self.bounds[:-1][self.sizes > 0]] = True
        return mask

    def distinct(self) -> Ragged:
        """Sort and deduplicate the values in each row."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.run_starts())

    def to_binary(self) -> pa.Array:
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)
