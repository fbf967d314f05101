"""Convert between Arrow list columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    width = len(column[0]) if len(column) else 0
    return np.asarray(pc.list_flatten(column)).reshape(len(column), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows``; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
