"""Helpers for converting between Arrow batches of equal-length lists and NumPy matrices."""

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa


def group_batches(batches: Iterable[Sized], min_rows: int) -> Iterator[list]:
    """Yield groups of consecutive batches with at least ``min_rows`` rows; the last may be smaller."""
    group, n_rows = [], 0
    for batch in batches:
        group.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield group
            group, n_rows = [], 0
    if n_rows:
        yield group


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
