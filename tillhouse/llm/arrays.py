"""NumPy helpers for ragged arrays: many short rows in one flat array, with ``offsets`` marking each row's start."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def sparse_matmul(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``counts @ matrix``, where ``counts`` is the sparse count matrix of the given (row, column) pairs."""
    flat_indices = np.sort(
        (rows * len(matrix) + columns).astype(np.min_scalar_type(n_rows * len(matrix)))
    )
    run_offsets = find_run_offsets(flat_indices)
    flat_indices = flat_indices[run_offsets[:-1]].astype(np.int64)
    counts = np.diff(run_offsets).astype(matrix.dtype)
    offsets = np.searchsorted(flat_indices, np.arange(n_rows + 1) * len(matrix))
    product = np.zeros((n_rows, matrix.shape[1]), matrix.dtype)
    for row in np.flatnonzero(np.diff(offsets)):
        row_slice = slice(offsets[row], offsets[row + 1])
        product[row] = counts[row_slice] @ matrix.take(
            flat_indices[row_slice] - row * len(matrix), axis=0
        )
    return product


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
