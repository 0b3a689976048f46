"""Executor-side helpers for ragged arrays in Arrow's list layout: flat values plus row offsets (``bounds``)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_row(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    bounds = run_bounds(values)
    return values[bounds[:-1]], np.diff(bounds)


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of an Arrow list column, which must not contain nulls."""
    return np.asarray(pc.list_flatten(column)), lengths_to_bounds(
        np.asarray(pc.list_value_length(column))
    )


def slices_by_size(texts: pa.Array, size: int = 1 << 19) -> Iterator[slice]:
    """Split a text column at row boundaries into slices of about ``size`` bytes to limit task memory usage."""
    start_offsets = lengths_to_bounds(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1
    )[:-1]
    return (
        slice(int(start), int(end))
        for start, end in pairwise(run_bounds(start_offsets // size))
    )
