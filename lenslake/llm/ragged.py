"""Executor-side helpers for ragged arrays, stored as a flat array of values plus a length for each row."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the texts' bytes, and the start offset of each text followed by the final end offset."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Return a string array view of `data`, split at `offsets`. This is the inverse of `to_byte_buffer`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group flat values into one list per row."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def count_per_row(indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count how many of the flat `indices` fall in each row. The indices must be in ascending order."""
    return np.diff(indices.searchsorted(np.cumsum(lengths)), prepend=0)


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the integer ranges with these starts and lengths, returning each element's range index and value."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - (np.cumsum(lengths) - lengths))[range_indices],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all rows into consecutive slices whose total size, excluding the last row, is less than `limit`."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(sizes)]))
