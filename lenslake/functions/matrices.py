"""Executor-side conversions between Arrow vector columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROWS_PER_SLICE = 2048


def _to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if not isinstance(column, pa.ChunkedArray):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a vector column to a matrix with one row per vector. Binary columns are unpacked as bit vectors."""
    vectors = _to_contiguous_array(vectors)
    if len(vectors) == 0:
        return np.empty((0, 0))
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        packed = np.frombuffer(b"".join(vectors.to_pylist()), np.uint8)
        return np.unpackbits(packed.reshape(len(vectors), -1), axis=1)
    if vectors.null_count or len(vectors.value_lengths().unique()) > 1:
        raise ValueError(
            "vectors must be non-null and equally long; filter them with is_valid first"
        )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def filter_finite_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the vectors that have `dimension` finite elements, and the mask that selects them."""
    valid_mask = (
        pc.equal(vectors.value_lengths(), dimension)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    matrix = (
        vectors.filter(valid_mask)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, dimension)
    )
    valid_mask[valid_mask] = finite_mask = np.isfinite(matrix).all(axis=1)
    return matrix if finite_mask.all() else matrix[finite_mask], valid_mask


def scattered(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Scatter `values`, in order, to the positions where `valid_mask` is true, and fill the rest with null."""
    return values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of `matrix` to an Arrow list array."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """Group `values` into one list per row. `row_indices` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def row_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, in double precision."""
    return np.sqrt(rowwise_dot(matrix, matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, in double precision. All-zero rows are left unchanged."""
    norms = row_lengths(matrix)
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot products of corresponding rows, in double precision.

    Matrix multiplication can give slightly different results for identical rows depending on their position.
    This function is position-independent, so scoring and tie-breaking rely on it.
    """
    dots = np.empty(len(left))
    for chunk in chunk_slices(len(left), 128):
        dots[chunk] = np.multiply(left[chunk], right[chunk], dtype=np.float64).sum(
            axis=1
        )
    return dots


def rowwise_matmul(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `matrix @ weights` row by row so that identical rows give identical results."""
    return (matrix.astype(np.float64, copy=False)[:, None, :] @ weights)[:, 0, :]


def sum_by_group(
    matrix: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct groups and the double-precision sum of each group's rows, with its row count appended."""
    grouped_rows = sorted(row_indices_by_value(pa.array(groups)).items())
    totals = [
        np.append(matrix[rows].sum(axis=0, dtype=np.float64), len(rows))
        for _, rows in grouped_rows
    ]
    return np.array([group for group, _ in grouped_rows]), np.array(totals)


def chunk_slices(count: int, chunk_size: int) -> Iterator[slice]:
    """Yield slices that cover `count` rows in chunks of at most `chunk_size`."""
    return (
        slice(start, min(start + chunk_size, count))
        for start in range(0, count, chunk_size)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split Spark's batches into small zero-copy slices to limit memory, since scoring copies its input several times."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(len(batch), _ROWS_PER_SLICE)
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of `batch_size`. The last batch may be smaller."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            buffer.append(batch[:remaining])
            batch, remaining = batch[remaining:], batch_size
            yield _concat_and_clear(buffer)
        if len(batch):
            buffer.append(batch)
            remaining -= len(batch)
    if buffer:
        yield _concat_and_clear(buffer)


def _concat_and_clear(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches, then clear the buffer so the rows aren't held in memory twice."""
    combined = buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
    buffer.clear()
    return combined


def rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. `groups` must be sorted ascending."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def row_indices_by_value(column: pa.Array | pa.ChunkedArray) -> dict[Any, np.ndarray]:
    """Map each distinct value of `column` to its row indices, in ascending order."""
    encoded = _to_contiguous_array(column).dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    index_groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return dict(zip(encoded.dictionary.to_pylist(), index_groups))


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices where `mask` is true. Much faster than `np.nonzero` for sparse masks."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each row an integer code. Two rows share a code if and only if they are identical."""
    matrix = np.ascontiguousarray(matrix)
    row_bytes = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
    )
    return row_bytes.dictionary_encode().indices.to_numpy()


def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count, for each element, the earlier occurrences of the same value."""
    order = np.argsort(values, kind="stable")
    counts = np.empty(len(values), np.int64)
    counts[order] = rank_within_groups(values[order])
    return counts
