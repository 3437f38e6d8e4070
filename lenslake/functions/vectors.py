"""Column functions on `array<float>` vectors.

The checks use built-in functions that stay inside generated code. Sums over the elements go through
Arrow, because Spark interprets lambdas one boxed element at a time, which is several times slower.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    concat_ws,
    get,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

from lenslake.functions.matrices import (
    filter_finite_vectors,
    rowwise_dot,
    row_lengths,
    scattered,
)
from lenslake.runtime.shipping import make_arrow_udf

DIMENSION = 512
VECTOR_ERROR_TYPES = ("null_vectors", "wrong_length", "non_finite", "zero_vectors")


def vector_error_type(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Return the first of `VECTOR_ERROR_TYPES` that applies, or null for a valid vector."""
    infinity = lit(math.inf).cast("float")
    # NaN sorts above infinity, and array_contains returns null if there is no match and an element is null.
    all_finite = (array_max(vector) < infinity) & ~array_contains(vector, -infinity)
    all_zero = (
        (get(vector, 0) == 0) & (array_max(vector) == 0) & (array_min(vector) == 0)
    )
    return (
        when(isnull(vector), "null_vectors")
        .when(size(vector) != dimension, "wrong_length")
        .when(all_finite, when(all_zero, "zero_vectors"))
        .otherwise("non_finite")
    )


def is_valid(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Check that the vector has `dimension` finite elements and is non-zero, so it can be normalized."""
    return vector_error_type(vector, dimension).isNull()


def is_finite(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Check that the vector has `dimension` finite elements, which is sufficient for distances and dot products."""
    return coalesce(vector_error_type(vector, dimension) == "zero_vectors", lit(True))


def norm(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Return the L2 norm in double precision, or null if the vector fails `is_finite`."""
    return _reduce_vector(vector, dimension, row_lengths)


def weighted_checksum(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Return an order-sensitive checksum, the sum of `(i + 1) * v[i]`, or null if the vector fails `is_finite`."""
    weights = np.arange(1.0, dimension + 1)
    return _reduce_vector(
        vector,
        dimension,
        lambda matrix: rowwise_dot(matrix, np.broadcast_to(weights, matrix.shape)),
    )


def _reduce_vector(
    vector: Column | str, dimension: int, reduce_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    def reduce_batch(vectors: pa.Array) -> pa.Array:
        matrix, valid_mask = filter_finite_vectors(vectors, dimension)
        return scattered(pa.array(reduce_fn(matrix)), valid_mask)

    return make_arrow_udf(reduce_batch, "double")(vector)


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash to use as a grouping or join key in place of the full vector."""
    return concat_ws(":", *(F.hex(xxhash64(lit(seed), *cols)) for seed in (1, 2)))
