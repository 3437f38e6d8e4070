"""Table-wide vector and matrix sums, using map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    element_at,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from lenslake.functions.matrices import (
    sum_by_group,
    to_matrix,
    matrix_to_list_array,
    normalize_rows,
)
from lenslake.runtime.shipping import map_batches

PartialSumFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def sum_over_batches(
    df: DataFrame, partial_sum_fn: PartialSumFunction, shape: tuple[int, int]
) -> np.ndarray:
    """Accumulate per-batch partial sums into a matrix of the given `shape`.

    `partial_sum_fn(batch)` must return distinct row indices and the values to add to those rows.
    Each task accumulates in place and emits one array per nonzero matrix row.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for row_indices, values in map(partial_sum_fn, batches):
            partial_sum[row_indices] += values
        nonzero_rows = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch(
            {
                "number": nonzero_rows,
                "sums": matrix_to_list_array(partial_sum[nonzero_rows]),
            }
        )

    totals = _sum_arrays_by_group(
        map_batches(df, sum_partition, "number bigint, sums array<double>"), "number"
    ).toArrow()
    result = np.zeros(shape)
    result[totals["number"].to_numpy()] = to_matrix(totals["sums"]).reshape(
        -1, shape[1]
    )
    return result


def mean_vectors(
    entries: DataFrame, group_col: str, unit_vectors: bool = False
) -> DataFrame:
    """Return the mean vector (`centre`) per non-null `group_col`, L2-normalizing the inputs if `unit_vectors` is set."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch[group_col].dictionary_encode()
            vectors = to_matrix(batch["vector"])
            _, totals = sum_by_group(
                normalize_rows(vectors) if unit_vectors else vectors,
                groups.indices.to_numpy(),
            )
            yield pa.record_batch(
                {group_col: groups.dictionary, "sums": matrix_to_list_array(totals)}
            )

    vectors_df = entries.filter(isnotnull(group_col)).select(group_col, "vector")
    partial_sums = map_batches(
        vectors_df,
        sum_batches,
        f"{group_col} {dict(entries.dtypes)[group_col]}, sums array<double>",
    )
    centroid = transform(
        F.slice("sums", 1, size("sums") - 1),
        lambda total: total / element_at("sums", -1),
    )
    return _sum_arrays_by_group(partial_sums, group_col).select(
        group_col, centroid.alias("centre")
    )


def _sum_arrays_by_group(partial_sums: DataFrame, group_col: str) -> DataFrame:
    """Sum the `sums` arrays element-wise per `group_col`. Arrays are exploded only after the single shuffle."""
    elements = partial_sums.repartition(group_col).select(
        group_col, posexplode("sums").alias("position", "sum")
    )
    totals = elements.groupBy(group_col, "position").agg(F.sum("sum").alias("sum"))
    return totals.groupBy(group_col).agg(
        sort_array(collect_list(struct("position", "sum")))["sum"].alias("sums")
    )
