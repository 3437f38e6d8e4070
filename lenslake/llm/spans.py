"""Remove spans of lines or words from documents using built-in functions, in time linear in document length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    col,
    flatten,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def span(first: Column, last: Column) -> Column:
    """Pack the inclusive range `first` to `last` into one bigint.

    Spark's set functions hash numbers but compare structs pairwise. The low 32 bits hold `last - first`,
    because the hash is the XOR of the two halves and nearby positions would cancel out.
    """
    return shiftleft(first.cast("bigint"), 32) + (last - first)


def remove_spans(df: DataFrame, units_col: str, spans: Column) -> DataFrame:
    """Merge possibly overlapping `spans` and filter the elements they cover out of the array column `units_col`.

    Adds the array `kept`, the count `n_removed`, and `removed_spans` with zero-based `first` and `last` positions.
    """

    def expand_span(packed_span: Column) -> Column:
        first = shiftright(packed_span, 32).cast("int")
        return sequence(first, first + packed_span.bitwiseAND(0xFFFFFFFF).cast("int"))

    covered = col("covered")
    units = col(units_col)
    uncovered = array_except(sequence(lit(0), size(units) - 1), covered)
    span_starts = array_except(
        covered, transform(covered, lambda position: position + 1)
    )
    span_ends = array_except(covered, transform(covered, lambda position: position - 1))
    all_covered = array_distinct(
        flatten(transform(sort_array(spans), expand_span))
    ).alias("covered")
    # The generator blocks predicate pushdown. Otherwise a caller's filter would make Spark inline the expression
    # behind `units_col` into the lambda below, re-splitting the text once per line.
    merged_df = df.select(
        *df.drop(units_col).columns, inline(array(struct(units_col, all_covered)))
    )
    return merged_df.withColumns(
        {
            "kept": when(size(covered) == 0, units).otherwise(
                transform(uncovered, lambda i: units[i])
            ),
            "n_removed": size(covered).cast("bigint"),
            "removed_spans": arrays_zip(
                span_starts.alias("first"), span_ends.alias("last")
            ),
        }
    )
