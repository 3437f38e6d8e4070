"""Data quality and reconciliation checks for folders, embedding tables and index sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from lenslake.functions.paths import scan_status
from lenslake.functions.vectors import DIMENSION, VECTOR_ERROR_TYPES, vector_error_type
from lenslake.runtime.combining import union_by_name


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as `total_rows`."""
    return df.agg(count("*").alias("total_rows"))


def count_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return `row_count` and any additional aggregates for each value of `key`, including null."""
    return df.groupBy(key).agg(count("*").alias("row_count"), *aggregates)


def count_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the exact distinct key count as `unique_rows`. Null counts as one key."""
    return df.select(key).distinct().agg(count("*").alias("unique_rows"))


def reconcile_counts(
    before_df: DataFrame, after_df: DataFrame, key: str = "file_path", **filters: Column
) -> DataFrame:
    """Return a single row with the row and distinct key counts before and after a step.

    Each named condition in `filters` adds a column counting the matching rows in `after_df`.
    """
    flags = (condition.alias(name) for name, condition in filters.items())
    after_df = after_df.select(key, lit("after").alias("side"), *flags)
    conditions = {side: col("side") == side for side in ("before", "after")} | {
        name: col(name) for name in filters
    }
    union_df = union_by_name(
        before_df.select(key, lit("before").alias("side")), after_df
    )
    per_key = union_df.groupBy(key).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return per_key.agg(
        _sum_or_zero(col("before")).alias("total_rows_before"),
        count_if(col("before") > 0).alias("unique_rows_before"),
        _sum_or_zero(col("after")).alias("total_rows_after"),
        count_if(col("after") > 0).alias("unique_rows_after"),
        *(_sum_or_zero(col(name)).alias(name) for name in filters),
    )


def summarise_paths(
    files: DataFrame, embeddings: DataFrame, latest: Column
) -> DataFrame:
    """For each path in either table, return `scanned`, `embedding_rows` and `latest` from its newest embedding row."""
    stored_df = embeddings.filter(col("file_path").isNotNull()).select(
        "file_path", "id", latest.alias("latest")
    )
    union_df = union_by_name(
        files.select("file_path", lit(True).alias("is_file")), stored_df
    )
    return union_df.groupBy("file_path").agg(
        (count("is_file") > 0).alias("scanned"),
        count_if(isnull("is_file")).alias("embedding_rows"),
        max_by("latest", "id").alias("latest"),
    )


def reconcile_paths(
    files: DataFrame, embeddings: DataFrame, vector_col: str = "clip_embeddings"
) -> DataFrame:
    """Return the paths whose embeddings are flagged as 'missing', 'orphan', 'failed' or 'repeated'.

    Row counts alone can't detect these: a failed image still has a row, and a duplicate can offset a missing row.
    """
    problem = (
        when(col("embedding_rows") == 0, "missing")
        .when(~col("scanned"), "orphan")
        .when(col("latest"), "failed")
        .when(col("embedding_rows") > 1, "repeated")
    )
    summary = summarise_paths(files, embeddings, latest=isnull(vector_col))
    return summary.select(
        "file_path", problem.alias("problem"), "embedding_rows"
    ).filter(col("problem").isNotNull())


def scan_coverage(files: DataFrame) -> DataFrame:
    """Return file and byte counts per folder and scan outcome, including files that a scan silently skips."""
    return files.groupBy(
        "folder", scan_status("file_path", col("length")).alias("outcome")
    ).agg(
        count("*").alias("files"),
        F.sum("length").alias("total_bytes"),
        F.max("modification_time").alias("last_modified"),
    )


def validate_index_source(
    df: DataFrame,
    key: str = "file_path",
    vector_col: str = "clip_embeddings",
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return a single row counting null keys, duplicate keys and each vector error type, computed in one scan."""
    statuses = (*VECTOR_ERROR_TYPES, "valid_vectors")
    status_df = df.select(
        key,
        coalesce(vector_error_type(vector_col, dimension), lit("valid_vectors")).alias(
            "_kind"
        ),
    )
    per_key = count_by_key(
        status_df,
        key,
        *(count_if(col("_kind") == status).alias(status) for status in statuses),
    )
    row_count = col("row_count")
    return per_key.agg(
        _sum_or_zero(row_count).alias("total_rows"),
        _sum_or_zero(when(isnull(key), row_count)).alias("null_keys"),
        _sum_or_zero(when(isnotnull(key), row_count - 1)).alias("duplicate_keys"),
        *(_sum_or_zero(col(status)).alias(status) for status in statuses),
    )


def _sum_or_zero(counts: Column) -> Column:
    return coalesce(F.sum(counts), lit(0))
