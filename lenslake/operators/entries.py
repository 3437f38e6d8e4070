"""Convert source tables to the entry and query schemas that vector operators expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when, xxhash64

from lenslake.functions.vectors import DIMENSION, is_finite, is_valid
from lenslake.operators.rows import get_latest_wide_rows, find_duplicate_keys
from lenslake.runtime.combining import lookup_join


def is_searchable(
    vector: Column | str, dimension: int = DIMENSION, metric: str = "cosine"
) -> Column:
    """Check whether `metric` is defined for the vector. Only cosine rejects zero vectors."""
    return (
        is_valid(vector, dimension)
        if metric == "cosine"
        else is_finite(vector, dimension)
    )


def as_entries(
    df: DataFrame,
    key: str = "file_path",
    vector_col: str = "clip_embeddings",
    dimension: int = DIMENSION,
    metric: str = "cosine",
    row_id: str | None = "id",
) -> DataFrame:
    """Return the latest row per key if its vector is searchable, with no fallback to older valid rows.

    If `row_id` is None, the keys must already be unique.
    """
    latest_df = (
        get_latest_wide_rows(df, key, row_id)
        if row_id
        else df.filter(col(key).isNotNull())
    )
    searchable_df = latest_df.filter(is_searchable(vector_col, dimension, metric))
    return searchable_df.withColumnsRenamed({key: "key", vector_col: "vector"})


def rejected_rows(
    df: DataFrame,
    key: str = "file_path",
    vector_col: str = "clip_embeddings",
    dimension: int = DIMENSION,
    metric: str = "cosine",
    row_id: str | None = "id",
) -> DataFrame:
    """Return the rows that `as_entries` drops, with a `reason` of 'null_key', 'superseded' or 'invalid_vector'.

    Without `row_id`, the latest row is undefined, so all rows with a duplicate key are reported as 'repeated_key'.
    """
    id_cols = [row_id, key] if row_id else [key]
    searchable = is_searchable(vector_col, dimension, metric).alias("searchable")
    validated_df = df.select(
        *id_cols, searchable, xxhash64(row_id or vector_col).alias("salt")
    )
    duplicate_keys = find_duplicate_keys(df, key, row_id or key).withColumnRenamed(
        "repeated_key", key
    )
    is_duplicate = col(row_id) < col("latest_id") if row_id else isnotnull("latest_id")
    reason = (
        when(isnull(key), "null_key")
        .when(is_duplicate, "superseded" if row_id else "repeated_key")
        .when(~col("searchable"), "invalid_vector")
    )
    reasons_df = lookup_join(
        validated_df, duplicate_keys, key, salt_by="salt", how="left"
    ).select(*id_cols, reason.alias("reason"))
    return reasons_df.filter(col("reason").isNotNull())


def as_queries(
    df: DataFrame,
    query_id: str = "query_id",
    vector_col: str = "query_vector",
    dimension: int = DIMENSION,
    metric: str = "cosine",
) -> DataFrame:
    """Return the rows with a searchable vector, with columns renamed to match the query schema."""
    searchable_df = df.filter(is_searchable(vector_col, dimension, metric))
    return searchable_df.withColumnsRenamed(
        {query_id: "query_id", vector_col: "vector"}
    )


def entries_as_queries(
    entries: DataFrame, *extra_cols: Column, exclude_self: bool = False
) -> DataFrame:
    """Build one query per entry, with its key as `query_id`, to search a collection against itself or another."""
    queries = entries.select(col("key").alias("query_id"), "vector", *extra_cols)
    return queries.withColumn("exclude", col("query_id")) if exclude_self else queries
