"""Table readers and column expressions shared by the predefined queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lenslake.functions.vectors import weighted_checksum
from lenslake.operators.centres import Centroids
from lenslake.operators.classification import with_labels
from lenslake.operators.entries import as_entries, as_queries
from lenslake.runtime.sizing import repartition_if_small
from lenslake.sources.collection import read_table


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file snapshot, repartitioning it if small so that decoding uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "image_files"), "file_path")


def read_entries(
    spark: SparkSession, data_dir: str, *columns: str, metric: str = "cosine"
) -> DataFrame:
    """Read the embedding table as entries with `key`, `vector` and any additional `columns`."""
    return as_entries(
        read_table(spark, data_dir, "image_embeddings"), metric=metric
    ).select("key", "vector", *columns)


def read_labelled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries joined with their `label`, which is null for most rows."""
    return with_labels(
        read_entries(spark, data_dir), read_table(spark, data_dir, "image_labels")
    )


def read_saved_queries(
    spark: SparkSession, data_dir: str, *columns: str, metric: str = "cosine"
) -> DataFrame:
    """Read the saved searches as queries with `query_id`, `vector` and any additional `columns`."""
    queries = as_queries(read_table(spark, data_dir, "saved_searches"), metric=metric)
    return queries.select("query_id", "vector", *columns)


def read_centres(spark: SparkSession, data_dir: str) -> Centroids:
    """Collect the collection's precomputed centroids to the driver."""
    return Centroids.collect(read_table(spark, data_dir, "index_cells"))


def file_path() -> Column:
    """Return the `key` column aliased to its source name, `file_path`."""
    return col("key").alias("file_path")


def checksum(vector_col: str) -> Column:
    """Return the `weighted_sum` checksum that reports show instead of a vector; null unless it has 512 finite values."""
    return weighted_checksum(vector_col).alias("weighted_sum")
