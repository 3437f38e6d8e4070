"""Profile the collection and reconcile its files with its embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2

from lenslake.operators import audit, run_metrics
from lenslake.operators.rows import (
    project_columns,
    sample_per_group,
    scanned_files,
    with_row_id,
)
from lenslake.sources.collection import read_table


def folder_scan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes per folder by scan outcome: scanned, or skipped as hidden, non-matching or empty."""
    return audit.scan_coverage(read_table(spark, data_dir, "image_files"))


def sample_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first scanned file by path in each folder, as a deterministic sample for testing a model."""
    sample = sample_per_group(
        scanned_files(read_table(spark, data_dir, "image_files")), "folder", "file_path"
    )
    return project_columns(
        sample, "folder", "file_path", "length", content_sha256=sha2("content", 256)
    )


def assign_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file a deterministic id derived only from its path, and flag id collisions in `collides`."""
    files_with_ids = with_row_id(
        read_table(spark, data_dir, "image_files").select("file_path")
    )
    return files_with_ids.withColumn(
        "collides", count("*").over(Window.partitionBy("id")) > 1
    )


def distinct_index_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest id for each path in the embedding table, including null."""
    embeddings = read_table(spark, data_dir, "image_embeddings")
    return audit.count_by_key(embeddings, "file_path", F.max("id").alias("latest_id"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scanned files, which gives the expected output row count of an embedding job."""
    return audit.count_rows(scanned_files(read_table(spark, data_dir, "image_files")))


def count_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct paths in the embedding table, counting null as one value."""
    return audit.count_distinct_keys(
        read_table(spark, data_dir, "image_embeddings"), "file_path"
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and distinct path counts between the scanned files (before) and the embedding table (after)."""
    files = scanned_files(read_table(spark, data_dir, "image_files"))
    return audit.reconcile_counts(
        files, read_table(spark, data_dir, "image_embeddings")
    )


def reconcile_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths that are missing, orphaned, failed or duplicated in the embedding table."""
    files = scanned_files(read_table(spark, data_dir, "image_files"))
    return audit.reconcile_paths(files, read_table(spark, data_dir, "image_embeddings"))


def validate_index_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the embedding table's key and vector data quality violations by type."""
    return audit.validate_index_source(read_table(spark, data_dir, "image_embeddings"))


def embedding_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored embeddings by length, treating failures as length 0."""
    return run_metrics.embedding_length_stats(
        read_table(spark, data_dir, "image_embeddings")
    )
