"""Embedding table maintenance: merges, backfills, point-in-time queries and change feed audits."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from lenslake.jobs import refresh
from lenslake.models import ColourGridEmbedder
from lenslake.operators.changes import apply_changes, summarise_commits
from lenslake.operators.rows import get_latest_wide_rows, scanned_files
from lenslake.plans.inputs import checksum, image_files
from lenslake.runtime.sizing import broadcast_if_small
from lenslake.runtime.workspace import new_temp_path
from lenslake.sources.collection import read_table
from lenslake.sources.keyed_table import KeyedTable


def merge_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an embedding table, merge later file events into it, and label each path as inserted, replaced or kept."""
    model = ColourGridEmbedder()
    table = refresh.create_embedding_table(
        image_files(spark, data_dir), model, new_temp_path(spark, "embeddings")
    )
    refresh.merge_file_events(table, read_table(spark, data_dir, "file_events"), model)
    merged_df = table.read().select(
        "file_path", "event_id", checksum(model.output_column)
    )
    snapshot_df = table.snapshot().select("file_path", lit(True).alias("existed"))
    outcome = (
        when(isnull("existed"), "inserted")
        .when(isnull("event_id"), "kept")
        .otherwise("replaced")
    )
    joined_df = merged_df.join(snapshot_df, "file_path", "left")
    return joined_df.select(
        "file_path", "event_id", outcome.alias("outcome"), "weighted_sum"
    )


def backfill_missing_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scanned files that lack a valid vector into a copy of the embedding table, and return those rows."""
    embeddings_df = read_table(spark, data_dir, "image_embeddings")
    table = KeyedTable.create(
        embeddings_df, new_temp_path(spark, "embeddings"), ["file_path"], ["id"]
    )
    files_df = scanned_files(read_table(spark, data_dir, "image_files"))
    backfill_df = broadcast_if_small(
        refresh.backfill_embeddings(table, files_df, ColourGridEmbedder())
    )
    return (
        table.read()
        .join(backfill_df, "file_path")
        .select("file_path", "reason", checksum("clip_embeddings"))
    )


def embeddings_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 1, 16, tzinfo=timezone.utc),
) -> DataFrame:
    """Reconstruct the embedding table as of `moment` from its snapshot and change feed."""
    snapshot_df = get_latest_wide_rows(read_table(spark, data_dir, "image_embeddings"))
    as_of_df = apply_changes(
        snapshot_df, read_table(spark, data_dir, "embedding_changes"), as_of=moment
    )
    return as_of_df.select(
        "file_path", "id", "folder", "commit_version", checksum("clip_embeddings")
    )


def audit_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-commit counts of changes, duplicate rows and invalid vectors, and the cumulative net row change."""
    return summarise_commits(read_table(spark, data_dir, "embedding_changes"))
