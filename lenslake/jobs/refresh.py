"""Incrementally refresh an embedding table, embedding as few images as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from lenslake.functions.vectors import DIMENSION, is_valid
from lenslake.models.base import Embedder
from lenslake.operators.audit import summarise_paths
from lenslake.operators.changes import EVENT_ORDER, file_upserts, table_changes
from lenslake.operators.inference import embed_images
from lenslake.operators.rows import fetch_rows
from lenslake.runtime.sizing import repartition_if_small
from lenslake.runtime.workspace import checkpoint_dataframe
from lenslake.sources.keyed_table import DELETED_COLUMN, KeyedTable
from lenslake.sources.parquet import write_parquet


def create_embedding_table(
    images: DataFrame, model: Embedder, path: str, name: str | None = None
) -> KeyedTable:
    """Embed every image into a new table that `merge_file_events` can update and an index can track by `name`."""
    embeddings = embed_images(images, model).select(
        "file_path",
        model.output_column,
        "error_message",
        lit(None).cast("timestamp").alias("event_time"),
        lit(None).cast("bigint").alias("event_id"),
    )
    return KeyedTable.create(embeddings, path, ["file_path"], EVENT_ORDER, name=name)


def merge_file_events(table: KeyedTable, events: DataFrame, model: Embedder) -> None:
    """Merge the latest put or delete event for each path. Already applied or superseded puts are not embedded."""
    table.merge(
        file_upserts(events),
        lambda updates: embed_images(repartition_if_small(updates, "file_path"), model),
    )


def backfill_embeddings(
    table: KeyedTable, files: DataFrame, model: Embedder, dimension: int = DIMENSION
) -> DataFrame:
    """Embed and upsert files whose stored vector is 'missing', 'failed' or 'invalid'; return their paths and reasons.

    `table` is keyed by file_path and ordered by id. New rows get ids greater than any existing id.
    Columns other than id and the vector are taken from `files`.
    """
    existing_df = table.read()
    vector_col = model.output_column
    is_valid_vector = when(isnotnull(vector_col), is_valid(vector_col, dimension))
    reason = (
        when(col("embedding_rows") == 0, "missing")
        .when(isnull("latest"), "failed")
        .when(~col("latest"), "invalid")
    )
    status_df = summarise_paths(files, existing_df, latest=is_valid_vector).filter(
        "scanned"
    )
    backfill_df = checkpoint_dataframe(
        status_df.select("file_path", reason.alias("reason")).dropna()
    )
    next_id = (existing_df.agg(F.max("id")).first()[0] or 0) + 1
    embedded = embed_images(
        repartition_if_small(
            fetch_rows(files, backfill_df.select("file_path")), "file_path"
        ),
        model,
    )
    table.merge(
        embedded.withColumns(
            {"id": monotonically_increasing_id() + next_id, DELETED_COLUMN: lit(False)}
        )
    )
    return backfill_df


def publish_changes(
    old: DataFrame, new: DataFrame, feed_path: str, version: int, key: str = "file_path"
) -> DataFrame:
    """Append the diff of two snapshots to the change feed as commit `version`, and return that commit's rows."""
    change_feed = write_parquet(
        table_changes(old, new, key, version), feed_path, append=True
    )
    return change_feed.filter(col("_commit_version") == version)
