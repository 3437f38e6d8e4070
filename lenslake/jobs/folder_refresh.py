"""Incrementally refresh a folder's embedding table and its index without re-embedding unchanged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, substring_index

from lenslake.functions.vectors import DIMENSION
from lenslake.index.vector_index import VectorIndex, current_generation
from lenslake.jobs.indexing import (
    build_catch_up_feed,
    create_index,
    last_applied_version,
)
from lenslake.models.base import Embedder
from lenslake.operators.changes import as_upserts, table_changes
from lenslake.operators.inference import embed_images
from lenslake.operators.rows import with_unique_id
from lenslake.runtime.combining import semi_join, union_by_name
from lenslake.runtime.workspace import (
    checkpoint_dataframe,
    releasing_checkpoints,
    stored,
)
from lenslake.sources.catalog import create_parent_namespace, get_storage_path
from lenslake.sources.folders import IMAGE_PATTERN, read_files, list_scannable_files
from lenslake.sources.keyed_table import DELETED_COLUMN, KeyedTable


@releasing_checkpoints()
def refresh_folder(
    spark: SparkSession,
    folder: str,
    model: Embedder,
    table_name: str,
    index_name: str,
    pattern: str = IMAGE_PATTERN,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Upsert embeddings for new and modified files, delete rows for removed files, and sync the index.

    The first run creates the table and the index. A file is modified if its length or modification time changed,
    and it keeps its id. Returns each file_path whose vector changed, with its `table_change` and `index_change`:
    'insert', 'update', 'delete' or 'none'. If a run fails, the next run completes its work.
    """
    create_parent_namespace(spark, table_name)
    path = get_storage_path(spark, table_name, "table")
    listing_df = list_scannable_files(spark, folder, pattern)
    if KeyedTable.exists(spark, path):
        table = KeyedTable.open(spark, path)
        table_diff_df = _refresh_table(table, listing_df, folder, model)
    else:
        initial_df = _embed_listed_files(
            with_unique_id(listing_df), folder, model
        ).withColumn("commit_version", lit(1).cast("bigint"))
        table = KeyedTable.create(
            initial_df, path, ["file_path"], ["commit_version"], name=table_name
        )
        table_diff_df = table.read().select("file_path", lit("insert"))

    if current_generation(spark, index_name):
        index_diff_df = _refresh_index(VectorIndex.open(spark, index_name), table)
    else:
        index = create_index(
            spark,
            table_name,
            index_name,
            vector_column=model.output_column,
            dimension=dimension,
        )
        index_diff_df = index.entries().select("key", lit("insert"))
    table_diff_df = table_diff_df.toDF("file_path", "table_change")
    index_diff_df = index_diff_df.toDF("file_path", "index_change")
    return stored(table_diff_df.join(index_diff_df, "file_path", "full").fillna("none"))


def _embed_listed_files(
    listing_df: DataFrame, folder: str, model: Embedder
) -> DataFrame:
    embedded_df = embed_images(read_files(listing_df, folder), model)
    return embedded_df.select(
        "file_path",
        model.output_column,
        "error_message",
        "id",
        "modification_time",
        "length",
    )


def _refresh_table(
    table: KeyedTable, listing_df: DataFrame, folder: str, model: Embedder
) -> DataFrame:
    existing_df = table.read()
    file_stat = struct("modification_time", "length")
    joined_df = listing_df.join(
        existing_df.select("file_path", "id", file_stat.alias("stored_stamp")),
        "file_path",
        "full",
    )
    changed_df = checkpoint_dataframe(
        joined_df.filter(~file_stat.eqNullSafe(col("stored_stamp"))).drop(
            "stored_stamp"
        )
    )

    is_new = isnull("id")
    is_deleted = isnull("length")
    to_embed_df = union_by_name(
        with_unique_id(changed_df.filter(is_new), taken=existing_df),
        changed_df.filter(~is_new & ~is_deleted),
    )
    version = (table.history().agg(F.max("commit_version")).first()[0] or 1) + 1
    updates_df = checkpoint_dataframe(
        union_by_name(
            _embed_listed_files(to_embed_df, folder, model),
            changed_df.filter(is_deleted),
        )
    )
    table.merge(
        updates_df.withColumns(
            {"commit_version": lit(version), DELETED_COLUMN: is_deleted}
        )
    )

    snapshots = semi_join(
        existing_df, changed_df.select("file_path")
    ), updates_df.filter(~is_deleted)
    old_df, new_df = (df.select("file_path", model.output_column) for df in snapshots)
    return _extract_change_types(
        table_changes(old_df, new_df, "file_path", version), "file_path"
    )


def _refresh_index(index: VectorIndex, table: KeyedTable) -> DataFrame:
    pending_df = table.history().filter(
        col("commit_version") > last_applied_version(index)
    )
    version = pending_df.agg(F.max("commit_version")).first()[0]
    feed = checkpoint_dataframe(
        build_catch_up_feed(
            index, version, pending_df.select(col("file_path").alias("key"))
        )
    )
    index.merge(as_upserts(feed, "key"))
    index.compact_if_due()
    return _extract_change_types(feed, "key")


def _extract_change_types(feed: DataFrame, key: str) -> DataFrame:
    change_type = col("_change_type")
    return feed.filter(change_type != "update_preimage").select(
        key, substring_index(change_type, "_", 1)
    )
