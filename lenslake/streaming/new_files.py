"""Incrementally embed new files in a watched directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lenslake.models.base import Embedder
from lenslake.operators.inference import embed_images
from lenslake.runtime.combining import anti_join
from lenslake.runtime.filesystem import list_file_names
from lenslake.runtime.workspace import checkpoint_dataframe, releasing_checkpoints
from lenslake.sources.folders import (
    IMAGE_PATTERN,
    add_to_manifest,
    list_scannable_files,
    stream_manifest,
)
from lenslake.streaming.trigger import write_available


def embed_new_files(
    spark: SparkSession,
    folder: str,
    model: Embedder,
    table_path: str,
    checkpoint: str,
    pattern: str = IMAGE_PATTERN,
) -> DataFrame:
    """Append file_path, vector and error_message for each new file, exactly once, and return the table.

    The executors list `folder`, and paths missing from the table are queued in a manifest under `checkpoint`.
    Overwritten files are not reprocessed. Use `index_file_events` to also handle overwrites and deletes.
    """
    manifest_path = f"{checkpoint}/manifest"

    def embed_queued_files() -> DataFrame:
        embedded = embed_images(stream_manifest(spark, manifest_path, folder), model)
        output = embedded.select("file_path", model.output_column, "error_message")
        write_available(
            output,
            output.writeStream.format("parquet").option("path", table_path),
            checkpoint,
        )
        return spark.read.schema(output.schema).parquet(table_path)

    # Drain any manifest entries left by an interrupted run first, or those files would be queued twice.
    table = (
        embed_queued_files()
        if "manifest" in list_file_names(spark, checkpoint)
        else None
    )
    with releasing_checkpoints():
        new_files = list_scannable_files(spark, folder, pattern)
        if list_file_names(spark, f"{table_path}/_spark_metadata"):
            new_files = checkpoint_dataframe(
                anti_join(
                    new_files, spark.read.schema("file_path string").parquet(table_path)
                )
            )
        if table is not None and new_files.isEmpty():
            return table
        add_to_manifest(new_files, manifest_path)
    return embed_queued_files()
