"""Jobs that embed a table of images and store the output: with a failure quarantine, per region, or in resumable slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    crc32,
    floor,
    inline,
    isnull,
    lit,
    when,
)

from lenslake.models.base import Embedder, Segmenter
from lenslake.models.composed import RegionEmbedder
from lenslake.operators.inference import apply_model, embed_images, with_failure_details
from lenslake.operators.rows import get_row_location
from lenslake.runtime.combining import semi_join
from lenslake.runtime.sizing import repartition_if_small
from lenslake.sources.append_table import AppendTable
from lenslake.sources.parquet import write_parquet


def embed_with_quarantine(
    images_df: DataFrame, model: Embedder, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the embeddings and the failures, with their reasons, to separate partitions and return both.

    A single write produces both partitions, so the model runs only once.
    """
    results_df = with_failure_details(
        embed_images(images_df.select("file_path", "content"), model)
    ).drop("seconds")
    outcome = when(isnull("error_message"), "embedded").otherwise("quarantined")
    saved_df = write_parquet(
        results_df.withColumn("outcome", outcome), path, partition_by="outcome"
    )
    vectors_df = saved_df.filter(col("outcome") == "embedded").select(
        "file_path", model.output_column
    )
    quarantine_df = saved_df.filter(col("outcome") == "quarantined")
    return vectors_df, quarantine_df.select(
        "file_path", "byte_count", "reason", "error_message"
    )


def embed_regions(
    images_df: DataFrame, segmenter: Segmenter, embedder: Embedder, path: str
) -> DataFrame:
    """Write file_path, mask_index, area and vector for every non-empty mask, so that regions can be searched."""
    model = RegionEmbedder(segmenter, embedder)
    return write_parquet(
        apply_model(images_df, model).select("file_path", inline(model.output_column)),
        path,
    )


def embed_in_slices(
    images_df: DataFrame,
    model: Embedder,
    path: str,
    slices: int = 64,
    stop_after: int | None = None,
    piece_rows: int = 1_000_000,
) -> DataFrame:
    """Embed the images missing from the table at `path`, appending each slice as it completes.

    Rerunning after a crash, or after `stop_after` slices, resumes where the job left off. Stored
    failures are not retried. Each row records the `attempt` that wrote it. Returns the full table.

    Each slice reads only its own source files, whether they are images in a folder or files of a Parquet table.
    A Parquet file is split across slices only if it has more than `piece_rows` rows.
    """
    location = get_row_location(images_df)
    source_file = (
        lit(None).cast("string") if location is None else location["file_path"]
    )
    slice_key = (
        crc32("file_path")
        if location is None
        else crc32(source_file) + floor(location["row_index"] / piece_rows)
    )
    sliced_df = images_df.select(
        "file_path",
        "content",
        source_file.alias("file"),
        (slice_key % slices).alias("slice"),
    )
    schema = f"file_path string, {model.output_column} {model.output_type}, error_message string, attempt int"
    table = AppendTable(images_df.sparkSession, path, schema)
    processed_df = table.read()
    aggregates = (
        count("*").alias("images"),
        count("attempt").alias("stored"),
        F.max("attempt").alias("attempt"),
    )
    by_slice = sliced_df.join(processed_df, "file_path", "left").groupBy("slice")
    slice_stats = by_slice.agg(
        *aggregates, collect_set("file").alias("files")
    ).collect()
    attempt = 1 + max((stats.attempt or 0 for stats in slice_stats), default=0)
    for stats in sorted(stats for stats in slice_stats if stats.stored < stats.images)[
        :stop_after
    ]:
        pending_df = sliced_df.filter(col("slice") == stats.slice)
        if stats.files:
            pending_df = pending_df.filter(col("file").isin(stats.files))
        if stats.stored:
            pending_df = semi_join(
                pending_df,
                pending_df.select("file_path").join(
                    processed_df, "file_path", "left_anti"
                ),
            )
        embedded_df = embed_images(
            repartition_if_small(pending_df, "file_path"), model
        ).withColumn("attempt", lit(attempt))
        table.append(embedded_df.select(processed_df.columns))
    return table.read()
