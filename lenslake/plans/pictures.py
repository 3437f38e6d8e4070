"""Image decoding and model inference pipelines for the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnotnull, posexplode, sha2

from lenslake.functions.images import total_mask_area
from lenslake.functions.prediction import register_model
from lenslake.functions.vectors import norm
from lenslake.jobs.embedding import (
    embed_in_slices,
    embed_regions,
    embed_with_quarantine,
)
from lenslake.models import BrightnessSegmenter, ColourGridEmbedder
from lenslake.operators import images, inference, run_metrics
from lenslake.operators.rows import deduplicate_wide_rows
from lenslake.plans.inputs import checksum, image_files
from lenslake.runtime.sizing import repartition_if_small
from lenslake.runtime.workspace import new_temp_path
from lenslake.sources.collection import read_table

_MODELS = {"embedder": ColourGridEmbedder(), "segmenter": BrightnessSegmenter()}


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's format, dimensions, channels and pixel hash, or nulls if it cannot be fully decoded."""
    return images.decode_images(image_files(spark, data_dir)).select(
        "file_path",
        col("image.format").alias("image_format"),
        "image.height",
        "image.width",
        "image.channels",
        sha2("image.data", 256).alias("data_sha256"),
    )


def convert_images_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each decodable image to RGB and return its dimensions, channel sums and pixel hash."""
    rgb_df = images.to_rgb(
        image_files(spark, data_dir).select("file_path", "content")
    ).filter(isnotnull("rgb"))
    sum_names = "red_sum", "green_sum", "blue_sum"
    sum_cols = (
        col("rgb.channel_sums")[channel].alias(name)
        for channel, name in enumerate(sum_names)
    )
    return rgb_df.select(
        "file_path",
        "rgb.height",
        "rgb.width",
        *sum_cols,
        sha2("rgb.data", 256).alias("rgb_sha256"),
    )


def preprocess_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resized shape and two checksums of the model input tensor, per decodable image and channel."""
    summary_df = images.summarise_model_inputs(
        image_files(spark, data_dir).select("file_path", "content")
    )
    channels_df = summary_df.select(
        "*", posexplode("model_input.channels").alias("channel", "sums")
    )
    return channels_df.select(
        "file_path",
        "channel",
        "model_input.resized_height",
        "model_input.resized_width",
        "sums.*",
    )


def embed_images_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every uploaded file version using a model registered as a SQL UDF."""
    register_model(spark, "embed_image", ColourGridEmbedder())
    put_events_df = read_table(spark, data_dir, "file_events").filter(
        col("operation") == "put"
    )
    uploads_df = repartition_if_small(
        deduplicate_wide_rows(
            put_events_df.select("event_id", "file_path", "content"), "event_id"
        ),
        "event_id",
    )
    query = "SELECT event_id, file_path, embed_image(content) AS clip_embeddings FROM {uploads}"
    return spark.sql(query, uploads=uploads_df)


def embed_images_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's L2-normalized embedding and its original norm."""
    embeddings_df = inference.embed_images(
        image_files(spark, data_dir), ColourGridEmbedder(), normalize=True
    )
    return embeddings_df.select(
        "file_path", "norm", col("clip_embeddings").alias("unit_vector")
    )


def apply_batch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file metadata with summaries of the embedder and segmenter outputs, decoding each image once."""
    return inference.apply_models(image_files(spark, data_dir), _MODELS).select(
        "file_path",
        "folder",
        "modification_time",
        checksum("embedder.output"),
        array_size("segmenter.output").alias("mask_count"),
        total_mask_area("segmenter.output").alias("total_area"),
    )


def segment_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment every decodable image and return each mask's area, coverage and bounding box."""
    return inference.describe_masks(image_files(spark, data_dir), BrightnessSegmenter())


def mask_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful segmentations, failed segmentations and empty masks per folder."""
    segmented_df = inference.segment_images(
        image_files(spark, data_dir), BrightnessSegmenter()
    )
    return run_metrics.mask_outcome_counts(segmented_df, by=["folder"])


def inference_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every file and return the quarantined failures, each with a reason and an error message."""
    output_path = new_temp_path(spark, "embedded")
    _, quarantine_df = embed_with_quarantine(
        image_files(spark, data_dir), ColourGridEmbedder(), output_path
    )
    return quarantine_df


def infer_model_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the input and output signatures of both models from the first 32 files, ordered by path."""
    return inference.infer_signature(
        read_table(spark, data_dir, "image_files"), _MODELS
    )


def embed_masked_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an embedding for every non-empty mask and return the mask area, vector norm and checksum."""
    output_path = new_temp_path(spark, "regions")
    regions_df = embed_regions(
        image_files(spark, data_dir),
        BrightnessSegmenter(),
        ColourGridEmbedder(),
        output_path,
    )
    return regions_df.select(
        "file_path",
        "mask_index",
        "area",
        norm("vector").alias("norm"),
        checksum("vector"),
    )


def resume_embedding_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an embedding job halfway, resume it, and report which attempt wrote each row."""
    files_df = read_table(spark, data_dir, "image_files")
    model = ColourGridEmbedder()
    output_path = new_temp_path(spark, "embedded")
    embed_in_slices(files_df, model, output_path, slices=2, stop_after=1, piece_rows=25)
    embeddings_df = embed_in_slices(
        files_df, model, output_path, slices=2, piece_rows=25
    )
    return embeddings_df.select("file_path", checksum("clip_embeddings"), "attempt")
