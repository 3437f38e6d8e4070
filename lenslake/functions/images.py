"""Column functions for encoded images and segmentation masks."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    length,
    lit,
    substring,
    when,
)
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructType

from lenslake.runtime.shipping import register_java_function

DECODER_NAME = "lenslake_decode_image"

IMAGE_TYPE = (
    StructType()
    .add("format", StringType())
    .add("height", IntegerType())
    .add("width", IntegerType())
    .add("channels", IntegerType())
    .add("data", BinaryType())
    .add("error", StringType())
)

# Hex-encoded magic bytes of JPEG, PNG and BMP files.
_IMAGE_MAGIC_BYTES = ("FFD8", "89504E47", "424D")


def register_decoder(spark: SparkSession) -> None:
    """Register the SQL function `lenslake_decode_image(content, max_pixels)`. A null `max_pixels` means no limit."""
    source = resources.files(__package__) / "DecodeImage.java"
    register_java_function(
        spark, DECODER_NAME, "lenslake.DecodeImage", source, IMAGE_TYPE
    )


def decode_image(
    spark: SparkSession, content: Column | str, max_pixels: int | None = None
) -> Column:
    """Decode JPEG, PNG or BMP bytes into an `IMAGE_TYPE` struct using the JVM's built-in decoders.

    `data` has the same layout as Spark's image data source: row-major from the top, in grayscale, BGR
    or BGRA. Invalid or truncated images return null `data` and an `error`, as do images larger than
    `max_pixels` when it is set. An image that doesn't fit in memory fails the task.
    """
    register_decoder(spark)
    return call_function(DECODER_NAME, content, lit(max_pixels).cast("bigint"))


def failure_reason(content: Column | str) -> Column:
    """Classify undecodable content as 'empty', 'damaged' (starts with image magic bytes) or 'not_an_image'."""
    header_hex = F.hex(substring(content, 1, 4))
    return (
        when(coalesce(length(content), lit(0)) == 0, "empty")
        .when(header_hex.rlike(f"^({'|'.join(_IMAGE_MAGIC_BYTES)})"), "damaged")
        .otherwise("not_an_image")
    )


def total_mask_area(masks_col: str) -> Column:
    """Return the total pixel area of an image's masks, or null if segmentation failed."""
    return aggregate(
        col(masks_col)["area"], lit(0).cast("bigint"), lambda total, area: total + area
    )
