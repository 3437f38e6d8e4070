"""Decoding, colour conversion and preprocessing of image columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from lenslake.functions.images import decode_image
from lenslake.functions.matrices import chunk_slices
from lenslake.functions.rasters import Preprocessing, to_rgb_arrays
from lenslake.runtime.shipping import map_batches

# A tensor can be 1000x the size of its source file, so keep output batches small.
_IMAGES_PER_BATCH = 64


def decode_images(images: DataFrame, content_col: str = "content") -> DataFrame:
    """Add an `image` struct with format, height, width, channels and data, or null if decoding fails."""
    decoded_df = images.withColumn(
        "image", decode_image(images.sparkSession, content_col)
    )
    return decoded_df.withColumn(
        "image", when(col("image.error").isNull(), col("image").dropFields("error"))
    )


def to_rgb(images: DataFrame, content_col: str = "content") -> DataFrame:
    """Replace `content_col` with an `rgb` struct: height, width, RGB `data` and the three `channel_sums`."""

    def convert_image(image: np.ndarray) -> tuple:
        planes = [image[:, :, channel] for channel in range(3)]
        return (
            *image.shape[:2],
            np.stack(planes, axis=2).tobytes(),
            [int(plane.sum()) for plane in planes],
        )

    return _map_images(
        images,
        content_col,
        "rgb",
        "height int, width int, data binary, channel_sums array<bigint>",
        convert_image,
    )


def preprocess_images(
    images: DataFrame,
    preprocessing: Preprocessing = Preprocessing(),
    content_col: str = "content",
) -> DataFrame:
    """Replace `content_col` with `model_input`: resized_height, resized_width and a flat channel-first `tensor`."""

    def preprocess_image(image: np.ndarray) -> tuple:
        tensor = preprocessing.tensor(image).astype(np.float32)
        return *preprocessing.resized_shape(*image.shape[:2]), tensor.ravel()

    output_ddl = "resized_height int, resized_width int, tensor array<float>"
    return _map_images(images, content_col, "model_input", output_ddl, preprocess_image)


def summarise_model_inputs(
    images: DataFrame,
    preprocessing: Preprocessing = Preprocessing(),
    content_col: str = "content",
) -> DataFrame:
    """Preprocess as in `preprocess_images`, but reduce each tensor to two checksums per channel in the worker.

    The checksums are the mean of the squared values, and the same mean with each square multiplied by its
    1-based position.
    """
    num_pixels = preprocessing.size**2

    def summarise_image(image: np.ndarray) -> tuple:
        squares = preprocessing.tensor(image).reshape(3, num_pixels)
        np.square(squares, out=squares)
        checksums = zip(
            squares.mean(axis=1), squares @ np.arange(1.0, num_pixels + 1) / num_pixels
        )
        return *preprocessing.resized_shape(*image.shape[:2]), list(checksums)

    output_ddl = "resized_height int, resized_width int, channels array<struct<mean_square:double,weighted_square:double>>"
    return _map_images(images, content_col, "model_input", output_ddl, summarise_image)


def _map_images(
    images: DataFrame,
    content_col: str,
    output_col: str,
    output_ddl: str,
    transform_fn: Callable[[np.ndarray], tuple],
) -> DataFrame:
    """Replace `content_col` with the struct `transform_fn` returns for the RGB image, or null if decoding fails."""
    output_field = StructField(output_col, StructType.fromDDL(output_ddl))
    output_type = to_arrow_type(output_field.dataType)
    passthrough_df = images.drop(content_col)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rgb_arrays = to_rgb_arrays(batch["_image"])
            for chunk in chunk_slices(len(batch), _IMAGES_PER_BATCH):
                results = [
                    None if image is None else transform_fn(image)
                    for image in rgb_arrays[chunk]
                ]
                yield batch[chunk].drop_columns("_image").append_column(
                    output_col, pa.array(results, output_type)
                )

    decoded_df = images.select(
        *passthrough_df.columns,
        decode_image(images.sparkSession, content_col).alias("_image"),
    )
    return map_batches(
        decoded_df,
        transform_batches,
        StructType([*passthrough_df.schema, output_field]),
    )
