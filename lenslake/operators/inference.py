"""Run batch inference on image DataFrames, and report model signatures and errors."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from lenslake.functions.images import failure_reason
from lenslake.functions.prediction import BATCH_SIZE, predictions
from lenslake.models.base import BatchModel, Embedder, Segmenter
from lenslake.models.composed import MaskGeometry, UnitEmbedder
from lenslake.operators.rows import sample_rows, expand_struct


class SignatureMismatchError(TypeError):
    """Raised when a model's input column is missing or has the wrong type."""


def check_signature(images: DataFrame, input_col: str = "content") -> None:
    """Fail fast with `SignatureMismatchError` if `input_col` is missing or is not binary."""
    actual_type = dict(images.dtypes).get(input_col, "no such column")
    if actual_type != "binary":
        raise SignatureMismatchError(
            f"the model reads {input_col} as binary, but the table has {actual_type}"
        )


def apply_models(
    images: DataFrame,
    models: Mapping[str, BatchModel],
    input_col: str = "content",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add a struct column of `output`, `error` and `seconds` per named model. Each image is decoded only once."""
    check_signature(images, input_col)
    return expand_struct(
        images, predictions(images.sparkSession, models, col(input_col), batch_size)
    )


def apply_model(
    images: DataFrame,
    model: BatchModel,
    input_col: str = "content",
    output_col: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add the model's output, `error_message` and `seconds` to every row.

    Failed images get a null output and an error message. `seconds` is the row's share of the batch
    inference time, excluding load time.
    """
    predictions_df = apply_models(images, {"_prediction": model}, input_col, batch_size)
    return predictions_df.withColumns(
        {
            output_col or model.output_column: col("_prediction.output"),
            "error_message": col("_prediction.error"),
            "seconds": col("_prediction.seconds"),
        }
    ).drop("_prediction")


def embed_images(
    images: DataFrame, model: Embedder, normalize: bool = False
) -> DataFrame:
    """Compute image embeddings with `apply_model`.

    With `normalize`, vectors are L2-normalized and `norm` holds the original norm. Zero vectors become null.
    """
    if not normalize:
        return apply_model(images, model)
    normalized_df = apply_model(images, UnitEmbedder(model), output_col="_unit")
    return normalized_df.withColumns(
        {model.output_column: col("_unit.vector"), "norm": col("_unit.norm")}
    ).drop("_unit")


def segment_images(images: DataFrame, model: Segmenter) -> DataFrame:
    """Segment images with `apply_model`, using a small batch size because masks are large."""
    return apply_model(images, model, batch_size=8)


def describe_masks(
    images: DataFrame, model: Segmenter, key: str = "file_path"
) -> DataFrame:
    """Segment images and return one row per mask with its key and `MaskGeometry` fields. Failed images are skipped."""
    return apply_model(images, MaskGeometry(model)).select(
        key, inline(MaskGeometry.output_column)
    )


def embedding_udf(
    spark: SparkSession, model: Embedder
) -> Callable[[Column | str], Column]:
    """Return a column function that embeds image bytes, giving null on failure. For SQL, use `register_model`."""

    def embed(content: Column | str) -> Column:
        column = col(content) if isinstance(content, str) else content
        return predictions(spark, {"model": model}, column)["model"]["output"]

    return embed


def inference_errors(predictions_df: DataFrame, key: str = "file_path") -> DataFrame:
    """Return the key and `error_message` of each row that failed inference."""
    return predictions_df.filter(col("error_message").isNotNull()).select(
        key, "error_message"
    )


def with_failure_details(
    predictions_df: DataFrame, input_col: str = "content"
) -> DataFrame:
    """Replace `input_col` with its `byte_count` and, for failed rows, a `reason`."""
    reason = when(col("error_message").isNotNull(), failure_reason(input_col))
    byte_count = coalesce(length(input_col), lit(0)).cast("bigint")
    return predictions_df.withColumns(
        {"byte_count": byte_count, "reason": reason}
    ).drop(input_col)


def infer_signature(
    images: DataFrame,
    models: Mapping[str, BatchModel],
    n: int = 32,
    input_col: str = "content",
    key: str = "file_path",
) -> DataFrame:
    """Infer each model's input and output signature by running it on the `n` rows with the smallest keys.

    `sample_values` counts non-null values, and `observed_length` is the maximum size of an array output.
    """
    check_signature(images, input_col)
    predictions_df = apply_models(
        sample_rows(images, n, order_by=key).select(input_col), models, input_col
    )

    def describe_column(
        model_name: str, direction: str, column_name: str, column: Column
    ) -> Column:
        data_type = predictions_df.select(column).schema[0].dataType
        max_length = (
            F.max(array_size(column))
            if isinstance(data_type, ArrayType)
            else lit(None).cast("int")
        )
        return struct(
            lit(model_name).alias("model"),
            lit(direction).alias("direction"),
            lit(column_name).alias("column_name"),
            lit(data_type.simpleString()).alias("data_type"),
            count(column).alias("sample_values"),
            max_length.alias("observed_length"),
        )

    signature_structs = []
    for name, model in models.items():
        signature_structs.append(
            describe_column(name, "input", input_col, col(input_col))
        )
        signature_structs.append(
            describe_column(name, "output", model.output_column, col(name)["output"])
        )
    return predictions_df.agg(array(*signature_structs).alias("signature")).select(
        inline("signature")
    )
