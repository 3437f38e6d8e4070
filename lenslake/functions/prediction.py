"""Batch inference as a column function. Errors are isolated per row, so a bad image doesn't affect the others."""

from __future__ import annotations

import functools
import pickle
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lenslake.functions.images import DECODER_NAME, decode_image, register_decoder
from lenslake.functions.matrices import chunk_slices, to_struct_array
from lenslake.functions.rasters import to_rgb_arrays
from lenslake.models.base import BatchModel
from lenslake.runtime.shipping import make_arrow_udf

BATCH_SIZE = 64

# Flush a batch of large images early once its pixel data reaches this size.
_MAX_BATCH_BYTES = 128 << 20


def predictions(
    spark: SparkSession,
    models: Mapping[str, BatchModel],
    content: Column,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Return a struct with `output`, `error` and `seconds` per named model. Images are decoded once for all models."""
    inputs = []
    if any(model.takes_bytes for model in models.values()):
        inputs.append(content.alias("content"))
    if not all(model.takes_bytes for model in models.values()):
        inputs.append(decode_image(spark, content).alias("image"))
    return _predictor(models, batch_size)(struct(*inputs))


def register_model(spark: SparkSession, name: str, model: BatchModel) -> None:
    """Register the temporary SQL function `name(content)`, which returns the model's output, or null on failure."""
    register_decoder(spark)
    spark.udf.register(f"{name}_predictions", _predictor({"model": model}, BATCH_SIZE))
    input_expr = (
        "content AS content"
        if model.takes_bytes
        else f"{DECODER_NAME}(content, bigint(NULL)) AS image"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(content BINARY) RETURNS {model.output_type} "
        f"RETURN `{name}_predictions`(struct({input_expr})).model.output"
    )


def _predictor(
    models: Mapping[str, BatchModel], batch_size: int
) -> Callable[[Column], Column]:
    result_type = StructType()
    for name, model in models.items():
        result_type.add(
            name,
            StructType.fromDDL(
                f"output {model.output_type}, error string, seconds double"
            ),
        )
    output_types = {
        field.name: to_arrow_type(field.dataType["output"].dataType)
        for field in result_type
    }
    pickled = {name: cloudpickle.dumps(model) for name, model in models.items()}

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded = {name: _get_cached_model(model) for name, model in pickled.items()}
        for inputs in _coalesce_batches(batches, batch_size):
            results = {
                name: _predict(model, inputs, output_types[name], batch_size)
                for name, model in loaded.items()
            }
            yield to_struct_array(**results)

    return make_arrow_udf(predict, result_type)


@functools.lru_cache(maxsize=4)
def _get_cached_model(pickled: bytes) -> BatchModel:
    """Load the model once per Python worker and cache it for later tasks."""
    model = pickle.loads(pickled)
    model.load()
    return model


def _coalesce_batches(
    batches: Iterable[pa.Array], batch_size: int
) -> Iterator[pa.Array]:
    """Concatenate Spark's batches, which may hold only one or two large images, until a row or byte limit is reached."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= batch_size or num_bytes >= _MAX_BATCH_BYTES:
            yield batch if len(buffer) == 1 else pa.concat_arrays(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _predict(
    model: BatchModel, batch: pa.StructArray, output_type: pa.DataType, batch_size: int
) -> pa.StructArray:
    if model.takes_bytes:
        inputs = batch.field("content").to_pylist()
        errors = [
            "there are no bytes" if content is None else None for content in inputs
        ]
    else:
        inputs, errors = (
            to_rgb_arrays(batch.field("image")),
            batch.field("image").field("error").to_pylist(),
        )
    outputs = [None] * len(inputs)
    seconds = np.zeros(len(inputs))
    valid_rows = [row for row, error in enumerate(errors) if error is None]
    for batch in chunk_slices(len(valid_rows), batch_size):
        rows = valid_rows[batch]
        start_time = time.perf_counter()
        results = _predict_isolating_failures(model, [inputs[row] for row in rows])
        seconds[rows] = (time.perf_counter() - start_time) / len(rows)
        for row, result in zip(rows, results):
            outputs[row], errors[row] = result
    return to_struct_array(
        output=pa.array(outputs, output_type),
        error=pa.array(errors, pa.string()),
        seconds=seconds,
    )


def _predict_isolating_failures(
    model: BatchModel, inputs: Sequence[Any]
) -> list[tuple[Any, str | None]]:
    """Return `(output, error)` for each input, recursively bisecting a failed batch to isolate the bad inputs."""
    try:
        outputs = list(model.predict(inputs))
    except Exception as exc:
        if model.is_fatal(exc):
            raise
        if len(inputs) == 1:
            return [(None, f"{type(exc).__name__}: {exc}")]
        mid = len(inputs) // 2
        return _predict_isolating_failures(
            model, inputs[:mid]
        ) + _predict_isolating_failures(model, inputs[mid:])
    if len(outputs) != len(inputs):
        raise ValueError(
            f"{type(model).__name__} gave {len(outputs)} outputs for {len(inputs)} inputs"
        )
    return [
        (output, "the model gave no output" if output is None else None)
        for output in outputs
    ]
