"""Log model metadata and metrics for a folder of images to a shared run tracking table."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, col, lit, struct

from lenslake.functions.images import total_mask_area
from lenslake.models.base import Embedder, Segmenter
from lenslake.operators.inference import embed_images, infer_signature, segment_images
from lenslake.operators.run_metrics import (
    RUN_RECORD_SCHEMA,
    run_record_struct,
    run_metric_aggregates,
    build_run_records,
)
from lenslake.runtime.workspace import releasing_checkpoints
from lenslake.sources.append_table import AppendTable
from lenslake.sources.folders import IMAGE_PATTERN, scan_binary_files


def get_run_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the run table at `path`, with one row per tag, signature entry, parameter or metric of each run."""
    return AppendTable(spark, path, RUN_RECORD_SCHEMA)


@releasing_checkpoints()
def log_model_run(
    spark: SparkSession,
    folder: str,
    model: Embedder | Segmenter,
    run_table_path: str,
    experiment: str,
    run_name: str,
    tags: Mapping[str, str] | None = None,
    pattern: str = IMAGE_PATTERN,
) -> DataFrame:
    """Run the model on every matching file, append the run's records to the run table and return them.

    The records contain the model's tags merged with `tags` (which take precedence), the signature inferred
    from a sample, the input count, and the metrics for the model's type, aggregated over all files.
    """
    files = scan_binary_files(spark, folder, pattern)
    signature = infer_signature(files, {"model": model}).collect()
    metrics_df, extra_metrics = _compute_run_metrics(files, model)
    run_id = secrets.randbits(63)
    all_tags = model.tags() | dict(tags or {})
    run_df = metrics_df.withColumns(
        {
            "run_id": lit(run_id).cast("bigint"),
            "experiment": lit(experiment),
            "run_name": lit(run_name),
            "tags": array(*(_tag(name, value) for name, value in all_tags.items())),
        }
    )
    extra_records = [
        run_record_struct("signature", row.direction, text=lit(row.data_type))
        for row in signature
    ]
    extra_records += [
        run_record_struct("metric", name, number=col(name)) for name in extra_metrics
    ]
    table = get_run_table(spark, run_table_path)
    table.append(build_run_records(run_df, *extra_records))
    table.compact_if_due()
    return table.read().filter(col("run_id") == run_id)


def _compute_run_metrics(
    files: DataFrame, model: Embedder | Segmenter
) -> tuple[DataFrame, list[str]]:
    """Return one row of `run_metric_aggregates` over all files, and the names of metrics logged only by live runs."""
    aggregates = [*run_metric_aggregates(first_by="file_path")]
    extra_metrics = ["num_failed"]
    if isinstance(model, Segmenter):
        predictions = segment_images(files, model)
        aggregates.append(
            coalesce(F.sum(total_mask_area(model.output_column)), lit(0)).alias(
                "total_area"
            )
        )
        extra_metrics.append("total_area")
    else:
        predictions = embed_images(files, model)
    return (
        predictions.withColumn("output_length", array_size(model.output_column)).agg(
            *aggregates
        ),
        extra_metrics,
    )


def _tag(name: str, value: str) -> Column:
    return struct(lit(name).alias("name"), lit(value).cast("string").alias("value"))
