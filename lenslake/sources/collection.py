"""Schemas and readers for an image collection's tables, each stored as `<name>.parquet` in one directory."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lenslake.runtime.filesystem import absolute_uri

_EMBEDDING_SCHEMA = (
    "id bigint, file_path string, folder string, clip_embeddings array<float>"
)

SCHEMAS = {
    "image_files": "file_path string, folder string, modification_time timestamp, length bigint, content binary",
    "file_events": (
        "event_id bigint, file_path string, operation string, event_time timestamp, received_at timestamp, "
        "content binary"
    ),
    "image_embeddings": _EMBEDDING_SCHEMA,
    "embedding_changes": f"{_EMBEDDING_SCHEMA}, _change_type string, _commit_version bigint, _commit_timestamp timestamp",
    "image_labels": "label_id bigint, file_path string, label string",
    "search_requests": (
        "request_id bigint, requested_at timestamp, query_vector array<float>, like_path string, num_results int"
    ),
    "inference_calls": (
        "call_id bigint, run_id bigint, file_path string, started_at timestamp, ended_at timestamp, "
        "output_length int, error_message string, received_at timestamp"
    ),
    "model_runs": (
        "run_id bigint, experiment string, run_name string, started_at timestamp, "
        "tags array<struct<name:string,value:string>>"
    ),
    "saved_searches": "query_id bigint, query_vector array<float>, folder string",
    "query_images": "query_image_id bigint, content binary",
    "index_cells": "cell_id bigint, centre array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a collection table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def register_table(
    spark: SparkSession, data_dir: str, name: str, namespace: str
) -> str:
    """Register a collection table in the catalog as an external table, and return its qualified name."""
    qualified_name = f"{namespace}.{name}"
    location = unquote(absolute_uri(spark, f"{data_dir}/{name}.parquet"))
    spark.catalog.createTable(
        qualified_name, location, "parquet", StructType.fromDDL(SCHEMAS[name])
    )
    return qualified_name


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `source_dir` using the declared schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
