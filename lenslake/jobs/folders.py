"""Jobs that read an image folder and save a table of embeddings or masks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import isnotnull

from lenslake.models.base import Embedder, Segmenter
from lenslake.operators.audit import reconcile_counts
from lenslake.operators.inference import embed_images, inference_errors, segment_images
from lenslake.operators.rows import project_columns, with_unique_id
from lenslake.runtime.workspace import releasing_checkpoints
from lenslake.sources.catalog import (
    CHANGE_FEED_PROPERTY,
    save_table,
    set_table_properties,
)
from lenslake.sources.folders import IMAGE_PATTERN, scan_binary_files

logger = logging.getLogger(__name__)


class AuditError(RuntimeError):
    """Raised when the saved table does not have exactly one row per scanned file."""


@dataclass(frozen=True)
class SavedRun:
    """The saved `table` and its `audit`: row and distinct path counts before and after inference, and the failure count."""

    table: DataFrame
    audit: Row

    def failures(self) -> DataFrame:
        """Return the path and error message of every image that failed inference."""
        return inference_errors(self.table)


@releasing_checkpoints()
def embed_folder(
    spark: SparkSession,
    folder: str,
    model: Embedder,
    table_name: str,
    pattern: str = IMAGE_PATTERN,
    table_format: str = "parquet",
) -> SavedRun:
    """Save file_path, vector, error_message and a unique id for every matching file to a new table.

    Failed images keep their row, with a null vector. The change feed property used for index sync is set only
    after the audit passes. Ids are derived from paths, so they are stable when the folder is embedded again.
    """
    files = with_unique_id(scan_binary_files(spark, folder, pattern))
    rows = project_columns(
        embed_images(files, model),
        "file_path",
        model.output_column,
        "error_message",
        "id",
    )
    run = _save_with_audit(files, rows, table_name, table_format)
    set_table_properties(spark, table_name, {CHANGE_FEED_PROPERTY: "true"})
    return run


@releasing_checkpoints()
def segment_folder(
    spark: SparkSession,
    folder: str,
    model: Segmenter,
    table_name: str,
    pattern: str = IMAGE_PATTERN,
    table_format: str = "parquet",
) -> SavedRun:
    """Save file_path, the full masks and error_message for every matching file to a new table."""
    files = scan_binary_files(spark, folder, pattern)
    rows = project_columns(
        segment_images(files, model), "file_path", model.output_column, "error_message"
    )
    return _save_with_audit(files, rows, table_name, table_format)


def _save_with_audit(
    files: DataFrame, rows: DataFrame, table_name: str, table_format: str
) -> SavedRun:
    # Audit the saved table to verify what was actually written and to avoid rerunning inference.
    saved_df = save_table(rows, table_name, table_format)
    audit = reconcile_counts(files, saved_df, failed=isnotnull("error_message")).first()
    *counts, failure_count = audit
    if len(set(counts)) > 1:
        raise AuditError(f"{table_name} doesn't match its folder: {audit}")
    logger.info("saved %s: %s", table_name, audit)
    if failure_count:
        logger.warning(
            "%d pictures failed; their messages are in %s.error_message",
            failure_count,
            table_name,
        )
    return SavedRun(saved_df, audit)
