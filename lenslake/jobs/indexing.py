"""Jobs that build vector indexes from embedding tables, images and folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lenslake.functions.vectors import DIMENSION
from lenslake.index.vector_index import (
    IndexSpec,
    VectorIndex,
    build_index,
    search_index,
)
from lenslake.jobs.folders import embed_folder
from lenslake.models.base import Embedder
from lenslake.operators.changes import (
    CHANGE_ORDER,
    mark_unchanged,
    as_upserts,
    table_changes,
)
from lenslake.operators.entries import as_entries, rejected_rows
from lenslake.operators.inference import embed_images
from lenslake.operators.rows import find_duplicate_keys
from lenslake.operators.search import build_image_queries
from lenslake.runtime.combining import anti_join, semi_join
from lenslake.runtime.workspace import releasing_checkpoints
from lenslake.sources.catalog import scan_table
from lenslake.sources.folders import IMAGE_PATTERN


def create_index(
    spark: SparkSession,
    source_table: str,
    index: str,
    key: str = "file_path",
    vector_column: str = "clip_embeddings",
    dimension: int = DIMENSION,
    metric: str = "cosine",
    n_probe: int | None = None,
) -> VectorIndex:
    """Index a catalog table under a name or at a path, ready for `sync_index` to apply its change feed.

    Rows with a null key, an invalid vector or a duplicate key are rejected and stored separately with the
    reason. If the table has an `id` column, the row with the highest `id` is kept for each duplicate key.
    """
    spec = IndexSpec(source_table, key, vector_column, dimension, metric)
    source_df, id_col = _read_source_table(spark, spec)
    rejected_df = rejected_rows(
        source_df, "key", vector_column, dimension, metric, id_col
    )
    entries = mark_unchanged(_source_entries(source_df, id_col, spec))
    return build_index(
        entries, index, spec, order=CHANGE_ORDER, rejected=rejected_df, n_probe=n_probe
    )


@releasing_checkpoints()
def sync_with_table(index: VectorIndex) -> VectorIndex:
    """Sync an index built by `create_index` with a source table that has no change feed.

    Both are scanned in full, and only the diff is written, as the index's next commit. Do not mix this
    with `sync_index` on the same index, because the two assign commit versions differently.
    """
    index.merge(
        as_upserts(build_catch_up_feed(index, last_applied_version(index) + 1), "key")
    )
    return index.compact_if_due()


def last_applied_version(index: VectorIndex) -> int:
    """Return the latest commit version applied to the index, or 1 if it is unchanged since it was built."""
    return index.table.history().agg(F.max("commit_version")).first()[0] or 1


def build_catch_up_feed(
    index: VectorIndex, version: int, keys_df: DataFrame | None = None
) -> DataFrame:
    """Diff the index against its source table as a change feed for commit `version`, limited to `keys_df` if given."""
    source_entries = _source_entries(
        *_read_source_table(index.table.spark, index.spec), index.spec
    )
    snapshots = index.entries().select(source_entries.columns), source_entries
    return table_changes(
        *(df if keys_df is None else semi_join(df, keys_df) for df in snapshots),
        "key",
        version,
    )


def _read_source_table(
    spark: SparkSession, spec: IndexSpec
) -> tuple[DataFrame, str | None]:
    """Return the source table's id, key and vector columns, and the id column's name (None if it has none)."""
    source_df = scan_table(spark, spec.source)
    id_col = "id" if "id" in source_df.columns else None
    id_expr = col("id") if id_col else lit(None).cast("bigint")
    return (
        source_df.select(
            id_expr.alias("id"), col(spec.key).alias("key"), spec.vector_column
        ),
        id_col,
    )


def _source_entries(
    source_df: DataFrame, id_col: str | None, spec: IndexSpec
) -> DataFrame:
    if id_col is None:
        source_df = anti_join(
            source_df,
            find_duplicate_keys(source_df, "key", "id").select(
                col("repeated_key").alias("key")
            ),
        )
    return as_entries(
        source_df, "key", spec.vector_column, spec.dimension, spec.metric, id_col
    )


def index_images(
    images_df: DataFrame,
    model: Embedder,
    model_version: int,
    index_path: str,
    dimension: int = DIMENSION,
) -> VectorIndex:
    """Embed all images into a new index, which replaces any existing index at `index_path` once complete.

    Use this to migrate a collection to a new model, since vectors from different models are not comparable.
    """
    embedded_df = embed_images(images_df, model).select(
        "file_path", model.output_column
    )
    entries = as_entries(
        embedded_df, "file_path", model.output_column, dimension, row_id=None
    )
    spec = IndexSpec(
        vector_column=model.output_column,
        dimension=dimension,
        model_version=model_version,
    )
    return build_index(entries, index_path, spec, replace=True)


def search_folder(
    folder: str,
    query_images_df: DataFrame,
    model: Embedder,
    table_name: str,
    index_path: str,
    k: int = 5,
    pattern: str = IMAGE_PATTERN,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Embed and index a folder, then return the `k` most similar files per query image (query_image_id, content)."""
    spark = query_images_df.sparkSession
    embed_folder(spark, folder, model, table_name, pattern)
    index = create_index(
        spark,
        table_name,
        index_path,
        vector_column=model.output_column,
        dimension=dimension,
    )
    return search_index(
        index,
        build_image_queries(query_images_df, model, "query_image_id", dimension),
        k,
    )
