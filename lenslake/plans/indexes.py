"""Build, update and evaluate vector indexes over the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lenslake.index.cells import IvfCells, cell_statistics
from lenslake.index.vector_index import VectorIndex, build_index
from lenslake.jobs.indexing import create_index, index_images
from lenslake.models import ColourGridEmbedder
from lenslake.operators.centres import assign_to_nearest
from lenslake.operators.changes import CHANGE_ORDER, mark_unchanged
from lenslake.plans.inputs import (
    checksum,
    file_path,
    read_centres,
    image_files,
    read_saved_queries,
    read_entries,
)
from lenslake.runtime.workspace import new_temp_path
from lenslake.sources.catalog import create_scratch_namespace
from lenslake.sources.collection import read_table, register_table


def create_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the embedding table and return each source row's status: `indexed` or its rejection reason."""
    source = register_table(
        spark, data_dir, "image_embeddings", create_scratch_namespace(spark)
    )
    index = create_index(spark, source, new_temp_path(spark, "index"))
    indexed = index.entries().select(
        "id", file_path(), lit("indexed").alias("status"), checksum("vector")
    )
    rejected = index.rejected().select("id", file_path(), col("reason").alias("status"))
    return indexed.unionByName(rejected, allowMissingColumns=True)


def build_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an IVF index from the precomputed centroids and return each entry's cell and centroid cosine similarity."""
    entries = read_entries(spark, data_dir, "id")
    index = build_index(
        entries, new_temp_path(spark, "index"), centres=read_centres(spark, data_dir)
    )
    return index.entries().select(
        file_path(), "id", "cell_id", col("centre_score").alias("similarity")
    )


def compact_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to an IVF index, compact it, and return each entry's current and previous cell."""
    entries = mark_unchanged(read_entries(spark, data_dir, "id"))
    index = build_index(
        entries,
        new_temp_path(spark, "index"),
        order=CHANGE_ORDER,
        centres=read_centres(spark, data_dir),
    )
    previous_cells = index.entries().select(
        "key", col("cell_id").alias("previous_cell_id")
    )
    index.apply_feed(read_table(spark, data_dir, "embedding_changes"))
    compacted = index.compact().entries()
    return compacted.join(previous_cells, "key", "left").select(
        file_path(), "id", "cell_id", "previous_cell_id"
    )


def index_cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size and centroid similarity statistics per precomputed IVF cell.

    Skewed cell sizes or low similarity indicate that the centroids need retraining.
    """
    centroids = read_table(spark, data_dir, "index_cells")
    return cell_statistics(
        assign_to_nearest(read_entries(spark, data_dir), centroids), centroids
    )


def index_recall_by_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall@10 and candidate counts for the saved searches when probing 1 to 16 precomputed IVF cells."""
    cells = IvfCells.around(
        read_entries(spark, data_dir), read_centres(spark, data_dir)
    )
    return cells.recall_by_probes(
        read_saved_queries(spark, data_dir), k=10, probe_counts=(1, 2, 4, 8, 16)
    )


def reembed_and_swap_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the files with embedder version 1, reindex with version 2, and return the active index's entries."""
    path = new_temp_path(spark, "index")
    for version in (1, 2):
        index_images(
            image_files(spark, data_dir), ColourGridEmbedder(version), version, path
        )
    active_index = VectorIndex.open(spark, path)
    model_version = lit(active_index.spec.model_version).alias("model_version")
    return active_index.entries().select(file_path(), model_version, checksum("vector"))
