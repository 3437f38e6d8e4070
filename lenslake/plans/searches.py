"""Exact and index-based similarity searches over the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lenslake.index.cells import search_approximate
from lenslake.index.compressed import CompressedIndex
from lenslake.index.vector_index import build_index, search_index
from lenslake.jobs.embedding import embed_regions
from lenslake.models import BrightnessSegmenter, ColourGridEmbedder
from lenslake.operators import search
from lenslake.operators.changes import CHANGE_ORDER, mark_unchanged
from lenslake.operators.entries import as_entries, entries_as_queries
from lenslake.operators.evaluation import result_overlap
from lenslake.operators.inference import apply_models, embed_images
from lenslake.operators.requests import build_example_queries, build_vector_queries
from lenslake.operators.similarity import similar_pairs
from lenslake.plans.inputs import (
    file_path,
    read_centres,
    image_files,
    read_saved_queries,
    read_entries,
)
from lenslake.runtime.workspace import checkpoint_dataframe, new_temp_path
from lenslake.sources.collection import read_table

MATCH_THRESHOLD = 0.65


def search_exact_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 images per saved search by cosine similarity."""
    return _search_top_10(spark, data_dir, "cosine")


def search_exact_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest images per saved search by Euclidean distance. Zero vectors are included."""
    return _search_top_10(spark, data_dir, "l2").withColumnRenamed("score", "distance")


def search_exact_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 images per saved search by dot product. Zero vectors are included."""
    return _search_top_10(spark, data_dir, "dot")


def _search_top_10(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    entries_df = read_entries(spark, data_dir, metric=metric)
    queries_df = read_saved_queries(spark, data_dir, metric=metric)
    return _format_results(search.search_exact(entries_df, queries_df, 10, metric))


def search_in_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 images per saved search, filtered to its folder if it specifies one."""
    entries_df = read_entries(spark, data_dir, "folder")
    queries_df = read_saved_queries(spark, data_dir, "folder")
    return _format_results(
        search.search_filtered(entries_df, queries_df, "folder", 10),
        "query_id",
        "folder",
    )


def search_above_similarity(
    spark: SparkSession, data_dir: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return every image whose cosine similarity to a saved search is at least `threshold`."""
    matches_df = search.search_above_threshold(
        read_entries(spark, data_dir), read_saved_queries(spark, data_dir), threshold
    )
    return matches_df.select("query_id", file_path(), "score")


def search_by_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 files per query image, embedding both files and queries on the fly."""
    model = ColourGridEmbedder()
    query_images_df = read_table(spark, data_dir, "query_images")
    embeddings_df = embed_images(image_files(spark, data_dir), model).select(
        "file_path", model.output_column
    )
    return _format_results(
        search.search_by_image(
            as_entries(embeddings_df, row_id=None), query_images_df, model, k=5
        ),
        "query_image_id",
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlap between each query image's top 10 results under embedder versions 1 and 2."""
    models = {"old": ColourGridEmbedder(1), "new": ColourGridEmbedder(2)}
    vector_cols = (col(name)["output"].alias(name) for name in models)
    embeddings_df = checkpoint_dataframe(
        apply_models(image_files(spark, data_dir), models).select(
            "file_path", *vector_cols
        )
    )

    def search_with_model(model_name: str) -> DataFrame:
        entries_df = as_entries(
            embeddings_df.select("file_path", model_name),
            vector_col=model_name,
            row_id=None,
        )
        return search.search_by_image(
            entries_df,
            read_table(spark, data_dir, "query_images"),
            models[model_name],
            k=10,
        )

    return result_overlap(
        search_with_model("old"), search_with_model("new")
    ).withColumnRenamed("query_id", "query_image_id")


def search_similar_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 segmented regions per query image, to find matches within images."""
    model = ColourGridEmbedder()
    regions_df = embed_regions(
        image_files(spark, data_dir),
        BrightnessSegmenter(),
        model,
        new_temp_path(spark, "regions"),
    )
    keyed_df = regions_df.select(
        struct("file_path", "mask_index").alias("region"), "vector", "area"
    )
    entries_df = as_entries(keyed_df, "region", "vector", row_id=None)
    results_df = search.search_by_image(
        entries_df, read_table(spark, data_dir, "query_images"), model, k=5
    )
    return results_df.select(
        col("query_id").alias("query_image_id"), "rank", "key.*", "area", "score"
    )


def search_probed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from the given centroids and return each saved search's top 10 in its 4 nearest cells."""
    entries_df = read_entries(spark, data_dir)
    centroids = read_centres(spark, data_dir)
    index = build_index(entries_df, new_temp_path(spark, "index"), centres=centroids)
    return _format_results(
        index.cells().search_probed(
            read_saved_queries(spark, data_dir), k=10, n_probe=4
        ),
        "query_id",
        "cell_id",
    )


def search_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index, apply the change feed to it, and return the exact top 10 images per saved search."""
    entries_df = mark_unchanged(read_entries(spark, data_dir, "id"))
    index = build_index(entries_df, new_temp_path(spark, "index"), order=CHANGE_ORDER)
    index.apply_feed(read_table(spark, data_dir, "embedding_changes"))
    return _format_results(
        search.search_exact(
            index.cells().entries, read_saved_queries(spark, data_dir), 10
        )
    )


def search_index_approximate(
    spark: SparkSession, data_dir: str, n_probe: int | None = None
) -> DataFrame:
    """Run the logged requests that contain a query vector against a persisted index trained on the entries."""
    index = build_index(
        read_entries(spark, data_dir), new_temp_path(spark, "index"), n_probe=n_probe
    )
    queries_df = build_vector_queries(read_table(spark, data_dir, "search_requests"))
    return _format_results(search_index(index, queries_df, col("k")), "request_id")


def search_more_like_this(
    spark: SparkSession, data_dir: str, n_probe: int | None = None
) -> DataFrame:
    """For each logged request that references a stored image, return other images similar to it."""
    entries_df = checkpoint_dataframe(read_entries(spark, data_dir))
    queries_df = checkpoint_dataframe(
        build_example_queries(
            read_table(spark, data_dir, "search_requests"), entries_df
        )
    )
    return _format_results(
        search_approximate(entries_df, queries_df, col("k"), n_probe=n_probe),
        "request_id",
    )


def search_compressed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 per saved search by reranking 200 candidates from an index with 64-byte codes."""
    entries_df = read_entries(spark, data_dir)
    index = CompressedIndex.build(
        entries_df, new_temp_path(spark, "codes"), code_bytes=64
    )
    return _format_results(
        index.search(
            read_saved_queries(spark, data_dir), entries_df, k=10, shortlist=200
        )
    )


def nearest_neighbour_graph(
    spark: SparkSession, data_dir: str, n_probe: int | None = None
) -> DataFrame:
    """Return the 5 approximate nearest neighbours of every image, excluding the image itself."""
    entries_df = checkpoint_dataframe(read_entries(spark, data_dir))
    neighbours_df = search_approximate(
        entries_df,
        entries_as_queries(entries_df, exclude_self=True),
        k=5,
        n_probe=n_probe,
    )
    return neighbours_df.select("query_id", "rank", "key", "score").toDF(
        "file_path", "rank", "neighbour_path", "score"
    )


def similar_image_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return every pair of images whose cosine similarity is at least `threshold`."""
    pairs_df = similar_pairs(read_entries(spark, data_dir), threshold)
    return pairs_df.withColumnsRenamed(
        {"left_key": "left_path", "right_key": "right_path"}
    )


def _format_results(
    results_df: DataFrame, query_id_alias: str = "query_id", *extra_cols: str
) -> DataFrame:
    return results_df.select(
        col("query_id").alias(query_id_alias), "rank", file_path(), *extra_cols, "score"
    )
