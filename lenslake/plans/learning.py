"""Classification, clustering and dimensionality reduction on the collection's embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from lenslake.index.cells import search_approximate
from lenslake.jobs.training import train_classifier
from lenslake.operators import classification, clustering
from lenslake.operators.centres import assign_to_nearest
from lenslake.operators.entries import entries_as_queries
from lenslake.operators.evaluation import precision_by_label
from lenslake.operators.projection import Projection
from lenslake.operators.similarity import similar_groups
from lenslake.plans.inputs import (
    file_path,
    read_labelled_entries,
    read_saved_queries,
    read_entries,
)
from lenslake.runtime.workspace import checkpoint_dataframe, new_temp_path
from lenslake.sources.collection import read_table


def classify_by_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each saved search by majority vote of its exact 10 nearest labelled neighbours."""
    labelled = read_labelled_entries(spark, data_dir).filter(isnotnull("label"))
    return classification.classify_embeddings(
        labelled, read_saved_queries(spark, data_dir), k=10
    )


def classify_collection_by_neighbours(
    spark: SparkSession, data_dir: str, n_probe: int | None = None
) -> DataFrame:
    """Classify each unlabelled image by majority vote of its approximate 10 nearest labelled neighbours."""
    entries = checkpoint_dataframe(read_labelled_entries(spark, data_dir))
    unlabelled = entries_as_queries(entries.filter(isnull("label")))
    neighbours = search_approximate(
        entries.filter(isnotnull("label")), unlabelled, k=10, n_probe=n_probe
    )
    return classification.majority_vote(neighbours).select(
        col("query_id").alias("file_path"), "predicted_label"
    )


def classify_by_class_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled image by its nearest class mean, using cosine similarity."""
    entries = read_labelled_entries(spark, data_dir)
    predictions = classification.classify_by_class_mean(
        entries, entries.filter(isnull("label"))
    )
    return predictions.select(file_path(), "predicted_label", "score")


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class-mean classifier's confusion matrix on a 25% holdout of the labelled images."""
    entries = read_labelled_entries(spark, data_dir)
    split = classification.assign_split()
    train_df = entries.filter(split == "train")
    holdout_df = entries.filter(split == "held_out")
    return classification.confusion_table(
        classification.classify_by_class_mean(train_df, holdout_df)
    )


def search_precision_by_label(
    spark: SparkSession, data_dir: str, n_probe: int | None = None
) -> DataFrame:
    """Compute precision@10 per label among the labelled images, to find labels where search performs poorly."""
    labelled = checkpoint_dataframe(
        read_labelled_entries(spark, data_dir).filter(isnotnull("label"))
    )
    queries = entries_as_queries(
        labelled, col("label").alias("query_label"), exclude_self=True
    )
    neighbours = search_approximate(labelled, queries, k=10, n_probe=n_probe)
    return precision_by_label(neighbours).withColumnRenamed("query_label", "label")


def train_image_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear classifier, and return its predicted label and confidence for every image."""
    result = train_classifier(
        checkpoint_dataframe(read_labelled_entries(spark, data_dir)),
        new_temp_path(spark, "classifier"),
    )
    return result.predictions.select(
        file_path(), "subset", "label", "predicted_label", "confidence"
    )


def cluster_from_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10 k-means iterations from the precomputed centroids and return each image's cluster and distance."""
    entries = checkpoint_dataframe(read_entries(spark, data_dir))
    centroids = read_table(spark, data_dir, "index_cells")
    clustered = clustering.cluster_embeddings(entries, centres=centroids, iterations=10)
    return clustered.select(file_path(), col("cluster_id").alias("cell_id"), "distance")


def fit_image_clusters(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Fit and save `k` clusters of the normalized embeddings, and return each image's cluster and distance."""
    entries = checkpoint_dataframe(read_entries(spark, data_dir))
    model = clustering.fit_clusters(entries, k)
    model.save(spark, new_temp_path(spark, "clusters"))
    return model.assign(entries).select(file_path(), "cluster_id", "distance")


def describe_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image closest to the centroid and the most frequent label for each precomputed cell."""
    assigned = assign_to_nearest(
        read_entries(spark, data_dir), read_table(spark, data_dir, "index_cells")
    )
    labelled = classification.with_labels(
        assigned.drop("vector"), read_table(spark, data_dir, "image_labels")
    )
    return clustering.describe_clusters(labelled).withColumnRenamed(
        "representative", "representative_path"
    )


def group_similar_images(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group each folder's images into connected components, linking pairs with similarity of at least `threshold`."""
    groups = similar_groups(
        read_entries(spark, data_dir, "folder"), threshold, within="folder"
    )
    return groups.select(
        file_path(), col("group_key").alias("group_path"), "group_size"
    )


def reduce_embedding_dimensions(
    spark: SparkSession, data_dir: str, n_components: int = 32
) -> DataFrame:
    """Fit and save a PCA projection, and return each image's coordinates along the top principal components."""
    entries = read_entries(spark, data_dir)
    projection = Projection.fit(entries, n_components)
    projection.save(spark, f"{new_temp_path(spark, 'projection')}/projection.json")
    return projection.project(entries).select(
        file_path(), "coordinates", "centred_norm"
    )
