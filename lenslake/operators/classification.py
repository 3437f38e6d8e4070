"""Image classification from labelled embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    struct,
    when,
)

from lenslake.functions.matrices import (
    rowwise_matmul,
    chunk_slices,
    sum_by_group,
    to_matrix,
    to_struct_array,
    matrix_to_list_array,
    normalize_rows,
)
from lenslake.functions.vectors import DIMENSION
from lenslake.operators.centres import assign_to_nearest
from lenslake.operators.rows import expand_struct
from lenslake.operators.search import search_exact
from lenslake.operators.sums import mean_vectors, sum_over_batches
from lenslake.runtime.combining import left_join
from lenslake.runtime.shipping import make_arrow_udf
from lenslake.runtime.sizing import broadcast_if_small, collect_if_small
from lenslake.sources.parquet import write_parameters


def with_labels(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join each entry to the latest non-null `label` for its file_path, ordered by label_id."""
    latest_labels = (
        labels.filter(isnotnull("label"))
        .groupBy(col("file_path").alias("key"))
        .agg(max_by("label", "label_id").alias("label"))
    )
    if "vector" in entries.columns:
        return left_join(entries, latest_labels, "key")
    # Narrow rows are cheaper to shuffle than to recompute.
    return entries.join(broadcast_if_small(latest_labels), "key", "left")


def assign_split(key: Column | str = "key", label: Column | str = "label") -> Column:
    """Assign 'unlabelled', 'train' or 'held_out', deterministically holding out 25% of labelled keys by hash."""
    return (
        when(isnull(label), "unlabelled")
        .when(md5(key) < "4", "held_out")
        .otherwise("train")
    )


def majority_vote(neighbours: DataFrame) -> DataFrame:
    """Return each query's most common neighbour label as `predicted_label`, with `votes`. Ties go to the smallest."""
    vote_counts = neighbours.groupBy("query_id", "label").agg(count("*").alias("votes"))
    return vote_counts.groupBy("query_id").agg(
        F.min(struct(-col("votes"), "label"))["label"].alias("predicted_label"),
        F.max("votes").alias("votes"),
    )


def classify_embeddings(
    labelled: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Classify each query by `majority_vote` over its exact `k` nearest labelled neighbours."""
    return majority_vote(
        search_exact(labelled.select("key", "vector", "label"), queries, k)
    )


def classify_by_class_mean(labelled: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the `predicted_label` of the nearest class centroid and its cosine similarity as `score`."""
    class_means = mean_vectors(labelled, "label", unit_vectors=True).filter(
        exists("centre", lambda value: value != 0)
    )
    return assign_to_nearest(
        entries,
        class_means.withColumnRenamed("label", "predicted_label"),
        "predicted_label",
    )


def confusion_table(predictions: DataFrame) -> DataFrame:
    """Return the count of `images` per (true_label, predicted_label) pair and its `share` of the true label."""
    counts = predictions.groupBy(
        col("label").alias("true_label"), "predicted_label"
    ).agg(count("*").alias("images"))
    return counts.withColumn(
        "share", col("images") / F.sum("images").over(Window.partitionBy("true_label"))
    )


@dataclass(frozen=True, eq=False)
class LinearClassifier:
    """Linear discriminant analysis on unit vectors. Unlike logistic regression, it trains in a single pass."""

    labels: pa.Array
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def train(cls, labelled: DataFrame, dimension: int = DIMENSION) -> LinearClassifier:
        """Train on entries with a string `label`. If the input is empty, the classifier predicts nulls."""
        distinct_labels = collect_if_small(
            labelled.select("label").distinct(), "broadcastCentres"
        )
        if distinct_labels is None:
            raise ValueError(
                "too many labels for spark.lenslake.broadcastCentres; use classify_by_class_mean"
            )
        labels = distinct_labels["label"].combine_chunks().sort()
        if len(labels) == 0:
            return cls(labels, np.empty((0, dimension)), np.empty(0))

        def compute_partial_sums(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray]:
            vectors = normalize_rows(to_matrix(batch["vector"]))
            class_ids, class_sums = sum_by_group(
                vectors, pc.index_in(batch["label"], labels).to_numpy()
            )
            gram_matrix = np.pad(vectors.T @ vectors, ((0, 0), (0, 1)))
            return np.append(class_ids, len(labels) + np.arange(dimension)), np.vstack(
                [class_sums, gram_matrix]
            )

        totals = sum_over_batches(
            labelled.select("label", "vector"),
            compute_partial_sums,
            (len(labels) + dimension, dimension + 1),
        )
        class_sums = totals[: len(labels)]
        gram_matrix = totals[len(labels) :, :-1]
        counts = class_sums[:, -1]
        means = class_sums[:, :-1] / counts[:, None]
        covariance = _shrink_covariance(
            (gram_matrix - means.T @ class_sums[:, :-1]) / counts.sum(), counts.sum()
        )
        weights = np.linalg.solve(covariance, means.T).T
        return cls(
            labels,
            weights,
            np.log(counts / counts.sum()) - (weights * means).sum(axis=1) / 2,
        )

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add `predicted_label` and its probability as `confidence`."""
        output_schema = "struct<predicted_label:string,confidence:double>"
        if len(self.labels) == 0:
            return expand_struct(entries, lit(None).cast(output_schema))
        broadcast_model = entries.sparkSession.sparkContext.broadcast(self)

        def classify(vectors: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(broadcast_model.value._classify(to_matrix(vectors)))
            )

        return expand_struct(entries, make_arrow_udf(classify, output_schema)("vector"))

    def _classify(self, vectors: np.ndarray) -> Iterator[pa.StructArray]:
        for chunk in chunk_slices(len(vectors), 512):
            scores = (
                rowwise_matmul(normalize_rows(vectors[chunk]), self.weights.T)
                + self.intercepts
            )
            confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            yield to_struct_array(
                predicted_label=self.labels.take(scores.argmax(axis=1)),
                confidence=confidence,
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one (label, weights, intercept) row per class to a new `path`."""
        columns = {
            "label": self.labels,
            "weights": matrix_to_list_array(self.weights),
            "intercept": self.intercepts,
        }
        write_parameters(spark, pa.table(columns), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearClassifier:
        """Load a classifier written by `save`."""
        table = spark.read.parquet(path).toArrow().sort_by("label")
        return cls(
            table["label"].combine_chunks(),
            to_matrix(table["weights"]),
            table["intercept"].to_numpy(),
        )


def _shrink_covariance(covariance: np.ndarray, num_samples: float) -> np.ndarray:
    """Shrink the covariance towards a scaled identity matrix, more strongly with fewer samples per dimension."""
    dimension = len(covariance)
    shrinkage = max(0.05, 8 * dimension / (8 * dimension + num_samples))
    return (1 - shrinkage) * covariance + (
        shrinkage * np.trace(covariance) / dimension + 1e-9
    ) * np.eye(dimension)
