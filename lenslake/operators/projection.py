"""Principal component analysis (PCA) of entry vectors, computed in one pass by summing outer products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lenslake.functions.matrices import (
    row_lengths,
    rowwise_matmul,
    to_matrix,
    to_struct_array,
    matrix_to_list_array,
    normalize_rows,
)
from lenslake.functions.vectors import DIMENSION
from lenslake.operators.rows import expand_struct
from lenslake.operators.sums import sum_over_batches
from lenslake.runtime.filesystem import publish_json, read_json
from lenslake.runtime.shipping import make_arrow_udf


@dataclass(frozen=True, eq=False)
class Projection:
    """A fitted PCA model: the mean, orthonormal `directions` (one per row) and their variances, in descending order.

    With `unit_vectors`, input vectors are L2-normalized first.
    """

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    unit_vectors: bool = False

    @classmethod
    def fit(
        cls,
        entries: DataFrame,
        num_components: int,
        dimension: int = DIMENSION,
        unit_vectors: bool = False,
    ) -> Projection:
        """Fit the top `num_components` principal components."""

        def compute_gram_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            vectors = to_matrix(batch["vector"])
            augmented = np.column_stack(
                [
                    normalize_rows(vectors) if unit_vectors else vectors,
                    np.ones(len(vectors)),
                ]
            )
            return np.arange(dimension + 1), np.triu(augmented.T @ augmented)

        gram_matrix = sum_over_batches(
            entries.select("vector"),
            compute_gram_matrix,
            (dimension + 1, dimension + 1),
        )
        moments = gram_matrix / max(gram_matrix[-1, -1], 1)
        mean = moments[:-1, -1]
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments[:-1, :-1] - np.outer(mean, mean), UPLO="U"
        )
        top_indices = np.argsort(-eigenvalues)[:num_components]
        return cls(
            mean,
            eigenvectors.T[top_indices],
            np.maximum(eigenvalues[top_indices], 0),
            unit_vectors,
        )

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from a batch of vectors, normalizing them first if `unit_vectors` is set."""
        return (normalize_rows(vectors) if self.unit_vectors else vectors) - self.mean

    def project(self, df: DataFrame) -> DataFrame:
        """Add the projected `coordinates` of each centred `vector`, and its norm before projection, `centred_norm`."""
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)

        def project_batch(vectors: pa.Array) -> pa.Array:
            centred = broadcast_model.value.centred(to_matrix(vectors))
            projected = rowwise_matmul(centred, broadcast_model.value.directions.T)
            return to_struct_array(
                coordinates=matrix_to_list_array(projected),
                centred_norm=row_lengths(centred),
            )

        project_udf = make_arrow_udf(
            project_batch, "coordinates array<double>, centred_norm double"
        )
        return expand_struct(df, project_udf("vector"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the projection as JSON to `path`, which must not already exist."""
        arrays = {
            name: getattr(self, name).tolist()
            for name in ("mean", "directions", "variances")
        }
        publish_json(spark, path, arrays | {"unit_vectors": self.unit_vectors})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Projection:
        """Load a projection written by `save`."""
        params = read_json(spark, path)
        return cls(
            *(np.array(params[name]) for name in ("mean", "directions", "variances")),
            params["unit_vectors"],
        )
