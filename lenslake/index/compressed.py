"""A quantised vector index for collections whose full vectors are too large to scan.

Uses transform coding (Brandt, 2010): unit vectors are projected onto their principal components,
and components with higher variance are quantised with more bits. Decoding is linear in the bits,
so a query can be expressed as one weight per bit and scored against the codes without
reconstructing the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lenslake.functions.matrices import (
    rowwise_matmul,
    to_matrix,
    matrix_to_list_array,
    normalize_rows,
)
from lenslake.functions.scoring import VectorBlock, exact_pairs
from lenslake.functions.vectors import DIMENSION
from lenslake.operators.projection import Projection
from lenslake.operators.search import rank_top_k, search_exact
from lenslake.runtime.filesystem import publish_json, read_json
from lenslake.runtime.shipping import make_arrow_udf
from lenslake.runtime.sizing import broadcast_if_small
from lenslake.runtime.workspace import checkpoint_dataframe
from lenslake.sources.parquet import write_parquet

# Step size (in standard deviations) and mean squared error (as a fraction of the variance) of the
# optimal uniform quantiser for a normal distribution, for 0 to 8 bits (Max, 1960).
_QUANTISATION_STEPS = np.array(
    [0, 1.596, 0.9957, 0.5860, 0.3352, 0.1881, 0.1041, 0.0569, 0.0308]
)
_QUANTISATION_ERRORS = np.array(
    [1, 0.3634, 0.1188, 0.03744, 0.01154, 0.003495, 0.001040, 0.000304, 0.000088]
)


class _Quantiser:
    """Scalar quantiser that greedily allocates each bit of `code_bytes` to the component where it reduces error most."""

    def __init__(self, projection: Projection, code_bytes: int):
        gains = np.append(-np.diff(_QUANTISATION_ERRORS), -np.inf)
        variances = projection.variances + 1e-12
        bit_counts = np.zeros(len(variances), int)
        for _ in range(8 * min(code_bytes, len(bit_counts))):
            bit_counts[np.argmax(variances * gains[bit_counts])] += 1
        self._projection = projection
        self._levels = 2**bit_counts
        self._steps = (
            np.sqrt(variances) * _QUANTISATION_STEPS[np.maximum(bit_counts, 1)]
        )
        self._component_of_bit = np.repeat(np.arange(len(bit_counts)), bit_counts)
        self._place_of_bit = np.concatenate(
            [np.arange(count) for count in bit_counts]
        ).astype(np.uint8)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        coordinates = self._projection.centred(vectors) @ self._projection.directions.T
        levels = np.clip(
            coordinates / self._steps + self._levels / 2, 0, self._levels - 1
        ).astype(np.uint8)
        return np.packbits(
            levels[:, self._component_of_bit] >> self._place_of_bit & 1, axis=1
        )

    def bit_weights(self, queries: np.ndarray) -> np.ndarray:
        """Return the contribution of each set bit in a code to each query's estimated cosine similarity."""
        level_weights = (
            rowwise_matmul(normalize_rows(queries), self._projection.directions.T)
            * self._steps
        )
        return (
            level_weights[:, self._component_of_bit] * 2.0**self._place_of_bit
        ).astype(np.float32)


@dataclass(frozen=True, eq=False)
class CompressedIndex:
    """Stored `codes`, one (key, code) row per entry, with the quantiser parameters needed for cosine search."""

    codes: DataFrame
    projection: Projection
    code_bytes: int

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        path: str,
        code_bytes: int = 64,
        dimension: int = DIMENSION,
    ) -> CompressedIndex:
        """Fit the quantiser in one pass over the entries, then write their codes to a new `path` in a second pass."""
        spark = entries.sparkSession
        projection = Projection.fit(entries, dimension, dimension, unit_vectors=True)
        quantiser = spark.sparkContext.broadcast(_Quantiser(projection, code_bytes))

        def encode(vectors: pa.Array) -> pa.Array:
            return pa.array(
                map(bytes, quantiser.value.encode(to_matrix(vectors))), pa.binary()
            )

        code = make_arrow_udf(encode, "binary")("vector")
        codes_df = write_parquet(
            entries.select("key", code.alias("code")), f"{path}/codes"
        )
        projection.save(spark, f"{path}/projection.json")
        publish_json(spark, f"{path}/index.json", {"code_bytes": code_bytes})
        return cls(codes_df, projection, code_bytes)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> CompressedIndex:
        """Open a fully built index."""
        code_bytes = read_json(spark, f"{path}/index.json")["code_bytes"]
        return cls(
            spark.read.parquet(f"{path}/codes"),
            Projection.load(spark, f"{path}/projection.json"),
            code_bytes,
        )

    def shortlist(self, queries: DataFrame, size: int) -> DataFrame:
        """Return the query_id and key of each query's top `size` candidates, scored using only the codes."""
        quantiser = queries.sparkSession.sparkContext.broadcast(
            _Quantiser(self.projection, self.code_bytes)
        )

        def bit_weights(vectors: pa.Array) -> pa.Array:
            return matrix_to_list_array(quantiser.value.bit_weights(to_matrix(vectors)))

        weights_df = queries.select(
            "query_id",
            make_arrow_udf(bit_weights, "array<float>")("vector").alias("vector"),
        )
        codes_df = self.codes.withColumnRenamed("code", "vector")
        return search_exact(codes_df, weights_df, size, "dot").select("query_id", "key")

    def search(
        self, queries: DataFrame, entries: DataFrame, k: int = 10, shortlist: int = 200
    ) -> DataFrame:
        """Rerank each query's shortlist by exact cosine using the full vectors in `entries`, and return the top `k`."""
        candidates_df = broadcast_if_small(
            checkpoint_dataframe(self.shortlist(queries, max(k, shortlist)))
        )
        pairs_df = entries.select("key", "vector").join(candidates_df, "key")
        pairs_df = pairs_df.join(
            queries.select("query_id", col("vector").alias("query_vector")), "query_id"
        )
        score = make_arrow_udf(_rowwise_cosines, "double")("query_vector", "vector")
        return rank_top_k(
            pairs_df.select("query_id", "key", score.alias("score")), k, "cosine"
        )


def _rowwise_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    rows = np.arange(len(left))
    return pa.array(
        exact_pairs(
            VectorBlock(to_matrix(left)),
            VectorBlock(to_matrix(right)),
            rows,
            rows,
            "cosine",
        ).scores
    )
