"""Centroids of index cells, clusters or classes, and nearest-centroid assignment."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_type

from lenslake.functions.matrices import (
    slice_batches,
    scattered,
    to_matrix,
    to_struct_array,
    matrix_to_list_array,
    normalize_rows,
)
from lenslake.functions.scoring import VectorBlock, ScoredPairs, TopKRanker
from lenslake.operators.entries import entries_as_queries
from lenslake.operators.search import search_exact
from lenslake.runtime.shipping import make_arrow_udf
from lenslake.runtime.sizing import collect_if_small
from lenslake.sources.parquet import write_parameters


@dataclass(frozen=True, eq=False)
class Centroids:
    """A bounded, in-memory set of centroids, sorted by `ids`. Ties are broken in that order.

    If `unit_vectors` is set, vectors are L2-normalized before they are compared with the centroids.
    """

    ids: pa.Array
    matrix: np.ndarray
    metric: str = "cosine"
    unit_vectors: bool = False

    @classmethod
    def numbered(
        cls, matrix: np.ndarray, metric: str = "cosine", unit_vectors: bool = False
    ) -> Centroids:
        """Create centroids from the rows of `matrix`, with sequential IDs starting at 0."""
        return cls(
            pa.array(np.arange(len(matrix))),
            matrix.astype(np.float64),
            metric,
            unit_vectors,
        )

    @classmethod
    def scattered(cls, num_centroids: int, dimension: int) -> Centroids:
        """Create random centroids for an index that has no training data yet."""
        return cls.numbered(
            np.random.default_rng(0).normal(size=(num_centroids, dimension))
        )

    @classmethod
    def collect_if_small(
        cls, centres: DataFrame, id_col: str = "cell_id", metric: str = "cosine"
    ) -> Centroids | None:
        """Collect the `id_col` and `centre` columns, or return None if they exceed the broadcast limit."""
        table = collect_if_small(centres.select(id_col, "centre"), "broadcastCentres")
        return None if table is None else cls.from_table(table, id_col, metric)

    @classmethod
    def from_table(
        cls, table: pa.Table, id_col: str = "cell_id", metric: str = "cosine"
    ) -> Centroids:
        """Create centroids from an Arrow table with `id_col` and `centre` columns."""
        table = table.sort_by(id_col)
        return cls(
            table[id_col].combine_chunks(),
            to_matrix(table["centre"]).astype(np.float64),
            metric,
        )

    @classmethod
    def collect(
        cls, centres: DataFrame, id_col: str = "cell_id", metric: str = "cosine"
    ) -> Centroids:
        """Like `collect_if_small`, but raise if over the limit. Use when every task needs all centroids."""
        collected = cls.collect_if_small(centres, id_col, metric)
        if collected is None:
            raise ValueError(
                "there are more centres than spark.lenslake.broadcastCentres allows"
            )
        return collected

    def __len__(self) -> int:
        return len(self.matrix)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one (cell_id, centre) row per centroid to a new `path`."""
        write_parameters(
            spark,
            pa.table(
                {"cell_id": self.ids, "centre": matrix_to_list_array(self.matrix)}
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, metric: str) -> Centroids:
        """Load centroids written by `save`. No size check is needed, as they fit in memory when saved."""
        saved_df = spark.read.schema("cell_id bigint, centre array<double>").parquet(
            path
        )
        return cls.from_table(saved_df.toArrow(), metric=metric)

    @cached_property
    def block(self) -> VectorBlock:
        """The centroids as a `VectorBlock` for scoring."""
        return VectorBlock(self.matrix)

    def block_of(self, vectors: pa.Array) -> VectorBlock:
        """Convert a batch of vectors to a `VectorBlock` for scoring against the centroids."""
        matrix = to_matrix(vectors)
        return VectorBlock(normalize_rows(matrix) if self.unit_vectors else matrix)

    def nearest(self, vectors: VectorBlock, k: int | np.ndarray = 1) -> ScoredPairs:
        """Return the `k` nearest centroids for each vector, nearest first."""
        ranker = TopKRanker(vectors, k, self.metric)
        return ranker.trimmed(ScoredPairs.joined(ranker.best_pairs(self.block)))

    def column_function(
        self, func: Callable[..., pa.Array], return_type: str
    ) -> Callable[..., Column]:
        """Broadcast the centroids and wrap `func(centroids, *columns)` in an Arrow UDF."""
        broadcast = SparkSession.active().sparkContext.broadcast(
            (self.ids, self.matrix, self.metric, self.unit_vectors)
        )

        def apply_with_centroids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            centroids = Centroids(*broadcast.value)
            for batch in slice_batches(batches):
                yield func(centroids, *batch.flatten())

        udf = make_arrow_udf(apply_with_centroids, return_type)
        return lambda *columns: udf(struct(*columns))

    def assign(
        self, df: DataFrame, id_col: str = "cell_id", score_col: str = "score"
    ) -> DataFrame:
        """Add the ID and score of the nearest centroid. Both are null for null vectors."""
        id_type = from_arrow_type(self.ids.type).simpleString()
        nearest_udf = self.column_function(
            _find_nearest_centroid, f"id {id_type}, score double"
        )
        assigned = df.withColumn("_nearest", nearest_udf("vector"))
        return assigned.withColumns(
            {id_col: col("_nearest.id"), score_col: col("_nearest.score")}
        ).drop("_nearest")


def _find_nearest_centroid(centres: Centroids, vectors: pa.Array) -> pa.Array:
    non_null_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
    if not non_null_mask.any():
        return pa.nulls(
            len(vectors), pa.struct([("id", centres.ids.type), ("score", pa.float64())])
        )
    pairs = centres.nearest(centres.block_of(vectors.drop_null()))
    return scattered(
        to_struct_array(id=centres.ids.take(pairs.stored), score=pairs.scores),
        non_null_mask,
    )


def assign_to_nearest(
    entries: DataFrame,
    centres: DataFrame,
    id_col: str = "cell_id",
    metric: str = "cosine",
) -> DataFrame:
    """Like `Centroids.assign`, but for a centroid table of any size. Returns no rows if `centres` is empty."""
    collected = Centroids.collect_if_small(centres, id_col, metric)
    if collected is not None:
        return collected.assign(entries if len(collected) else entries.limit(0), id_col)
    centroid_entries = centres.select(
        col(id_col).alias("key"), col("centre").alias("vector")
    )
    nearest = search_exact(centroid_entries, entries_as_queries(entries), 1, metric)
    return entries.join(
        nearest.select(col("query_id").alias("key"), col("key").alias(id_col), "score"),
        "key",
    )
