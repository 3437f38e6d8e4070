"""Approximate nearest-neighbour search with an inverted file (IVF) index, after Jégou et al. (2011).

Each query is scored exactly against the entries in the cells it probes. Its results depend on the
cells, `n_probe` and its own `k`, but never on other queries. Use `recall_by_probes` to measure recall.
"""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    explode,
    least,
    lit,
    size,
    try_divide,
)
from pyspark.sql.types import StructType

from lenslake.functions.matrices import (
    rank_within_groups,
    chunk_slices,
    group_into_lists,
    to_struct_array,
)
from lenslake.functions.vectors import DIMENSION
from lenslake.index.questions import PreparedQueries
from lenslake.operators.centres import Centroids
from lenslake.operators.clustering import make_cell_bucketing, fit_cells
from lenslake.operators.pairing import (
    Kernel,
    compare_in_tiles,
    compare_with_partitioned_table,
)
from lenslake.operators.rows import expand_struct
from lenslake.operators.search import top_k_per_task, rank_top_k, search_exact
from lenslake.runtime.settings import limit_listing_parallelism, small_batches
from lenslake.runtime.workspace import (
    new_checkpoint_path,
    checkpoint_dataframe,
    get_shared_folder,
    stored,
)
from lenslake.sources.parquet import arrow_can_open

# A query probes additional cells until it has this many candidates per requested result.
_CANDIDATES_PER_RESULT = 16


def default_n_probe(cell_count: int) -> int:
    """Return twice the square root of the cell count, so the fraction probed shrinks as the index grows."""
    return math.ceil(2 * math.sqrt(cell_count))


@dataclass(frozen=True, eq=False)
class IvfCells:
    """Entries assigned to IVF cells by `cell_id`, with the cell centroids and the ranking metric.

    If set, `folder` is a Parquet table, partitioned by cell_id, that already contains exactly these entries.
    """

    entries: DataFrame
    centres: Centroids
    metric: str = "cosine"
    known_sizes: Sequence[int] | None = None
    folder: str | None = None

    @classmethod
    def around(
        cls, entries: DataFrame, centres: Centroids, metric: str = "cosine"
    ) -> IvfCells:
        """Assign entries to temporary cells for a single job. Use `build_index` for a persistent index."""
        with small_batches(entries.sparkSession):
            return cls(
                checkpoint_dataframe(centres.assign(entries).drop("score")),
                centres,
                metric,
            )

    def carrying(self, *columns: str) -> IvfCells:
        """Return a copy that keeps only the given extra columns, which are included in search results."""
        return dataclasses.replace(
            self, entries=self.entries.select("key", "vector", "cell_id", *columns)
        )

    @functools.cached_property
    def sizes(self) -> np.ndarray:
        """The number of entries in each cell, in centroid order."""
        if self.known_sizes is not None:
            return np.array(self.known_sizes)
        counts = dict(self.entries.groupBy("cell_id").count().collect())
        return np.array(
            [counts.get(cell_id, 0) for cell_id in self.centres.ids.to_pylist()]
        )

    def search_probed(self, queries: DataFrame, k: int, n_probe: int) -> DataFrame:
        """Return each query's top `k` entries from exactly its `n_probe` nearest cells, even if they hold too few."""
        probes_df = self._with_probes(
            queries.withColumn("wanted", lit(k)),
            n_probe,
            np.zeros(len(self.centres), int),
        )
        return rank_top_k(self._candidates(probes_df).drop("wanted"), k, self.metric)

    def search(
        self, queries: DataFrame, k: int | Column = 10, n_probe: int | None = None
    ) -> DataFrame:
        """Return `k` results per query with exact scores, or fewer if there are not enough entries.

        Each query probes its `n_probe` nearest cells (`default_n_probe` if omitted), and more if those contain
        too few entries. The optional `exclude` column holds a key to omit from that query's results.
        """
        return self.answer(
            PreparedQueries.of(checkpoint_dataframe(queries), k), n_probe
        )

    def answer(
        self, prepared: PreparedQueries, n_probe: int | None = None
    ) -> DataFrame:
        """Run `search` on prepared queries, which are cheap to re-read and need no checkpoint of their own."""
        n_probe = default_n_probe(len(self.centres)) if n_probe is None else n_probe
        min_candidates = col("wanted") * _CANDIDATES_PER_RESULT
        probes_df = self._with_probes(
            prepared.to_search(), n_probe, self.sizes, min_candidates
        ).drop("candidates")
        with small_batches(probes_df.sparkSession):
            candidates_df = self._candidates(
                probes_df if prepared.are_few else checkpoint_dataframe(probes_df)
            )
        return prepared.results(candidates_df, self.metric)

    def _candidates(self, probes_df: DataFrame) -> DataFrame:
        queries = probes_df.drop("candidates")
        return top_k_per_task(
            self.entries, queries, "wanted", self.metric, "cell_id", self._compare_many
        )

    def _compare_many(
        self,
        queries: DataFrame,
        entries: DataFrame,
        kernel: Kernel,
        schema: StructType,
        on: str,
    ) -> DataFrame:
        """Compare queries against a table partitioned by cell, so each cell is written only once.

        If Arrow cannot open the storage location, fall back to tiling, which replicates both sides many times.
        """
        spark = entries.sparkSession
        if not arrow_can_open(spark, self.folder or get_shared_folder(spark)):
            return compare_in_tiles(
                queries,
                entries,
                kernel,
                schema,
                on,
                make_cell_bucketing(entries, self.centres),
            )
        return compare_with_partitioned_table(
            queries,
            self.folder or self._write_cells(),
            entries.schema,
            kernel,
            schema,
            on,
        )

    def _write_cells(self) -> str:
        spark = self.entries.sparkSession
        folder = new_checkpoint_path(spark, "cells")
        with limit_listing_parallelism(spark):
            stored(
                self.entries.hint("rebalance", "cell_id"),
                folder,
                partition_by="cell_id",
            )
        return folder

    def recall_by_probes(
        self, queries: DataFrame, k: int, probe_counts: Sequence[int]
    ) -> DataFrame:
        """Return the mean and minimum recall against exact search, and the mean candidate count, per `n_probe`."""
        queries = queries.select("query_id", "vector")
        with small_batches(queries.sparkSession):
            ground_truth_df = checkpoint_dataframe(
                search_exact(self.carrying().entries, queries, k, self.metric)
            )
        probes_df = self._with_probes(
            queries, max(probe_counts), self.sizes
        ).withColumnRenamed("cell_id", "probed")
        n_probe = col("n_probe")
        probe_rank = array_position("probed", col("cell_id"))
        query_stats_df = (
            ground_truth_df.join(probes_df.drop("vector"), "query_id")
            .withColumn("n_probe", explode(lit(list(probe_counts))))
            .groupBy("query_id", "n_probe")
            .agg(
                avg(probe_rank.between(1, n_probe).cast("int")).alias("recall"),
                F.max(
                    element_at("candidates", least(n_probe, size("candidates")))
                ).alias("candidates"),
            )
        )
        return query_stats_df.groupBy("n_probe").agg(
            avg("recall").alias("mean_recall"),
            F.min("recall").alias("min_recall"),
            avg("candidates").alias("mean_candidates"),
        )

    def _with_probes(
        self,
        queries: DataFrame,
        n_probe: int,
        sizes: np.ndarray,
        min_candidates: int | Column = 0,
    ) -> DataFrame:
        """Add the array columns `cell_id` (cells to probe, nearest first) and `candidates` (their cumulative sizes)."""
        if n_probe < 1:
            raise ValueError("n_probe must be at least 1")
        probe_udf = self.centres.column_function(
            functools.partial(_select_probe_cells, n_probe=n_probe, sizes=sizes),
            "cell_id array<bigint>, candidates array<bigint>",
        )
        return expand_struct(queries, probe_udf("vector", lit(min_candidates)))


def search_approximate(
    entries: DataFrame,
    queries: DataFrame,
    k: int | Column = 10,
    metric: str = "cosine",
    dimension: int = DIMENSION,
    n_probe: int | None = None,
) -> DataFrame:
    """Run `IvfCells.search` on unindexed entries. Both inputs are read several times, so checkpoint them first."""
    cells = IvfCells.around(
        entries, fit_cells(entries, metric=metric, dimension=dimension), metric
    )
    return cells.answer(PreparedQueries.of(queries, k), n_probe).drop("cell_id")


def cell_statistics(assigned_df: DataFrame, centres: DataFrame) -> DataFrame:
    """Return size and similarity statistics per cell, including empty cells, from entries with cell_id and score."""
    stats_df = assigned_df.groupBy("cell_id").agg(
        count("*").alias("entries"),
        avg("score").alias("mean_similarity"),
        F.min("score").alias("min_similarity"),
    )
    cells_df = (
        centres.select("cell_id")
        .join(stats_df, "cell_id", "left")
        .fillna(0, ["entries"])
    )
    share = coalesce(
        try_divide("entries", F.sum("entries").over(Window.partitionBy())), lit(0.0)
    )
    return cells_df.select(
        "cell_id", "entries", share.alias("share"), "mean_similarity", "min_similarity"
    )


def _select_probe_cells(
    centres: Centroids,
    vectors: pa.Array,
    min_candidates: pa.Array,
    n_probe: int,
    sizes: np.ndarray,
) -> pa.Array:
    """Select each vector's `n_probe` nearest cells, adding the next nearest until `min_candidates` is reached."""
    min_cumulative_sizes = np.cumsum(np.sort(sizes))
    results = []
    for chunk in chunk_slices(len(vectors), 1024):
        min_counts = min_candidates[chunk].to_numpy()
        worst_case_probes = np.searchsorted(min_cumulative_sizes, min_counts) + 1
        rows, cells, _ = centres.nearest(
            centres.block_of(vectors[chunk]), np.maximum(n_probe, worst_case_probes)
        )
        prefix_sums = np.cumsum(sizes[cells]) - sizes[cells]
        prefix_sums -= prefix_sums[np.searchsorted(rows, rows)]
        is_probed = (rank_within_groups(rows) < n_probe) | (
            prefix_sums < min_counts[rows]
        )
        cell_ids = group_into_lists(
            rows[is_probed],
            centres.ids.take(cells[is_probed]).cast(pa.int64()),
            len(min_counts),
        )
        candidate_counts = group_into_lists(
            rows[is_probed], (prefix_sums + sizes[cells])[is_probed], len(min_counts)
        )
        results.append(to_struct_array(cell_id=cell_ids, candidates=candidate_counts))
    return pa.concat_arrays(results)
