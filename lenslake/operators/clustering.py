"""K-means clustering. Each iteration makes one pass over the entries and shuffles only per-centroid sums.

MLlib's DataFrame API supports neither custom initial centroids nor guaranteed tie-breaking, and an index
needs both. All functions here scan `entries` several times, so checkpoint the input first.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lenslake.functions.matrices import (
    count_prior_occurrences,
    factorize_rows,
    sum_by_group,
    to_matrix,
    to_struct_array,
    matrix_to_list_array,
    normalize_rows,
)
from lenslake.functions.scoring import VectorBlock, exact_pairs
from lenslake.functions.vectors import DIMENSION
from lenslake.operators.centres import Centroids, assign_to_nearest
from lenslake.operators.pairing import BucketingFn
from lenslake.operators.rows import expand_struct
from lenslake.operators.sums import mean_vectors, sum_over_batches
from lenslake.runtime.settings import get_limit, small_batches
from lenslake.runtime.workspace import checkpoint_dataframe
from lenslake.sources.parquet import write_parameters

# A cell is oversized if it exceeds this multiple of the mean cell size.
_OVERSIZED_CELL_FACTOR = 4


def refine_centroids(
    entries: DataFrame, centres: Centroids, iterations: int
) -> Centroids:
    """Run up to `iterations` k-means iterations. Centroids with no assigned entries are left unchanged."""
    for _ in range(iterations):
        updated, _, _ = _run_kmeans_iteration(entries, centres)
        if np.array_equal(updated.matrix, centres.matrix):
            break
        centres = updated
    return centres


def fit_cells(
    entries: DataFrame,
    cells: int | None = None,
    metric: str = "cosine",
    dimension: int = DIMENSION,
    iterations: int = 2,
    split_crowds: bool = True,
) -> Centroids:
    """Train index centroids on all entries. The number of cells defaults to sqrt(number of entries) / 2.

    If `split_crowds` is set, oversized cells then get extra centroids. IDs are assigned so that cells with
    nearby IDs tend to be close in vector space.
    """
    num_entries = entries.count()
    cell_metric = "l2" if metric == "l2" else "cosine"
    if num_entries == 0:
        return Centroids.numbered(np.ones((1, dimension)), cell_metric)
    with small_batches(entries.sparkSession):
        centroids = _init_centroids(
            entries,
            num_entries,
            cells or max(1, math.isqrt(num_entries) // 2),
            cell_metric,
            rounds=2,
        )
        centroids = refine_centroids(entries, centroids, iterations - 1)
        updated, sizes, _ = _run_kmeans_iteration(entries, centroids)
        extra_centroids = (
            _sample_oversized_cell_centroids(entries, centroids, sizes)
            if split_crowds
            else []
        )
    return Centroids.numbered(
        _sort_spatially(np.vstack([updated.matrix, *extra_centroids])), cell_metric
    )


def _sample_oversized_cell_centroids(
    entries: DataFrame, centres: Centroids, sizes: np.ndarray
) -> Iterable[np.ndarray]:
    """Sample distinct vectors from oversized cells at a rate of 1 / mean cell size.

    K-means allocates few centroids to tight, dense clusters, so these serve as extra centroids.
    """
    mean_size = math.ceil(sizes.mean())
    oversized_cells = np.flatnonzero(
        sizes > _OVERSIZED_CELL_FACTOR * mean_size
    ).tolist()
    if not oversized_cells:
        return []
    sample_df = (
        entries.select("vector").filter(xxhash64("vector") % mean_size == 0).distinct()
    )
    members = centres.assign(sample_df).filter(col("cell_id").isin(oversized_cells))
    return np.unique(to_matrix(members.toArrow()["vector"]), axis=0)


def make_cell_bucketing(entries: DataFrame, centres: Centroids) -> BucketingFn:
    """Return a function that groups consecutive `fit_cells` cells into shuffle buckets.

    Buckets are sized so that each fits in one tile and every core gets several.
    """
    cores = entries.sparkSession.sparkContext.defaultParallelism
    rows_per_cell = 4 * len(centres)
    max_cells_per_bucket = max(
        1,
        min(
            get_limit(entries, "blockRows") // rows_per_cell,
            len(centres) // (3 * cores),
        ),
    )
    return lambda cell: shiftright(cell, max_cells_per_bucket.bit_length() - 1)


def _sort_spatially(points: np.ndarray) -> np.ndarray:
    """Sort points by recursive bisection along a high-variance direction, splitting at powers of two."""
    if len(points) <= 2:
        return points
    centred = points - points.mean(axis=0)
    projections = centred @ centred[0]
    for _ in range(4):
        projections = centred @ (np.sign(projections) @ centred)
    halves = np.split(
        points[np.argsort(projections, kind="stable")],
        [1 << (len(points) - 1).bit_length() - 1],
    )
    return np.vstack([_sort_spatially(half) for half in halves])


@dataclass(frozen=True, eq=False)
class Clusters:
    """K-means model for unit vectors. `centres` determine cluster assignment; `means` are the member averages."""

    centres: Centroids
    means: np.ndarray

    def assign(self, entries: DataFrame) -> DataFrame:
        """Add `cluster_id` and the `distance` from the entry's unit vector to that cluster's mean."""
        broadcast_means = entries.sparkSession.sparkContext.broadcast(self.means)

        def assign_batch(centres: Centroids, vectors: pa.Array) -> pa.Array:
            block = centres.block_of(vectors)
            row_indices, cluster_ids, _ = centres.nearest(block)
            distances = exact_pairs(
                block,
                VectorBlock(broadcast_means.value),
                row_indices,
                cluster_ids,
                "l2",
            ).scores
            return to_struct_array(
                cluster_id=cluster_ids.astype(np.int32), distance=distances
            )

        assign_udf = self.centres.column_function(
            assign_batch, "cluster_id int, distance double"
        )
        return expand_struct(entries, assign_udf("vector"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one (cluster_id, centre, mean) row per cluster to a new `path`."""
        centroids = matrix_to_list_array(self.centres.matrix)
        means = matrix_to_list_array(self.means)
        write_parameters(
            spark,
            pa.table(
                {"cluster_id": self.centres.ids, "centre": centroids, "mean": means}
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Clusters:
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow().sort_by("cluster_id")
        return cls(
            Centroids.numbered(to_matrix(table["centre"]), "l2", unit_vectors=True),
            to_matrix(table["mean"]),
        )


def fit_clusters(
    entries: DataFrame,
    k: int,
    dimension: int = DIMENSION,
    unsettled_share: float = 0.03,
    max_iterations: int = 100,
) -> Clusters:
    """Fit at most `k` clusters to the L2-normalized vectors.

    Converges once the fraction of entries closer to another cluster's mean is at most `unsettled_share`.
    Raises `RuntimeError` if it doesn't converge within `max_iterations`.
    """
    num_entries = entries.count()
    if num_entries == 0:
        return Clusters(
            Centroids.numbered(np.zeros((1, dimension)), "l2", unit_vectors=True),
            np.zeros((1, dimension)),
        )
    centroids = _init_centroids(
        entries, num_entries, k, "l2", rounds=4, unit_vectors=True
    )
    means, _, _ = _run_kmeans_iteration(entries, centroids)
    for _ in range(max_iterations):
        next_means, _, num_reassigned = _run_kmeans_iteration(
            entries, means, previous=centroids
        )
        if num_reassigned <= unsettled_share * num_entries:
            return Clusters(centroids, means.matrix)
        centroids, means = means, next_means
    raise RuntimeError(
        f"the clusters haven't settled after {max_iterations} iterations"
    )


def cluster_embeddings(
    entries: DataFrame,
    k: int = 16,
    centres: DataFrame | None = None,
    iterations: int = 10,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Add `cluster_id` and `distance`, refining `centres` (cell_id, centre) if given or else using `fit_clusters`."""
    if centres is None:
        return fit_clusters(entries, k, dimension).assign(entries)
    if (collected := Centroids.collect_if_small(centres, metric="l2")) is not None:
        return refine_centroids(entries, collected, iterations).assign(
            entries, "cluster_id", "distance"
        )
    for _ in range(iterations):
        means = mean_vectors(
            assign_to_nearest(entries, centres, metric="l2"), "cell_id"
        ).toDF("cell_id", "mean")
        updated = centres.join(means, "cell_id", "left").select(
            "cell_id", coalesce("mean", "centre").alias("centre")
        )
        centres = checkpoint_dataframe(updated)
    assigned = assign_to_nearest(entries, centres, metric="l2")
    return assigned.withColumnsRenamed({"cell_id": "cluster_id", "score": "distance"})


def describe_clusters(assigned: DataFrame, cluster_col: str = "cell_id") -> DataFrame:
    """Return each cluster's size, most central key and most common label. Requires `score` and `label` columns."""
    by_label = assigned.groupBy(cluster_col, "label").agg(
        count("*").alias("members"),
        F.min(struct(-col("score"), "key")).alias("most_central"),
    )
    label_count = when(isnotnull("label"), col("members"))
    return by_label.groupBy(cluster_col).agg(
        F.sum("members").alias("entries"),
        F.min("most_central")["key"].alias("representative"),
        coalesce(F.sum(label_count), lit(0)).alias("labelled"),
        F.min(when(isnotnull("label"), struct(-label_count, "label")))["label"].alias(
            "top_label"
        ),
        (F.max(label_count) / F.sum(label_count)).alias("purity"),
    )


def _run_kmeans_iteration(
    entries: DataFrame, centres: Centroids, previous: Centroids | None = None
) -> tuple[Centroids, np.ndarray, int]:
    """Return the updated centroids, the cluster sizes and the number of entries reassigned since `previous`."""
    broadcast = entries.sparkSession.sparkContext.broadcast((centres, previous))

    def compute_partial_sums(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        current, prior = broadcast.value
        vectors = current.block_of(batch["vector"])
        cells = current.nearest(vectors).stored
        reassigned = (
            cells[:0]
            if prior is None
            else cells[prior.nearest(vectors).stored != cells]
        )
        nonempty_cells, totals = sum_by_group(
            vectors.directions if current.metric == "cosine" else vectors.matrix, cells
        )
        return nonempty_cells, np.column_stack(
            [totals, np.bincount(reassigned, minlength=len(current))[nonempty_cells]]
        )

    totals = sum_over_batches(
        entries.select("vector"),
        compute_partial_sums,
        (len(centres), centres.matrix.shape[1] + 2),
    )
    broadcast.unpersist()
    sums, counts = totals[:, :-2], totals[:, -2:-1]
    updated = dataclasses.replace(
        centres,
        matrix=np.where(counts > 0, sums / np.maximum(counts, 1), centres.matrix),
    )
    return updated, counts.ravel(), int(totals[:, -1].sum())


def _init_centroids(
    entries: DataFrame,
    num_entries: int,
    k: int,
    metric: str,
    rounds: int,
    unit_vectors: bool = False,
) -> Centroids:
    """Sample up to `k` initial centroids over several rounds, as in k-means|| (Bahmani et al., 2012).

    Each round samples from all entries, weighted by squared distance to the nearest centroid chosen so far.
    Two extra rounds compensate for duplicate samples.

    Distances never increase, so an earlier total weight is an upper bound on the current one. Each round
    takes a single pass unless that bound has become too loose.
    """
    entries = entries.select("key", "vector")
    samples_per_round = math.ceil(k / rounds)

    def build_distinct_centroids(*matrices: np.ndarray) -> Centroids:
        points = np.vstack(matrices)
        return Centroids.numbered(
            points[count_prior_occurrences(factorize_rows(points)) == 0],
            metric,
            unit_vectors,
        )

    def extract_vectors(sample: pa.Table) -> np.ndarray:
        vectors = to_matrix(sample.sort_by("key")["vector"])
        return normalize_rows(vectors) if unit_vectors else vectors

    centroids = build_distinct_centroids(
        extract_vectors(
            _weighted_sample(
                entries.withColumn("weight", lit(1)),
                num_entries,
                samples_per_round,
                seed=0,
            )
        )
    )
    weight = 1 - col("score") if metric == "cosine" else col("score") ** 2
    max_total_weight = num_entries * (
        2 if metric == "cosine" else 4 if unit_vectors else math.inf
    )
    for seed in range(1, rounds + 2):
        if len(centroids) >= k:
            break
        weighted_df = centroids.assign(entries).withColumn("weight", weight)
        sample_size = min(samples_per_round, k - len(centroids))
        if (
            math.isinf(max_total_weight)
            or len(
                sample := _weighted_sample(
                    weighted_df, max_total_weight, sample_size, seed
                )
            )
            < sample_size
        ):
            if not (max_total_weight := weighted_df.agg(F.sum("weight")).first()[0]):
                break
            sample = _weighted_sample(weighted_df, max_total_weight, sample_size, seed)
        centroids = build_distinct_centroids(centroids.matrix, extract_vectors(sample))
    return centroids


def _weighted_sample(
    weighted_df: DataFrame, max_total_weight: float, sample_size: int, seed: int
) -> pa.Table:
    """Sample `sample_size` rows by `weight` without replacement, taking the smallest exponential random sort keys.

    Rows are pre-filtered on the sort key, so only a few candidates leave each task. May return fewer than
    `sample_size` rows if the total weight is less than a quarter of `max_total_weight`.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 11) + 1) / 2**53
    sort_key = try_divide(-log(uniform), "weight")
    candidates = weighted_df.filter(
        sort_key < 4 * (2 * sample_size + 40) / max_total_weight
    )
    return (
        candidates.orderBy(sort_key)
        .limit(sample_size)
        .select("key", "vector")
        .toArrow()
    )
