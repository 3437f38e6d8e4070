"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells (based on Abbas et al., 2023).

A vector's primary cell (`home`) is that of its nearest centroid. If two similar vectors have different primary
cells, the boundary between those cells separates them, so one of the two is within half their distance of it.
Each vector therefore also probes every cell whose boundary is that close, so no cross-cell pair is missed.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    nvl,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lenslake.functions.matrices import (
    row_lengths,
    chunk_slices,
    sum_by_group,
    group_into_lists,
    to_matrix,
    nonzero_indices,
    normalize_rows,
)
from lenslake.functions.vectors import fingerprint
from lenslake.llm.grouping import component_ids
from lenslake.operators.components import LocalUnionFind
from lenslake.operators.pairing import QueryBlock, compare_in_tiles
from lenslake.operators.sums import sum_over_batches
from lenslake.runtime.combining import lookup_join, union_by_name
from lenslake.runtime.shipping import map_batches
from lenslake.runtime.workspace import ScratchSpace, stored

_KMEANS_ITERATIONS = 3
_MAX_CENTROID_BYTES = 64 << 20
_SCORES_AT_ONCE = 1 << 20
_ROUNDING_TOLERANCE = 1e-7


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    n_cells: int | None = None,
    reach: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold`, and mark one id per connected component as kept.

    Returns each row's id, `n_links` (its degree), `component_id` (the smallest id in its component) and `kept`.
    Similarity is computed in double precision. `n_cells` affects cost but not results, and large cells are
    compared in tiles. A `reach` below 1 narrows the margin at cell boundaries, trading recall for speed.

    Vectors that are null, empty or zero, contain a null, or have a non-finite norm are never linked, nor are
    vectors of different dimensions. Identical vectors are deduplicated before comparison, and all their rows are
    linked to each other, including duplicate rows. Every row whose id equals the component id is marked as kept.
    A component id is null only if the component has no non-null id. Empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    squared_norm = aggregate(
        col(vector_col).cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    valid_vector = when((squared_norm > 0) & (squared_norm < math.inf), col(vector_col))
    input_df = vectors.select(col(id_col).alias("id"), valid_vector.alias("vector"))
    vector_hash = fingerprint("vector").alias("name")

    with ScratchSpace() as scratch:
        by_vector = input_df.dropna(subset="vector").groupBy("vector")
        distinct_df = by_vector.agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        nodes = scratch.store(
            distinct_df.select(
                "*", vector_hash, monotonically_increasing_id().alias("node")
            )
        )
        assignments = scratch.store(
            _assign_cells(nodes, n_cells, reach * math.sqrt(2 - 2 * threshold) / 2)
        )
        matches = scratch.replace(
            assignments, _compare_within_cells(assignments, threshold)
        )
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = nodes.join(
            component_ids(nodes, matches.select("node", "root").dropna()), "node"
        )
        n_links = nvl("links", lit(0)) + col("copies") - 1
        lookup_df = stored(
            components.join(degrees, "node", "left").select(
                "name", "component_id", n_links.alias("n_links")
            )
        )

    component_id = coalesce("component_id", "id")
    return lookup_join(
        input_df.select("id", vector_hash), lookup_df, "name", salt_by="id", how="left"
    ).select(
        col("id").alias(id_col),
        nvl("n_links", lit(0)).alias("n_links"),
        component_id.cast("bigint").alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def spherical_kmeans(vectors: DataFrame, n_cells: int) -> np.ndarray:
    """Fit unit-norm centroids to a non-empty table of distinct `vector`s of equal dimension, without sampling."""
    seeds = (
        vectors.select("vector").orderBy(xxhash64("vector")).limit(n_cells).toArrow()
    )
    centroids = normalize_rows(to_matrix(seeds["vector"]))
    for _ in range(_KMEANS_ITERATIONS):
        sums = _sum_vectors_by_cell(vectors, centroids)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
    return centroids


def _sum_vectors_by_cell(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def sum_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors = normalize_rows(to_matrix(batch["vector"]))
        slices = _block_slices(len(unit_vectors), len(centroids_bc.value))
        cell_ids = np.concatenate(
            [
                (unit_vectors[chunk] @ centroids_bc.value.T).argmax(axis=1)
                for chunk in slices
            ]
        )
        return sum_by_group(unit_vectors, cell_ids)

    totals = sum_over_batches(
        vectors.select("vector"), sum_batch, (len(centroids), centroids.shape[1] + 1)
    )
    centroids_bc.unpersist()
    return totals[:, :-1]


def _assign_cells(nodes: DataFrame, n_cells: int | None, margin: float) -> DataFrame:
    """Assign each node its primary cell (`home`) and the `cells` to probe, which include the primary cell.

    Centroids are fitted to the vectors of the most common dimension. Every other dimension gets its own cell.
    """
    nodes = nodes.select("node", "copies", "vector")
    vector_size = size("vector")
    fallback_df = nodes.withColumn("home", -vector_size).withColumn(
        "cells", array("home")
    )
    most_common = (
        nodes.groupBy(vector_size.alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return fallback_df
    dimension, count = most_common
    n_cells = min(
        n_cells or math.ceil(math.sqrt(count) / 4),
        math.ceil(_MAX_CENTROID_BYTES / (8 * dimension)),
    )
    common_dim_df = nodes.filter(vector_size == dimension)
    centroids_bc = nodes.sparkSession.sparkContext.broadcast(
        spherical_kmeans(common_dim_df, n_cells)
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = centroids_bc.value
        for block in (
            batch[chunk]
            for batch in batches
            for chunk in _block_slices(len(batch), len(centroids))
        ):
            scores = normalize_rows(to_matrix(block["vector"])) @ centroids.T
            primary_cells = scores.argmax(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * centroids[primary_cells] @ centroids.T, 0)
            )
            rows, cells = nonzero_indices(
                scores.max(axis=1, keepdims=True) - scores
                <= margin * centroid_distances + _ROUNDING_TOLERANCE
            )
            probe_cells = group_into_lists(rows, cells.astype(np.int32), len(block))
            yield block.append_column(
                "home", pa.array(primary_cells, pa.int32())
            ).append_column("cells", probe_cells)

    return union_by_name(
        map_batches(common_dim_df, assign_batches, fallback_df.schema),
        fallback_df.filter(vector_size != dimension),
    )


def _compare_within_cells(assignments: DataFrame, threshold: float) -> DataFrame:
    """Return partial degree counts (`node`, `links`) and edges from a `node` to a smaller `root`.

    Matching pairs are aggregated within each task and never shuffled.
    """
    queries = assignments.select(
        col("node").alias("query_id"),
        "copies",
        "vector",
        "home",
        col("cells").alias("cell"),
    )
    candidates = assignments.select(
        col("node").alias("key"), "copies", "vector", "cells", col("home").alias("cell")
    )
    kernel = functools.partial(_link_tile, threshold=threshold)
    return compare_in_tiles(
        queries,
        candidates,
        kernel,
        StructType.fromDDL("node long, root long, links long"),
        "cell",
    )


def _link_tile(
    visitors: QueryBlock, tiles: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare a query block (`visitors`) with each candidate tile, yielding degree counts and union-find edges.

    A pair found in both of its primary cells is counted only in the higher-numbered one, to avoid double counting.
    """
    query_nodes, query_copies, primary_cells = (
        visitors.rows[name].to_numpy() for name in ("query_id", "copies", "home")
    )
    for tile in tiles:
        tile_nodes = tile["key"].to_numpy()
        tile_copies = tile["copies"].to_numpy()
        cell = tile["cell"][0].as_py()
        tile_probe_keys = (
            pc.list_parent_indices(tile["cells"]).to_numpy() << 32
        ) + tile["cells"].flatten().to_numpy()
        union_find = LocalUnionFind(visitors.rows["query_id"], tile["key"])
        degrees = np.zeros(len(query_nodes) + len(tile), np.int64)
        for left, right in _find_similar_pairs(
            visitors.vectors.matrix, to_matrix(tile["vector"]), threshold
        ):
            should_count = np.where(
                primary_cells[left] == cell,
                query_nodes[left] < tile_nodes[right],
                primary_cells[left] < cell,
            )
            in_higher_cell = primary_cells[left] > cell
            should_count[in_higher_cell] = ~np.isin(
                (right[in_higher_cell] << 32) + primary_cells[left[in_higher_cell]],
                tile_probe_keys,
            )
            left = left[should_count]
            right = right[should_count]
            union_find.link(left, right)
            np.add.at(degrees, left, tile_copies[right])
            np.add.at(degrees, len(query_nodes) + right, query_copies[left])

        linked_nodes = np.append(query_nodes, tile_nodes)[degrees > 0]
        root_edges = union_find.stars()
        yield pa.record_batch(
            {
                "node": linked_nodes,
                "root": pa.nulls(len(linked_nodes), pa.int64()),
                "links": degrees[degrees > 0],
            }
        )
        yield root_edges.append_column("links", pa.nulls(len(root_edges), pa.int64()))


def _find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs with cosine similarity of at least `threshold`, one matrix block at a time."""
    right_transposed = right.T.astype(np.float64)
    right_norms = row_lengths(right)
    for chunk in _block_slices(len(left), len(right)):
        similarities = (
            left[chunk]
            @ right_transposed
            / np.outer(row_lengths(left[chunk]), right_norms)
        )
        left_indices, right_indices = nonzero_indices(similarities >= threshold)
        yield left_indices + chunk.start, right_indices


def _block_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    return chunk_slices(n_rows, math.ceil(_SCORES_AT_ONCE / n_columns))
