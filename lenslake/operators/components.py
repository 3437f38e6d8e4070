"""Connected components using the connect, shortcut and alter steps of Liu and Tarjan (2019).

Each iteration halves path lengths. An edge consists of a `node` and a smaller `root`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lenslake.runtime.combining import lookup_join
from lenslake.runtime.shipping import map_batches
from lenslake.runtime.workspace import ScratchSpace, stored


class LocalUnionFind:
    """Union-find over the edges in one block, so that the task emits at most one edge per node."""

    def __init__(self, left_keys: pa.Array, right_keys: pa.Array):
        self._keys = pa.concat_arrays([left_keys, right_keys]).unique().sort()
        self._left, self._right = (
            pc.index_in(keys, self._keys).to_numpy() for keys in (left_keys, right_keys)
        )
        self._roots = np.arange(len(self._keys), dtype=np.int32)

    def link(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        """Merge the components of each pair of left and right keys at the given row indices."""
        left = self._roots[self._left][left_indices]
        right = self._roots[self._right][right_indices]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                compressed_roots := self._roots[self._roots], self._roots
            ):
                self._roots = compressed_roots
            left = self._roots[left]
            right = self._roots[right]

    def unconnected(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix marking the (left, right) row pairs that are in different components."""
        return (
            self._roots[self._left[left_indices], None]
            != self._roots[self._right[right_indices]]
        )

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component."""
        nodes = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return pa.record_batch(
            {
                "node": self._keys.take(nodes),
                "root": self._keys.take(self._roots[nodes]),
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as `root`. Roots get no row of their own."""
    with ScratchSpace() as scratch:
        edges = scratch.store(_contract_links(edges))
        while not _is_star_forest(edges):
            parents = scratch.store(
                edges.groupBy("node").agg(F.min("root").alias("parent"))
            )
            edges = scratch.replace(
                edges, _contract_links(_apply_pointer_jumping(edges, parents))
            )
            scratch.release(parents)
        return stored(edges)


def _contract_links(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and contract each batch into star graphs to reduce the number of iterations."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            union_find = LocalUnionFind(batch["node"], batch["root"])
            row_indices = np.arange(len(batch))
            union_find.link(row_indices, row_indices)
            yield union_find.stars()

    return map_batches(
        edges.distinct().sortWithinPartitions("root"), contract_batches, edges.schema
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "key"))
    degrees = endpoints.groupBy("key").agg(
        count("*").alias("links"), bool_or(col("end") == 0).alias("has_root")
    )
    return degrees.filter(col("has_root") & (col("links") > 1)).isEmpty()


def _apply_pointer_jumping(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and rewire its other edges to the parents of their endpoints."""
    with_parent = lookup_join(edges, parents, "node", salt_by="root")
    joined = lookup_join(
        with_parent,
        parents.toDF("root", "above_root"),
        "root",
        salt_by="node",
        how="left",
    )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("above_root", "root")
    return joined.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
