"""Exact similarity search for a table of queries."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from lenslake.functions.matrices import (
    count_prior_occurrences,
    rank_within_groups,
    factorize_rows,
    to_matrix,
)
from lenslake.functions.scoring import (
    VectorBlock,
    ComparisonGroup,
    ScoredPairs,
    TopKRanker,
    get_metric,
    find_pairs_above_threshold,
)
from lenslake.functions.vectors import DIMENSION
from lenslake.models.base import Embedder
from lenslake.operators.entries import as_queries
from lenslake.operators.inference import embed_images
from lenslake.operators.pairing import ComparisonFn, QueryBlock, compare_vectors
from lenslake.runtime.workspace import checkpoint_dataframe


def search_exact(
    entries: DataFrame,
    queries: DataFrame,
    k: int | Column = 10,
    metric: str = "cosine",
    on: str | None = None,
) -> DataFrame:
    """Return the top `k` entries for each query, with `score` and `rank`. Ties are broken by ascending key.

    `k` may be a column of `queries`. If `on` is set, each query searches only the entries whose value in
    that column appears in the query's array column of the same name.
    """
    candidates = top_k_per_task(
        entries, queries.withColumn("_k", lit(k).cast("bigint")), "_k", metric, on
    )
    return rank_top_k(candidates, k if isinstance(k, int) else col("_k"), metric).drop(
        "_k"
    )


def top_k_per_task(
    entries: DataFrame,
    queries: DataFrame,
    k_col: str,
    metric: str,
    on: str | None = None,
    compare_many: ComparisonFn | None = None,
) -> DataFrame:
    """Return the unranked candidates for `search_exact`, at most `k_col` per query and task.

    See `compare_vectors` for the remaining parameters.
    """
    get_metric(metric)
    active_queries = queries.filter(col(k_col) > 0)
    kernel = functools.partial(_top_k_in_blocks, k_col=k_col, metric=metric)
    return compare_vectors(
        active_queries,
        entries,
        kernel,
        _build_result_schema(active_queries, entries, on),
        on,
        compare_many,
    )


def search_filtered(
    entries: DataFrame,
    queries: DataFrame,
    filter_col: str,
    k: int | Column = 10,
    metric: str = "cosine",
) -> DataFrame:
    """Run `search_exact` with an equality filter on `filter_col`. A query with a null filter searches all entries."""
    queries_with_filter = queries.withColumn(
        filter_col, when(isnotnull(filter_col), array(filter_col))
    )
    return search_exact(entries, queries_with_filter, k, metric, on=filter_col)


def search_above_threshold(
    entries: DataFrame, queries: DataFrame, threshold: float
) -> DataFrame:
    """Return all query-entry pairs whose cosine similarity (`score`) is at least `threshold`."""
    kernel = functools.partial(_matches_in_blocks, threshold=threshold)
    return compare_vectors(
        queries, entries, kernel, _build_result_schema(queries, entries)
    )


def build_image_queries(
    images: DataFrame, model: Embedder, query_id: str, dimension: int = DIMENSION
) -> DataFrame:
    """Embed query images and checkpoint them so inference runs once. Failed or invalid embeddings are dropped."""
    embeddings = embed_images(images, model).select(query_id, model.output_column)
    return checkpoint_dataframe(
        as_queries(embeddings, query_id, model.output_column, dimension)
    )


def search_by_image(
    entries: DataFrame,
    images: DataFrame,
    model: Embedder,
    k: int = 5,
    query_id: str = "query_image_id",
    dimension: int = DIMENSION,
) -> DataFrame:
    """Run an exact cosine search for query images. `model` must be the one that embedded the entries."""
    return search_exact(
        entries, build_image_queries(images, model, query_id, dimension), k
    )


def rank_top_k(candidates: DataFrame, k: int | Column, metric: str) -> DataFrame:
    """Rank each query's candidates by score and keep the top `k`."""
    score_order = (
        desc("score") if get_metric(metric).greater_is_better else asc("score")
    )
    query_window = Window.partitionBy("query_id").orderBy(score_order, "key")
    ranked = candidates.withColumn("rank", row_number().over(query_window))
    return ranked.filter(col("rank") <= k).withColumn(
        "rank", col("rank").cast("bigint")
    )


def _top_k_in_blocks(
    queries: QueryBlock, blocks: Iterable[pa.RecordBatch], k_col: str, metric: str
) -> Iterator[pa.RecordBatch]:
    k = queries.rows[k_col].to_numpy()
    ranker = TopKRanker(queries.vectors, k, metric)
    batches = []
    for block in blocks:
        entries = block.sort_by("key")
        vectors = VectorBlock(to_matrix(entries["vector"]))
        for pairs in ranker.best_pairs(
            vectors, _prune_duplicate_vectors(queries.meetings(entries), vectors, k)
        ):
            batches.append(
                _build_result_batch(queries, entries, pairs).append_column(
                    "_query", pa.array(pairs.queries)
                )
            )
            if sum(map(len, batches)) > 2 * len(batches[0]):
                batches = [_merge_top_k(batches, k, metric)]
    if batches:
        yield _merge_top_k(batches, k, metric).drop_columns("_query")


def _merge_top_k(
    batches: list[pa.RecordBatch], k: np.ndarray, metric: str
) -> pa.RecordBatch:
    score_order = "descending" if get_metric(metric).greater_is_better else "ascending"
    rows = pa.concat_batches(batches).sort_by(
        [("_query", "ascending"), ("score", score_order), ("key", "ascending")]
    )
    query_indices = rows["_query"].to_numpy()
    return rows.filter(rank_within_groups(query_indices) < k[query_indices])


def _prune_duplicate_vectors(
    groups: Iterable[ComparisonGroup], vectors: VectorBlock, k: np.ndarray
) -> Iterator[ComparisonGroup]:
    """Keep the first `k` copies of each vector per group, since later duplicates cannot reach any query's top `k`."""
    vector_ids = factorize_rows(vectors.matrix)
    for query_indices, entry_indices in groups:
        yield ComparisonGroup(
            query_indices,
            entry_indices[
                count_prior_occurrences(vector_ids[entry_indices])
                < k[query_indices].max()
            ],
        )


def _matches_in_blocks(
    queries: QueryBlock, blocks: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for entries in blocks:
        for pairs in find_pairs_above_threshold(
            queries.vectors, VectorBlock(to_matrix(entries["vector"])), threshold
        ):
            yield _build_result_batch(queries, entries, pairs)


def _build_result_batch(
    queries: QueryBlock, entries: pa.RecordBatch, pairs: ScoredPairs
) -> pa.RecordBatch:
    left = queries.rows.take(pairs.queries)
    right = entries.drop_columns("vector").take(pairs.stored)
    names = [*left.column_names, *right.column_names, "score"]
    return pa.record_batch([*left.columns, *right.columns, pairs.scores], names=names)


def _build_result_schema(
    queries: DataFrame, entries: DataFrame, on: str | None = None
) -> StructType:
    fields = [field for field in queries.schema if field.name not in ("vector", on)]
    fields += [field for field in entries.schema if field.name != "vector"]
    schema = StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).add("score", DoubleType())
    if len(set(schema.names)) < len(schema):
        raise ValueError(
            f"queries and entries may share no column but vector; the result would have {schema.names}"
        )
    return schema
