"""Streaming search: run new requests against a stored index, and match new vectors against saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lenslake.functions.vectors import DIMENSION, is_valid
from lenslake.index.vector_index import VectorIndex
from lenslake.operators.changes import CHANGE_ORDER, as_upserts
from lenslake.operators.requests import build_request_queries
from lenslake.operators.search import search_above_threshold
from lenslake.runtime.settings import get_limit
from lenslake.runtime.sizing import has_at_most_rows
from lenslake.sources.append_table import AppendTable
from lenslake.sources.keyed_table import DELETED_COLUMN
from lenslake.streaming.trigger import run_available_now


def answer_requests(
    requests: DataFrame,
    index: VectorIndex,
    results_path: str,
    checkpoint: str,
    n_probe: int | None = None,
) -> DataFrame:
    """Append the results of each streaming request once, even if it is late or duplicated, and return all results.

    Processed requests are identified by a bucketed lookup in the results table, so the stream is stateless.
    """
    key_type = index.table.schema["key"].dataType.simpleString()
    schema = f"request_id bigint, rank bigint, key {key_type}, score double"
    results_table = AppendTable(
        requests.sparkSession, results_path, schema, keys=["request_id"]
    )
    cells = index.cells()

    def search_batch(batch: DataFrame) -> None:
        if results_table.batches():
            batch = batch.join(
                results_table.look_up(batch).filter(col("rank") == 1),
                "request_id",
                "left_anti",
            )
        queries = build_request_queries(
            batch, cells.entries, index.spec.dimension, index.spec.metric
        )
        results = cells.search(queries, col("k"), n_probe or index.n_probe)
        results_table.append(
            results.select(col("query_id").alias("request_id"), "rank", "key", "score")
        )
        results_table.compact_if_due()

    run_available_now(requests, checkpoint, search_batch)
    return results_table.read()


def match_saved_searches(
    feed: DataFrame,
    queries: DataFrame,
    threshold: float,
    matches_path: str,
    checkpoint: str,
    vector_col: str = "clip_embeddings",
    dimension: int = DIMENSION,
) -> DataFrame:
    """Match inserted and updated vectors against saved searches, store the matches, and return all matches so far.

    Matches are aggregated to `first_commit_version` and `best_score` per query and path. Both aggregates are
    idempotent and order-independent, so batches can simply be appended.
    """
    schema = "query_id bigint, file_path string, first_commit_version bigint, best_score double"
    matches = AppendTable(feed.sparkSession, matches_path, schema)
    upserts = as_upserts(feed).filter(
        ~col(DELETED_COLUMN) & is_valid(vector_col, dimension)
    )
    change_key = struct(*CHANGE_ORDER).alias("key")
    vectors = upserts.select(
        change_key, col(vector_col).alias("vector"), "file_path", "commit_version"
    )
    queries = queries.select("query_id", "vector")
    needs_tiling = not has_at_most_rows(queries, get_limit(queries, "broadcastQueries"))

    def match_batch(batch: DataFrame) -> None:
        if needs_tiling:
            # Tiles are partitioned by key, so duplicates of one change would skew a single tile.
            batch = batch.dropDuplicates(["key"])
        batch_matches = search_above_threshold(batch, queries, threshold)
        matches.append(_aggregate_matches(batch_matches, "commit_version", "score"))
        matches.compact_if_due(_aggregate_matches)

    run_available_now(vectors, checkpoint, match_batch)
    return _aggregate_matches(matches.read())


def _aggregate_matches(
    matches: DataFrame, version: str = "first_commit_version", score: str = "best_score"
) -> DataFrame:
    return matches.groupBy("query_id", "file_path").agg(
        F.min(version).alias("first_commit_version"), F.max(score).alias("best_score")
    )
