"""Convert logged search requests to queries, each with its own `k`.

A request has a `request_id`, a `num_results`, and a `query_vector` or the `like_path` of a stored image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from lenslake.functions.vectors import DIMENSION
from lenslake.operators.entries import is_searchable
from lenslake.runtime.combining import salted_join, union_by_name
from lenslake.runtime.sizing import broadcast_if_small

DEFAULT_TOP_K = 10


def build_vector_queries(
    requests: DataFrame, dimension: int = DIMENSION, metric: str = "cosine"
) -> DataFrame:
    """Build one query per distinct request that has a searchable vector."""
    searchable_df = requests.filter(is_searchable("query_vector", dimension, metric))
    return _deduplicate_requests(searchable_df, "query_vector").withColumnRenamed(
        "query_vector", "vector"
    )


def build_example_queries(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Build one query per distinct request that references an entry, using its vector and excluding it from results."""
    example_requests = _deduplicate_requests(
        requests.filter(isnotnull("like_path")), "like_path"
    ).withColumnRenamed("like_path", "key")
    example_keys = broadcast_if_small(example_requests.select("key").distinct())
    example_entries = entries.select("key", "vector").join(
        example_keys, "key", "left_semi"
    )
    return salted_join(
        example_requests, example_entries, "key", salt_by="query_id"
    ).withColumnRenamed("key", "exclude")


def build_request_queries(
    requests: DataFrame,
    entries: DataFrame,
    dimension: int = DIMENSION,
    metric: str = "cosine",
) -> DataFrame:
    """Apply `build_vector_queries`, falling back to `build_example_queries` for requests with no searchable vector."""
    example_queries = build_example_queries(
        requests.filter(~is_searchable("query_vector", dimension, metric)), entries
    )
    return union_by_name(
        example_queries, build_vector_queries(requests, dimension, metric)
    )


def _deduplicate_requests(requests: DataFrame, query_col: str) -> DataFrame:
    k = coalesce("num_results", lit(DEFAULT_TOP_K)).alias("k")
    return requests.select(
        col("request_id").alias("query_id"), k, query_col
    ).dropDuplicates(["query_id"])
