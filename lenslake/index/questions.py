"""Prepare a batch of queries for search, each with its own `k` and an optional key to `exclude`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from lenslake.functions.vectors import fingerprint
from lenslake.operators.rows import first_per_key
from lenslake.operators.search import rank_top_k
from lenslake.runtime.combining import salted_join
from lenslake.runtime.settings import get_limit


@dataclass(frozen=True)
class PreparedQueries:
    """Queries that are cheap to re-read, with the `count` of searches needed to serve them.

    If many queries are identical, they are deduplicated (`merged`) and share the results of one search. This
    avoids repeated work on popular vectors and pairwise comparisons between copies of the same image.
    """

    queries: DataFrame
    count: int
    merged: bool

    @classmethod
    def of(cls, queries: DataFrame, k: int | Column) -> PreparedQueries:
        """Prepare queries for a top-`k` search and decide whether to deduplicate them."""
        prepared_df = _with_fetch_limit(queries, k).withColumn(
            "question", fingerprint("wanted", "vector")
        )
        counts_df = prepared_df.groupBy("question").count()
        n_distinct, n_total, max_copies = (
            n or 0
            for n in counts_df.agg(F.count("*"), F.sum("count"), F.max("count")).first()
        )
        should_deduplicate = (
            max_copies > get_limit(queries, "blockRows") // 4
            or n_total > 2 * n_distinct
        )
        return cls(
            prepared_df,
            n_distinct if should_deduplicate else n_total,
            should_deduplicate,
        )

    @property
    def are_few(self) -> bool:
        """Whether the number of searches is within the broadcast limit."""
        return self.count <= get_limit(self.queries, "broadcastQueries")

    def to_search(self) -> DataFrame:
        """Return the queries to run, deduplicated if `merged`, with the number of results to fetch in `wanted`."""
        if not self.merged:
            return self.queries.drop("question")
        deduplicated_df = first_per_key(self.queries, "question", "query_id")
        return deduplicated_df.select(
            col("question").alias("query_id"), "vector", "wanted"
        )

    def results(self, candidates_df: DataFrame, metric: str) -> DataFrame:
        """Return the ranked results for every original query, given the unranked candidates from the searches."""
        if self.merged:
            top_k_df = rank_top_k(candidates_df, col("wanted"), metric).drop(
                "wanted", "rank"
            )
            top_k_df = top_k_df.withColumnRenamed("query_id", "question")
            candidates_df = salted_join(
                self.queries.drop("vector"), top_k_df, "question", salt_by="query_id"
            )
        filtered_df = candidates_df.filter(~col("key").eqNullSafe(col("exclude")))
        return rank_top_k(filtered_df, col("k"), metric).drop(
            "question", "k", "wanted", "exclude"
        )


def _with_fetch_limit(queries: DataFrame, k: int | Column) -> DataFrame:
    """Add `k` and the fetch limit `wanted`, which is `k + 1` if a key is excluded. Keep only queries with `k > 0`."""
    if "exclude" not in queries.columns:
        queries = queries.withColumn("exclude", lit(None).cast("string"))
    valid_df = queries.withColumn("k", lit(k).cast("bigint")).filter(col("k") > 0)
    return valid_df.withColumn("wanted", col("k") + isnotnull("exclude").cast("int"))
