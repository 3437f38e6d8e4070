"""Evaluate search results against ground-truth labels or another model's results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull


def precision_by_label(results: DataFrame) -> DataFrame:
    """Compute query count, result count and `precision` (fraction with a matching `label`) per `query_label`."""
    return results.groupBy("query_label").agg(
        count_if(col("rank") == 1).alias("queries"),
        count("*").alias("results"),
        avg(col("label").eqNullSafe(col("query_label")).cast("int")).alias("precision"),
    )


def result_overlap(old_results: DataFrame, new_results: DataFrame) -> DataFrame:
    """Compare two ranked result sets per query: their sizes, their overlap and whether the top result matches."""
    ranks = old_results.select("query_id", "key", col("rank").alias("old")).join(
        new_results.select("query_id", "key", col("rank").alias("new")),
        ["query_id", "key"],
        "full",
    )
    return ranks.groupBy("query_id").agg(
        count("old").alias("old_results"),
        count("new").alias("new_results"),
        count_if(isnotnull("old") & isnotnull("new")).alias("shared_results"),
        (count_if((col("old") == 1) & (col("new") == 1)) > 0).alias("same_best"),
    )
