import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from lenslake.operators.search import (
    top_k_per_task,
    search_above_threshold,
    search_exact,
    search_filtered,
)
from tests.support.assertions import assert_same_rows, get_physical_plan
from tests.support.brute_force import Corpus
from tests.support.fixtures import settings
from tests.support.samples import (
    generate_clustered_vectors,
    create_entry_df,
    create_query_df,
)

# A third of the entries are duplicates of one vector.
ENTRY_VECTORS = generate_clustered_vectors(60) | {
    f"copy{n}": [1.0] * 8 for n in range(30)
}
QUERY_VECTORS = generate_clustered_vectors(20, seed=1) | {"popular": [2.0] * 8}
COLUMNS = ("query_id", "rank", "key", "score")


@pytest.mark.parametrize("metric", ["cosine", "dot", "l2"])
def test_search_exact_supports_per_query_k(spark, any_limits, metric):
    k_by_query = {
        query_id: (-1, 0, 1, 7, 1000)[n % 5] for n, query_id in enumerate(QUERY_VECTORS)
    } | {"popular": 12}
    queries_df = create_query_df(spark, QUERY_VECTORS).join(
        spark.createDataFrame(k_by_query.items(), "query_id string, k int"), "query_id"
    )
    results_df = search_exact(
        create_entry_df(spark, ENTRY_VECTORS), queries_df, col("k"), metric
    )
    expected = [
        (query_id, *hit)
        for query_id, query in QUERY_VECTORS.items()
        for hit in Corpus(ENTRY_VECTORS).best(query, k_by_query[query_id], metric)
    ]
    assert_same_rows(results_df.select(*COLUMNS), expected)


def test_filter_is_applied_before_top_k(spark, any_limits):
    shelf_by_key = {
        key: ("top", "Top", None)[n % 3] for n, key in enumerate(ENTRY_VECTORS)
    }
    filter_by_query = {
        query_id: ("top", "missing", None)[n % 3]
        for n, query_id in enumerate(QUERY_VECTORS)
    }
    entries_df = create_entry_df(spark, ENTRY_VECTORS).join(
        spark.createDataFrame(shelf_by_key.items(), "key string, shelf string"), "key"
    )
    queries_df = create_query_df(spark, QUERY_VECTORS).join(
        spark.createDataFrame(filter_by_query.items(), ["query_id", "shelf"]),
        "query_id",
    )
    expected = [
        (query_id, *hit)
        for query_id, filter_value in filter_by_query.items()
        for hit in Corpus(
            {
                key: v
                for key, v in ENTRY_VECTORS.items()
                if filter_value in (None, shelf_by_key[key])
            }
        ).best(QUERY_VECTORS[query_id], 4)
    ]
    assert_same_rows(
        search_filtered(entries_df, queries_df, "shelf", 4).select(*COLUMNS), expected
    )


@pytest.mark.parametrize("threshold", [0.9, 1.0])
def test_search_above_threshold_is_inclusive(spark, any_limits, threshold):
    scores = [
        (query_id, *key_score)
        for query_id, query in QUERY_VECTORS.items()
        for key_score in Corpus(ENTRY_VECTORS).scores(query).items()
    ]
    matches_df = search_above_threshold(
        create_entry_df(spark, ENTRY_VECTORS),
        create_query_df(spark, QUERY_VECTORS),
        threshold,
    )
    assert_same_rows(matches_df, [row for row in scores if row[2] >= threshold])


def test_small_query_set_shuffles_only_per_task_top_k(spark):
    plan = get_physical_plan(
        search_exact(
            create_entry_df(spark, ENTRY_VECTORS),
            create_query_df(spark, QUERY_VECTORS),
            3,
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("Partial") < plan.index("MapInArrow")


def test_invalid_arguments_fail_fast(spark):
    entries_df = create_entry_df(spark, ENTRY_VECTORS)
    queries_df = create_query_df(spark, QUERY_VECTORS)
    with pytest.raises(ValueError, match="unknown metric"):
        search_exact(entries_df, queries_df, metric="manhattan")
    with pytest.raises(ValueError, match="share no column"):
        search_exact(entries_df, queries_df.withColumn("key", lit("a")))


@pytest.mark.parametrize("k", [3, 1000])
def test_each_task_emits_at_most_k_rows_per_query(spark, k):
    entries_df = create_entry_df(spark, generate_clustered_vectors(6000)).coalesce(2)
    queries_df = create_query_df(
        spark, generate_clustered_vectors(2, seed=1)
    ).withColumn("k", lit(k))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        row_counts_df = (
            top_k_per_task(entries_df, queries_df, "k", "cosine")
            .groupBy("query_id", spark_partition_id())
            .count()
        )
        assert {row["count"] for row in row_counts_df.collect()} == {k}
