from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, floor, lit, shiftright
from pyspark.sql.types import StructType

from lenslake.operators.pairing import (
    compare_vectors,
    compare_in_tiles,
    compare_with_partitioned_table,
)
from tests.support.fixtures import settings


@pytest.mark.parametrize(
    "bundle", [None, lambda group: shiftright(group, 2)], ids=["alone", "bundled"]
)
def test_skewed_group_is_split_into_bounded_tiles_covering_each_pair_once(
    spark, bundle
):
    def count_pairs(queries, blocks):
        for entries in blocks:
            pair_count = sum(
                len(group_queries) * len(group_entries)
                for group_queries, group_entries in queries.meetings(entries)
            )
            yield pa.record_batch(
                {"rows": [max(len(queries.rows), len(entries))], "pairs": [pair_count]}
            )

    groups = [0 if n % 3 == 0 else n % 50 for n in range(3000)]
    entries_df = spark.createDataFrame(
        enumerate(groups), "key int, group int"
    ).withColumn("vector", array(lit(1.0)))
    queries_df = entries_df.select(
        col("key").alias("query_id"),
        "vector",
        array("group", col("group") + 1).alias("group"),
    )
    with settings(spark, {"spark.lenslake.blockRows": "100"}):
        schema = StructType.fromDDL("rows bigint, pairs bigint")
        tiles = compare_in_tiles(
            queries_df, entries_df, count_pairs, schema, "group", bundle
        ).collect()
    group_sizes = Counter(groups)
    assert sum(tile.pairs for tile in tiles) == sum(
        group_sizes[group] + group_sizes[group + 1] for group in groups
    )
    assert max(tile.rows for tile in tiles) <= 130


def test_input_that_fits_one_tile_is_still_parallelised(spark):
    def count_pairs(queries, blocks):
        yield from (
            pa.record_batch({"pairs": [len(queries.rows) * len(entries)]})
            for entries in blocks
        )

    entries_df = spark.range(20_000).select(
        col("id").alias("key"), array(lit(1.0)).alias("vector")
    )
    queries_df = entries_df.withColumnRenamed("key", "query_id")
    tiles = compare_in_tiles(
        queries_df, entries_df, count_pairs, StructType.fromDDL("pairs bigint")
    ).collect()
    assert sum(tile.pairs for tile in tiles) == 20_000**2
    assert max(tile.pairs for tile in tiles) < 20_000**2 / min(
        spark.sparkContext.defaultParallelism, 32
    )


def test_large_table_partition_is_compared_in_bounded_entry_and_query_batches(
    spark, tmp_path
):
    def count_pairs(queries, blocks):
        for entries in blocks:
            pair_count = sum(
                len(group_queries) * len(group_entries)
                for group_queries, group_entries in queries.meetings(entries)
            )
            yield pa.record_batch(
                {
                    "queries": [len(queries.rows)],
                    "entries": [len(entries)],
                    "pairs": [pair_count],
                }
            )

    vector_col = array(lit(1.0)).alias("vector")
    table_path = f"{tmp_path}/100% of groups"
    entries_df = spark.range(10_000).select(
        col("id").alias("key"), vector_col, floor(col("id") / 9000).alias("group")
    )
    entries_df.coalesce(1).write.parquet(table_path, partitionBy="group")
    queries_df = spark.range(500).select(
        col("id").alias("query_id"), vector_col, lit([0, 7]).alias("group")
    )
    schema = StructType.fromDDL("queries bigint, entries bigint, pairs bigint")
    with settings(spark, {"spark.lenslake.blockRows": "100"}):
        batch_stats = compare_with_partitioned_table(
            queries_df, table_path, entries_df.schema, count_pairs, schema, "group"
        ).collect()
    assert sum(row.pairs for row in batch_stats) == 500 * 9000
    assert max(row.queries for row in batch_stats) <= 100
    assert max(row.entries for row in batch_stats) <= 2048


def test_tile_processes_queries_in_bounded_batches(spark):
    def measure_batch_sizes(queries, blocks):
        yield from (
            pa.record_batch({"queries": [len(queries.rows)], "entries": [len(entries)]})
            for entries in blocks
        )

    queries_df = spark.range(30_000).select(
        col("id").alias("query_id"), array(lit(1.0)).alias("vector")
    )
    entries_df = queries_df.filter(col("query_id") % 300 == 0).withColumnRenamed(
        "query_id", "key"
    )
    batch_stats = compare_in_tiles(
        queries_df,
        entries_df,
        measure_batch_sizes,
        StructType.fromDDL("queries bigint, entries bigint"),
    ).collect()
    assert {row.entries for row in batch_stats} == {100}
    assert sum(row.queries for row in batch_stats) == 30_000
    assert max(row.queries for row in batch_stats) <= 8192


def test_broadcast_queries_are_compared_with_bounded_entry_batches(spark):
    def measure_batch_sizes(_, blocks):
        yield from (pa.record_batch({"entries": [len(entries)]}) for entries in blocks)

    entries_df = spark.range(9000, numPartitions=1).select(
        col("id").alias("key"), array(lit(1.0)).alias("vector")
    )
    queries_df = entries_df.limit(2).withColumnRenamed("key", "query_id")
    batch_sizes = [
        size
        for (size,) in compare_vectors(
            queries_df,
            entries_df,
            measure_batch_sizes,
            StructType.fromDDL("entries bigint"),
        ).collect()
    ]
    assert sum(batch_sizes) == 9000
    assert max(batch_sizes) <= 2048
