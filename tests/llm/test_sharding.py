import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from lenslake.llm import queries
from lenslake.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    preserves_conflicting_columns,
    read_table_rows,
)
from tests.support.assertions import assert_same_rows, get_physical_plan


def shard_sizes(rows, n_shards):
    """Return each shard's size in bytes, after asserting that its slots are contiguous from 0."""
    shards = [[row for row in rows if row.shard == shard] for shard in range(n_shards)]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    return np.array([sum(row.size for row in shard) for shard in shards])


def test_corpus_is_split_into_balanced_shards_without_data_loss(spark, data_dir):
    rows = queries.balanced_shards(spark, data_dir).collect()
    encoded = [
        (doc_id, text.encode())
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded],
    )
    sizes = shard_sizes(rows, 8)
    assert np.abs(sizes - sizes.mean()).max() <= max(row.size for row in rows)


def test_skewed_duplicates_are_split_across_shards_within_tolerance(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'one and the same', string(id)) AS text"
    )
    sharded_df = assign_shards(docs_df, 3, tolerance=0.001)
    assert len(re.findall("Exchange", get_physical_plan(sharded_df))) == 1
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    sizes = shard_sizes(rows, 3)
    assert np.abs(sizes / sizes.mean() - 1).max() <= 0.001
    assert (
        np.bincount([row.task for row in rows], [row.size for row in rows]).max()
        < sizes.sum() / 7
    )


def test_shards_and_files_are_ordered_by_sort_key(spark, tmp_path):
    docs_df = spark.range(2000).selectExpr(
        "nullif(id * id * id - 999, -999) AS doc_id", "space(int(id % 50)) AS text"
    )
    write_shards(assign_shards(docs_df, 3, key=col("doc_id")), f"{tmp_path}/shards")
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [*(i**3 - 999 for i in range(1, 2000)), None]


@pytest.mark.parametrize("n_shards", [1, 4, 100])
def test_all_edge_case_rows_are_assigned_a_slot(spark, n_shards):
    rows = [*make_edge_case_rows(), (60, "long " * 500_000)]
    sharded_df = assign_shards(documents(spark, rows, clashing=True), n_shards)
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert shard_sizes(sharded_df.collect(), n_shards).sum() == sum(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert preserves_conflicting_columns(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
