import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, raise_error, when

from lenslake.index.vector_index import (
    IndexSpec,
    VectorIndex,
    build_index,
    search_index,
)
from lenslake.operators.centres import Centroids
from lenslake.operators.changes import CHANGE_ORDER, mark_unchanged
from tests.support.assertions import assert_same_rows, get_physical_plan
from tests.support.brute_force import Corpus
from tests.support.fixtures import NO_BROADCASTS, settings
from tests.support.meters import list_checkpoints, shuffled
from tests.support.samples import (
    generate_clustered_vectors,
    create_entry_df,
    create_query_df,
)

SPEC = IndexSpec(key="name", vector_column="v", dimension=2)
EAST, NORTH = [1.0, 0.0], [0.0, 1.0]


def feed(spark, *changes):
    schema = "_commit_version bigint, _change_type string, name string, v array<float>"
    return spark.createDataFrame(changes, schema).withColumn(
        "id", col("_commit_version")
    )


def collect_cell_assignments(index) -> list[tuple]:
    return sorted(index.entries().select("key", "cell_id").collect())


@pytest.fixture
def entries(spark):
    rows = [(1, "a", EAST), (2, "b", EAST), (3, "c", NORTH)]
    return mark_unchanged(
        spark.createDataFrame(rows, "id bigint, key string, vector array<float>")
    )


@pytest.fixture
def index(entries, tmp_path):
    return build_index(
        entries,
        str(tmp_path),
        SPEC,
        order=CHANGE_ORDER,
        centres=Centroids.numbered(np.eye(2)),
    )


def test_reopened_index_includes_applied_changes(spark, index):
    index.apply_feed(
        feed(
            spark,
            (2, "update_postimage", "a", NORTH),
            (2, "update_postimage", "b", [0.0, 0.0]),
        )
    )
    reopened = VectorIndex.open(spark, index.path)
    assert reopened.spec == SPEC
    assert collect_cell_assignments(reopened) == [("a", 1), ("c", 1)]
    results = search_index(reopened, create_query_df(spark, {"q": EAST}), 5).select(
        "rank", "key", "score"
    )
    assert sorted(results.collect()) == [(1, "a", 0.0), (2, "c", 0.0)]


def test_search_reads_only_probed_cells(spark, index, tmp_path):
    # Corrupt the unprobed cell's files so that reading them would fail.
    for file in tmp_path.glob("**/cell_id=0/*.parquet"):
        file.write_bytes(b"unreadable")
    results = index.cells().search_probed(
        create_query_df(spark, {"q": NORTH}), k=5, n_probe=1
    )
    assert results.select("key").collect() == [("c",)]


def test_single_query_prunes_partitions_to_configured_n_probe(spark, tmp_path):
    vectors = generate_clustered_vectors(1000, spread=0.1)
    build_index(
        create_entry_df(spark, vectors),
        str(tmp_path),
        IndexSpec(dimension=8),
        n_probe=5,
    ).compact()
    index = VectorIndex.open(spark, str(tmp_path))
    results = search_index(index, create_query_df(spark, {"q": vectors["k0007"]}), 5)
    (probed_cell_ids,) = re.findall(
        r"PartitionFilters: \[cell_id\S+ IN \(([\d,]+)\)", get_physical_plan(results)
    )
    assert (
        len(probed_cell_ids.split(",")) == index.n_probe == 5 < len(index.centres) / 2
    )
    assert_same_rows(
        results.select("rank", "key", "score"),
        Corpus(vectors).best(vectors["k0007"], 5),
    )


def test_late_arriving_changes_do_not_override_compacted_changes(spark, index):
    index.apply_feed(
        feed(spark, (5, "delete", "a", EAST), (5, "update_postimage", "b", NORTH))
    )
    compacted = index.compact().compact()
    assert compacted.table.snapshot().count() == 2
    compacted.apply_feed(
        feed(
            spark,
            (4, "insert", "a", EAST),
            (3, "delete", "b", EAST),
            (2, "insert", "d", EAST),
        )
    )
    assert collect_cell_assignments(compacted) == [("b", 1), ("c", 1), ("d", 0)]


def test_replaced_generation_is_read_only(spark, index):
    index.compact(refit=True)
    assert collect_cell_assignments(index) == [("a", 0), ("b", 0), ("c", 1)]
    with pytest.raises(RuntimeError, match="has been replaced"):
        index.apply_feed(feed(spark, (2, "delete", "a", None)))


def test_compaction_triggers_above_max_pending_and_preserves_centroids(spark, index):
    index.apply_feed(feed(spark, *((2, "insert", f"new{n}", NORTH) for n in range(4))))
    assert index.compact_if_due() is index
    compacted = index.compact_if_due(max_pending=3)
    assert (compacted.generation, compacted.cell_sizes) == (2, [2, 5])
    assert np.array_equal(compacted.centres.matrix, np.eye(2))


def test_sync_and_read_shuffle_only_potentially_changed_rows(spark, tmp_path):
    vectors = generate_clustered_vectors(1000, dimension=512)
    initial_checkpoints = list_checkpoints(spark)
    entries = mark_unchanged(
        create_entry_df(spark, vectors).withColumn("id", lit(1).cast("bigint"))
    )
    index = build_index(
        entries,
        str(tmp_path),
        IndexSpec(key="name", vector_column="v"),
        order=CHANGE_ORDER,
    )
    with settings(spark, NO_BROADCASTS), shuffled(spark) as shuffle_metrics:
        for version in (2, 3, 3):
            index.apply_feed(
                feed(
                    spark,
                    (version, "update_postimage", f"k000{version}", vectors["k0000"]),
                )
            )
        assert len(index.entries().collect()) == 1000
    assert shuffle_metrics.bytes < 50_000
    assert len(index.table.changes.batches()) == 2
    assert list_checkpoints(spark) == initial_checkpoints


def test_failed_rebuild_keeps_existing_index_active(spark, entries, index):
    failing_df = entries.withColumn(
        "id", when(col("key") == "c", raise_error("lost")).otherwise(col("id"))
    )
    with pytest.raises(PySparkException, match="lost"):
        build_index(failing_df, index.path, SPEC, centres=index.centres, replace=True)
    assert VectorIndex.open(spark, index.path).folder == index.folder


def test_build_and_open_reject_invalid_arguments(spark, entries, index):
    with pytest.raises(FileExistsError):
        build_index(entries, index.path, SPEC)
    with pytest.raises(ValueError, match="not image bytes"):
        build_index(
            entries.withColumn("content", lit(b"")), f"{index.path}/other", SPEC
        )
    with pytest.raises(FileNotFoundError):
        VectorIndex.open(spark, f"{index.path}/other")


def test_non_broadcast_search_avoids_shuffling_index_and_sees_later_changes(
    spark, tmp_path
):
    vectors = generate_clustered_vectors(5000, dimension=2) | {"east": EAST}
    entries = mark_unchanged(
        create_entry_df(spark, vectors).withColumn("id", lit(0).cast("bigint"))
    )
    index = build_index(entries, f"{tmp_path}/index", SPEC, order=CHANGE_ORDER)
    queries = create_query_df(spark, {"a": EAST, "b": NORTH})
    with settings(spark, {"spark.lenslake.broadcastQueries": "1"}):
        with shuffled(spark) as shuffle_metrics:
            hits_before = dict(
                search_index(index, queries, 1).select("query_id", "key").collect()
            )
        index.apply_feed(feed(spark, (2, "update_postimage", "east", NORTH)))
        hits_after = dict(
            search_index(index, queries, 1).select("query_id", "key").collect()
        )
    assert shuffle_metrics.rows < 100
    assert hits_before["a"] == "east" != hits_before["b"]
    assert hits_after["b"] == "east" != hits_after["a"]


def test_build_limits_batch_size_and_writes_statistics_for_keys_but_not_vectors(
    spark, tmp_path
):
    def with_batch_size(batches):
        return (
            batch.append_column("together", pa.repeat(len(batch), len(batch)))
            for batch in batches
        )

    vector = array_repeat(lit(1).cast("float"), 512).alias("vector")
    entries = spark.range(6000, numPartitions=1).select(col("id").alias("key"), vector)
    entries = entries.mapInArrow(
        with_batch_size, "key bigint, vector array<float>, together bigint"
    )
    index = build_index(
        entries, f"{tmp_path}/index", centres=Centroids.scattered(1, 512)
    )
    count, max_batch_size = index.entries().agg(F.count("*"), F.max("together")).first()
    assert count == 6000 and max_batch_size <= 2048
    (file,) = tmp_path.rglob("cell_id=0/*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert row_group.column(0).is_stats_set and not row_group.column(1).is_stats_set
