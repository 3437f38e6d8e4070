"""Test that searching a collection against itself avoids redundant shuffles and checkpoints of its vectors."""

import pytest

from lenslake.plans import learning
from lenslake.plans.inputs import read_labelled_entries
from tests.support.assertions import get_physical_plan
from tests.support.collections import write_collection
from tests.support.fixtures import settings
from tests.support.meters import checkpoint_bytes, list_checkpoints, shuffled
from tests.support.samples import generate_clustered_vectors

LABELLED_BYTES = 800 * 512 * 4
LARGE_TABLE_CONF = {
    "spark.lenslake.smallTableBytesPerCore": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
MANY_LABELS_CONF = LARGE_TABLE_CONF | {"spark.lenslake.broadcastKeys": "100"}


@pytest.fixture(scope="module")
def half_labelled(spark, tmp_path_factory):
    vectors = list(
        enumerate(generate_clustered_vectors(1600, dimension=512, clusters=20).items())
    )
    tables = {
        "image_embeddings": [(n, path, None, vector) for n, (path, vector) in vectors],
        "image_labels": [
            (n, path, f"subject{n % 20}") for n, (path, _) in vectors[:800]
        ],
    }
    return write_collection(tmp_path_factory.mktemp("half_labelled"), tables)


@pytest.fixture
def bytes_shuffled(spark, half_labelled):
    def measure_shuffle_bytes(query, n_probe: int) -> int:
        with settings(spark, {"spark.lenslake.broadcastQueries": "10"}), shuffled(
            spark
        ) as shuffle_metrics:
            assert query(spark, half_labelled.path, n_probe).collect()
        return shuffle_metrics.bytes

    return measure_shuffle_bytes


def test_knn_classification_shuffle_size_does_not_scale_with_n_probe(bytes_shuffled):
    single_probe_bytes, multi_probe_bytes = (
        bytes_shuffled(learning.classify_collection_by_neighbours, n_probe)
        for n_probe in (1, 20)
    )
    assert multi_probe_bytes < 1.1 * single_probe_bytes


def test_precision_by_label_shuffle_size_does_not_scale_with_n_probe(bytes_shuffled):
    single_probe_bytes, multi_probe_bytes = (
        bytes_shuffled(learning.search_precision_by_label, n_probe)
        for n_probe in (1, 20)
    )
    assert multi_probe_bytes < 1.1 * single_probe_bytes


@pytest.fixture
def bytes_shuffled_for_labels(spark, bytes_shuffled):
    def measure_extra_shuffle_bytes(query) -> int:
        with settings(spark, LARGE_TABLE_CONF):
            bytes_with_broadcast = bytes_shuffled(query, 1)
        with settings(spark, MANY_LABELS_CONF):
            return bytes_shuffled(query, 1) - bytes_with_broadcast

    return measure_extra_shuffle_bytes


def test_label_join_above_broadcast_limit_shuffles_only_labelled_vectors(
    bytes_shuffled_for_labels,
):
    assert (
        bytes_shuffled_for_labels(learning.classify_collection_by_neighbours)
        < 1.2 * LABELLED_BYTES
    )


def test_label_join_above_broadcast_limit_returns_same_rows_without_sort_merge_join(
    spark, half_labelled
):
    rows_with_broadcast = sorted(
        read_labelled_entries(spark, half_labelled.path).collect()
    )
    with settings(spark, MANY_LABELS_CONF):
        entries_df = read_labelled_entries(spark, half_labelled.path)
        assert "SortMergeJoin" not in get_physical_plan(entries_df)
        assert sorted(entries_df.collect()) == rows_with_broadcast


def test_labelled_vectors_are_checkpointed_only_once_as_queries(spark, bytes_shuffled):
    existing_checkpoints = list_checkpoints(spark)
    bytes_shuffled(learning.search_precision_by_label, 20)
    assert (
        LABELLED_BYTES
        < checkpoint_bytes(spark, list_checkpoints(spark) - existing_checkpoints)
        < 3.5 * LABELLED_BYTES
    )
