"""Test that fitted models recover the structure of synthetic data, including after a save/load round trip."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, substring

from lenslake.operators.centres import Centroids, assign_to_nearest
from lenslake.operators.classification import LinearClassifier
from lenslake.operators.clustering import (
    Clusters,
    cluster_embeddings,
    fit_cells,
    fit_clusters,
)
from lenslake.operators.projection import Projection
from tests.support.assertions import assert_same_rows
from tests.support.brute_force import Corpus
from tests.support.fixtures import settings
from tests.support.samples import generate_clustered_vectors, create_entry_df

VECTORS = generate_clustered_vectors(200, spread=0.1)
UNSEEN_VECTORS = generate_clustered_vectors(40, spread=0.1, seed=1)


def true_cluster_label():
    return (substring("key", 2, 4).cast("int") % 4).cast("string")


def test_classifier(spark, tmp_path):
    model = LinearClassifier.train(
        create_entry_df(spark, VECTORS).withColumn("label", true_cluster_label()),
        dimension=8,
    )
    model.save(spark, f"{tmp_path}/model")
    predictions_df = LinearClassifier.load(spark, f"{tmp_path}/model").predict(
        create_entry_df(spark, UNSEEN_VECTORS)
    )
    assert predictions_df.filter(
        col("predicted_label") == true_cluster_label()
    ).count() == len(UNSEEN_VECTORS)
    assert_same_rows(
        predictions_df, model.predict(create_entry_df(spark, UNSEEN_VECTORS))
    )


def test_clusters(spark, tmp_path):
    model = fit_clusters(create_entry_df(spark, VECTORS), 4, dimension=8)
    model.save(spark, f"{tmp_path}/model")
    assigned_df = Clusters.load(spark, f"{tmp_path}/model").assign(
        create_entry_df(spark, UNSEEN_VECTORS)
    )
    cluster_label_pairs = (
        assigned_df.select("cluster_id", true_cluster_label()).distinct().collect()
    )
    assert sorted(cluster_id for cluster_id, _ in cluster_label_pairs) == [0, 1, 2, 3]
    assert_same_rows(assigned_df, model.assign(create_entry_df(spark, UNSEEN_VECTORS)))


def test_cluster_count_is_capped_at_distinct_vector_count(spark):
    entries_df = create_entry_df(
        spark, {str(n): [1.0, float(n % 2)] for n in range(20)}
    )
    clustered_df = cluster_embeddings(entries_df, k=16, dimension=2)
    assert_same_rows(
        clustered_df.select("cluster_id", "distance").distinct(), [(0, 0.0), (1, 0.0)]
    )


def test_projection(spark, tmp_path):
    model = Projection.fit(create_entry_df(spark, VECTORS), 3, dimension=8)
    model.save(spark, f"{tmp_path}/projection.json")
    projected_df = Projection.load(spark, f"{tmp_path}/projection.json").project(
        create_entry_df(spark, UNSEEN_VECTORS)
    )
    matrix = np.array(list(VECTORS.values()))
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[:-4:-1]
    )
    expected = [
        (key, model.directions @ (vector - matrix.mean(axis=0)))
        for key, vector in UNSEEN_VECTORS.items()
    ]
    assert_same_rows(projected_df.select("key", "coordinates"), expected)


def test_cells_with_adjacent_ids_have_similar_centroids(spark):
    centroids = fit_cells(
        create_entry_df(spark, generate_clustered_vectors(2000, dimension=3, spread=5)),
        cells=64,
        dimension=3,
    )
    similarities = centroids.block.directions @ centroids.block.directions.T
    assert (
        np.mean([similarities[n : n + 4, n : n + 4].mean() for n in range(0, 64, 4)])
        > 0.8
    )


def test_dense_cluster_is_split_across_cells(spark):
    dense_vectors = {
        f"crowd/{key}": vector
        for key, vector in generate_clustered_vectors(
            1000, clusters=1, spread=0.01
        ).items()
    }
    entries_df = create_entry_df(
        spark, generate_clustered_vectors(2000, spread=1) | dense_vectors
    )
    cell_sizes_df = (
        fit_cells(entries_df, cells=60, dimension=8)
        .assign(entries_df)
        .groupBy("cell_id")
        .count()
    )
    assert cell_sizes_df.agg(F.max("count")).first()[0] < 300


def test_assignment_falls_back_to_search_above_broadcast_limit(spark):
    centroids_df = create_entry_df(spark, UNSEEN_VECTORS).toDF("cell_id", "centre")
    expected = [
        (key, *Corpus(UNSEEN_VECTORS).best(vector, 1)[0][1:])
        for key, vector in VECTORS.items()
    ]
    with settings(spark, {"spark.lenslake.broadcastCentres": "5"}):
        assert_same_rows(
            assign_to_nearest(create_entry_df(spark, VECTORS), centroids_df).drop(
                "vector"
            ),
            expected,
        )
        with pytest.raises(ValueError, match="broadcastCentres"):
            Centroids.collect(centroids_df)


def test_clustering_results_are_unchanged_above_broadcast_limit(spark):
    entries_df = create_entry_df(spark, VECTORS)
    centroids_df = create_entry_df(spark, UNSEEN_VECTORS).toDF("cell_id", "centre")
    expected = cluster_embeddings(
        entries_df, centres=centroids_df, iterations=2
    ).collect()
    fitted_centroids = fit_cells(entries_df, cells=30, dimension=8)
    with settings(spark, {"spark.lenslake.broadcastCentres": "5"}):
        assert_same_rows(
            cluster_embeddings(entries_df, centres=centroids_df, iterations=2), expected
        )
        assert fit_cells(entries_df, cells=30, dimension=8).matrix == pytest.approx(
            fitted_centroids.matrix
        )
    assert len(fitted_centroids) == 30


def test_fit_cells_uses_all_entries(spark):
    vectors = generate_clustered_vectors(3000)
    (centroid,) = fit_cells(
        create_entry_df(spark, vectors), cells=1, metric="l2", dimension=8
    ).matrix
    assert centroid == pytest.approx(np.mean(list(vectors.values()), axis=0), abs=1e-12)


@pytest.mark.parametrize(
    ("metric", "spread"),
    [("cosine", 5), ("cosine", 0.001), ("l2", 0.001), ("l2", 1000)],
)
def test_seeding_finds_all_cells_at_any_spread_and_partitioning(spark, metric, spread):
    entries_df = create_entry_df(spark, generate_clustered_vectors(400, spread=spread))
    single_partition_fit, multi_partition_fit = (
        fit_cells(
            entries_df.repartition(num_partitions), 12, metric, 8, split_crowds=False
        )
        for num_partitions in (1, 5)
    )
    assert len(single_partition_fit) == 12
    assert multi_partition_fit.matrix == pytest.approx(single_partition_fit.matrix)


def test_fit_clusters_raises_when_not_converged(spark):
    entries_df = create_entry_df(spark, generate_clustered_vectors(500, spread=5))
    with pytest.raises(RuntimeError, match="settled"):
        fit_clusters(entries_df, 4, dimension=8, unsettled_share=0, max_iterations=1)


def test_centroid_column_function_limits_batch_size(spark):
    vectors_df = spark.range(9000, numPartitions=1).select(
        array(col("id").cast("float")).alias("vector")
    )

    def describe_batch(_, vectors):
        return pa.array(
            [
                {"value": vector[0], "together": len(vectors)}
                for vector in vectors.to_pylist()
            ]
        )

    describe_udf = Centroids.scattered(2, 1).column_function(
        describe_batch, "value double, together bigint"
    )
    rows = vectors_df.select("vector", describe_udf("vector")).collect()
    assert (
        [vector for vector, _ in rows]
        == [[result.value] for _, result in rows]
        == [[n] for n in range(9000)]
    )
    assert max(result.together for _, result in rows) <= 2048
