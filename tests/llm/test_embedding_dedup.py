import math

import numpy as np
import pytest

from lenslake.llm import queries
from lenslake.llm.embedding_dedup import find_similar_vectors, spherical_kmeans
from tests.llm.support import connected_component_ids, read_table_rows
from tests.support.assertions import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows, threshold):
    valid_vectors = {
        i: v
        for i, (_, v) in enumerate(rows)
        if v and None not in v and 0 < np.linalg.norm(v) < math.inf
    }
    edges = []
    for dimension in {len(vector) for vector in valid_vectors.values()}:
        indices = [i for i, vector in valid_vectors.items() if len(vector) == dimension]
        matrix = np.array([valid_vectors[i] for i in indices])
        norms = np.linalg.norm(matrix, axis=1)
        similar_pairs = np.argwhere(
            np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
        )
        edges += [(indices[left], indices[right]) for left, right in similar_pairs]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows)).tolist()
    return [
        (vec_id, degree, root, vec_id == root)
        for vec_id, degree, root in zip(
            ids, degrees, connected_component_ids(ids, edges)
        )
    ]


def test_corpus_matches_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        queries.near_duplicate_vectors(spark, data_dir), brute_force(rows, 0.95)
    )


@pytest.mark.parametrize(("dimension", "noise"), [(4, 1.0), (64, 0.32)])
def test_pairs_across_cell_boundaries_are_counted_exactly_once(spark, dimension, noise):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(150, dimension))
    rows = list(
        enumerate(
            np.vstack(
                [originals, originals + noise * rng.normal(size=originals.shape)]
            ).tolist()
        )
    )
    expected = brute_force(rows, 0.95)
    assert sum(row[1] for row in expected) > 100
    assert_same_rows(
        find_similar_vectors(spark.createDataFrame(rows, SCHEMA), n_cells=30), expected
    )


def test_zero_boundary_margin_misses_pairs(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(200, 5)).tolist()))
    actual = find_similar_vectors(
        spark.createDataFrame(rows, SCHEMA), n_cells=30, reach=0
    ).collect()
    assert (
        0
        < sum(row.n_links for row in actual)
        < sum(row[1] for row in brute_force(rows, 0.95))
    )


def test_edge_cases_and_dense_cluster_match_brute_force(spark, cramped):
    cluster = (1 + 0.05 * np.random.default_rng(0).normal(size=(40, 3))).tolist()
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [math.inf, 1.0, 1.0],
    ]
    other_vectors = [
        [-1.0, 0.0, 0.0],
        [-7.0, -0.0, 0.0],
        [0.0, -1.0, 0.0],
        [1.0, 1.0],
        [2.0, 2.1],
        [1.0],
    ]
    rows = list(
        enumerate(
            [*invalid_vectors, *invalid_vectors, *cluster, *cluster[:5], *other_vectors]
        )
    )
    rows += [
        rows[-2],
        rows[-2],
        (None, cluster[0]),
        (None, [0.0, 0.0, -1.0]),
        (3, cluster[1]),
        (None, None),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS node", "0 AS kept"
    )
    assert_same_rows(
        find_similar_vectors(vectors_df, n_cells=4), brute_force(rows, 0.95)
    )


def test_centroids_are_normalized_means_of_unit_vectors(spark):
    vectors_df = spark.createDataFrame(
        [([100.0, 0.0],), ([0.0, 0.5],)], "vector array<double>"
    )
    assert spherical_kmeans(vectors_df, 1) == pytest.approx(
        np.full((1, 2), math.sqrt(0.5))
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_vectors_has_no_similar_pairs(spark, rows):
    assert_same_rows(
        find_similar_vectors(spark.createDataFrame(rows, SCHEMA)),
        brute_force(rows, 0.95),
    )
