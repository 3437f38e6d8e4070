import math
from collections import Counter

import numpy as np
import pytest
from lenslake.operators.components import connected_components
from tests.support.assertions import assert_same_rows
from tests.support.brute_force import Corpus, find_connected_components
from tests.support.samples import generate_clustered_vectors


def make_near_duplicates(
    count: int, base_vector: list[float]
) -> dict[str, list[float]]:
    noisy_vectors = base_vector + 0.01 * np.random.default_rng(2).normal(
        size=(count, len(base_vector))
    )
    return {
        f"near{n}": vector
        for n, vector in enumerate(noisy_vectors.astype(np.float32).tolist())
    }


def brute_force_pairs(vectors: dict, threshold: float) -> list[tuple]:
    corpus = Corpus(vectors)
    scores = (
        (left, *key_score)
        for left in vectors
        for key_score in corpus.scores(vectors[left]).items()
    )
    return [
        (left, right, score)
        for left, right, score in scores
        if left < right and score >= threshold
    ]


# In three dimensions, many similar pairs span a cell boundary.
SCATTERED_VECTORS = generate_clustered_vectors(300, dimension=3, spread=5)
SKEWED_VECTORS = (
    SCATTERED_VECTORS
    | make_near_duplicates(150, [1.0, 2.0, 3.0])
    | {f"copy{n}": [3.0, 0.0, -1.0] for n in range(40)}
)


def test_connected_components_on_chain_star_and_random_graphs(spark, cramped):
    rng = np.random.default_rng(0)
    chain = rng.permutation(150).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((399, n) for n in range(200, 400)),
        *rng.integers(500, 700, (120, 2)).tolist(),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node int, root int"
    )
    roots = find_connected_components(range(700), edges)
    assert_same_rows(
        connected_components(edges_df),
        [(node, root) for node, root in roots.items() if node != root],
    )
