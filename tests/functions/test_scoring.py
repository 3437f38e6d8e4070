"""Check that the single-precision fast path exactly matches brute-force scoring of all pairs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lenslake.functions import scoring
from lenslake.functions.scoring import (
    VectorBlock,
    ComparisonGroup,
    ScoredPairs,
    TopKRanker,
    exact_pairs,
    get_metric,
    find_pairs_above_threshold,
)

ELEMENTS = st.sampled_from([0.0, 1.0, -1.0, 0.5, 3.0, 1 + 2**-23, 2.0**-100, 2.0**100])
MATRICES = arrays(
    np.float32, st.tuples(st.integers(1, 12), st.just(3)), elements=ELEMENTS
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def score_all_pairs(
    queries: VectorBlock, stored: VectorBlock, metric: str
) -> list[tuple]:
    query_indices, stored_indices = np.divmod(
        np.arange(len(queries) * len(stored)), len(stored)
    )
    return list(
        zip(*exact_pairs(queries, stored, query_indices, stored_indices, metric))
    )


def top_k_pairs(pairs: list[tuple], k: int, metric: str) -> list[tuple]:
    sign = -1 if get_metric(metric).greater_is_better else 1
    sorted_pairs = sorted(pairs, key=lambda pair: (pair[0], sign * pair[2], pair[1]))
    return [
        pair
        for i, pair in enumerate(sorted_pairs)
        if i < k or sorted_pairs[i - k][0] != pair[0]
    ]


@HYPOTHESIS_SETTINGS
@given(MATRICES, MATRICES, st.integers(1, 14), st.sampled_from(["cosine", "dot", "l2"]))
def test_single_block_top_k_matches_brute_force(queries, stored, k, metric):
    queries = VectorBlock(queries)
    stored = VectorBlock(stored)
    actual = ScoredPairs.joined(TopKRanker(queries, k, metric).best_pairs(stored))
    assert list(zip(*actual)) == top_k_pairs(
        score_all_pairs(queries, stored, metric), k, metric
    )


@HYPOTHESIS_SETTINGS
@given(
    MATRICES,
    MATRICES,
    MATRICES,
    st.integers(1, 5),
    st.sampled_from(["cosine", "dot", "l2"]),
)
def test_later_blocks_retain_top_k_candidates_and_ties(
    queries, first, second, k, metric
):
    ranker = TopKRanker(VectorBlock(queries), k, metric)
    first_pairs, second_pairs = (
        ScoredPairs.joined(ranker.best_pairs(VectorBlock(block)))
        for block in (first, second)
    )
    actual = [
        *zip(*first_pairs._replace(stored=first_pairs.stored + len(second))),
        *zip(*second_pairs),
    ]
    expected = score_all_pairs(
        VectorBlock(queries), VectorBlock(np.vstack([second, first])), metric
    )
    assert top_k_pairs(actual, k, metric) == top_k_pairs(expected, k, metric)


@HYPOTHESIS_SETTINGS
@given(MATRICES, MATRICES, st.sampled_from([-1.0, 0.0, 0.5, 1.0]))
def test_pairs_above_threshold_match_brute_force(queries, stored, threshold):
    queries, stored = VectorBlock(queries), VectorBlock(stored)
    expected = [
        pair
        for pair in score_all_pairs(queries, stored, "cosine")
        if pair[2] >= threshold
    ]
    assert (
        list(
            zip(
                *ScoredPairs.joined(
                    find_pairs_above_threshold(queries, stored, threshold)
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("k", [1, 5, 40, 500])
def test_chunked_scoring_matches_brute_force(monkeypatch, k):
    for name, size in {
        "_SCORES_AT_ONCE": 64,
        "_COLUMNS_AT_ONCE": 16,
        "_MERITS_REMEMBERED": 30,
    }.items():
        monkeypatch.setattr(scoring, name, size)
    block = VectorBlock(
        np.random.default_rng(0).integers(-2, 3, (90, 4)).astype(np.float32)
    )
    ranker = TopKRanker(block, k, "cosine")
    actual = ranker.trimmed(ScoredPairs.joined(ranker.best_pairs(block)))
    assert list(zip(*actual)) == top_k_pairs(
        score_all_pairs(block, block, "cosine"), k, "cosine"
    )


def test_pairs_rows_only_within_comparison_groups():
    block = VectorBlock(np.eye(4, dtype=np.float32))
    groups = [
        ComparisonGroup(np.array([0, 1]), np.array([2])),
        ComparisonGroup(np.array([1]), np.array([1, 3])),
    ]
    actual = ScoredPairs.joined(
        TopKRanker(block, 2, "cosine").best_pairs(block, groups)
    )
    assert list(zip(*actual)) == [(0, 2, 0.0), (1, 1, 1.0), (1, 2, 0.0)]


def test_ranks_near_duplicates_without_exact_scoring_of_all_pairs(monkeypatch):
    rng = np.random.default_rng(0)
    block = VectorBlock(
        (rng.normal(size=64) + 1e-4 * rng.normal(size=(200, 64))).astype(np.float32)
    )
    expected = top_k_pairs(score_all_pairs(block, block, "cosine"), 3, "cosine")
    scored_counts = []
    monkeypatch.setattr(
        scoring,
        "exact_pairs",
        lambda *args: scored_counts.append(len(args[2])) or exact_pairs(*args),
    )
    assert (
        list(zip(*ScoredPairs.joined(TopKRanker(block, 3, "cosine").best_pairs(block))))
        == expected
    )
    assert sum(scored_counts) < 4 * len(block)


def test_rejects_non_finite_vectors():
    with pytest.raises(ValueError, match="finite"):
        VectorBlock(np.array([[1.0, np.nan]]))
