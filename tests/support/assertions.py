"""Assertion helpers for comparing query results."""

from __future__ import annotations

import collections
import math
from collections.abc import Iterable, Mapping
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.brute_force import Corpus


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(_to_python_value(value) for value in row) for row in result]


def _to_python_value(value):
    if isinstance(value, datetime):
        return f"{value.timestamp():.6f}"
    return value.tolist() if isinstance(value, (np.generic, np.ndarray)) else value


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within `tolerance`."""

    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, (float, list))]

    def values_match(left, right) -> bool:
        if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
            return len(left) == len(right) and all(map(values_match, left, right))
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual, expected = (
        sorted(to_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def validate_and_compute_recall(
    results_df: DataFrame, corpus: Corpus, queries: Mapping, metric: str = "cosine"
) -> float:
    """Validate (query, rank, key, score) rows and return their recall.

    Recall is the fraction of results that score at least as well as the true k-th nearest neighbour.
    `queries` maps each query ID to its vector, k and excluded key. Counts, scores and order must be exact.
    """
    hits_by_query = collections.defaultdict(list)
    for query_id, *hit in sorted(to_tuples(results_df)):
        hits_by_query[query_id].append(hit)
    assert set(hits_by_query) <= set(queries)
    sign, in_top_k = -1 if metric == "l2" else 1, []
    for query_id, (vector, k, exclude) in queries.items():
        expected, scores, hits = (
            corpus.best(vector, k, metric, exclude),
            corpus.scores(vector, metric),
            hits_by_query[query_id],
        )
        assert [rank for rank, _, _ in hits] == [rank for rank, _, _ in expected]
        assert len({key for _, key, _ in hits} - {exclude}) == len(hits)
        assert hits == sorted(hits, key=lambda hit: (-sign * hit[2], hit[1]))
        assert all(
            math.isclose(score, scores[key], abs_tol=1e-12) for _, key, score in hits
        )
        in_top_k += [
            sign * score >= sign * expected[-1][2] - 1e-12 for _, _, score in hits
        ]
    return float(np.mean(in_top_k)) if in_top_k else 1.0


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()
