"""Executor-side scoring of a block of query vectors against a block of stored vectors.

A single-precision matrix multiplication selects candidate pairs, allowing for its worst-case rounding
error. Only the candidates are rescored in double precision, so results are exact at the speed of the
multiplication and don't depend on how Spark partitions or batches the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lenslake.functions.matrices import (
    rank_within_groups,
    rowwise_dot,
    chunk_slices,
    nonzero_indices,
    normalize_rows,
)

_SCORES_AT_ONCE = 1 << 20
_COLUMNS_AT_ONCE = 2048
_MERITS_REMEMBERED = 256

# Approximate cost of scoring one pair individually, measured in elements of a double-precision matrix product.
_PRODUCTS_PER_EXACT_SCORE = 64


class VectorBlock:
    """A block of vectors with precomputed L2 norms and single-precision unit vectors."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.squares = rowwise_dot(matrix, matrix)
        if not np.isfinite(self.squares).all():
            raise ValueError("vectors must be finite; filter them with is_valid first")
        self.lengths = np.sqrt(self.squares)
        self.directions = np.empty(matrix.shape, np.float32)
        np.multiply(
            matrix,
            1 / np.where(self.lengths > 0, self.lengths, 1)[:, None],
            out=self.directions,
        )

    def __len__(self) -> int:
        return len(self.matrix)

    @property
    def cosine_error(self) -> float:
        """Rounding error bound for the dot product of two single-precision unit vectors."""
        return self.error_in(np.float32)

    def error_in(self, dtype: np.dtype) -> float:
        """Return the rounding error bound for the dot product of two unit vectors of the given dtype."""
        return (self.matrix.shape[1] + 4) * float(np.finfo(dtype).eps)


class ComparisonGroup(NamedTuple):
    """Row indices into a query block and a stored block. Every query row is compared with every stored row."""

    queries: np.ndarray
    stored: np.ndarray


class ScoredPairs(NamedTuple):
    """Parallel arrays of query row indices, stored row indices and pair scores."""

    queries: np.ndarray
    stored: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable[ScoredPairs]) -> ScoredPairs:
        """Concatenate one or more chunks of pairs, preserving order."""
        return cls(*map(np.concatenate, zip(*chunks)))

    def take(self, indexer: np.ndarray | slice) -> ScoredPairs:
        """Select pairs by boolean mask, slice or index array."""
        return ScoredPairs(*(column[indexer] for column in self))


@dataclass(frozen=True)
class Metric:
    """A vector similarity or distance metric.

    `exact` scores corresponding rows, given the products of their squared norms. `merit` converts
    cosines, their error and the two norms into bounds used to rank a query's results, where higher is
    better. A positive error gives upper bounds and a negative error gives lower bounds.
    """

    exact: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    merit: Callable[[np.ndarray, float, np.ndarray, np.ndarray], np.ndarray]
    greater_is_better: bool = True


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, squares: np.ndarray
) -> np.ndarray:
    # Divide before taking the square root so that a vector and its scalar multiples get bit-identical scores.
    dots = rowwise_dot(left, right)
    return np.sign(dots) * np.sqrt(
        np.minimum(dots * dots / np.where(squares > 0, squares, 1), 1)
    )


def _dot_products(left: np.ndarray, right: np.ndarray, _: np.ndarray) -> np.ndarray:
    return rowwise_dot(left, right)


def _l2_distances(left: np.ndarray, right: np.ndarray, _: np.ndarray) -> np.ndarray:
    differences = np.subtract(left, right, dtype=np.float64)
    return np.sqrt(rowwise_dot(differences, differences))


def _l2_score_bound(
    cosines: np.ndarray, error: float, query: np.ndarray, stored: np.ndarray
) -> np.ndarray:
    # Negative squared distance, with slack: when one norm is much larger, distinct distances round to the same value.
    slack_factor = 1 - math.copysign(1e-12, error)
    return (
        2 * query * (cosines + error) - slack_factor * stored
    ) * stored - slack_factor * query**2


_METRICS = {
    "cosine": Metric(
        _cosine_similarities, lambda cosines, error, query, stored: cosines + error
    ),
    "dot": Metric(
        _dot_products,
        lambda cosines, error, query, stored: (cosines + error) * query * stored,
    ),
    "l2": Metric(_l2_distances, _l2_score_bound, greater_is_better=False),
}


def get_metric(name: str) -> Metric:
    """Look up a metric by name: "cosine", "dot" or "l2"."""
    if name not in _METRICS:
        raise ValueError(f"unknown metric {name!r}; choose one of {sorted(_METRICS)}")
    return _METRICS[name]


def exact_pairs(
    queries: VectorBlock,
    stored: VectorBlock,
    left: np.ndarray,
    right: np.ndarray,
    metric: str,
) -> ScoredPairs:
    """Score query rows `left` against the corresponding stored rows `right` in double precision."""
    score_fn = get_metric(metric).exact
    squares = queries.squares[left] * stored.squares[right]
    scores = np.empty(len(left))
    for chunk in chunk_slices(len(left), 128):
        scores[chunk] = score_fn(
            queries.matrix[left[chunk]], stored.matrix[right[chunk]], squares[chunk]
        )
    return ScoredPairs(left, right, scores)


def approximate_cosines(
    queries: VectorBlock,
    stored: VectorBlock,
    groups: Iterable[ComparisonGroup] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query rows, stored rows and their cosine matrix in bounded chunks, accurate to within `cosine_error`.

    If `groups` is None, every query is compared with every stored row.
    """
    if groups is None:
        groups = [ComparisonGroup(np.arange(len(queries)), np.arange(len(stored)))]
    for group in groups:
        for columns in _chunk_rows(group.stored, _COLUMNS_AT_ONCE):
            unit_vectors = stored.directions[columns].T
            for rows in _chunk_rows(
                group.queries, min(_COLUMNS_AT_ONCE, _SCORES_AT_ONCE // len(columns))
            ):
                yield rows, columns, queries.directions[rows] @ unit_vectors


def _chunk_rows(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[chunk] for chunk in chunk_slices(len(rows), size))


class TopKRanker:
    """Finds the top `k` stored rows for each query in a block, processing one stored block at a time.

    Keeps a running threshold per query, so later blocks yield only pairs that could still enter the top `k`.
    """

    def __init__(self, queries: VectorBlock, k: int | np.ndarray, metric: str):
        self._queries = queries
        self._k = np.broadcast_to(k, len(queries))
        self._metric = metric
        self._best_merits = np.full(
            (len(queries), min(int(self._k.max()), _MERITS_REMEMBERED)), -np.inf
        )
        self._to_beat = np.full(len(queries), -np.inf)

    def best_pairs(
        self, stored: VectorBlock, groups: Iterable[ComparisonGroup] | None = None
    ) -> Iterator[ScoredPairs]:
        """Yield the block's top-k candidates in bounded chunks, each limited to `k` pairs per query by `trimmed`."""
        candidates, count = [], 0
        for rows, columns, cosines in approximate_cosines(
            self._queries, stored, groups
        ):
            candidates.append(self._hopeful_pairs(stored, rows, columns, cosines))
            count += len(candidates[-1].scores)
            if count > _SCORES_AT_ONCE:
                yield self._settled(stored, ScoredPairs.joined(candidates))
                candidates, count = [], 0
        if candidates:
            yield self._settled(stored, ScoredPairs.joined(candidates))

    def trimmed(self, pairs: ScoredPairs) -> ScoredPairs:
        """Keep the top `k` pairs per query, sorted by query and then best first. The lower stored row index wins ties."""
        sort_key = (
            -pairs.scores
            if get_metric(self._metric).greater_is_better
            else pairs.scores
        )
        pairs = pairs.take(np.lexsort((pairs.stored, sort_key, pairs.queries)))
        return pairs.take(rank_within_groups(pairs.queries) < self._k[pairs.queries])

    def _improvable(
        self,
        stored: VectorBlock,
        rows: np.ndarray,
        columns: np.ndarray,
        cosines: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter `rows` and `cosines` to the queries whose current top `k` these stored rows could improve."""
        if np.isneginf(self._to_beat[rows]).all():
            return rows, cosines
        norms = self._queries.lengths[rows, None], stored.lengths[columns]
        upper_bounds = (
            get_metric(self._metric)
            .merit(cosines, stored.cosine_error, *norms)
            .max(axis=1)
        )
        can_improve = upper_bounds >= self._to_beat[rows].astype(upper_bounds.dtype)
        return rows[can_improve], cosines[can_improve]

    def _hopeful_pairs(
        self,
        stored: VectorBlock,
        rows: np.ndarray,
        columns: np.ndarray,
        cosines: np.ndarray,
    ) -> ScoredPairs:
        """Return the candidate pairs that aren't provably worse than `k` others, scored by their upper bounds."""
        rows, cosines = self._improvable(stored, rows, columns, cosines)
        if not len(rows):
            return ScoredPairs(rows, columns[:0], np.empty(0))
        lower_bounds, upper_bounds, is_candidate = self._sifted(
            stored, rows, columns, cosines
        )
        if (
            np.count_nonzero(is_candidate)
            > is_candidate.size // _PRODUCTS_PER_EXACT_SCORE + 2 * self._k[rows].sum()
        ):
            # Near-duplicates all tie in single precision, so recompute in double precision to prune more candidates.
            cosines = (
                normalize_rows(self._queries.matrix[rows])
                @ normalize_rows(stored.matrix[columns]).T
            )
            lower_bounds, upper_bounds, is_candidate = self._sifted(
                stored, rows, columns, cosines
            )
        self._best_merits[rows] = lower_bounds[:, -self._best_merits.shape[1] :]
        left, right = nonzero_indices(is_candidate)
        return ScoredPairs(rows[left], columns[right], upper_bounds[left, right])

    def _sifted(
        self,
        stored: VectorBlock,
        rows: np.ndarray,
        columns: np.ndarray,
        cosines: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Update the thresholds and return each query's best lower bounds, each pair's upper bound and a candidate mask."""
        bound_fn = get_metric(self._metric).merit
        norms = (self._queries.lengths[rows, None], stored.lengths[columns])
        error = stored.error_in(cosines.dtype)
        k = self._k[rows]
        lower_bounds = np.sort(
            np.hstack(
                [
                    self._best_merits[rows],
                    _top_k_values(bound_fn(cosines, -error, *norms), int(k.max())),
                ]
            )
        )
        kth_best = lower_bounds[
            np.arange(len(rows)), -np.minimum(k, lower_bounds.shape[1])
        ]
        self._to_beat[rows] = np.maximum(
            self._to_beat[rows], np.where(k <= lower_bounds.shape[1], kth_best, -np.inf)
        )
        upper_bounds = bound_fn(cosines, error, *norms)
        return (
            lower_bounds,
            upper_bounds,
            upper_bounds >= self._to_beat[rows, None].astype(upper_bounds.dtype),
        )

    def _settled(self, stored: VectorBlock, candidates: ScoredPairs) -> ScoredPairs:
        left, right, _ = candidates.take(
            candidates.scores >= self._to_beat[candidates.queries]
        )
        return self.trimmed(
            exact_pairs(self._queries, stored, left, right, self._metric)
        )


def _top_k_values(values: np.ndarray, count: int) -> np.ndarray:
    """Return the `count` largest values of each row, or all of them if there are fewer. May reorder rows in place."""
    if count == 1:
        return values.max(axis=1, keepdims=True)
    if count < values.shape[1]:
        values.partition(-count, axis=1)
    return values[:, -count:]


def find_pairs_above_threshold(
    queries: VectorBlock,
    stored: VectorBlock,
    threshold: float,
    groups: Iterable[ComparisonGroup] | None = None,
    pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Iterator[ScoredPairs]:
    """Yield all pairs with cosine similarity of at least `threshold`. `pair_filter` prunes pairs before exact scoring."""
    for rows, columns, cosines in approximate_cosines(queries, stored, groups):
        left, right = nonzero_indices(cosines >= threshold - stored.cosine_error)
        left, right = rows[left], columns[right]
        if pair_filter is not None:
            keep_mask = pair_filter(left, right)
            left, right = left[keep_mask], right[keep_mask]
        pairs = exact_pairs(queries, stored, left, right, "cosine")
        yield pairs.take(pairs.scores >= threshold)
