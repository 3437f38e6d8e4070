"""Test the accuracy of the built-in estimation, approximate search and ML queries against exact results."""

from collections import Counter, defaultdict
from hashlib import md5

import numpy as np
import pytest

from lenslake.index import cells
from lenslake.plans import learning, runs, searches
from tests.support.assertions import (
    assert_same_rows,
    validate_and_compute_recall,
    to_tuples,
)
from tests.support.brute_force import Corpus, is_valid, k_means, l2_normalise


def recall_by_vector(spark, collection, n_probe=None):
    results_df = searches.search_index_approximate(spark, collection.path, n_probe)
    return validate_and_compute_recall(
        results_df,
        collection.entries,
        collection.requests(by_vector=True, by_example=False),
    )


def recall_by_example(spark, collection, n_probe=None):
    results_df = searches.search_more_like_this(spark, collection.path, n_probe)
    return validate_and_compute_recall(
        results_df,
        collection.entries,
        collection.requests(by_vector=False, by_example=True),
    )


def recall_of_neighbours(spark, collection, n_probe=None):
    queries = {
        path: (vector, 5, path) for path, vector in collection.entries.vectors.items()
    }
    return validate_and_compute_recall(
        searches.nearest_neighbour_graph(spark, collection.path, n_probe),
        collection.entries,
        queries,
    )


def share_of_exact_votes(spark, collection, n_probe=None):
    vectors = collection.entries.vectors
    labels = collection.labels
    labelled_corpus = Corpus({path: vectors[path] for path in labels})
    predictions = to_tuples(
        learning.classify_collection_by_neighbours(spark, collection.path, n_probe)
    )
    assert sorted(path for path, _ in predictions) == sorted(set(vectors) - set(labels))
    match_count = 0
    for path, label in predictions:
        votes = Counter(
            labels[neighbour]
            for _, neighbour, _ in labelled_corpus.best(vectors[path], 10)
        )
        match_count += label == min(
            votes, key=lambda candidate: (-votes[candidate], candidate)
        )
    return match_count / len(predictions) if predictions else 1.0


def closeness_of_precisions(spark, collection, n_probe=None):
    labels = collection.labels
    hits = defaultdict(list)
    labelled_corpus = Corpus(
        {path: collection.entries.vectors[path] for path in labels}
    )
    for path, label in labels.items():
        hits[label] += [
            labels[neighbour] == label
            for _, neighbour, _ in labelled_corpus.best(
                labelled_corpus.vectors[path], 10, exclude=path
            )
        ]
    result = to_tuples(
        learning.search_precision_by_label(spark, collection.path, n_probe)
    )
    label_counts = Counter(labels.values())
    assert_same_rows(
        [row[:3] for row in result],
        [(label, label_counts[label], len(hits[label])) for label in hits],
    )
    return 1 - max(
        (abs(precision - np.mean(hits[label])) for label, _, _, precision in result),
        default=0,
    )


MIN_QUALITY = {
    recall_by_vector: 0.9,
    recall_by_example: 0.9,
    recall_of_neighbours: 0.9,
    share_of_exact_votes: 0.9,
    closeness_of_precisions: 0.95,
}


@pytest.mark.parametrize("quality", MIN_QUALITY)
def test_approximate_search_meets_quality_threshold(spark, collection, quality):
    assert quality(spark, collection) >= MIN_QUALITY[quality]


@pytest.mark.parametrize("quality", MIN_QUALITY)
def test_approximate_search_misses_quality_threshold_with_too_few_probes(
    spark, sample_collection, monkeypatch, quality
):
    monkeypatch.setattr(cells, "_CANDIDATES_PER_RESULT", 1)
    assert quality(spark, sample_collection, n_probe=1) < MIN_QUALITY[quality]


def test_search_compressed_index(spark, collection):
    saved_searches = collection.rows("saved_searches")
    queries = {
        row["query_id"]: (row["query_vector"], 10, None)
        for row in saved_searches
        if is_valid(row["query_vector"])
    }
    assert (
        validate_and_compute_recall(
            searches.search_compressed_index(spark, collection.path),
            collection.entries,
            queries,
        )
        >= 0.95
    )


def test_train_image_classifier(spark, collection):
    vectors = collection.entries.vectors
    labels = collection.labels
    held_out = {path for path in labels if md5(path.encode()).hexdigest()[0] in "0123"}
    class_sums = defaultdict(float)
    for path in set(labels) - held_out:
        class_sums[labels[path]] += l2_normalise(vectors[path])

    result = to_tuples(learning.train_image_classifier(spark, collection.path))
    subsets = dict.fromkeys(vectors, "unlabelled") | dict.fromkeys(labels, "train")
    subsets |= dict.fromkeys(held_out, "held_out")
    assert_same_rows(
        [row[:3] for row in result],
        [(path, subsets[path], labels.get(path)) for path in vectors],
    )
    assert all(
        predicted in class_sums and 0 <= confidence <= 1
        for *_, predicted, confidence in result
    )
    assert len({(vectors[row[0]].tobytes(), row[3:]) for row in result}) == len(
        {v.tobytes() for v in vectors.values()}
    )
    class_centroids = Corpus(
        {label: total for label, total in class_sums.items() if total.any()}
    )
    baseline_correct = sum(
        class_centroids.best(vectors[path], 1)[0][1] == labels[path]
        for path in held_out
    )
    model_correct = sum(
        label == predicted
        for _, subset, label, predicted, _ in result
        if subset == "held_out"
    )
    assert model_correct >= baseline_correct - 0.05 * len(held_out)


def test_cluster_from_given_centres(spark, collection):
    initial_centroids = Corpus(
        {row["cell_id"]: row["centre"] for row in collection.rows("index_cells")}
    )
    assignments, distances = k_means(
        collection.entries.matrix.reshape(-1, 512), initial_centroids.matrix, 10
    )
    expected = zip(
        collection.entries.vectors,
        np.array(list(initial_centroids.vectors))[assignments],
        distances,
    )
    assert_same_rows(
        learning.cluster_from_given_centres(spark, collection.path), expected
    )


def test_fit_image_clusters(spark, collection):
    result = sorted(to_tuples(learning.fit_image_clusters(spark, collection.path)))
    assert [path for path, _, _ in result] == list(collection.entries.vectors)
    if not result:
        return
    points = l2_normalise(collection.entries.matrix)
    _, cluster_ids, distances = map(np.array, zip(*result))
    assert set(cluster_ids) <= set(range(16))
    centroid_distances = {
        n: np.linalg.norm(points - points[cluster_ids == n].mean(axis=0), axis=1)
        for n in set(cluster_ids)
    }
    assert distances == pytest.approx(
        [centroid_distances[n][row] for row, n in enumerate(cluster_ids)], abs=1e-9
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.95
    )
    _, baseline_distances = k_means(
        points, np.random.default_rng(1).choice(points, 16, replace=False), 30
    )
    assert (distances**2).sum() <= 1.1 * (baseline_distances**2).sum()


def test_reduce_embedding_dimensions(spark, collection):
    result = sorted(
        to_tuples(learning.reduce_embedding_dimensions(spark, collection.path))
    )
    assert [path for path, _, _ in result] == list(collection.entries.vectors)
    if not result:
        return
    centred = collection.entries.matrix - collection.entries.matrix.mean(axis=0)
    _, coordinates, norms = map(np.array, zip(*result))
    assert norms == pytest.approx(np.linalg.norm(centred, axis=1))
    assert (coordinates**2).sum() == pytest.approx(
        (np.linalg.svd(centred, compute_uv=False)[:32] ** 2).sum()
    )
    components = np.linalg.lstsq(centred, coordinates, rcond=1e-6)[0]
    assert components.T @ components == pytest.approx(np.eye(32), abs=1e-6)
    assert len(np.unique(coordinates, axis=0)) == len(np.unique(centred, axis=0))


def test_approximate_path_counts(spark, collection):
    paths_by_run = defaultdict(list, {None: []})
    for row in collection.rows("inference_calls"):
        for run_id in {row["run_id"], None}:
            paths_by_run[run_id].append(row["file_path"])
    result = to_tuples(runs.approximate_path_counts(spark, collection.path))
    assert_same_rows(
        [row[:2] for row in result],
        [(run_id, len(paths)) for run_id, paths in paths_by_run.items()],
    )
    assert all(
        estimate == pytest.approx(len(set(paths_by_run[run_id])), rel=0.05, abs=2)
        for run_id, _, estimate in result
    )


def test_latency_percentiles(spark, collection):
    durations = defaultdict(list)
    for call in {
        row["call_id"]: row for row in collection.rows("inference_calls")
    }.values():
        if (
            call["run_id"] is not None
            and call["ended_at"]
            and call["ended_at"] >= call["started_at"]
        ):
            durations[call["run_id"]].append(
                (call["ended_at"] - call["started_at"]).total_seconds()
            )
    result = to_tuples(runs.latency_percentiles(spark, collection.path))
    assert_same_rows(
        [row[:2] for row in result],
        [(run_id, len(seconds)) for run_id, seconds in durations.items()],
    )
    for run_id, _, *percentiles in result:
        seconds = np.array(durations[run_id])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert value in seconds
            assert (
                np.mean(seconds < value) <= quantile + 0.005
                and np.mean(seconds <= value) >= quantile - 0.005
            )
