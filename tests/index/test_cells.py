import pytest
from pyspark.sql.functions import array, create_map, length, struct

from lenslake.index.cells import IvfCells, search_approximate
from lenslake.index.compressed import CompressedIndex
from lenslake.index.questions import PreparedQueries
from lenslake.operators.clustering import fit_cells
from lenslake.operators.entries import entries_as_queries
from tests.support.assertions import assert_same_rows, validate_and_compute_recall
from tests.support.brute_force import Corpus
from tests.support.fixtures import settings
from tests.support.meters import shuffled
from tests.support.samples import (
    generate_clustered_vectors,
    create_entry_df,
    create_query_df,
)

ENTRY_VECTORS = generate_clustered_vectors(1500, spread=0.8)
QUERY_VECTORS = generate_clustered_vectors(400, spread=0.8, seed=1)
COLUMNS = ("query_id", "rank", "key", "score")
NO_BROADCAST = {"spark.lenslake.broadcastQueries": "10"}


def make_query_specs(vectors: dict, k: int) -> dict:
    return {query_id: (vector, k, None) for query_id, vector in vectors.items()}


@pytest.fixture(scope="module")
def cells(spark):
    entries = create_entry_df(spark, ENTRY_VECTORS)
    return IvfCells.around(entries, fit_cells(entries, cells=128, dimension=8))


@pytest.mark.parametrize("metric", ["cosine", "dot", "l2"])
def test_default_n_probe_achieves_high_recall(spark, metric):
    with settings(spark, NO_BROADCAST):
        results = search_approximate(
            create_entry_df(spark, ENTRY_VECTORS),
            create_query_df(spark, QUERY_VECTORS),
            3,
            metric,
            dimension=8,
        )
        assert (
            validate_and_compute_recall(
                results.select(*COLUMNS),
                Corpus(ENTRY_VECTORS),
                make_query_specs(QUERY_VECTORS, 3),
                metric,
            )
            >= 0.95
        )


def test_probing_every_cell_is_exact(spark, cells):
    with settings(spark, NO_BROADCAST):
        results = cells.search(create_query_df(spark, QUERY_VECTORS), 3, n_probe=128)
        assert (
            validate_and_compute_recall(
                results.select(*COLUMNS),
                Corpus(ENTRY_VECTORS),
                make_query_specs(QUERY_VECTORS, 3),
            )
            == 1
        )


def test_non_broadcast_search_matches_broadcast_search(spark, cells):
    broadcast_results = cells.search_probed(
        create_query_df(spark, QUERY_VECTORS), 30, n_probe=2
    ).collect()
    with settings(spark, NO_BROADCAST):
        assert sorted(
            cells.search_probed(
                create_query_df(spark, QUERY_VECTORS), 30, n_probe=2
            ).collect()
        ) == sorted(broadcast_results)


def test_shuffled_row_count_is_independent_of_n_probe(spark, cells):
    cells_with_sizes = IvfCells(cells.entries, cells.centres, known_sizes=cells.sizes)

    def count_shuffled_rows(n_probe: int) -> int:
        with settings(spark, NO_BROADCAST), shuffled(spark) as shuffle_metrics:
            assert len(
                cells_with_sizes.search(
                    create_query_df(spark, QUERY_VECTORS), 3, n_probe
                ).collect()
            ) == 3 * len(QUERY_VECTORS)
        return shuffle_metrics.rows

    assert (
        count_shuffled_rows(128)
        == count_shuffled_rows(1)
        < len(ENTRY_VECTORS) + 6 * len(QUERY_VECTORS)
    )


@pytest.mark.parametrize("reachable", [True, False], ids=["stored", "tiled"])
def test_non_broadcast_search_returns_all_columns_with_or_without_arrow_access(
    spark, cells, monkeypatch, reachable
):
    monkeypatch.setattr("lenslake.index.cells.arrow_can_open", lambda *_: reachable)
    details = struct(
        array("cell_id").alias("cells"), create_map("key", "cell_id").alias("tags")
    )
    cells_with_details = IvfCells(
        cells.entries.withColumn("details", details), cells.centres
    )
    broadcast_results = cells_with_details.search(
        create_query_df(spark, QUERY_VECTORS), 3
    ).toArrow()
    with settings(spark, NO_BROADCAST | {"spark.lenslake.blockRows": "30"}):
        assert_same_rows(
            cells_with_details.search(create_query_df(spark, QUERY_VECTORS), 3),
            broadcast_results,
        )


def test_search_probes_more_cells_until_k_results_are_found(spark, cells):
    query_subset = dict(list(QUERY_VECTORS.items())[:5])
    results = cells.search(create_query_df(spark, query_subset), 60, n_probe=1)
    assert (
        validate_and_compute_recall(
            results.select(*COLUMNS),
            Corpus(ENTRY_VECTORS),
            make_query_specs(query_subset, 60),
        )
        >= 0.95
    )


def test_recall_increases_with_n_probe(spark, cells):
    low_probe_stats, high_probe_stats = sorted(
        cells.recall_by_probes(
            create_query_df(spark, QUERY_VECTORS), 10, (1, 32)
        ).collect()
    )
    assert low_probe_stats.mean_recall < 0.7 and high_probe_stats.mean_recall > 0.99


def test_results_are_independent_of_other_queries_and_broadcast_config(spark, cells):
    query_subset = dict(list(QUERY_VECTORS.items())[:20])
    subset_results = (
        cells.search(create_query_df(spark, query_subset), 1, n_probe=1)
        .select(*COLUMNS)
        .collect()
    )
    assert (
        validate_and_compute_recall(
            subset_results, Corpus(ENTRY_VECTORS), make_query_specs(query_subset, 1)
        )
        < 1
    )
    with settings(spark, NO_BROADCAST):
        assert set(subset_results) < set(
            cells.search(create_query_df(spark, QUERY_VECTORS), 1, n_probe=1)
            .select(*COLUMNS)
            .collect()
        )


def test_deduplicates_queries_and_still_excludes_self_matches(spark):
    vectors = generate_clustered_vectors(300) | {
        f"copy{n}": [1.0] * 8 for n in range(150)
    }
    entries = create_entry_df(spark, vectors)
    queries = entries_as_queries(entries, exclude_self=True)
    with settings(spark, NO_BROADCAST | {"spark.lenslake.blockRows": "100"}):
        assert PreparedQueries.of(queries, 3).to_search().count() == 301
        results = search_approximate(entries, queries, 3, dimension=8).select(*COLUMNS)
        assert (
            validate_and_compute_recall(
                results,
                Corpus(vectors),
                {key: (vector, 3, key) for key, vector in vectors.items()},
            )
            >= 0.95
        )


def test_compressed_index_respects_code_size_and_can_be_reopened(
    spark, any_limits, tmp_path
):
    entry_vectors = generate_clustered_vectors(300, dimension=32)
    query_vectors = generate_clustered_vectors(10, dimension=32, seed=1)
    CompressedIndex.build(
        create_entry_df(spark, entry_vectors),
        f"{tmp_path}/index",
        code_bytes=12,
        dimension=32,
    )
    index = CompressedIndex.open(spark, f"{tmp_path}/index")
    assert index.codes.select(length("code")).distinct().collect() == [(12,)]
    results = index.search(
        create_query_df(spark, query_vectors),
        create_entry_df(spark, entry_vectors),
        k=5,
        shortlist=40,
    )
    assert (
        validate_and_compute_recall(
            results.select(*COLUMNS),
            Corpus(entry_vectors),
            make_query_specs(query_vectors, 5),
        )
        >= 0.9
    )
