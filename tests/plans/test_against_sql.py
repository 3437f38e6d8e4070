"""Test that every built-in query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from lenslake.plans import (
    indexes,
    indexes_sql,
    inventory,
    inventory_sql,
    learning,
    learning_sql,
    runs,
    runs_sql,
    searches,
    searches_sql,
    upkeep,
    upkeep_sql,
)
from tests.support.assertions import assert_same_rows

REFERENCE_SQL = {
    inventory.folder_scan_coverage: inventory_sql.SCAN_COVERAGE,
    inventory.sample_model_inputs: inventory_sql.FIRST_FILE_PER_FOLDER,
    inventory.assign_stable_ids: inventory_sql.STABLE_IDS,
    inventory.distinct_index_keys: inventory_sql.DISTINCT_KEYS,
    inventory.count_rows: inventory_sql.SCANNED_FILE_COUNT,
    inventory.count_distinct_keys: inventory_sql.DISTINCT_KEY_COUNT,
    inventory.reconcile_counts: inventory_sql.COUNTS_BEFORE_AND_AFTER,
    inventory.reconcile_paths: inventory_sql.PATH_ISSUES,
    inventory.validate_index_source: inventory_sql.SOURCE_QUALITY_COUNTS,
    inventory.embedding_length_stats: inventory_sql.EMBEDDING_LENGTHS,
    upkeep.embeddings_as_of: upkeep_sql.TABLE_AS_OF,
    upkeep.audit_change_feed: upkeep_sql.COMMIT_SUMMARIES,
    indexes.create_vector_index: indexes_sql.SOURCE_ROW_STATUS,
    indexes.build_cell_index: indexes_sql.ENTRY_CELLS,
    indexes.compact_cell_index: indexes_sql.CELLS_AFTER_CHANGES,
    indexes.index_cell_stats: indexes_sql.CELL_STATISTICS,
    indexes.index_recall_by_probes: indexes_sql.RECALL_BY_PROBES,
    searches.search_exact_cosine: searches_sql.TOP_10_BY_COSINE,
    searches.search_exact_l2: searches_sql.TOP_10_BY_DISTANCE,
    searches.search_exact_dot: searches_sql.TOP_10_BY_DOT_PRODUCT,
    searches.search_in_folder: searches_sql.TOP_10_IN_FOLDER,
    searches.search_above_similarity: searches_sql.MATCHES_ABOVE_THRESHOLD,
    searches.search_probed_cells: searches_sql.TOP_10_IN_PROBED_CELLS,
    searches.search_after_sync: searches_sql.TOP_10_AFTER_CHANGES,
    searches.similar_image_pairs: searches_sql.SIMILAR_PAIRS,
    learning.classify_by_neighbours: learning_sql.LABELS_BY_VOTE,
    learning.classify_by_class_mean: learning_sql.LABELS_BY_CLASS_MEAN,
    learning.evaluate_classifier: learning_sql.CONFUSION_MATRIX,
    learning.describe_clusters: learning_sql.CLUSTER_SUMMARIES,
    learning.group_similar_images: learning_sql.SIMILAR_IMAGE_GROUPS,
    runs.inference_latency: runs_sql.LATENCY_PER_RUN,
    runs.run_report: runs_sql.RUN_RECORDS,
    runs.unresolved_inference_failures: runs_sql.UNRESOLVED_FAILURES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, collection, query):
    result_df = query(spark, collection.path)
    expected = collection.sql(REFERENCE_SQL[query])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
