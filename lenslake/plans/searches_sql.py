"""Brute-force DuckDB SQL equivalents of the exact searches in `searches`."""

from lenslake.plans.inputs_sql import (
    ENTRIES,
    LATEST_EMBEDDINGS,
    CELL_ASSIGNMENTS,
    PROBES,
    QUERIES,
    SYNCED,
    cosine,
    is_finite,
)

_FINITE_INPUTS = f"""{LATEST_EMBEDDINGS},
entries AS MATERIALIZED (
    SELECT file_path, clip_embeddings::DOUBLE[] AS v FROM newest WHERE {is_finite("clip_embeddings")}
),
queries AS MATERIALIZED (
    SELECT query_id, query_vector::DOUBLE[] AS q FROM saved_searches WHERE {is_finite("query_vector")}
)"""

_SCORE = f"{cosine('q', 'v')} AS score"


def _top_10(scoring_sql: str, best_first: str = "score DESC") -> str:
    return f"""
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY {best_first}, file_path) AS rank,
        * EXCLUDE (query_id)
    FROM (SELECT query_id, file_path, {scoring_sql}) QUALIFY rank <= 10"""


TOP_10_BY_COSINE = f"WITH {ENTRIES}, {QUERIES}" + _top_10(
    f"{_SCORE} FROM queries, entries"
)

TOP_10_BY_DISTANCE = f"WITH {_FINITE_INPUTS}" + _top_10(
    "list_distance(q, v) AS distance FROM queries, entries", best_first="distance"
)

TOP_10_BY_DOT_PRODUCT = f"WITH {_FINITE_INPUTS}" + _top_10(
    "list_dot_product(q, v) AS score FROM queries, entries"
)

TOP_10_IN_FOLDER = f"WITH {ENTRIES}, {QUERIES}" + _top_10(
    f"folder, {_SCORE} FROM queries JOIN entries ON wanted_folder IS NULL OR folder = wanted_folder"
)

TOP_10_IN_PROBED_CELLS = f"WITH {ENTRIES}, {CELL_ASSIGNMENTS}, {QUERIES}, {PROBES}" + _top_10(
    f"cell_id, {_SCORE} FROM queries JOIN probes USING (query_id) JOIN placed USING (cell_id) WHERE turn <= 4"
)

TOP_10_AFTER_CHANGES = f"WITH {LATEST_EMBEDDINGS}, {SYNCED}, {QUERIES}" + _top_10(
    f"{_SCORE} FROM queries, synced"
)

MATCHES_ABOVE_THRESHOLD = f"""
WITH {ENTRIES}, {QUERIES}
SELECT query_id, file_path, {_SCORE} FROM queries, entries WHERE score >= 0.65
"""

SIMILAR_PAIRS = f"""
WITH {ENTRIES}
SELECT a.file_path AS left_path, b.file_path AS right_path, {cosine("a.v", "b.v")} AS score
FROM entries AS a JOIN entries AS b ON a.file_path < b.file_path WHERE score >= 0.95
"""
