"""DuckDB reference SQL for the `indexes` queries that do not require image decoding."""

from lenslake.plans.inputs_sql import (
    ENTRIES,
    CELL_ASSIGNMENTS,
    PROBES,
    QUERIES,
    SYNCED,
    checksum,
    cosine,
    assign_cells,
    is_valid,
)

SOURCE_ROW_STATUS = f"""
SELECT id, file_path, status, CASE WHEN status = 'indexed' THEN {checksum("clip_embeddings")} END AS weighted_sum
FROM (
    SELECT *,
        CASE WHEN file_path IS NULL THEN 'null_key'
            WHEN id < max(id) OVER (PARTITION BY file_path) THEN 'superseded'
            WHEN NOT {is_valid("clip_embeddings")} THEN 'invalid_vector'
            ELSE 'indexed' END AS status
    FROM image_embeddings
)
"""

ENTRY_CELLS = f"WITH {ENTRIES}, {CELL_ASSIGNMENTS} SELECT file_path, id, cell_id, similarity FROM placed"

CELLS_AFTER_CHANGES = f"""
WITH {ENTRIES}, {CELL_ASSIGNMENTS}, {SYNCED}
SELECT file_path, moved.id, moved.cell_id, placed.cell_id AS previous_cell_id
FROM ({assign_cells("synced")}) AS moved LEFT JOIN placed USING (file_path)
"""

CELL_STATISTICS = f"""
WITH {ENTRIES}, {CELL_ASSIGNMENTS}
SELECT cell_id, count(file_path) AS entries, count(file_path) / greatest((SELECT count(*) FROM placed), 1) AS share,
    avg(similarity) AS mean_similarity, min(similarity) AS min_similarity
FROM index_cells LEFT JOIN placed USING (cell_id) GROUP BY cell_id
"""

RECALL_BY_PROBES = f"""
WITH {ENTRIES}, {CELL_ASSIGNMENTS}, {QUERIES}, {PROBES},
ranking AS (
    SELECT query_id, cell_id,
        row_number() OVER (PARTITION BY query_id ORDER BY {cosine("q", "v")} DESC, file_path) <= 10 AS is_true
    FROM queries, placed
),
per_query AS (
    SELECT n_probe, count(*) FILTER (turn <= n_probe) AS candidates,
        count(*) FILTER (turn <= n_probe AND is_true) / count(*) FILTER (is_true) AS recall
    FROM ranking JOIN probes USING (query_id, cell_id), (VALUES (1), (2), (4), (8), (16)) AS counts(n_probe)
    GROUP BY query_id, n_probe
)
SELECT n_probe, avg(recall) AS mean_recall, min(recall) AS min_recall, avg(candidates) AS mean_candidates
FROM per_query GROUP BY n_probe
"""
