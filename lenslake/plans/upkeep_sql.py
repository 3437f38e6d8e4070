"""DuckDB SQL equivalents of the `upkeep` queries that do not require image decoding."""

from lenslake.plans.inputs_sql import (
    LATEST_EMBEDDINGS,
    apply_changes,
    checksum,
    is_valid,
)

TABLE_AS_OF = f"""
WITH {LATEST_EMBEDDINGS}
SELECT file_path, id, folder, commit_version, {checksum("clip_embeddings")} AS weighted_sum
FROM ({apply_changes("_commit_timestamp <= TIMESTAMPTZ '2025-01-16 00:00:00+00'")})
"""

COMMIT_SUMMARIES = f"""
SELECT _commit_version AS commit_version, min(_commit_timestamp) AS committed_at,
    count(*) - count(DISTINCT (id, _change_type)) AS repeated_rows,
    count(DISTINCT id) FILTER (_change_type = 'insert') AS inserts,
    count(DISTINCT id) FILTER (_change_type = 'update_postimage') AS updates,
    count(DISTINCT id) FILTER (_change_type = 'delete') AS deletes,
    count(DISTINCT (id, _change_type)) FILTER (
        _change_type IN ('insert', 'update_postimage') AND NOT {is_valid("clip_embeddings")}
    ) AS invalid_vectors,
    (sum(inserts - deletes) OVER (ORDER BY _commit_version))::BIGINT AS net_rows_so_far
FROM embedding_changes GROUP BY _commit_version
"""
