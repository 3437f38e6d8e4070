"""DuckDB reference SQL for the `inventory` queries."""

from lenslake.plans.inputs_sql import IS_HIDDEN, SCANNED, is_finite, is_valid

SCAN_COVERAGE = f"""
SELECT folder,
    CASE WHEN {IS_HIDDEN} THEN 'hidden'
        WHEN NOT ends_with(file_path, '.jpg') THEN 'other_name'
        WHEN length = 0 THEN 'empty'
        ELSE 'scanned' END AS outcome,
    count(*) AS files, sum(length)::BIGINT AS total_bytes, max(modification_time) AS last_modified
FROM image_files GROUP BY folder, outcome
"""

FIRST_FILE_PER_FOLDER = f"""
WITH {SCANNED}
SELECT folder, file_path, length, sha256(content) AS content_sha256
FROM scanned QUALIFY file_path = min(file_path) OVER (PARTITION BY folder)
"""

STABLE_IDS = """
SELECT file_path, id, count(*) OVER (PARTITION BY id) > 1 AS collides
FROM (SELECT file_path, ('0x' || md5(file_path)[:15])::BIGINT AS id FROM image_files)
"""

DISTINCT_KEYS = "SELECT file_path, count(*) AS row_count, max(id) AS latest_id FROM image_embeddings GROUP BY file_path"

SCANNED_FILE_COUNT = f"WITH {SCANNED} SELECT count(*) AS total_rows FROM scanned"

DISTINCT_KEY_COUNT = "SELECT count(*) AS unique_rows FROM (SELECT DISTINCT file_path FROM image_embeddings)"

COUNTS_BEFORE_AND_AFTER = f"""
WITH {SCANNED}
SELECT (SELECT count(*) FROM scanned) AS total_rows_before,
    (SELECT count(*) FROM (SELECT DISTINCT file_path FROM scanned)) AS unique_rows_before,
    (SELECT count(*) FROM image_embeddings) AS total_rows_after,
    ({DISTINCT_KEY_COUNT}) AS unique_rows_after
"""

PATH_ISSUES = f"""
WITH {SCANNED},
stored AS (
    SELECT file_path, count(*) AS row_count, arg_max(clip_embeddings IS NULL, id) AS failed
    FROM image_embeddings WHERE file_path IS NOT NULL GROUP BY file_path
)
SELECT file_path,
    CASE WHEN row_count IS NULL THEN 'missing'
        WHEN length IS NULL THEN 'orphan'
        WHEN failed THEN 'failed'
        WHEN row_count > 1 THEN 'repeated' END AS problem,
    coalesce(row_count, 0) AS embedding_rows
FROM scanned FULL JOIN stored USING (file_path) WHERE problem IS NOT NULL
"""

SOURCE_QUALITY_COUNTS = f"""
SELECT count(*) AS total_rows,
    count(*) - count(file_path) AS null_keys,
    count(file_path) - count(DISTINCT file_path) AS duplicate_keys,
    count(*) - count(v) AS null_vectors,
    count(*) FILTER (len(v) <> 512) AS wrong_length,
    count(*) FILTER (len(v) = 512 AND NOT {is_finite("v")}) AS non_finite,
    count(*) FILTER ({is_finite("v")} AND NOT {is_valid("v")}) AS zero_vectors,
    count(*) FILTER ({is_valid("v")}) AS valid_vectors
FROM (SELECT file_path, clip_embeddings AS v FROM image_embeddings)
"""

EMBEDDING_LENGTHS = """
SELECT coalesce(len(clip_embeddings), 0) AS embedding_length, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM image_embeddings) AS share
FROM image_embeddings GROUP BY embedding_length
"""
