"""DuckDB SQL fragments shared by the other `*_sql` modules. Each table is expected as a view of the same name."""


def is_finite(vector: str) -> str:
    """Return a SQL predicate that checks the vector has exactly 512 elements, all finite."""
    return f"coalesce(len({vector}) = 512 AND len(list_filter({vector}, lambda x: isfinite(x))) = 512, false)"


def is_valid(vector: str) -> str:
    """Return a SQL predicate that checks the vector passes `is_finite` and is not a zero vector."""
    return f"({is_finite(vector)} AND len(list_filter({vector}, lambda x: x <> 0)) > 0)"


def checksum(vector: str) -> str:
    """Return SQL for the vector's position-weighted sum, which is null unless the vector passes `is_finite`."""
    return f"CASE WHEN {is_finite(vector)} THEN list_sum(list_transform({vector}, lambda x, i: i * x::DOUBLE)) END"


def cosine(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two lists of doubles."""
    return f"list_cosine_similarity({left}, {right})"


def apply_changes(change_filter: str = "true") -> str:
    """Return a query that applies the change feed rows matching `change_filter` to the `newest` CTE."""
    return f"""
    SELECT id, file_path, folder, clip_embeddings, _commit_version AS commit_version
    FROM (
        SELECT * FROM newest
        UNION ALL BY NAME
        SELECT * FROM embedding_changes
        WHERE file_path IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete') AND {change_filter}
    )
    QUALIFY row_number() OVER (
        PARTITION BY file_path ORDER BY _commit_version DESC NULLS LAST, _change_type DESC, id DESC
    ) = 1 AND _change_type IS DISTINCT FROM 'delete'"""


IS_HIDDEN = "len(list_filter(string_split(file_path, '/'), lambda name: name[1] IN ('_', '.'))) > 0"

SCANNED = f"""scanned AS (
    SELECT * FROM image_files WHERE length > 0 AND ends_with(file_path, '.jpg') AND NOT {IS_HIDDEN}
)"""

LATEST_EMBEDDINGS = """newest AS (
    SELECT * FROM image_embeddings WHERE file_path IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY file_path)
)"""

ENTRIES = f"""{LATEST_EMBEDDINGS},
entries AS MATERIALIZED (
    SELECT id, file_path, folder, clip_embeddings::DOUBLE[] AS v FROM newest WHERE {is_valid("clip_embeddings")}
)"""

SYNCED = f"""synced AS MATERIALIZED (
    SELECT id, file_path, commit_version, clip_embeddings::DOUBLE[] AS v
    FROM ({apply_changes()}) WHERE {is_valid("clip_embeddings")}
)"""

QUERIES = f"""queries AS MATERIALIZED (
    SELECT query_id, folder AS wanted_folder, query_vector::DOUBLE[] AS q
    FROM saved_searches WHERE {is_valid("query_vector")}
)"""

_CENTRES = "(WITH typed AS MATERIALIZED (SELECT cell_id, centre::DOUBLE[] AS c FROM index_cells) FROM typed)"


def assign_cells(entries_table: str) -> str:
    """Return a query that adds the nearest centroid's `cell_id` and `similarity` to each row of `entries_table`."""
    return f"""
    SELECT * FROM {entries_table} JOIN (
        SELECT file_path, cell_id, {cosine("v", "c")} AS similarity FROM {entries_table}, {_CENTRES}
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY similarity DESC, cell_id) = 1
    ) USING (file_path)"""


CELL_ASSIGNMENTS = f"placed AS ({assign_cells('entries')})"

PROBES = f"""probes AS (
    SELECT query_id, cell_id,
        row_number() OVER (PARTITION BY query_id ORDER BY {cosine("q", "c")} DESC, cell_id) AS turn
    FROM queries, {_CENTRES}
)"""

LABELS = """latest_labels AS (
    SELECT file_path, arg_max(label, label_id) AS label FROM image_labels WHERE label IS NOT NULL GROUP BY file_path
)"""
