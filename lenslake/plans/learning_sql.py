"""Brute-force DuckDB reference SQL for the `learning` queries that have exact, deterministic results."""

from lenslake.plans.inputs_sql import ENTRIES, LABELS, CELL_ASSIGNMENTS, QUERIES, cosine

_IS_HELD_OUT = "md5(file_path)[1] IN ('0', '1', '2', '3')"


def _nearest_class_mean(train_filter: str, predict_filter: str) -> str:
    return f"""
    WITH {ENTRIES}, {LABELS},
    labelled AS (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM entries LEFT JOIN latest_labels USING (file_path)),
    elements AS (
        SELECT label, unnest(range(512)) AS i, unnest(v) / norm AS x FROM labelled WHERE label IS NOT NULL AND {train_filter}
    ),
    means AS MATERIALIZED (
        SELECT label AS predicted_label, list(x ORDER BY i) AS mean
        FROM (SELECT label, i, avg(x) AS x FROM elements GROUP BY label, i) GROUP BY label HAVING bool_or(x <> 0)
    )
    SELECT file_path, label, predicted_label, {cosine("v", "mean")} AS score FROM labelled, means WHERE {predict_filter}
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY score DESC, predicted_label) = 1"""


LABELS_BY_CLASS_MEAN = f"SELECT file_path, predicted_label, score FROM ({_nearest_class_mean('true', 'label IS NULL')})"

CONFUSION_MATRIX = f"""
SELECT label AS true_label, predicted_label, count(*) AS images, images / sum(images) OVER (PARTITION BY label) AS share
FROM ({_nearest_class_mean(f"NOT {_IS_HELD_OUT}", f"label IS NOT NULL AND {_IS_HELD_OUT}")})
GROUP BY label, predicted_label
"""

LABELS_BY_VOTE = f"""
WITH {ENTRIES}, {LABELS}, {QUERIES},
voters AS (
    SELECT query_id, label FROM queries, entries JOIN latest_labels USING (file_path)
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY {cosine("q", "v")} DESC, file_path) <= 10
)
SELECT query_id, label AS predicted_label, count(*) AS votes FROM voters GROUP BY query_id, label
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, label) = 1
"""

CLUSTER_SUMMARIES = f"""
WITH {ENTRIES}, {CELL_ASSIGNMENTS}, {LABELS},
members AS (
    SELECT cell_id, file_path, similarity, label, count(label) OVER (PARTITION BY cell_id, label) AS votes
    FROM placed LEFT JOIN latest_labels USING (file_path)
)
SELECT cell_id, count(*) AS entries, first(file_path ORDER BY similarity DESC, file_path) AS representative_path,
    count(label) AS labelled, first(label ORDER BY votes DESC, label) AS top_label,
    max(votes) / nullif(count(label), 0) AS purity
FROM members GROUP BY cell_id
"""

SIMILAR_IMAGE_GROUPS = f"""
WITH RECURSIVE {ENTRIES},
links AS MATERIALIZED (
    SELECT a.file_path AS here, b.file_path AS there
    FROM entries AS a JOIN entries AS b ON a.folder IS NOT DISTINCT FROM b.folder WHERE {cosine("a.v", "b.v")} >= 0.95
),
reachable(file_path, other) AS (
    SELECT file_path, file_path FROM entries
    UNION
    SELECT file_path, there FROM reachable JOIN links ON other = here
)
SELECT file_path, min(other) AS group_path, count(*) AS group_size FROM reachable GROUP BY file_path
"""
