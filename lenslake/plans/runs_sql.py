"""DuckDB SQL equivalents of the exact (non-approximate) reports in `runs`."""

CALLS = """calls AS (
    SELECT DISTINCT *,
        CASE WHEN ended_at >= started_at THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS seconds
    FROM inference_calls
)"""

_TAGS = """final_tags AS (
    SELECT run_id, tag.name, tag.value
    FROM (SELECT run_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS turn FROM model_runs)
    WHERE tag.name IS NOT NULL QUALIFY turn = max(turn) OVER (PARTITION BY run_id, tag.name)
),
typed_calls AS (
    SELECT calls.*, value AS model_type
    FROM calls JOIN final_tags USING (run_id) WHERE name = 'type' AND value IS NOT NULL
)"""

LATENCY_PER_RUN = f"""
WITH {CALLS}
SELECT run_id, experiment, run_name, count(call_id) AS num_inputs, count(seconds) AS timed_calls,
    avg(seconds) AS seconds_per_input, max(seconds) AS max_seconds
FROM model_runs LEFT JOIN calls USING (run_id) GROUP BY run_id, experiment, run_name
"""


def _metric(model_type: str, metric_name: str, agg_expr: str) -> str:
    return f"""
    SELECT run_id, 'metric', '{metric_name}', NULL, {agg_expr} FROM typed_calls
    WHERE model_type = '{model_type}' GROUP BY run_id"""


RUN_RECORDS = f"""
WITH {CALLS}, {_TAGS},
facts(run_id, kind, name, text_value, number_value) AS (
    SELECT run_id, 'tag', name, value, NULL::DOUBLE FROM final_tags
    UNION ALL
    SELECT run_id, 'param', 'num_inputs', NULL, count(call_id)
    FROM model_runs LEFT JOIN calls USING (run_id) GROUP BY run_id
    UNION ALL {_metric("image-embedding", "embedding_generation_time", "avg(seconds)")}
    UNION ALL {_metric("image-embedding", "embedding_length", "arg_min(coalesce(output_length, 0), call_id)")}
    UNION ALL {_metric("image-segmentation", "segmentation_runtime", "avg(seconds)")}
    UNION ALL {_metric("image-segmentation", "num_successful_masks", "count(output_length)")}
    UNION ALL {_metric("image-segmentation", "num_failed_masks", "count(*) - count(output_length)")}
)
SELECT run_id, experiment, run_name, kind, name, text_value, number_value FROM model_runs JOIN facts USING (run_id)
"""

UNRESOLVED_FAILURES = f"""
WITH {CALLS}, {_TAGS}
SELECT model_type, file_path, count(*) AS calls, count(*) - count(output_length) AS failed_calls,
    max(started_at) AS last_started_at, last(error_message ORDER BY started_at, call_id) AS last_error
FROM typed_calls GROUP BY model_type, file_path HAVING last(output_length ORDER BY started_at, call_id) IS NULL
"""
