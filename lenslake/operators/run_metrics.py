"""Model run metrics, computed from model output or from the workers' inference call log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
    window,
)

from lenslake.models.base import Embedder, Segmenter
from lenslake.runtime.combining import union_by_name
from lenslake.runtime.combining import lookup_join

RUN_RECORD_SCHEMA = (
    "run_id bigint, experiment string, run_name string, kind string, name string, text_value string, "
    "number_value double"
)

# For each model type, maps a metric name to its source column in `run_metric_aggregates`.
_METRICS_BY_MODEL_TYPE = {
    Embedder.model_type: {
        "embedding_generation_time": "seconds_per_input",
        "embedding_length": "first_length",
    },
    Segmenter.model_type: {
        "segmentation_runtime": "seconds_per_input",
        "num_successful_masks": "num_successful",
        "num_failed_masks": "num_failed",
    },
}


def embedding_length_stats(
    embeddings_df: DataFrame, vector_col: str = "clip_embeddings"
) -> DataFrame:
    """Return the `row_count` and `share` of each `embedding_length`. Failed rows count as length 0."""
    length = (
        coalesce(array_size(vector_col), lit(0))
        .cast("bigint")
        .alias("embedding_length")
    )
    counts = embeddings_df.groupBy(length).agg(count("*").alias("row_count"))
    return counts.withColumn(
        "share", col("row_count") / F.sum("row_count").over(Window.partitionBy())
    )


def mask_outcome_counts(
    segmented_df: DataFrame, by: Sequence[str] = (), masks_col: str = "masks"
) -> DataFrame:
    """Count total, successful and failed segmentation inputs, as well as zero-area masks."""
    empty_mask_count = array_size(
        F.filter(col(masks_col)["area"], lambda area: area == 0)
    )
    return segmented_df.groupBy(*by).agg(
        count("*").alias("num_inputs"),
        count(masks_col).alias("num_successful_masks"),
        count_if(isnull(masks_col)).alias("num_failed_masks"),
        coalesce(F.sum(empty_mask_count), lit(0)).alias("num_empty_masks"),
    )


def call_duration_seconds() -> Column:
    """Return a logged call's duration in seconds, or null if it has no end time or the duration is negative."""
    micros = unix_micros("ended_at") - unix_micros("started_at")
    return when(micros >= 0, micros / 1e6)


def deduplicate_calls(call_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `call_id` and `columns`, with one row per call. Redelivered log rows are exact duplicates."""
    return call_log.select("call_id", *columns).distinct()


def run_metric_aggregates(first_by: str) -> tuple[Column, ...]:
    """Return the aggregate expressions for a run. Input rows need `seconds` and `output_length` (null on failure)."""
    return (
        count("*").alias("num_inputs"),
        count("output_length").alias("num_successful"),
        count_if(isnull("output_length")).alias("num_failed"),
        coalesce(min_by("output_length", first_by), lit(0)).alias("first_length"),
        count("seconds").alias("timed_calls"),
        avg("seconds").alias("seconds_per_input"),
        F.max("seconds").alias("max_seconds"),
    )


def _with_call_metrics(runs: DataFrame, call_log: DataFrame) -> DataFrame:
    calls = deduplicate_calls(
        call_log, "run_id", "output_length", call_duration_seconds().alias("seconds")
    )
    metrics = calls.groupBy("run_id").agg(*run_metric_aggregates(first_by="call_id"))
    return runs.join(metrics, "run_id", "left").fillna(0, ["num_inputs", "timed_calls"])


def inference_latency(runs: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return each run's input count and its mean and maximum latency per input."""
    return _with_call_metrics(runs, call_log).select(
        "run_id",
        "experiment",
        "run_name",
        "num_inputs",
        "timed_calls",
        "seconds_per_input",
        "max_seconds",
    )


def latency_percentiles(
    call_log: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate call latency percentiles per run, using mergeable sketches with a rank error of at most 0.01%."""
    durations = deduplicate_calls(
        call_log, "run_id", call_duration_seconds().alias("seconds")
    ).dropna()
    values = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], 10_000
    )
    return durations.groupBy("run_id").agg(
        count("*").alias("timed_calls"),
        *(
            values[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
    )


def approximate_path_counts(call_log: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count log rows and estimate distinct paths per run, with a grand total under a null `run_id`.

    The log is scanned once and the per-run HyperLogLog sketches are merged. At 14 bits, the standard error is 0.8%.
    """
    sketches = call_log.groupBy("run_id").agg(
        count("*").alias("log_rows"),
        hll_sketch_agg("file_path", precision_bits).alias("paths"),
    )
    rollup_key = explode(array_distinct(array("run_id", lit(None))))
    distinct_paths = coalesce(hll_sketch_estimate(hll_union_agg("paths")), lit(0))
    default_total = call_log.sparkSession.range(1).select(lit(0).alias("log_rows"))
    return (
        union_by_name(sketches.withColumn("run_id", rollup_key), default_total)
        .groupBy("run_id")
        .agg(
            F.sum("log_rows").alias("log_rows"), distinct_paths.alias("distinct_paths")
        )
    )


def aggregate_hourly_metrics(calls: DataFrame) -> DataFrame:
    """Compute the call count, failure count and mean latency per run and UTC hour.

    `calls` must already be deduplicated and may be a streaming DataFrame.
    """
    hourly = calls.groupBy("run_id", window("started_at", "1 hour").alias("hour")).agg(
        count("*").alias("calls"),
        count_if(isnull("output_length")).alias("failed_calls"),
        avg(call_duration_seconds()).alias("mean_seconds"),
    )
    return hourly.select(
        "run_id",
        col("hour.start").alias("hour_start"),
        "calls",
        "failed_calls",
        "mean_seconds",
    )


def latest_tag_value(name: Column) -> Column:
    """Return the latest value of a tag from a run's `tags` array of name/value structs."""
    return try_element_at(F.filter("tags", lambda tag: tag["name"] == name), lit(-1))[
        "value"
    ]


def run_record_struct(
    kind: str,
    name: Column | str,
    text: Column | None = None,
    number: Column | None = None,
) -> Column:
    """Build a single run record, such as a tag, parameter or metric, as a struct column."""
    return struct(
        lit(kind).alias("kind"),
        lit(name).alias("name"),
        lit(text).cast("string").alias("text_value"),
        lit(number).cast("double").alias("number_value"),
    )


def build_run_records(runs: DataFrame, *extra_records: Column) -> DataFrame:
    """Unpivot each run's tags, parameter and metrics into `RUN_RECORD_SCHEMA` rows.

    `runs` must have `tags` and the columns produced by `run_metric_aggregates`.
    """
    tag_names = array_compact(array_distinct(col("tags")["name"]))
    records = [
        transform(
            tag_names,
            lambda name: run_record_struct("tag", name, text=latest_tag_value(name)),
        ),
        array(
            run_record_struct("param", "num_inputs", number=col("num_inputs")),
            *extra_records,
        ),
    ]
    for model_type, metrics in _METRICS_BY_MODEL_TYPE.items():
        has_metrics = isnotnull("num_failed") & (
            latest_tag_value(lit("type")) == model_type
        )
        metric_records = [
            run_record_struct("metric", name, number=col(column))
            for name, column in metrics.items()
        ]
        records.append(when(has_metrics, array(*metric_records)))
    return runs.select(
        "run_id",
        "experiment",
        "run_name",
        inline(flatten(array_compact(array(*records)))),
    )


def build_run_report(runs: DataFrame, call_log: DataFrame) -> DataFrame:
    """Build run records for past runs from their logged calls. Runs with no calls get no metrics."""
    return build_run_records(_with_call_metrics(runs, call_log))


def find_unresolved_failures(runs: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return the paths to retry per model type: those whose latest call failed, with call counts and the last error."""
    model_types = runs.select(
        "run_id", latest_tag_value(lit("type")).alias("model_type")
    ).dropna()
    is_failed = isnull("output_length").alias("failed")
    calls = deduplicate_calls(
        call_log, "run_id", "file_path", "started_at", is_failed, "error_message"
    )
    path_stats = (
        lookup_join(calls, model_types, "run_id", salt_by="call_id")
        .groupBy("model_type", "file_path")
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed_calls"),
            F.max(struct("started_at", "call_id", "failed", "error_message")).alias(
                "latest"
            ),
        )
    )
    return (
        path_stats.filter("latest.failed")
        .withColumns(
            {
                "last_started_at": col("latest.started_at"),
                "last_error": col("latest.error_message"),
            }
        )
        .drop("latest")
    )
