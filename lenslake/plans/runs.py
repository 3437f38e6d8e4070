"""Reports on past model runs, built from the workers' inference call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lenslake.jobs.model_runs import get_run_table
from lenslake.operators import run_metrics
from lenslake.runtime.workspace import new_temp_path
from lenslake.sources.collection import read_table


def inference_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's input count and its mean and maximum latency per input."""
    return run_metrics.inference_latency(*_read_runs_and_log(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's p50, p95 and p99 latency per input."""
    return run_metrics.latency_percentiles(
        read_table(spark, data_dir, "inference_calls")
    )


def approximate_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of processed images, per run and across all runs."""
    return run_metrics.approximate_path_counts(
        read_table(spark, data_dir, "inference_calls")
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all runs' tags, parameters and metrics to a run table, and return it for model comparison."""
    run_table = get_run_table(spark, new_temp_path(spark, "runs"))
    run_table.append(run_metrics.build_run_report(*_read_runs_and_log(spark, data_dir)))
    return run_table.read()


def unresolved_inference_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retry candidates: the images whose latest inference call failed, per model type."""
    return run_metrics.find_unresolved_failures(*_read_runs_and_log(spark, data_dir))


def _read_runs_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_runs"), read_table(
        spark, data_dir, "inference_calls"
    )
