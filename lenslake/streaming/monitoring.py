"""Hourly throughput, failure and latency metrics from the stream of inference calls."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lenslake.functions.matrices import count_prior_occurrences
from lenslake.operators.rows import latest_per_key
from lenslake.operators.run_metrics import aggregate_hourly_metrics
from lenslake.runtime.settings import overriding, unless_configured
from lenslake.runtime.shipping import map_batches
from lenslake.sources.append_table import AppendTable
from lenslake.streaming.trigger import run_available_now

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def monitor_calls(
    call_log: DataFrame,
    metrics_path: str,
    checkpoint: str,
    state_partitions: int,
    max_lateness: str | None = None,
) -> DataFrame:
    """Update the stored `aggregate_hourly_metrics` results from a streaming call log, and return them.

    By default there is no watermark, so all late calls are counted and RocksDB keeps one ID per call on disk.
    `state_partitions` cannot change after the first run, so size it for the log's expected growth.
    `max_lateness`, such as "30 days", sets a watermark that bounds the state by dropping later calls.
    """
    calls = _deduplicate_within_batch(
        call_log.select("call_id", "run_id", "started_at", "ended_at", "output_length")
    )
    if max_lateness is not None:
        calls = calls.withWatermark("started_at", max_lateness)
    metrics = aggregate_hourly_metrics(calls.dropDuplicates(["call_id", "started_at"]))
    spark = call_log.sparkSession
    updates = AppendTable(spark, metrics_path, metrics.schema)

    def write_batch(batch: DataFrame) -> None:
        updates.append(batch)
        updates.compact_if_due(_get_latest_updates)

    state_conf = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    with unless_configured(spark, state_conf), overriding(
        spark, "spark.sql.shuffle.partitions", state_partitions
    ):
        run_available_now(metrics, checkpoint, write_batch, output_mode="update")
    return _get_latest_updates(updates.read())


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    # The call count for an hour increases monotonically, so the highest count identifies the latest update.
    return latest_per_key(updates, ["run_id", "hour_start"], ["calls"])


def _deduplicate_within_batch(calls: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to limit skew: streaming `dropDuplicates` sends all copies of a call to one task."""

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(count_prior_occurrences(batch["call_id"].to_numpy()) == 0)
            for batch in batches
        )

    return map_batches(calls, drop_duplicates, calls.schema)
