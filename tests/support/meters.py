"""Helpers for measuring shuffle writes and the checkpoints left in the shared directory."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from lenslake.runtime.filesystem import list_file_names
from lenslake.runtime.workspace import get_shared_folder


@dataclass
class ShuffleMetrics:
    rows: int = 0
    bytes: int = 0


@contextlib.contextmanager
def shuffled(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield the total shuffle write metrics of all jobs run in the block. They are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.setJobGroup(job_group, "metered")
    yield metrics
    sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store early, so their info may be missing.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    assert stage_ids, "the block ran nothing"
    for stage in map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids):
        metrics.rows += stage.shuffleWriteRecords()
        metrics.bytes += stage.shuffleWriteBytes()


def list_checkpoints(spark: SparkSession) -> set[str]:
    get_shared_folder(spark)
    return {
        name
        for name in list_file_names(spark, spark.sparkContext.getCheckpointDir())
        if name.startswith("rdd-")
    }


def checkpoint_bytes(spark: SparkSession, names: set[str]) -> int:
    root = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    return sum(
        part.stat().st_size for name in names for part in (root / name).glob("part-*")
    )
