"""Checkpoints and temporary tables on the cluster's shared storage, so that results survive executor loss."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lenslake.runtime.filesystem import discard
from lenslake.runtime.settings import unless_configured

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[contextlib.ExitStack | None] = ContextVar(
    "releasing", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`. Only a local-mode session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lenslake-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/lenslake/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, to avoid recomputing a result that is read several times."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (stack := _cleanup_stack.get()) is not None:
        checkpoint_file = (
            checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
        )
        stack.callback(discard, df.sparkSession, checkpoint_file.get())
    return checkpointed_df


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a `new_temp_path` that is deleted when the enclosing `releasing_checkpoints` block, if any, exits."""
    path = new_temp_path(spark, prefix)
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(discard, spark, path)
    return path


@contextlib.contextmanager
def releasing_checkpoints() -> Iterator[None]:
    """Delete the checkpoints created within the block on exit. Use for steps that write out all their results."""
    with contextlib.ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def stored(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize `df` as compressed Parquet at a new `path`, by default in the shared directory, and read it back.

    Upstream shuffle files are cleaned up immediately, since nothing will be recomputed from them.
    """
    spark = df.sparkSession
    path = path or new_temp_path(spark, "table")
    with unless_configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class ScratchSpace(contextlib.ExitStack):
    """Context manager for a job's intermediate tables. They are deleted on exit, so no result may depend on them."""

    def __init__(self) -> None:
        super().__init__()
        self._folders: dict[DataFrame, contextlib.ExitStack] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary table that lasts until it is released or the context exits."""
        path = new_temp_path(df.sparkSession, "scratch")
        cleanup = self.enter_context(contextlib.ExitStack())
        cleanup.callback(discard, df.sparkSession, path)
        stored_df = stored(df, path)
        self._folders[stored_df] = cleanup
        return stored_df

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Materialize `new_df` and then release `old_df`, so `new_df` may be derived from it."""
        stored_df = self.store(new_df)
        self.release(old_df)
        return stored_df

    def release(self, stored_df: DataFrame) -> None:
        """Delete the temporary table backing a DataFrame returned by `store`."""
        self._folders.pop(stored_df).close()
