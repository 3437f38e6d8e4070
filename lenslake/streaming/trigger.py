"""Helpers for running streaming queries with the `availableNow` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lenslake.runtime.settings import limit_listing_parallelism
from lenslake.runtime.workspace import releasing_checkpoints


def run_available_now(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Call `batch_handler` on every micro-batch not yet committed to `checkpoint`, then stop.

    The last batch is replayed after a failure, so the handler must be idempotent. Any DataFrame
    checkpoints it creates are released after each batch.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with releasing_checkpoints():
            batch_handler(batch)

    write_available(
        stream,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
    )


def write_available(
    stream: DataFrame, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Run a `writer` whose sink is already configured until all available data in `stream` is processed."""
    with limit_listing_parallelism(stream.sparkSession):
        writer.option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()
