"""The library's session configuration, and temporary overrides of Spark settings."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

# Config keys (without the `spark.lenslake.` prefix) and their defaults. See the README for what each one limits.
LIMITS = {
    "broadcastKeys": 250_000,
    "broadcastQueries": 4_096,
    "broadcastCentres": 16_384,
    "blockRows": 32_768,
    "smallTableBytesPerCore": 4 << 20,
}

_SMALL_BATCH_DEFAULTS = {
    "spark.sql.parquet.columnarReaderBatchSize": 512,
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_limit(df: DataFrame, name: str) -> int:
    """Return the named limit from the session config of `df`, falling back to its default in `LIMITS`."""
    return int(df.sparkSession.conf.get(f"spark.lenslake.{name}", str(LIMITS[name])))


def small_batches(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Temporarily reduce the Parquet and Arrow batch sizes, unless the session sets them explicitly.

    Spark's defaults suit narrow rows. Batches of pixels or vectors each allocate tens of megabytes,
    and leave Python workers idle while the JVM fills them.
    """
    return unless_configured(spark, _SMALL_BATCH_DEFAULTS)


@contextlib.contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that the session already sets."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


@contextlib.contextmanager
def overriding(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def limit_listing_parallelism(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Temporarily cap file listing tasks at the default parallelism, unless the session sets its own cap.

    Spark would otherwise launch one task per path, which takes far longer than the listing itself.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return unless_configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )
