"""Size checks that guard every collect and broadcast in the library."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lenslake.runtime.settings import get_limit
from lenslake.runtime.workspace import checkpoint_dataframe


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether `df` has at most `max_rows` rows. Tasks stop at the limit and transfer no column data."""
    return df.select().limit(max_rows + 1).count() <= max_rows


def collect_if_small(df: DataFrame, limit_name: str) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if its row count exceeds the named limit."""
    max_rows = get_limit(df, limit_name)
    if not fits_one_task(df) and not has_at_most_rows(df, max_rows):
        return None
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_or_none(df: DataFrame) -> DataFrame | None:
    """Return the narrow `df` with a broadcast hint, or None if it has more than `broadcastKeys` rows."""
    max_rows = get_limit(df, "broadcastKeys")
    bounded_df = (
        df if fits_one_task(df) else checkpoint_dataframe(df.limit(max_rows + 1))
    )
    return broadcast(bounded_df) if bounded_df.count() <= max_rows else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Return the narrow `df` with a broadcast hint if it is small, otherwise unchanged for a shuffle join.

    Spark cannot predict that a filter or aggregation reduces a large table to a few rows, and would
    shuffle the other side of the join before finding out.
    """
    broadcast_df = broadcast_or_none(df)
    return df if broadcast_df is None else broadcast_df


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the plan's size estimate for `df` is below `smallTableBytesPerCore`, without running a job."""
    return _estimate_size_bytes(df) < get_limit(df, "smallTableBytesPerCore")


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition `df` by `unique_key` if it is too small to have a split per core. Use before expensive work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    underutilizes_cores = _estimate_size_bytes(df) < num_cores * get_limit(
        df, "smallTableBytesPerCore"
    )
    return df.repartition(num_cores, unique_key) if underutilizes_cores else df


def get_target_partition_count(df: DataFrame) -> int:
    """Return a shuffle partition count that balances work whose cost is not reflected in its data size."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        3 * spark.sparkContext.defaultParallelism,
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
