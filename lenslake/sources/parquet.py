"""Readers and writers for plain Parquet directories."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lenslake.runtime.filesystem import absolute_uri
from lenslake.sources.listing import open_filesystem

_ROWS_PER_READ = 2048


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, append: bool = False
) -> DataFrame:
    """Write `df` to a new `path`, or append to it, and return the full contents of the directory."""
    df.write.parquet(
        path, mode="append" if append else "errorifexists", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parameters(spark: SparkSession, parameters: pa.Table, path: str) -> None:
    """Write a fitted model's small parameter table as a single file under a new `path`."""
    spark.createDataFrame(parameters).coalesce(1).write.parquet(path)


def arrow_can_open(spark: SparkSession, directory: str) -> bool:
    """Return whether `read_partitions` can access an existing directory. Arrow supports fewer filesystems than Spark."""
    try:
        fs, path = open_filesystem(absolute_uri(spark, directory))
        return fs.get_file_info(path).type == pyarrow.fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def read_partitions(
    uri: str, partition_by: str, values: Iterable[int], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the given partitions in order, in small record batches. Some may be empty. For use on executors."""
    fs, root = open_filesystem(uri)
    partition_dirs = {
        info.base_name: info.path
        for info in fs.get_file_info(pyarrow.fs.FileSelector(root))
    }
    columns = [name for name in schema.names if name != partition_by]
    for value in values:
        if partition_dir := partition_dirs.get(f"{partition_by}={value}"):
            for batch in _read_folder_batches(fs, partition_dir, columns):
                yield batch.append_column(
                    partition_by, pa.repeat(value, len(batch))
                ).select(schema.names).cast(schema)


def _read_folder_batches(
    fs: pyarrow.fs.FileSystem, directory: str, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    for info in fs.get_file_info(pyarrow.fs.FileSelector(directory)):
        if not info.base_name.startswith((".", "_")):
            with fs.open_input_file(info.path) as source:
                reader = pq.ParquetFile(
                    source,
                    buffer_size=1 << 20,
                    pre_buffer=False,
                    coerce_int96_timestamp_unit="us",
                )
                yield from reader.iter_batches(
                    _ROWS_PER_READ, columns=columns, use_threads=False
                )
