"""Distributed directory listing on the executors, so that no single process holds every path."""

from __future__ import annotations

import errno
import fnmatch
import itertools
import os
import posixpath
import re
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_millis
from pyspark.sql.pandas.types import from_arrow_schema

from lenslake.runtime.combining import union_by_name
from lenslake.runtime.filesystem import absolute_uri
from lenslake.runtime.shipping import map_batches
from lenslake.runtime.workspace import checkpoint_dataframe

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified_ns": pa.int64(),
    }
)
_NAMES_PER_BATCH = 10_000

# After listing this many entries under one directory, a task defers the remaining subdirectories to other tasks.
_NAMES_PER_WALK = 20_000


def open_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve an `absolute_uri` to an Arrow filesystem and a decoded path within it. For use on executors."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "file":
        return pyarrow.fs.LocalFileSystem(), unquote(parsed_uri.path)
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_files(
    spark: SparkSession, root: str, recursive: bool = False, pattern: str = "*"
) -> DataFrame:
    """Return file_path, modification_time and length for every matching file, including hidden and empty files.

    No file is opened. `pattern` supports `*`, `?`, `[...]` and `{...,...}`. Matching paths are streamed from each
    directory and repartitioned across tasks, which fetch any sizes and modification times missing from the listing.
    """
    root_uri = absolute_uri(spark, root)
    parallelism = spark.sparkContext.defaultParallelism
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    listings = [checkpoint_dataframe(_walk(root_df, root_uri, pattern, recursive))]
    while (
        recursive
        and not (dirs := listings[-1].where("is_folder").select("file_path")).isEmpty()
    ):
        listings.append(
            checkpoint_dataframe(
                _walk(
                    dirs.repartition(parallelism, "file_path"),
                    root_uri,
                    pattern,
                    recursive,
                )
            )
        )
    return _fill_file_metadata(
        union_by_name(*listings).where(~col("is_folder")), root_uri
    )


def stat_files(paths: DataFrame, root: str) -> DataFrame:
    """Return the `list_files` columns for each `file_path` that is a file under `root`, without listing directories."""
    is_under_root = ~col("file_path").rlike(r"(^|/)\.{0,2}(/|\z)|\x00")
    null_bigint = lit(None).cast("bigint")
    entries = paths.where(is_under_root).select(
        "file_path", lit(False), null_bigint, null_bigint
    )
    return _fill_file_metadata(
        entries.toDF(*_ENTRY_SCHEMA.names), absolute_uri(paths.sparkSession, root)
    )


def _walk(dirs: DataFrame, root_uri: str, pattern: str, recursive: bool) -> DataFrame:
    """Return the matching files under each directory, plus any subdirectories not yet listed."""
    name_regex = re.compile("|".join(map(fnmatch.translate, _expand_braces(pattern))))

    def iter_entries(
        start_dir: str, fs: pyarrow.fs.FileSystem, base_path: str
    ) -> Iterator[tuple]:
        pending, num_listed = [start_dir], 0
        while pending and num_listed < _NAMES_PER_WALK:
            directory = pending.pop()
            for name, is_dir, *metadata in _list_directory(
                fs, f"{base_path}/{directory}"
            ):
                num_listed += 1
                if is_dir and recursive and num_listed < _NAMES_PER_WALK:
                    pending.append(posixpath.join(directory, name))
                elif is_dir or name_regex.match(name):
                    yield posixpath.join(directory, name), is_dir, *metadata
        yield from ((directory, True, None, None) for directory in pending)

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_and_path = open_filesystem(root_uri)
        start_dirs = (
            start_dir
            for batch in batches
            for start_dir in batch["file_path"].to_pylist()
        )
        return _to_record_batches(
            entry
            for start_dir in start_dirs
            for entry in iter_entries(start_dir, *fs_and_path)
        )

    return map_batches(dirs, walk_partition, from_arrow_schema(_ENTRY_SCHEMA))


def _fill_file_metadata(files: DataFrame, root_uri: str) -> DataFrame:
    """Fetch missing sizes and modification times, dropping paths that turn out not to be files."""

    def stat_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, base_path = open_filesystem(root_uri)
        for batch in batches:
            for path, _, length, modified_ns in zip(*batch.to_pydict().values()):
                if length is not None:
                    yield path, False, length, modified_ns
                elif (info := _get_file_info(fs, f"{base_path}/{path}")).is_file:
                    yield path, False, info.size, info.mtime_ns

    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    entries = map_batches(
        repartitioned,
        lambda batches: _to_record_batches(stat_entries(batches)),
        from_arrow_schema(_ENTRY_SCHEMA),
    )
    modification_time = timestamp_millis(expr("modified_ns div 1000000")).alias(
        "modification_time"
    )
    return entries.select("file_path", modification_time, "length")


def _get_file_info(fs: pyarrow.fs.FileSystem, path: str) -> pyarrow.fs.FileInfo:
    try:
        return fs.get_file_info(path)
    except OSError as exc:
        if exc.errno != errno.ENAMETOOLONG:
            raise
        return pyarrow.fs.FileInfo(path, pyarrow.fs.FileType.NotFound)


def _list_directory(
    fs: pyarrow.fs.FileSystem, directory: str
) -> Iterator[tuple[str, bool, int | None, int | None]]:
    """Yield (name, is_dir, size, mtime_ns) per entry. Size and time are None if they would need an extra stat call."""
    if fs.type_name == "local":
        with os.scandir(directory) as entries:
            yield from ((entry.name, entry.is_dir(), None, None) for entry in entries)
    else:
        for info in fs.get_file_info(pyarrow.fs.FileSelector(directory)):
            yield info.base_name, not info.is_file, info.size, info.mtime_ns


def _to_record_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(entries, _NAMES_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_ENTRY_SCHEMA
        )


def _expand_braces(pattern: str) -> list[str]:
    """Expand `{a,b}` alternatives into one glob pattern per combination."""
    match = re.search(r"\{([^{}]*)\}", pattern)
    if match is None:
        return [pattern]
    variants = (
        pattern[: match.start()] + option + pattern[match.end() :]
        for option in match[1].split(",")
    )
    return [expanded for variant in variants for expanded in _expand_braces(variant)]
