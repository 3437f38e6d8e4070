"""Batch and streaming readers for image directories, keyed by path relative to the root."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, regexp_replace, substr

from lenslake.functions.paths import is_hidden, percent_decode
from lenslake.runtime.filesystem import absolute_uri
from lenslake.runtime.shipping import make_arrow_udf
from lenslake.runtime.workspace import checkpoint_dataframe
from lenslake.sources.listing import list_files, open_filesystem

IMAGE_PATTERN = "*.jpg"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MANIFEST_SCHEMA = "file_path string, modification_time timestamp, length bigint"

_BYTES_PER_TASK = 128 << 20
_FILES_PER_TASK = 10_000

_SCAN_OPTIONS = {
    # Spark lists the whole tree regardless. This disables partition discovery for directories like a=b.
    "recursiveFileLookup": "true",
    # On mounted directories Hadoop looks for a checksum file next to each file, and fails on names with a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def scan_binary_files(
    spark: SparkSession, root: str, pattern: str = IMAGE_PATTERN, recursive: bool = True
) -> DataFrame:
    """Return file_path, uri_path, modification_time, length and content for each file whose name matches `pattern`.

    Matching is case-sensitive. Empty files, and files or directories whose name starts with `_` or `.`, are skipped.
    Files are opened only if the query uses `content`.
    """
    return read_files(list_scannable_files(spark, root, pattern, recursive), root)


def list_scannable_files(
    spark: SparkSession, root: str, pattern: str = IMAGE_PATTERN, recursive: bool = True
) -> DataFrame:
    """Return a point-in-time snapshot of `list_files`, excluding hidden and empty files."""
    listing = list_files(spark, root, recursive, pattern)
    return checkpoint_dataframe(
        listing.filter(~is_hidden("file_path") & (col("length") > 0))
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Add `uri_path` and `content` to a listing with the file_path and length of files under `root`.

    Only file metadata is shuffled. Files are spread across partitions sized by total bytes, regardless of directory.
    """
    spark = listing.sparkSession
    root_uri = absolute_uri(spark, root)

    def read_contents(paths: pa.Array) -> pa.Array:
        fs, base_path = open_filesystem(root_uri)
        return pa.array(
            [_read_bytes(fs, f"{base_path}/{path}") for path in paths.to_pylist()],
            pa.binary(),
        )

    def escape_paths(paths: pa.Array) -> pa.Array:
        return pa.array(
            [_escape_uri_path(path) for path in paths.to_pylist()], pa.string()
        )

    return _repartition_by_size(listing).select(
        "file_path",
        make_arrow_udf(escape_paths, "string", movable=True)("file_path").alias(
            "uri_path"
        ),
        *(name for name in listing.columns if name != "file_path"),
        make_arrow_udf(read_contents, "binary", movable=True)("file_path").alias(
            "content"
        ),
    )


def add_to_manifest(listing: DataFrame, manifest_path: str) -> None:
    """Queue rows from `list_scannable_files` for `stream_manifest`, writing one Parquet file per partition."""
    _repartition_by_size(listing).write.parquet(f"{manifest_path}/{uuid.uuid4().hex}")


def stream_manifest(spark: SparkSession, manifest_path: str, root: str) -> DataFrame:
    """Stream file_path, modification_time, length and content for the queued files under `root`.

    Spark tracks only the manifest files; paths and contents are read on the executors. Missing files are skipped.
    """
    root_uri = absolute_uri(spark, root)
    parallelism = spark.sparkContext.defaultParallelism

    def read_contents(paths: pa.Array) -> pa.Array:
        fs, base_path = open_filesystem(root_uri)
        return pa.array(
            [
                _read_bytes_if_exists(fs, f"{base_path}/{path}")
                for path in paths.to_pylist()
            ],
            pa.binary(),
        )

    reader = spark.readStream.schema(_MANIFEST_SCHEMA).options(
        recursiveFileLookup="true", maxFilesPerTrigger=parallelism
    )
    queued = reader.parquet(_escape_glob(manifest_path))
    return queued.withColumn(
        "content", make_arrow_udf(read_contents, "binary")("file_path")
    ).filter(isnotnull("content"))


def stream_binary_files(
    spark: SparkSession,
    root: str,
    pattern: str = IMAGE_PATTERN,
    files_per_task: int = 1000,
) -> DataFrame:
    """Streaming version of `scan_binary_files`. Each file is emitted once, regardless of its age on arrival.

    Spark's file source lists the tree on every trigger and tracks every path on the driver.
    For a large tree, use `stream_manifest`.
    """
    parallelism = spark.sparkContext.defaultParallelism
    files_per_batch = files_per_task * parallelism
    files = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            **_SCAN_OPTIONS,
            pathGlobFilter=pattern,
            maxFileAge="100000d",
            maxFilesPerTrigger=files_per_batch,
        )
        .load(_escape_glob(root))
    )
    return with_file_path(files, root).coalesce(parallelism)


def with_file_path(files: DataFrame, root: str) -> DataFrame:
    """Key a binary file scan by `file_path`, the decoded path relative to `root`, and drop hidden and empty files.

    The key is stable when the collection is moved. `uri_path` is the URI-encoded form of the same path.
    """
    root_path = urlsplit(absolute_uri(files.sparkSession, root)).path.rstrip("/")
    full_path = regexp_replace("_metadata.file_path", r"^[^:/]+:(//[^/]*)?", "")
    escaped = substr(full_path, lit(len(root_path) + 2))
    ascii_escaped = percent_decode(regexp_replace(escaped, "%([0-7])", "%25$1"))
    return files.select(
        percent_decode(escaped).alias("file_path"),
        ascii_escaped.alias("uri_path"),
        col("modificationTime").alias("modification_time"),
        "length",
        "content",
    ).filter(~is_hidden("file_path") & (col("length") > 0))


def _repartition_by_size(listing: DataFrame) -> DataFrame:
    num_files, num_bytes = listing.agg(count("*"), F.sum("length")).first()
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(
        max(
            num_files // _FILES_PER_TASK,
            (num_bytes or 0) // _BYTES_PER_TASK,
            parallelism,
        ),
        "file_path",
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _read_bytes(fs: pyarrow.fs.FileSystem, path: str) -> bytes:
    with fs.open_input_file(path) as file:
        return file.read()


def _read_bytes_if_exists(fs: pyarrow.fs.FileSystem, path: str) -> bytes | None:
    try:
        return _read_bytes(fs, path)
    except FileNotFoundError:
        return None


def _escape_uri_path(path: str) -> str:
    return "".join(
        quote(char, safe="/!$&'()*+,;=:@") if char.isascii() else char for char in path
    )
