"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the percent-encoded URI of `path`, resolved against the cluster's default file system."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_file_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the non-hidden files in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def discard(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Only use this on unique paths that the running job generated itself."""
    fs, hadoop_path = _locate(spark, own_folder)
    fs.delete(hadoop_path, True)


def publish_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a file atomically via a temporary file and a rename. An existing file is never overwritten."""
    fs, target_path = _locate(spark, path)
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        target_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(data)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def publish_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON document atomically using `publish_bytes`."""
    publish_bytes(spark, path, json.dumps(document).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON document written by `publish_json`."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
