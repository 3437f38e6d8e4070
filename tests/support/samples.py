"""Small synthetic inputs for operator unit tests, including deliberately corrupt images."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support.codecs import encode_flat_jpeg


def make_jpeg(seed: int) -> bytes:
    """Return a small colour JPEG that differs for each seed."""
    return encode_flat_jpeg(
        np.random.default_rng(seed).integers(0, 256, (2, 3, 3), np.uint8)
    )


TRUNCATED_JPEG = make_jpeg(0)[:-6]


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def create_image_df(
    spark: SparkSession, files: Mapping[str, bytes | None]
) -> DataFrame:
    return spark.createDataFrame(
        list(files.items()), "file_path string, content binary"
    )


def generate_clustered_vectors(
    count: int,
    dimension: int = 8,
    clusters: int = 4,
    spread: float = 0.3,
    seed: int = 0,
) -> dict:
    """Return vectors of varying norm by key. Vector n is drawn from cluster `n % clusters`, regardless of the seed."""
    centroids = np.random.default_rng(99).normal(size=(clusters, dimension))
    rng = np.random.default_rng(seed)
    points = centroids[np.arange(count) % clusters] + spread * rng.normal(
        size=(count, dimension)
    )
    points *= rng.uniform(0.5, 2, (count, 1))
    return {
        f"k{n:04d}": point for n, point in enumerate(points.astype(np.float32).tolist())
    }


def create_entry_df(spark: SparkSession, vectors: Mapping[str, list]) -> DataFrame:
    return spark.createDataFrame(
        list(vectors.items()), "key string, vector array<float>"
    )


def create_query_df(spark: SparkSession, vectors: Mapping[str, list]) -> DataFrame:
    return spark.createDataFrame(
        list(vectors.items()), "query_id string, vector array<float>"
    )
