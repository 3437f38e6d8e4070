"""Test collections for the built-in queries. All rows defined here are synthetic; some are deliberately malformed."""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lenslake.sources.collection import SCHEMAS
from tests.support import brute_force
from tests.support.codecs import encode_bmp, encode_flat_jpeg, encode_png

_START_TIME = datetime(2025, 1, 10, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Collection:
    """A directory of Parquet tables, read without Spark."""

    path: str

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.path}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(statement).to_arrow_table()

    @functools.cached_property
    def files(self) -> dict[str, bytes]:
        return {row["file_path"]: row["content"] for row in self.rows("image_files")}

    @functools.cached_property
    def scanned_files(self) -> dict[str, bytes]:
        return {
            row["file_path"]: row["content"]
            for row in self.rows("image_files")
            if brute_force.is_scanned(row)
        }

    @functools.cached_property
    def last_events(self) -> dict[str, dict]:
        events = (
            row
            for row in self.rows("file_events")
            if row["operation"] in ("put", "delete")
        )
        return brute_force.latest_by_key(events, "file_path", "event_time", "event_id")

    @functools.cached_property
    def stored_vectors(self) -> dict[str, list | None]:
        latest_rows = brute_force.latest_by_key(
            self.rows("image_embeddings"), "file_path", "id"
        )
        return {path: row["clip_embeddings"] for path, row in latest_rows.items()}

    @functools.cached_property
    def entries(self) -> brute_force.Corpus:
        return brute_force.Corpus(
            {
                path: v
                for path, v in self.stored_vectors.items()
                if brute_force.is_valid(v)
            }
        )

    @functools.cached_property
    def labels(self) -> dict[str, str]:
        latest_labels = brute_force.latest_by_key(
            (row for row in self.rows("image_labels") if row["label"] is not None),
            "file_path",
            "label_id",
        )
        return {
            path: row["label"]
            for path, row in latest_labels.items()
            if path in self.entries.vectors
        }

    def requests(self, by_vector: bool, by_example: bool) -> dict[int, tuple]:
        """Map the ID of each valid search request to its query vector, k and excluded key."""
        queries = {}
        for row in self.rows("search_requests"):
            k = 10 if row["num_results"] is None else row["num_results"]
            if by_vector and brute_force.is_valid(row["query_vector"]):
                queries[row["request_id"]] = row["query_vector"], k, None
            elif by_example and row["like_path"] in self.entries.vectors:
                queries[row["request_id"]] = (
                    self.entries.vectors[row["like_path"]],
                    k,
                    row["like_path"],
                )
        return queries


def write_collection(output_dir: Path, tables: dict[str, list[tuple]]) -> Collection:
    """Write every table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return Collection(str(output_dir))


def make_minimal_tables() -> dict[str, list[tuple]]:
    """Return tables containing only one centroid and one saved search."""
    return {
        "index_cells": [(0, [1.0] * 512)],
        "saved_searches": [(0, [1.0] * 512, None)],
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return small tables with nulls, duplicates, ties, unusual names and skewed keys holding a third of the rows."""
    rng = np.random.default_rng(11)
    tables = _make_image_tables(rng)
    paths = [row[0] for row in tables["image_files"]]
    tables |= _make_vector_tables(rng, paths) | _make_run_tables(rng)
    return {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }


def _folder(path: str | None) -> str | None:
    return path.partition("/")[0] if path and "/" in path else None


def _random_choice(rng: np.random.Generator, values: list):
    return values[rng.integers(len(values))]


def _make_image_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    def random_pixels(*shape: int) -> np.ndarray:
        return rng.integers(0, 256, shape, np.uint8)

    jpegs = [encode_flat_jpeg(random_pixels(3, 5, 3)) for _ in range(12)]
    valid_images = [
        encode_flat_jpeg(random_pixels(2, 2, 1)),
        encode_flat_jpeg(random_pixels(40, 33, 3), comment=b"not the end \xff\xd9"),
        encode_png(random_pixels(1, 1, 3)),
        encode_png(random_pixels(1, 90, 3)),
        encode_png(random_pixels(9, 7, 1)),
        encode_png(random_pixels(17, 19, 4)),
        encode_png(random_pixels(20, 6, 1), palette=random_pixels(256, 3)),
        encode_png(np.zeros((4, 4, 3), np.uint8)),
        encode_bmp(random_pixels(13, 21, 3)),
        encode_bmp(random_pixels(5, 2, 3), top_down=True),
    ]
    corrupt_images = [
        b"",
        b"<html>gone</html>",
        b"\xff\xd8",
        b"BM",
        jpegs[0][:-2],
        jpegs[0][:-9],
        valid_images[1][:38],
    ]
    corrupt_images += [
        valid_images[5][:-1],
        valid_images[5][:-12],
        valid_images[8][:-1],
    ]
    contents = valid_images + corrupt_images + jpegs + [jpegs[0]] * 20
    names = [
        "top.jpg",
        "Top.jpg",
        "TOP.JPG",
        "x.jpeg",
        "x.jpg.tmp",
        "_draft.jpg",
        ".hidden.jpg",
        "_a=b.jpg",
        "_metadata.jpg",
    ]
    names += [
        "_old/a.jpg",
        "a/.cache/b.jpg",
        "a b/50% c+d's #1.jpg",
        "a%20b/%.jpg",
        "day=1/[x]{y}*?.jpg",
        "12:30/at 1:2.jpg",
    ]
    names += ["café/été 😀 .jpg", "folder.jpg/inner.jpg", 'quotes/"<a>|^`\\.jpg']
    files = {name: _random_choice(rng, jpegs) for name in names} | {"empty.jpg": b""}
    files |= {
        f"{('uploads', 'Uploads', 'trips/2024')[n % 3]}/{n}.jpg": content
        for n, content in enumerate(contents)
    }
    timestamps = [
        _START_TIME - timedelta(days=37 * n, microseconds=n) for n in range(len(files))
    ]
    paths = (
        list(files)[10:30]
        + ["new/a.jpg", "new/b.png", "new/c.jpg"]
        + ["camera.jpg"] * 12
    )
    events = [
        (
            n,
            _random_choice(rng, paths),
            _random_choice(rng, ["put", "put", "put", "delete", "PUT"]),
            _START_TIME + timedelta(hours=int(rng.integers(4))),
            _START_TIME + timedelta(days=9),
            _random_choice(rng, [*contents, None, None]),
        )
        for n in range(70)
    ]
    return {
        "image_files": [
            (path, _folder(path), ts, len(data), data)
            for (path, data), ts in zip(files.items(), timestamps)
        ],
        "file_events": events + events[:9],
        "query_images": list(
            enumerate([None, jpegs[0], jpegs[0], *valid_images, *corrupt_images[:3]])
        ),
    }


def _make_vector_tables(
    rng: np.random.Generator, file_paths: list[str]
) -> dict[str, list[tuple]]:
    cluster_means = rng.normal(size=(4, 512))

    def sample_vector(cluster_id: int) -> list[float]:
        vector = rng.uniform(0.5, 3) * (
            cluster_means[cluster_id % 4] + 0.6 * rng.normal(size=512)
        )
        return vector.astype(np.float32).tolist()

    hot_vector = sample_vector(0)
    invalid_vectors = [None, [], hot_vector[:-1], hot_vector + [1.0], [0.0] * 512]
    invalid_vectors += [
        [invalid_value, *hot_vector[1:]]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    chain = [
        (
            math.cos(0.25 * n) * cluster_means[1]
            + math.sin(0.25 * n) * cluster_means[2]
        ).tolist()
        for n in range(14)
    ]
    embeddings = [
        (path, sample_vector(n))
        for n, path in enumerate(
            file_paths[8:] + ["gone/￮.jpg", "gone/😀.jpg", " top.jpg", ""]
        )
    ]
    labels = [
        (path, ("cat", "Cat", "café", "😀")[n % 4])
        for n, (path, _) in enumerate(embeddings)
        if n % 5
    ]
    embeddings += [
        (
            f"{('uploads', 'copies')[n % 2]}/{('😀', chr(0xFFEE), 'z')[n % 3]}{n}.jpg",
            hot_vector,
        )
        for n in range(48)
    ]
    embeddings += [
        (f"chain/{n * 5 % 14}.jpg", vector) for n, vector in enumerate(chain)
    ]
    embeddings += [
        ("twice.jpg", [2 * value for value in hot_vector]),
        ("opposite.jpg", [-value for value in hot_vector]),
    ]
    embeddings += (
        list(zip(file_paths[22:], invalid_vectors))
        + [(None, hot_vector), (None, None)]
        + [("camera.jpg", sample_vector(n)) for n in range(9)]
    )
    labels += [
        ("twice.jpg", "cancelled"),
        ("opposite.jpg", "cancelled"),
        (labels[0][0], None),
        (labels[1][0], "dog"),
    ]
    labels += [("unknown.jpg", "ghost")]

    paths = (
        [path for path, _ in embeddings[::4]]
        + [None, "new/a.jpg", "new/b.jpg"]
        + ["camera.jpg"] * 18
    )
    change_types = [
        "insert",
        "delete",
        "update_preimage",
        "update_postimage",
        "update_postimage",
        "unknown",
    ]
    changes = []
    for n in range(120):
        path, version = _random_choice(rng, paths), _random_choice(
            rng, [2, 3, 3, 6, 9, 70_000]
        )
        vector = (
            _random_choice(rng, invalid_vectors) if n % 6 == 0 else sample_vector(n)
        )
        changes.append(
            (
                n,
                path,
                _folder(path),
                vector,
                _random_choice(rng, change_types),
                version,
                _START_TIME + timedelta(days=version % 11),
            )
        )

    queries = [hot_vector, hot_vector, *invalid_vectors, *map(sample_vector, range(8))]
    example_paths = [
        None,
        "unknown.jpg",
        "twice.jpg",
        *(path for path, _ in embeddings[::9]),
    ]
    k_values = [None, -1, 0, 1, 3, 10, 60, 2**31 - 1]
    requests = [
        (
            n,
            _START_TIME,
            _random_choice(rng, queries),
            _random_choice(rng, example_paths),
            _random_choice(rng, k_values),
        )
        for n in range(60)
    ]
    centroids = [*map(sample_vector, range(6)), hot_vector, hot_vector]
    return {
        "image_embeddings": [
            (7 * n - 20, path, _folder(path), vector)
            for n, (path, vector) in enumerate(embeddings)
        ],
        "embedding_changes": changes + changes[:15],
        "image_labels": [(n, *label) for n, label in enumerate(labels)],
        "saved_searches": [
            (n, v, (None, "uploads", "UPLOADS", "chain", "")[n % 5])
            for n, v in enumerate(queries)
        ],
        "search_requests": requests + requests[:12],
        "index_cells": [(40 - 6 * n, centroid) for n, centroid in enumerate(centroids)],
    }


def _make_run_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    tag_lists = [
        [
            ("type", "image-embedding"),
            ("source", "a"),
            ("source", None),
            ("Source", "b"),
        ],
        [
            ("type", "image-embedding"),
            ("type", "image-segmentation"),
            (None, "nameless"),
            None,
        ],
        [("type", "image-segmentation"), ("type", None)],
        [("type", "depth")],
        [],
        None,
        [("type", "image-embedding")],
    ]
    calls = []
    for n in range(400):
        started_at = _START_TIME + timedelta(minutes=20 * int(rng.integers(12)))
        ended_at = (
            None
            if n % 9 == 0
            else started_at + timedelta(microseconds=int(rng.integers(-1e5, 2e6)))
        )
        run_id = _random_choice(rng, [0, 0, 0, 1, 1, 2, 3, 5, 99, None])
        path = _random_choice(rng, ["camera.jpg", f"{n % 40}.jpg"])
        outcome = _random_choice(
            rng, [(512, None), (3, None), (None, None), (None, "décodage\nfailed")]
        )
        calls.append((n, run_id, path, started_at, ended_at, *outcome, _START_TIME))
    return {
        "model_runs": [
            (n, "trial", (None, "nightly")[n % 2], _START_TIME, tags)
            for n, tags in enumerate(tag_lists)
        ],
        "inference_calls": calls + calls[:60],
    }
