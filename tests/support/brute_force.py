"""Brute-force reference implementations that compute the library's results row by row in memory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np

from tests.support.codecs import decode_rgb


def is_scanned(file: dict) -> bool:
    is_hidden = any(name[0] in "_." for name in file["file_path"].split("/"))
    return file["length"] > 0 and file["file_path"].endswith(".jpg") and not is_hidden


def is_valid(vector) -> bool:
    if vector is None or len(vector) != 512:
        return False
    values = np.array(vector, float)
    return bool(np.isfinite(values).all() and values.any())


def embed_pixels(rgb: np.ndarray, version: int = 1) -> np.ndarray:
    height, width, _ = rgb.shape
    vector = np.zeros(512)
    for p in range(256):
        r, g, b = rgb[p // 16 * height // 16, p % 16 * width // 16].tolist()
        vector[p] = (r - g if version == 1 else g - b) / 256
        vector[256 + p] = (r + g - 2 * b if version == 1 else g + b - 2 * r) / 512
    return vector


def embed(content: bytes | None, version: int = 1) -> np.ndarray | None:
    rgb = decode_rgb(content)
    return None if rgb is None else embed_pixels(rgb, version)


def segment(content: bytes | None) -> list[np.ndarray] | None:
    rgb = decode_rgb(content)
    return (
        None
        if rgb is None
        else [
            rgb.astype(int) @ [299, 587, 114] // 1000 >= level
            for level in (64, 128, 192)
        ]
    )


def weighted_sum(vector) -> float | None:
    return (
        None if vector is None else float(np.dot(np.arange(1, len(vector) + 1), vector))
    )


def model_input(
    rgb: np.ndarray, size: int, mean: Iterable[float], std: Iterable[float]
) -> tuple[int, int, np.ndarray]:
    """Resize, centre-crop and normalise an image. Return the resized height and width and the channel-first tensor."""

    def bicubic_weights(old_size: int, new_size: int) -> np.ndarray:
        crop_start = (new_size - size) // 2
        positions = (
            np.arange(crop_start, crop_start + size) + 0.5
        ) * old_size / new_size - 0.5
        x = np.abs(positions[:, None] - np.arange(old_size)) / max(
            1, old_size / new_size
        )
        inner = 1.5 * x**3 - 2.5 * x**2 + 1
        outer = -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2
        kernel = np.where(x <= 1, inner, np.where(x < 2, outer, 0))
        return kernel / kernel.sum(axis=1)[:, None]

    height, width, _ = rgb.shape
    new_height, new_width = (
        size * side // min(height, width) for side in (height, width)
    )
    row_weights = bicubic_weights(height, new_height)
    column_weights = bicubic_weights(width, new_width)
    planes = [
        (row_weights @ rgb[:, :, c] @ column_weights.T / 255 - m) / s
        for c, (m, s) in enumerate(zip(mean, std))
    ]
    return new_height, new_width, np.array(planes)


def latest_by_key(rows: Iterable[dict], key: str, *order_by: str) -> dict:
    """Return the latest row for each non-null key, ordered by the `order_by` columns."""
    return {
        row[key]: row
        for row in sorted(rows, key=lambda row: [row[name] for name in order_by])
        if row[key] is not None
    }


def l2_normalise(vectors) -> np.ndarray:
    vectors = np.asarray(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


class Corpus:
    """In-memory vectors by key, for exact nearest-neighbour search."""

    def __init__(self, vectors: Mapping):
        self.vectors = {key: np.array(vectors[key], float) for key in sorted(vectors)}
        self.matrix = np.array(list(self.vectors.values()))

    def scores(self, query, metric: str = "cosine") -> dict:
        if not self.vectors:
            return {}
        query = np.array(query, float)
        if metric == "l2":
            values = np.sqrt(((self.matrix - query) ** 2).sum(axis=1))
        else:
            values = (self.matrix * query).sum(axis=1)
        if metric == "cosine":
            values = values / np.sqrt((self.matrix**2).sum(axis=1) * (query**2).sum())
        return dict(zip(self.vectors, values.tolist()))

    def best(self, query, k: int, metric: str = "cosine", exclude=None) -> list[tuple]:
        """Return (rank, key, score) for the top `k` matches."""
        sign = 1 if metric == "l2" else -1
        scored = [
            item for item in self.scores(query, metric).items() if item[0] != exclude
        ]
        ranked = sorted(
            scored, key=lambda item: (sign * float(f"{item[1]:.12e}"), item[0])
        )
        return [
            (rank, key, score)
            for rank, (key, score) in enumerate(ranked[: max(k, 0)], start=1)
        ]


def k_means(
    points: np.ndarray, centroids: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means and return each point's cluster ID and distance to its centroid."""
    centroids = centroids.copy()
    for _ in range(iterations + 1):
        distances = np.array(
            [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
        )
        assignments = distances.argmin(axis=0)
        for cluster_id in set(assignments.tolist()):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    return assignments, distances.min(axis=0)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
