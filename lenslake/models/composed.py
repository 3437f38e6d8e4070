"""Composite models that chain inference and post-processing in one task, so only the final result reaches Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lenslake.models.base import BatchModel, Embedder, Segmenter


@dataclass
class UnitEmbedder(BatchModel):
    """Return each L2-normalized embedding and its original `norm`. Zero vectors normalize to null."""

    embedder: Embedder

    output_column = "scaled"
    output_type = "struct<norm:double,vector:array<float>>"

    def __post_init__(self) -> None:
        self.takes_bytes = self.embedder.takes_bytes

    def load(self) -> None:
        self.embedder.load()

    def is_fatal(self, error: Exception) -> bool:
        return self.embedder.is_fatal(error)

    def predict(self, images: Sequence[np.ndarray]) -> list[tuple | None]:
        vectors = self.embedder.predict(images)
        return [
            None if vector is None else _normalize_vector(np.asarray(vector, float))
            for vector in vectors
        ]


def _normalize_vector(vector: np.ndarray) -> tuple:
    norm = math.sqrt(np.square(vector).sum())
    return norm, (vector / norm).astype(np.float32) if norm > 0 else None


@dataclass
class MaskGeometry(BatchModel):
    """Compute each mask's area, image coverage and inclusive bounding box. Empty masks have null bounds."""

    segmenter: Segmenter

    output_column = "geometry"
    output_type = "array<struct<mask_index:int,area:bigint,coverage:double,min_row:int,max_row:int,min_col:int,max_col:int>>"

    def __post_init__(self) -> None:
        self.takes_bytes = self.segmenter.takes_bytes

    def load(self) -> None:
        self.segmenter.load()

    def is_fatal(self, error: Exception) -> bool:
        return self.segmenter.is_fatal(error)

    def predict(self, images: Sequence[np.ndarray]) -> list[list[tuple]]:
        return [
            [
                _compute_mask_geometry(mask_index, mask)
                for mask_index, mask in enumerate(self.segmenter.segment(image))
            ]
            for image in images
        ]


def _compute_mask_geometry(mask_index: int, mask: np.ndarray) -> tuple:
    area = np.count_nonzero(mask)
    rows = mask.any(axis=1).nonzero()[0]
    columns = mask.any(axis=0).nonzero()[0]
    bounds = (rows[0], rows[-1], columns[0], columns[-1]) if area else (None,) * 4
    return mask_index, area, area / mask.size, *bounds


@dataclass
class RegionEmbedder(BatchModel):
    """Embed the image once per non-empty mask, with all pixels outside the mask set to black."""

    segmenter: Segmenter
    embedder: Embedder

    output_column = "regions"
    output_type = "array<struct<mask_index:int,area:bigint,vector:array<float>>>"

    def __post_init__(self) -> None:
        if self.segmenter.takes_bytes or self.embedder.takes_bytes:
            raise ValueError(
                "regions are cut from pixels, so neither model may take a file's bytes"
            )

    def load(self) -> None:
        self.segmenter.load()
        self.embedder.load()

    def is_fatal(self, error: Exception) -> bool:
        return self.segmenter.is_fatal(error) or self.embedder.is_fatal(error)

    def predict(self, images: Sequence[np.ndarray]) -> list[list[tuple]]:
        return [self._regions(image) for image in images]

    def _regions(self, image: np.ndarray) -> list[tuple]:
        masks = self.segmenter.segment(image)
        areas = {
            index: area
            for index, mask in enumerate(masks)
            if (area := int(np.count_nonzero(mask)))
        }
        if not areas:
            return []
        channels = np.ascontiguousarray(image.transpose(2, 0, 1))
        vectors = self.embedder.predict(
            [(channels * masks[index]).transpose(1, 2, 0) for index in areas]
        )
        return [
            (index, area, vector)
            for (index, area), vector in zip(areas.items(), vectors, strict=True)
        ]
