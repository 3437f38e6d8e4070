"""Deterministic, weight-free models for prototyping and testing pipelines.

They use only colour and brightness, and capture no semantic image content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lenslake.models.base import Embedder, Segmenter

_GRID = np.arange(16)

# Channel indices (0 red, 1 green, 2 blue) used as a, b and c, by model version.
_CHANNEL_ORDERS = {1: (0, 1, 2), 2: (1, 2, 0)}


@dataclass
class ColourGridEmbedder(Embedder):
    """Embeds a 16 x 16 pixel grid as 512 colour contrasts: all `(a - b) / 256`, then all `(a + b - 2c) / 512`.

    Channels a, b, c are red, green, blue in version 1, and green, blue, red in version 2.
    """

    version: int = 1

    def __post_init__(self) -> None:
        if self.version not in _CHANNEL_ORDERS:
            raise ValueError(f"version must be one of {sorted(_CHANNEL_ORDERS)}")

    def predict(self, images: Sequence[np.ndarray]) -> np.ndarray:
        grids = np.stack([_sample_grid_pixels(image) for image in images]).astype(
            np.float32
        )
        a, b, c = (grids[:, :, channel] for channel in _CHANNEL_ORDERS[self.version])
        return np.hstack([(a - b) / 256, (a + b - 2 * c) / 512])

    def tags(self) -> dict[str, str]:
        return super().tags() | {
            "model_name": f"colour-grid-v{self.version}",
            "processor_name": "16x16 pixel grid",
            "description": "Colour contrasts on a coarse grid.",
            "source": "lenslake",
        }


def _sample_grid_pixels(image: np.ndarray) -> np.ndarray:
    rows, columns = (_GRID * size // len(_GRID) for size in image.shape[:2])
    return image[rows[:, None], columns].reshape(-1, 3)


@dataclass
class BrightnessSegmenter(Segmenter):
    """Produces one mask per threshold in `levels`, selecting pixels whose luma (ITU-R BT.601) is at or above it."""

    levels: tuple[int, ...] = (64, 128, 192)

    def segment(self, image: np.ndarray) -> np.ndarray:
        red, green, blue = (
            image[:, :, channel].astype(np.int32) for channel in range(3)
        )
        scaled_luma = 299 * red + 587 * green + 114 * blue
        return scaled_luma >= 1000 * np.array(self.levels, np.int32)[:, None, None]

    def tags(self) -> dict[str, str]:
        return super().tags() | {
            "model_name": "brightness-levels",
            "checkpoint": f"levels {self.levels}",
            "description": "Nested masks of ever brighter pixels.",
            "source": "lenslake",
        }
