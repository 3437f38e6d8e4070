"""Executor-side helpers for decoded images, represented as `height x width x 3` uint8 RGB arrays."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Output pixels resampled per matrix multiplication. Narrow bands avoid multiplying by zero weights.
_RESIZE_BAND_SIZE = 32


def to_rgb_arrays(images: pa.StructArray) -> list[np.ndarray | None]:
    """Return read-only RGB views of a batch of decoded images, with None where decoding failed.

    Grayscale is broadcast to all three channels, and alpha is dropped without blending.
    """
    shapes = zip(
        *(images.field(name).to_pylist() for name in ("height", "width", "channels"))
    )
    rgb_arrays = []
    for (height, width, channels), data in zip(shapes, images.field("data")):
        if not data.is_valid:
            rgb_arrays.append(None)
            continue
        pixels = np.frombuffer(data.as_buffer(), np.uint8).reshape(
            height, width, channels
        )
        pixels.flags.writeable = False
        rgb_arrays.append(
            np.broadcast_to(pixels, (height, width, 3))
            if channels == 1
            else pixels[:, :, 2::-1]
        )
    return rgb_arrays


@dataclass(frozen=True)
class Preprocessing:
    """Model input preprocessing: bicubic resize, center crop, rescale and normalize.

    The defaults are the published input size and channel statistics of CLIP (Radford et al., 2021).
    """

    size: int = 224
    mean: tuple[float, float, float] = (0.48145466, 0.4578275, 0.40821073)
    std: tuple[float, float, float] = (0.26862954, 0.26130258, 0.27577711)

    def resized_shape(self, height: int, width: int) -> tuple[int, int]:
        """Return the height and width after scaling the shorter side to `size`."""
        short_side = min(height, width)
        return self.size * height // short_side, self.size * width // short_side

    def tensor(self, image: np.ndarray) -> np.ndarray:
        """Convert an image to a `3 x size x size` float64 tensor. Pixels outside the crop are never computed."""
        height, width, _ = image.shape
        new_height, new_width = self.resized_shape(height, width)
        width_resized = np.empty((3, height, self.size))
        for target, source, weights in _compute_resize_bands(
            width, new_width, self.size
        ):
            planes = image[:, source].transpose(2, 0, 1).astype(np.float64, order="C")
            np.matmul(planes, weights.T, out=width_resized[:, :, target])
        width_resized -= 255 * np.reshape(self.mean, (3, 1, 1))
        width_resized *= 1 / (255 * np.reshape(self.std, (3, 1, 1)))
        tensor = np.empty((3, self.size, self.size))
        for target, source, weights in _compute_resize_bands(
            height, new_height, self.size
        ):
            np.matmul(weights, width_resized[:, source], out=tensor[:, target])
        return tensor


@functools.lru_cache(maxsize=1024)
def _compute_resize_bands(
    old: int, new: int, crop: int
) -> list[tuple[slice, slice, np.ndarray]]:
    """Return the target slice, source slice and bicubic weights for each band of the center crop along one axis."""
    scale = old / new
    filter_scale = max(scale, 1.0)
    positions = (np.arange(crop) + (new - crop) // 2 + 0.5) * scale - 0.5
    bands = []
    for start in range(0, crop, _RESIZE_BAND_SIZE):
        centers = positions[start : start + _RESIZE_BAND_SIZE]
        src_start = max(0, int(centers[0] - 2 * filter_scale))
        src_stop = min(old, int(centers[-1] + 2 * filter_scale) + 1)
        x = np.abs(np.arange(src_start, src_stop) - centers[:, None]) / filter_scale
        weights = np.select(
            [x < 1, x < 2],
            [(1.5 * x - 2.5) * x * x + 1, ((-0.5 * x + 2.5) * x - 4) * x + 2],
        )
        bands.append(
            (
                slice(start, start + _RESIZE_BAND_SIZE),
                slice(src_start, src_stop),
                weights / weights.sum(axis=1, keepdims=True),
            )
        )
    return bands
