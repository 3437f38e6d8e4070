"""The interface between Spark jobs and image models."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

import numpy as np

# Tensor runtimes report GPU failures and out-of-memory errors as generic exceptions, so match on the message.
_DEVICE_ERROR_PATTERN = re.compile(
    "CUDA|CUDNN|CUBLAS|HIP error|out of memory|failed to allocate", re.IGNORECASE
)


class BatchModel(ABC):
    """A model that is serialized to the executors unloaded, loaded there once and reused across images.

    Until `load` is called, an instance must be small and picklable: it references its weights rather than
    holding them. `output_type` is the SQL type of one prediction and `output_column` its default column name.
    Models that do their own decoding set `takes_bytes` to receive raw file bytes instead of decoded images.
    """

    output_column = "prediction"
    output_type: str
    takes_bytes = False

    def load(self) -> None:
        """Load the weights and select a device. An error here fails the job."""

    @abstractmethod
    def predict(self, images: Sequence[np.ndarray]) -> Sequence[Any]:
        """Return one prediction per read-only `height x width x 3` RGB image, in input order."""

    def is_fatal(self, error: Exception) -> bool:
        """Return whether a `predict` error is a device or memory failure, not a bad image, and should fail the task."""
        return (
            isinstance(error, MemoryError)
            or _DEVICE_ERROR_PATTERN.search(str(error)) is not None
        )

    def tags(self) -> dict[str, str]:
        """Return the model metadata to record with a run."""
        return {"model_name": type(self).__name__}


class Embedder(BatchModel):
    """A model that produces one embedding vector per image."""

    output_column = "clip_embeddings"
    output_type = "array<float>"
    model_type = "image-embedding"

    def tags(self) -> dict[str, str]:
        return super().tags() | {"type": self.model_type}


class Segmenter(BatchModel):
    """A model that produces a list of segmentation masks per image, without prompts.

    A mask's `data` is bit-packed in row-major order, one bit per pixel, most significant bit first.
    """

    output_column = "masks"
    output_type = (
        "array<struct<mask_index:int,height:int,width:int,area:bigint,data:binary>>"
    )
    model_type = "image-segmentation"

    @abstractmethod
    def segment(self, image: np.ndarray) -> np.ndarray:
        """Return the image's masks as a boolean `masks x height x width` array."""

    def predict(self, images: Sequence[np.ndarray]) -> list[list[tuple]]:
        return [
            [
                (
                    mask_index,
                    *mask.shape,
                    int(np.count_nonzero(mask)),
                    np.packbits(mask).tobytes(),
                )
                for mask_index, mask in enumerate(self.segment(image))
            ]
            for image in images
        ]

    def tags(self) -> dict[str, str]:
        return super().tags() | {"type": self.model_type}
