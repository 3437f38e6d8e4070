"""Fake models that record their calls or inject failures."""

from __future__ import annotations

import os
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark import TaskContext, cloudpickle

from lenslake.models import BatchModel, ColourGridEmbedder, Segmenter

# Pickle this module by value because workers can import the library but not the tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(kw_only=True)
class CountingEmbedder(ColourGridEmbedder):
    """Logs the PID of each process that loads the model and the size of each batch to files in `folder`."""

    folder: Path

    def load(self):
        self._note("loads", os.getpid())

    def predict(self, images):
        self._note("pictures", len(images))
        return super().predict(images)

    def _note(self, name, value):
        with open(self.folder / f"{name}.log", "a") as log_file:
            log_file.write(f"{value}\n")

    def noted(self, name) -> list[int]:
        log_path = self.folder / f"{name}.log"
        return list(map(int, log_path.read_text().split())) if log_path.exists() else []

    @property
    def pictures_seen(self) -> int:
        return sum(self.noted("pictures"))


class UnloadableEmbedder(ColourGridEmbedder):
    def load(self):
        raise OSError("the weights are missing")


class CrashingEmbedder(ColourGridEmbedder):
    """Kills the Python worker on each task's first attempt to simulate a lost executor."""

    def predict(self, images):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return super().predict(images)


class PoisonPillModel(BatchModel):
    """Returns the byte length of each input, but fails the whole batch if it contains b"poison"."""

    output_type = "int"
    takes_bytes = True

    def predict(self, images):
        if b"poison" in images:
            raise ValueError("poisoned")
        return [len(content) or None for content in images]


class MissingOutputModel(PoisonPillModel):
    def predict(self, images):
        return super().predict(images)[1:]


class DeviceErrorEmbedder(ColourGridEmbedder):
    def predict(self, images):
        raise RuntimeError("CUDA error: an illegal memory access was encountered")


class ServiceErrorEmbedder(ColourGridEmbedder):
    """Raises a service error and classifies it as fatal rather than as a per-image failure."""

    def predict(self, images):
        raise ConnectionError("the service is gone")

    def is_fatal(self, error):
        return isinstance(error, ConnectionError)


class BytesSegmenter(Segmenter):
    """Returns a single mask with one pixel per input byte."""

    takes_bytes = True

    def segment(self, image):
        return np.ones((1, 1, len(image.hex()) // 2), bool)
