"""Adapters for pretrained models.

Each adapter imports its runtime in `load`, so the runtime and weights are only required on the executors.
Specify a weights file by its executor-local path, or by file name if it was distributed with `--files`.
All adapters use a GPU when one is available.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles, TaskContext

from lenslake.functions.rasters import Preprocessing
from lenslake.models.base import Embedder, Segmenter


def _resolve_weights_path(path: str) -> str:
    return path if os.path.exists(path) else SparkFiles.get(path)


def _get_gpu_id() -> int:
    """Return the ID of the GPU assigned to this task, or 0 if Spark doesn't manage GPU resources."""
    task_context = TaskContext.get()
    gpu_resource = task_context.resources().get("gpu") if task_context else None
    return int(gpu_resource.addresses[0]) if gpu_resource else 0


def _torch_device() -> str:
    import torch

    return f"cuda:{_get_gpu_id()}" if torch.cuda.is_available() else "cpu"


class _OnnxNetwork:
    """Inference session for a single-input ONNX model, limited to the CPU cores of the current task."""

    def __init__(self, path: str):
        import onnxruntime

        task_context = TaskContext.get()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = task_context.cpus() if task_context else 1
        providers = ["CPUExecutionProvider"]
        if "CUDAExecutionProvider" in onnxruntime.get_available_providers():
            providers.insert(0, ("CUDAExecutionProvider", {"device_id": _get_gpu_id()}))
        self._session = onnxruntime.InferenceSession(
            _resolve_weights_path(path), options, providers=providers
        )
        self._input = self._session.get_inputs()[0].name

    def __call__(self, tensor: np.ndarray) -> np.ndarray:
        return self._session.run(None, {self._input: tensor})[0]


@dataclass
class ClipEmbedder(Embedder):
    """CLIP image encoder (Radford et al., 2021), using the image processor bundled with its weights.

    Requires `torch` and `transformers`. `weights` is a model hub name or a directory on the executors.
    """

    weights: str = "openai/clip-vit-base-patch32"

    def load(self) -> None:
        import transformers

        self._device = _torch_device()
        self._prepare = transformers.AutoImageProcessor.from_pretrained(self.weights)
        vision_model = transformers.CLIPVisionModelWithProjection.from_pretrained(
            self.weights
        )
        self._tower = vision_model.to(self._device).eval().requires_grad_(False)

    def predict(self, images: Sequence[np.ndarray]) -> np.ndarray:
        image_copies = [image.copy() for image in images]
        batch = self._prepare(
            image_copies, input_data_format="channels_last", return_tensors="pt"
        )
        return (
            self._tower(pixel_values=batch["pixel_values"].to(self._device))
            .image_embeds.float()
            .cpu()
            .numpy()
        )

    def tags(self) -> dict[str, str]:
        return super().tags() | {
            "model_name": self.weights,
            "processor_name": self.weights,
            "description": "Image tower of a contrastive image-text network.",
            "source": "transformers",
        }


@dataclass
class SamSegmenter(Segmenter):
    """Segment Anything (Kirillov et al., 2023), run once per image without prompts.

    Requires `torch` and `segment_anything`.
    """

    checkpoint: str
    backbone: str = "vit_h"

    def load(self) -> None:
        import segment_anything

        model = segment_anything.sam_model_registry[self.backbone](
            checkpoint=_resolve_weights_path(self.checkpoint)
        )
        self._predictor = segment_anything.SamPredictor(model.to(_torch_device()))

    def segment(self, image: np.ndarray) -> np.ndarray:
        self._predictor.set_image(image.copy())
        return self._predictor.predict()[0]

    def tags(self) -> dict[str, str]:
        return super().tags() | {
            "model_name": f"sam-{self.backbone}",
            "checkpoint": self.checkpoint,
            "description": "Promptable segmentation network, run without prompts.",
            "source": "segment_anything",
        }


@dataclass
class OnnxEmbedder(Embedder):
    """ONNX image encoder that maps `n x 3 x size x size` tensors to `n x dimension` embeddings.

    Requires `onnxruntime`.
    """

    path: str
    preprocessing: Preprocessing = Preprocessing()

    def load(self) -> None:
        self._network = _OnnxNetwork(self.path)

    def predict(self, images: Sequence[np.ndarray]) -> np.ndarray:
        size = self.preprocessing.size
        batch = np.empty((len(images), 3, size, size), np.float32)
        for i, image in enumerate(images):
            batch[i] = self.preprocessing.tensor(image)
        return self._network(batch)

    def tags(self) -> dict[str, str]:
        return super().tags() | {
            "model_name": self.path,
            "processor_name": repr(self.preprocessing),
            "description": "Image encoder exported to ONNX.",
            "source": "onnxruntime",
        }


@dataclass
class OnnxSegmenter(Segmenter):
    """ONNX segmentation model with resizing and normalization included in the exported graph.

    Maps a `1 x 3 x height x width` tensor with values in [0, 1] to `1 x masks x height x width` logits.
    Requires `onnxruntime`.
    """

    path: str

    def load(self) -> None:
        self._network = _OnnxNetwork(self.path)

    def segment(self, image: np.ndarray) -> np.ndarray:
        tensor = image.transpose(2, 0, 1)[None].astype(np.float32, order="C") / 255
        return self._network(tensor)[0] > 0

    def tags(self) -> dict[str, str]:
        return super().tags() | {
            "model_name": self.path,
            "checkpoint": self.path,
            "description": "Segmentation network exported to ONNX.",
            "source": "onnxruntime",
        }
