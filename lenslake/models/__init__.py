"""Batch inference models: the plug-in interface, adapters for pretrained networks and weight-free test models."""

from lenslake.models.base import BatchModel, Embedder, Segmenter
from lenslake.models.colour import BrightnessSegmenter, ColourGridEmbedder
from lenslake.models.composed import MaskGeometry, RegionEmbedder, UnitEmbedder
from lenslake.models.pretrained import (
    ClipEmbedder,
    OnnxEmbedder,
    OnnxSegmenter,
    SamSegmenter,
)

__all__ = [
    "BatchModel",
    "BrightnessSegmenter",
    "ClipEmbedder",
    "ColourGridEmbedder",
    "Embedder",
    "MaskGeometry",
    "OnnxEmbedder",
    "OnnxSegmenter",
    "RegionEmbedder",
    "SamSegmenter",
    "Segmenter",
    "UnitEmbedder",
]
