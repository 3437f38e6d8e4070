"""Image embedding, segmentation and similarity search as Spark jobs."""

__version__ = "0.1.0"
