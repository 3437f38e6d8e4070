"""Nearest-neighbor indexes: cell partitioning (IVF), index storage and vector quantization."""
