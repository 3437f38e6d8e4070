"""Column functions for paths, images, models and vectors, plus executor-side NumPy helpers."""
