"""Synthetic test data and slow but simple reference implementations to check the library against."""
