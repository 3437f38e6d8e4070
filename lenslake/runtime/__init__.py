"""Cluster utilities common to all jobs: shared storage, code distribution, size checks and skew handling."""
